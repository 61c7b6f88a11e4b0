"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages on the same host whose paths are adjacent in sort order almost always share a template. Their lines
are aligned by longest common subsequence (LCS), and shared lines are removed as boilerplate. Diffing alone
cannot detect an ad that varies between pages, or distinguish a paragraph shared by two articles from the
template, so markup that identifies a line as boilerplate or article content takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    length,
    lower,
    regexp_extract,
    struct,
)

from tabspark.functions.sql_text import named
from tabspark.llm.html_lines import ARTICLE, FURNITURE, UNDECLARED, extract_page_lines
from tabspark.llm.texts import map_values, struct_array, sanitize_text
from tabspark.plans.prefix_scan import with_lead_lag

PAGES_PER_TASK = 4096
PAGES_PER_STEP = 128
NEIGHBOR_OFFSETS = {"before": -1, "after": 1, "second_before": -2, "second_after": 2}
N_PARTNERS = 2
# Two pages are near-duplicates if they share this fraction of their text and no differing line reaches this length.
COPY_SHARE, OWN_LINE_CHARS = 0.9, 40
# Captures a URL's host (group 1) and its path including the query string (group 2).
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


def extract_main_text(
    pages: DataFrame, pages_per_task: int = PAGES_PER_TASK
) -> DataFrame:
    """Replace ``html`` with the main ``text`` (blocks separated by blank lines) and its length ``n_chars``.

    Each page is diffed against the two nearest non-duplicate pages on its host, and lines shared with both
    are removed; ``n_partners`` and ``n_shared_lines`` count those pages and lines. Pages are shuffled once
    and evenly range-partitioned by host, path and ``page_id``, so a large host does not cause skew. Null
    or empty HTML yields empty text. A page with a null ``url`` or no other page on its host is cleaned
    using markup only. Duplicate rows are preserved, and empty input gives empty output.
    """
    output_cols = ["text", "n_chars", "n_partners", "n_shared_lines"]
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in ("html", *output_cols)
    ]
    lines = map_values(
        _parse_html_batch,
        sanitize_text("html"),
        "struct<texts: array<string>, roles: binary>",
    )
    parsed = pages.select(
        struct(*map(named, passthrough_cols)).alias("row"),
        lower(regexp_extract(sanitize_text("url"), URL_PATTERN, 1)).alias("host"),
        regexp_extract(sanitize_text("url"), URL_PATTERN, 2).alias("path"),
        lines.alias("lines"),
    )
    outline = expr("""struct(host, path, lines.roles,
        transform(lines.texts, line -> xxhash64(line)) AS hashes,
        transform(lines.texts, line -> length(line)) AS sizes)""")
    sort_keys = [col("host"), col("path"), col("row.page_id")]
    with_neighbors = with_lead_lag(
        parsed, sort_keys, outline, NEIGHBOR_OFFSETS, pages_per_task
    )
    diff_udf = arrow_udf(
        _diff_page_batches,
        "struct<text: string, n_partners: long, n_shared_lines: long>",
    )
    extracted = with_neighbors.select(
        "row", diff_udf("lines.texts", array(outline, *NEIGHBOR_OFFSETS)).alias("main")
    )
    n_chars = length("main.text").cast("long").alias("n_chars")
    return extracted.select(
        "row.*", "main.text", n_chars, "main.n_partners", "main.n_shared_lines"
    )


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    left_set, right_set = set(left), set(right)
    indices = [i for i, line in enumerate(left) if line in right_set]
    left, right = [left[i] for i in indices], [
        line for line in right if line in left_set
    ]
    return (
        indices
        if left == right
        else [indices[i] for i in _hirschberg_lcs(np.array(left), np.array(right), 0)]
    )


def _hirschberg_lcs(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Find LCS indices with Hirschberg's algorithm, which uses memory linear in the number of lines."""
    min_length = min(len(left), len(right))
    if (left[:min_length] == right[:min_length]).all():
        return list(range(offset, offset + min_length))
    if len(left) == 1:
        return [offset] if left[0] in right else []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _hirschberg_lcs(left[:mid], right[:split], offset) + _hirschberg_lcs(
        left[mid:], right[split:], offset + mid
    )


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _parse_html_batch(htmls: pa.Array) -> pa.Array:
    pages = [extract_page_lines(html) for html in htmls.to_pylist()]
    return struct_array(
        texts=pa.array(
            [[line.text for line in lines] for lines in pages], pa.list_(pa.string())
        ),
        roles=pa.array(
            [bytes(line.role for line in lines) for lines in pages], pa.binary()
        ),
    )


def _diff_page_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for lines, outlines in batches:
        for start in range(0, len(lines), PAGES_PER_STEP):
            chunk = slice(start, start + PAGES_PER_STEP)
            texts, n_partners, n_shared = zip(
                *map(
                    _remove_boilerplate,
                    lines[chunk].to_pylist(),
                    outlines[chunk].to_pylist(),
                )
            )
            yield struct_array(
                text=texts, n_partners=n_partners, n_shared_lines=n_shared
            )


def _remove_boilerplate(
    lines: list[str], outlines: list[dict | None]
) -> tuple[str, int, int]:
    page, *neighbors = outlines
    neighbors = [
        other
        for other in neighbors
        if other and other["hashes"] and other["host"] == page["host"] != ""
    ]
    neighbors.sort(key=lambda other: -len(commonprefix([page["path"], other["path"]])))
    alignments: list[set[int]] = []
    for other in neighbors:
        if len(alignments) < N_PARTNERS and not (
            _has_no_unique_content(page, other) and _has_no_unique_content(other, page)
        ):
            alignments.append(set(find_lcs_indices(page["hashes"], other["hashes"])))
    shared_indices = set.intersection(*alignments) if alignments else set()
    content_lines = [
        line
        for i, (line, role) in enumerate(zip(lines, page["roles"]))
        if role == ARTICLE or (role == UNDECLARED and i not in shared_indices)
    ]
    return "\n\n".join(content_lines), len(alignments), len(shared_indices)


def _has_no_unique_content(page: dict, other: dict) -> bool:
    """Check whether ``page`` adds only trivial text (e.g. a date or counter) to ``other``, ignoring marked boilerplate."""
    other_hashes = set(other["hashes"])
    content = [
        (line_hash, size)
        for line_hash, size, role in zip(page["hashes"], page["sizes"], page["roles"])
        if role != FURNITURE
    ]
    unmatched_sizes = [
        size for line_hash, size in content if line_hash not in other_hashes
    ]
    return max(unmatched_sizes, default=0) < OWN_LINE_CHARS and sum(
        unmatched_sizes
    ) <= (1 - COPY_SHARE) * sum(size for _, size in content)
