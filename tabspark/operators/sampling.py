"""Deterministic samples, splits and folds that depend only on the ids, not on partitioning or row order.

Random ordering uses ``seeded_digest``, so any tool with MD5 can reproduce it. Ids must be unique.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from tabspark.functions.hashing import DEFAULT_SEED, seeded_digest
from tabspark.functions.sql_text import named
from tabspark.operators.ordering import with_place
from tabspark.plans.bounded import TooLargeError, collect_bounded
from tabspark.plans.prefix_scan import with_row_numbers

DIGEST_LENGTH = 32
DIGITS_PER_PASS = 3
BUCKETS_PER_PASS = 16**DIGITS_PER_PASS
# Cutoffs for up to this many classes are inlined as literals; above that, the split falls back to a sort.
MAX_INLINE_CLASSES = 64


def sample_rows(
    df: DataFrame, id_col: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement (all rows if there are fewer), numbered by ``draw_no``."""
    sort_keys = ["_digest", named(id_col)]
    sampled = (
        df.withColumn("_digest", seeded_digest(named(id_col), seed))
        .orderBy(*sort_keys)
        .limit(n)
    )
    return with_place(sampled, sort_keys, output="draw_no").drop("_digest")


def build_holdout_condition(
    df: DataFrame,
    id_col: str,
    test_fraction: float,
    *,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Build a predicate that matches exactly ``test_fraction`` of the rows (per class if stratified), rounded up.

    The cutoff digest is found from bucket counts, so the rows are never sorted or shuffled and the
    predicate is a simple comparison. Raises ``TooLargeError`` above ``MAX_INLINE_CLASSES`` classes.
    """
    digest = seeded_digest(named(id_col), seed)
    stratum = named(stratify) if stratify else lit(0)
    return digest <= _lookup_by_stratum(
        stratum,
        _find_cutoff_digests(df, digest, stratum, _to_exact_fraction(test_fraction)),
    )


def with_test_flag(
    df: DataFrame,
    id_col: str,
    test_fraction: float,
    *,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` using ``build_holdout_condition``, falling back to ranking if there are too many classes."""
    try:
        return df.withColumn(
            "is_test",
            build_holdout_condition(
                df, id_col, test_fraction, stratify=stratify, seed=seed
            ),
        )
    except TooLargeError:
        fraction = _to_exact_fraction(test_fraction)
        ranked = with_row_numbers(
            df, [seeded_digest(named(id_col), seed)], by=[stratify], output="_rank"
        )
        is_test = expr(
            f"(_rank - 1) * {fraction.denominator} < _rank_total * {fraction.numerator}"
        )
        return ranked.withColumn("is_test", is_test).drop("_rank", "_rank_total")


def train_test_split(
    df: DataFrame,
    id_col: str,
    test_fraction: float,
    *,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into ``(train, test)`` DataFrames using ``with_test_flag``."""
    flagged = with_test_flag(df, id_col, test_fraction, stratify=stratify, seed=seed)
    return flagged.filter("NOT is_test").drop("is_test"), flagged.filter(
        "is_test"
    ).drop("is_test")


def with_folds(
    df: DataFrame,
    id_col: str,
    n_folds: int,
    *,
    stratify: str | None = None,
    output: str = "fold",
) -> DataFrame:
    """Assign rows (per class if stratified) to contiguous folds of near-equal size in id order.

    Folds are numbered from 0, with the larger folds first. Rows with a null class get a null fold.
    """
    ranked = with_row_numbers(
        df, [named(id_col)], by=[stratify] if stratify else [], output="_rank"
    )
    size = f"(_rank_total div {n_folds})"
    remainder = f"(_rank_total % {n_folds})"
    fold = expr(
        f"int(if(_rank <= {remainder} * ({size} + 1), (_rank - 1) div ({size} + 1), (_rank - 1 - {remainder}) div {size}))"
    )
    if stratify:
        fold = when(named(stratify).isNotNull(), fold)
    return ranked.withColumn(output, fold).drop("_rank", "_rank_total")


def _to_exact_fraction(test_share: float) -> Fraction:
    """Convert to an exact fraction so that floating-point error cannot round 0.2 of 15 rows up to 4."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return Fraction(test_share).limit_denominator(10**6)


def _find_cutoff_digests(
    df: DataFrame, digest: Column, stratum: Column, fraction: Fraction
) -> dict[object, str]:
    """Find each stratum's cutoff digest by radix selection, narrowing to one prefix bucket per pass."""
    digests = df.select(stratum.alias("stratum"), digest.alias("digest"))
    prefixes: dict[object, str] = {}
    target_ranks: dict[object, int] = {}
    candidates, length = digests, DIGITS_PER_PASS
    while True:
        max_bucket_size = 0
        for key, buckets in _count_by_digest_prefix(candidates, length).items():
            rank = target_ranks.get(key) or math.ceil(
                fraction * sum(size for _, size in buckets)
            )
            for prefix, size in buckets:
                if rank <= size:
                    prefixes[key], target_ranks[key], max_bucket_size = (
                        prefix,
                        rank,
                        max(max_bucket_size, size),
                    )
                    break
                rank -= size
        if length == DIGEST_LENGTH or not prefixes:
            return prefixes
        candidates = digests.filter(
            col("digest").startswith(_lookup_by_stratum(col("stratum"), prefixes))
        )
        length = (
            DIGEST_LENGTH
            if max_bucket_size <= BUCKETS_PER_PASS
            else min(length + DIGITS_PER_PASS, DIGEST_LENGTH)
        )


def _count_by_digest_prefix(
    digests: DataFrame, length: int
) -> dict[object, list[tuple[str, int]]]:
    """Return each stratum's digest prefixes of the given length with their row counts, sorted by prefix."""
    counts = digests.groupBy(
        "stratum", substring("digest", 1, length).alias("prefix")
    ).count()
    table = collect_bounded(
        counts, MAX_INLINE_CLASSES * BUCKETS_PER_PASS, "digest buckets"
    ).sort_by("prefix")
    buckets = defaultdict(list)
    for key, prefix, size in zip(*table.to_pydict().values()):
        buckets[key].append((prefix, size))
    if len(buckets) > MAX_INLINE_CLASSES:
        raise TooLargeError(f"More than {MAX_INLINE_CLASSES} classes")
    return buckets


def _lookup_by_stratum(stratum: Column, mapping: Mapping[object, str]) -> Column:
    return coalesce(
        *[when(stratum.eqNullSafe(key), value) for key, value in mapping.items()],
        lit(""),
    )
