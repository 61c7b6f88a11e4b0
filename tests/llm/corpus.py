"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
from itertools import combinations

from tokenizers import Tokenizer

from tabspark.llm.texts import WORD_PATTERN
from tabspark.llm.tokens import resolve_tokenizer_file
from tabspark.plans.bounded import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 345 !?",
    "a\x00b \x1c c  d \n e\x85 f\x0bg",
    "It's  they're, x.'s <|endoftext|> é, ΟΔΟΣ. İ 東京 \U0001f600\n\n\nend ",
    "x" * 5_000,
    "la " * 3_000,
]


def generate_text(
    n_words,
    seed,
    syllables=("ka", "lo", "mi", "ne", "ru", "ta", "vo", "shi", "an", "el"),
):
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def create_documents_df(spark, rows, extra_schema=""):
    """Create a DataFrame from (doc_id, text, ...) rows."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def extract_words(text):
    return re.findall(WORD_PATTERN, text or "")


def reference_token_ids(tokenizer_name, texts):
    """Return the token IDs from encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def brute_force_duplicate_classes(texts, shingle_size=5, threshold=0.8):
    """Return (doc_id, class_id, n_links) rows using all-pairs Jaccard similarity over a {doc_id: text} dict."""
    shingles = {}
    for doc_id, text in texts.items():
        words = extract_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    classes, n_links = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            n_links[a] += 1
            n_links[b] += 1
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                classes |= dict.fromkeys(merged, merged)
    return [(doc_id, min(classes[doc_id]), n_links[doc_id]) for doc_id in texts]
