"""Deterministic pseudo-random values derived from row ids, stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, xxhash64

DEFAULT_SEED = 42


def seeded_digest(row_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 hex digest of '<seed>:<id>', a pseudo-random sort key that is reproducible outside Spark."""
    return md5(concat(lit(f"{seed}:"), row_id.cast("string")))


def seeded_hash(*values: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a seeded 64-bit hash per row, for results that only need to be reproducible within Spark."""
    return xxhash64(lit(seed), *values)


def bernoulli_sample_mask(
    row_id: Column, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a boolean column that is true for approximately ``fraction`` of the ids."""
    if fraction >= 1:
        return lit(True)
    return seeded_hash(row_id, seed=seed) < int(fraction * 2**64) - 2**63
