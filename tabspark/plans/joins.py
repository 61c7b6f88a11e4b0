"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from tabspark.functions.sql_text import named, quoted
from tabspark.plans.workspace import materialize, repartition_across_cores

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast join if it is small and a salted join otherwise."""
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys to spread them across partitions.

    A skewed key's rows are split into buckets of about ``rows_per_salt`` by a hash of the whole row,
    and each bucket is replicated for every bucket on the other side. Only the most skewed keys are salted,
    which bounds the broadcast key list; the rest are too infrequent to matter and are joined normally.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    skewed_keys = materialize(
        _find_skewed_keys(
            left, right, keys, rows_per_salt or ROWS_PER_SALT, cut_right=how == "inner"
        )
    )
    if skewed_keys.isEmpty():
        return repartition_across_cores(left, *map(named, keys)).join(
            repartition_across_cores(right, *map(named, keys)), list(keys), how
        )

    salted_keys = [*keys, "_left_salt", "_right_salt"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", _key_hash(keys)).join(
            broadcast(skewed_keys), "_key_hash", "left"
        )
        columns = [quoted(name) for name in df.columns]
        salted = with_salt_counts.selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), coalesce(_{side}_pieces, 1L)) AS _{side}_salt",
            f"explode(sequence(0L, coalesce(_{other_side}_pieces, 1L) - 1)) AS _{other_side}_salt",
        )
        return repartition_across_cores(salted, *map(named, salted_keys))

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys, how
    )
    return joined.drop("_left_salt", "_right_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame is within the broadcast row and byte limits, estimating bytes from its JSON size."""
    size_stats = df.limit(MAX_BROADCAST_ROWS + 1).selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    )
    n_rows, n_bytes = size_stats.first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join key to a fixed-width value. Key columns must have the same types on both sides."""
    return xxhash64(*map(named, keys))


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    cut_right: bool,
) -> DataFrame:
    """Return the hashes of the most skewed keys, with the number of salt buckets for each side."""
    key_hashes = left.select(
        _key_hash(keys).alias("_key_hash"), lit(True).alias("on_left")
    )
    if cut_right:
        key_hashes = key_hashes.union(right.select(_key_hash(keys), lit(False)))
    salt_counts = key_hashes.groupBy("_key_hash").agg(
        expr(
            f"greatest(1L, ceil(count_if(on_left) / {rows_per_salt})) AS _left_pieces"
        ),
        expr(
            f"greatest(1L, ceil(count_if(NOT on_left) / {rows_per_salt})) AS _right_pieces"
        ),
    )
    n_salt_pairs = expr("_left_pieces * _right_pieces")
    return (
        salt_counts.filter(n_salt_pairs > 1)
        .orderBy(n_salt_pairs.desc(), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )
