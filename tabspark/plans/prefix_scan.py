"""Running sums, row numbers and lead/lag over groups of any size.

A standard window sorts each group in a single task. Here, rows are range-partitioned by sort key, each
range is summed by its own window, and only groups that span a range boundary need a correction.
Each range has at most two such groups, so the corrections are safe to broadcast.

Sort keys are ascending with nulls first; use ``asc_sort_keys`` and ``desc_sort_keys`` for other orderings.
The input is read more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    from_json,
    get,
    lead,
    least,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tabspark.functions.hashing import bernoulli_sample_mask
from tabspark.functions.sql_text import named
from tabspark.plans.bounded import collect_bounded
from tabspark.plans.workspace import choose_task_count

MIN_ROWS_PER_RANGE = 16_384
MAX_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32


def asc_sort_keys(value: Column) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [value.isNull(), value]


def desc_sort_keys(value: Column) -> list[Column]:
    """Return sort keys for descending order with nulls last. The column must be numeric."""
    return [value.isNull(), -value]


def with_running_sums(
    df: DataFrame,
    sort_keys: Sequence[Column],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each entry in ``sums``.

    A running sum includes the current row, and nulls count as 0. ``sort_keys`` should be unique
    within a group: tied rows stay in the same task and their order is undefined.
    """
    keyed = df.select(
        "*",
        _key_struct([lit(0), *map(named, by)]).alias("_group"),
        _key_struct([*map(named, by), *sort_keys]).alias("_key"),
        *[coalesce(amount, lit(0)).alias(f"_{name}") for name, amount in sums.items()],
    )
    bounds = _compute_range_bounds(keyed, MIN_ROWS_PER_RANGE, MAX_ROWS_PER_RANGE)
    bucketed = keyed.withColumn("_range", _range_index(keyed, bounds))

    range_group_window = Window.partitionBy("_range", "_group")
    running_window = range_group_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = bucketed.repartitionById(len(bounds) + 1, "_range").select(
        "*",
        *[F.sum(f"_{name}").over(running_window).alias(name) for name in sums],
        *[
            F.sum(f"_{name}").over(range_group_window).alias(f"{name}_total")
            for name in sums
        ],
    )
    output_cols = [column for name in sums for column in (name, f"{name}_total")]
    if bounds:
        scanned = scanned.join(
            broadcast(_compute_cross_range_sums(bucketed, list(sums))),
            ["_range", "_group"],
            "left",
        )
        scanned = scanned.withColumns(
            {name: expr(f"{name} + coalesce(_other_{name}, 0)") for name in output_cols}
        )
    return scanned.select(*map(named, df.columns), *output_cols)


def with_row_numbers(
    df: DataFrame,
    sort_keys: Sequence[Column],
    by: Sequence[str] = (),
    output: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group as ``output`` and the group size as ``<output>_total``."""
    return with_running_sums(df, sort_keys, {output: lit(1)}, by)


def with_lead_lag(
    df: DataFrame,
    sort_keys: Sequence[Column],
    value: Column,
    offsets: Mapping[str, int],
    rows_per_range: int,
) -> DataFrame:
    """Add a global ``lead`` (positive offset) or ``lag`` (negative offset) column for each entry in ``offsets``.

    Rows near a range boundary are replicated to neighboring ranges, so the table is shuffled once and
    the result does not depend on the boundaries. Offsets beyond either end of the table return null.
    """
    max_offset = max(map(abs, offsets.values()))
    keyed = df.select("*", _key_struct(sort_keys).alias("_key"))
    bounds = _compute_range_bounds(keyed, max(rows_per_range // 16, 1), rows_per_range)
    bucketed = keyed.withColumn("_range", _range_index(keyed, bounds))

    range_window = Window.partitionBy("_range")
    row_number = F.row_number().over(range_window.orderBy("_key"))
    boundary_distance = least(
        row_number, count("*").over(range_window) + 1 - row_number
    )
    boundary_rows = bucketed.select(
        "_key", "_range", boundary_distance.alias("depth")
    ).filter(col("depth") <= max_offset)
    nearby_ranges = collect_set("_range").over(
        Window.orderBy("_key").rowsBetween(-max_offset, max_offset)
    )
    target_tasks = boundary_rows.select("_key", nearby_ranges.alias("tasks")).groupBy(
        "_key"
    )
    target_tasks = target_tasks.agg(
        array_distinct(flatten(collect_list("tasks"))).alias("_tasks")
    )

    replicated = bucketed.join(broadcast(target_tasks), "_key", "left")
    replicated = replicated.withColumn(
        "_task", explode(coalesce("_tasks", array("_range")))
    )
    task_window = Window.partitionBy("_task").orderBy("_key")
    shifted_cols = {
        name: lead(value, offset).over(task_window) for name, offset in offsets.items()
    }
    result = replicated.repartitionById(len(bounds) + 1, "_task").withColumns(
        shifted_cols
    )
    return result.filter("_task = _range").select(*map(named, df.columns), *offsets)


def _key_struct(fields: Sequence[Column]) -> Column:
    return struct(
        *[field.alias(f"k{position}") for position, field in enumerate(fields)]
    )


def _compute_range_bounds(keyed: DataFrame, min_rows: int, max_rows: int) -> list[str]:
    """Return ascending boundary keys, as JSON, that split the table into ranges of similar size."""
    n_rows = keyed.count()
    n_ranges = choose_task_count(
        keyed.sparkSession, n_rows, min_rows=min_rows, max_rows=max_rows
    )
    n_ranges = min(n_ranges, MAX_RANGES)
    if n_ranges == 1:
        return []
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample = (
        keyed.select("_key")
        .filter(bernoulli_sample_mask(col("_key"), sample_size / n_rows))
        .distinct()
    )
    sorted_sample = sample.orderBy("_key").select(to_json("_key").alias("key"))
    keys = collect_bounded(sorted_sample, 4 * sample_size, "sampled sort keys")[
        "key"
    ].to_pylist()
    return [keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)] if keys else []


def _range_index(keyed: DataFrame, bounds: Sequence[str]) -> Column:
    """Return the row's range index: the number of bounds at or below its key, found by binary search."""
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(keyed.schema["_key"].dataType)
    )
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= col("_key"), index + stride
        ).otherwise(index)

    return aggregate(lit(strides).cast("array<int>"), lit(0), advance)


def _compute_cross_range_sums(bucketed: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each range of a multi-range group, compute the group's sums over preceding ranges and all other ranges."""
    partial_sums = bucketed.groupBy("_range", "_group").agg(
        *[F.sum(f"_{name}").alias(name) for name in names]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return partial_sums.select(
        "_range",
        "_group",
        count("*").over(group_window).alias("_pieces"),
        *[F.sum(name).over(preceding_window).alias(f"_other_{name}") for name in names],
        *[
            (F.sum(name).over(group_window) - col(name)).alias(f"_other_{name}_total")
            for name in names
        ],
    ).filter("_pieces > 1")
