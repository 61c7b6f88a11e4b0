"""Distributed t-SNE (van der Maaten and Hinton 2008) over all rows, with at most one tile per task.

Attractive forces use a sparse neighbour graph partitioned into spatial tiles, so most edges are
local to a task. Repulsive forces are computed from a density grid with a fast Fourier transform
(Linderman et al. 2019). Tiles run several gradient steps independently, then synchronize their
border positions through a shuffle and their densities through an aggregation.

Rows with identical features share one point, weighted by their row count in both affinities and repulsion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tabspark.clustering.attraction import build_attraction_fn
from tabspark.clustering.repulsion import Grid
from tabspark.functions.sql_text import quoted
from tabspark.functions.vectors import FEATURES
from tabspark.neighbors.exact import Search, search_tiles
from tabspark.neighbors.tiling import fit_tiling, with_own_tile
from tabspark.plans.batches import (
    aggregate_batches,
    serialize_value,
    to_matrix,
    to_vector,
    deserialize_values,
)
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import materialize, repartition_across_cores

MIN_POINTS_PER_TILE = 1_024
MAX_POINTS_PER_TILE = 32_768
# A node id stores the tile in the high bits and the node's index within that tile in the low bits.
POSITION_BITS = 32
# During the neighbour search, extra low bits store the node's row count, capped as a neighbour list has limited length.
COPY_BITS = 12
MESSAGE_SCHEMA = "block int, kind string, sender int, content binary"

INIT_STDDEV = 1e-4
MIN_STEPS_PER_ROUND = 7
EARLY_MOMENTUM, LATE_MOMENTUM = 0.5, 0.8


@dataclass
class TSNE:
    """t-SNE parameters. ``search`` is the neighbour search function; use ``search_cells`` for high-dimensional data."""

    perplexity: float = 30.0
    learning_rate: float = 200.0
    n_steps: int = 1_000
    exaggeration: float = 12.0
    n_exaggerated_steps: int = 250
    steps_per_exchange: int = 25
    search: Search = search_tiles

    def embed(
        self, df: DataFrame, id_col: str, init_cols: tuple[str, str]
    ) -> DataFrame:
        """Add ``tsne1`` and ``tsne2``, initialized from two columns such as principal component scores."""
        distinct_df = materialize(
            df.groupBy(col(FEATURES).alias("point")).agg(
                expr(f"bigint(min({quoted(id_col)})) AS id"),
                count("*").alias("copies"),
                expr(
                    f"array({', '.join(f'min({quoted(name)})' for name in init_cols)}) AS start"
                ),
            )
        )
        n_points, n_rows, stddev = distinct_df.selectExpr(
            "count(*)", "sum(copies)", "stddev_pop(start[0])"
        ).first()
        if n_points < 2:
            return df.withColumns({"tsne1": lit(0.0), "tsne2": lit(0.0)})

        tiling = fit_tiling(
            distinct_df,
            n_points,
            min_points=MIN_POINTS_PER_TILE,
            max_points=MAX_POINTS_PER_TILE,
        )
        node_id = f"shiftleft(bigint(block), {POSITION_BITS}) + row_number() OVER (PARTITION BY block ORDER BY id) - 1"
        nodes_df = materialize(
            with_own_tile(distinct_df, tiling).selectExpr(
                f"{node_id} AS id", "point", "start", "copies"
            )
        )
        packed_id = (
            f"shiftleft(id, {COPY_BITS}) + least(copies, {2**COPY_BITS - 1}) AS id"
        )
        knn_df = self.search(
            nodes_df.selectExpr(packed_id, "point"),
            n_points,
            min(int(3 * self.perplexity), n_points - 1),
        )
        knn_df = repartition_across_cores(knn_df, "id").join(
            nodes_df.selectExpr(packed_id, "copies"), "id"
        )
        edges_df = knn_df.mapInArrow(
            partial(_build_edge_messages, perplexity=self.perplexity), MESSAGE_SCHEMA
        )
        init_df = nodes_df.mapInArrow(
            partial(_build_init_messages, scale=INIT_STDDEV / (stddev or 1.0)),
            MESSAGE_SCHEMA,
        )
        tiles_df = (
            edges_df.union(init_df)
            .repartitionById(tiling.n_tiles, "block")
            .mapInArrow(_build_tile, MESSAGE_SCHEMA)
        )

        states_df = self._descend(materialize(tiles_df), tiling.n_tiles, n_rows)
        positions_df = states_df.mapInArrow(
            _unpack_positions, "id bigint, tsne1 double, tsne2 double"
        ).join(nodes_df, "id")
        embedded_df = lookup_join(
            df,
            positions_df.selectExpr(f"point AS {FEATURES}", "tsne1", "tsne2"),
            [FEATURES],
        )
        return embedded_df.select(*map(quoted, df.columns), "tsne1", "tsne2")

    def _descend(self, tiles_df: DataFrame, n_tiles: int, n_rows: int) -> DataFrame:
        """Run gradient descent and return the final tile states. The graph is partitioned once and then cached."""
        graphs_df = (
            tiles_df.filter("kind = 'graph'")
            .repartitionById(n_tiles, "block")
            .persist()
        )
        messages_df = materialize(tiles_df.filter("kind != 'graph'"))
        grid = Grid.around(1.0)
        try:
            for steps in self._stints():
                summarize = partial(_compute_density_and_extent, grid=grid)
                density, extent = aggregate_batches(
                    messages_df.filter("kind = 'state'"),
                    summarize,
                    _merge_density,
                    n_tiles,
                )
                sync_round = _SyncRound(
                    steps,
                    self.learning_rate,
                    n_rows,
                    grid,
                    density,
                    Grid.around(extent),
                )
                by_tile = graphs_df.groupBy("block").cogroup(
                    messages_df.repartitionById(n_tiles, "block").groupBy("block")
                )
                messages_df, grid = (
                    materialize(
                        by_tile.applyInArrow(
                            _make_tile_optimizer(sync_round), MESSAGE_SCHEMA
                        )
                    ),
                    sync_round.grid,
                )
        finally:
            graphs_df.unpersist()
        return messages_df.filter("kind = 'state'")

    def _stints(self) -> Iterator[list[tuple[float, float]]]:
        """Yield the steps for each synchronization round. The final rounds are shorter so that tile borders align."""
        steps = [
            (
                (self.exaggeration, EARLY_MOMENTUM)
                if step < self.n_exaggerated_steps
                else (1.0, LATE_MOMENTUM)
            )
            for step in range(self.n_steps)
        ]
        while steps:
            round_length = min(
                self.steps_per_exchange, max(MIN_STEPS_PER_ROUND, len(steps) // 2)
            )
            yield steps[:round_length]
            steps = steps[round_length:]


class _SyncRound(NamedTuple):
    """The (exaggeration, momentum) steps for one synchronization round, and the global density at its start."""

    steps: list[tuple[float, float]]
    learning_rate: float
    n_rows: int
    density_grid: Grid
    density: np.ndarray
    grid: Grid


def _build_message(
    block: int, kind: str, sender: int, content: object
) -> pa.RecordBatch:
    block = pa.array([block], pa.int32())
    sender = pa.array([sender], pa.int32())
    return pa.record_batch(
        {
            "block": block,
            "kind": [kind],
            "sender": sender,
            "content": serialize_value(content),
        }
    )


def _read_messages(
    batches: Iterable[pa.RecordBatch],
) -> tuple[int | None, dict[str, list[Any]]]:
    """Return the task's tile id (None if there is no input) and its messages, grouped by kind and sorted by sender."""
    batch_list = list(batches)
    if not batch_list:
        return None, {}
    table = pa.Table.from_batches(batch_list).sort_by("sender")
    messages: dict[str, list[Any]] = {}
    for kind, content in zip(
        table["kind"].to_pylist(), deserialize_values(table["content"])
    ):
        messages.setdefault(kind, []).append(content)
    return table["block"][0].as_py(), messages


def _route_to_tiles(
    kind: str, node_ids: np.ndarray, *values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one message per destination tile, containing its nodes' local indices and values."""
    tiles, local_indices = np.divmod(node_ids, 1 << POSITION_BITS)
    order = tiles.argsort(kind="stable")
    destinations, starts = np.unique(tiles[order], return_index=True)
    for tile, rows in zip(destinations, np.split(order, starts[1:])):
        yield _build_message(
            tile,
            kind,
            0,
            (local_indices[rows].astype(np.int32), *(value[rows] for value in values)),
        )


def _build_init_messages(
    batches: Iterator[pa.RecordBatch], scale: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions = to_matrix(batch["start"]) @ [scale, scale * 1j]
        yield from _route_to_tiles(
            "start", to_vector(batch["id"]), positions, to_vector(batch["copies"])
        )


def _build_edge_messages(
    batches: Iterator[pa.RecordBatch], perplexity: float
) -> Iterator[pa.RecordBatch]:
    """Compute edge affinities and send each to the tiles of both endpoints to symmetrize the graph."""
    for batch in batches:
        distances, targets = map(to_vector, batch["neighbors"].flatten().flatten())
        distances = distances.reshape(batch.num_rows, -1)
        targets, target_copies = np.divmod(targets, 1 << COPY_BITS)
        sources = np.repeat(to_vector(batch["id"]) >> COPY_BITS, distances.shape[1])
        copies = to_vector(batch["copies"])
        # Fill each row's neighbour list with its own duplicates first, then with the nearest other rows.
        cumulative_counts = np.column_stack(
            [copies - 1, target_copies.reshape(distances.shape)]
        ).cumsum(axis=1)
        counts = np.diff(np.minimum(cumulative_counts, int(3 * perplexity)), prepend=0)
        sq_distances = np.square(
            np.column_stack([distances[:, 0] * (copies == 1), distances])
        )
        weights = (
            (
                _compute_affinities(sq_distances, counts, perplexity)[:, 1:]
                * copies[:, None]
                / 2
            )
            .astype(np.float32)
            .ravel()
        )
        yield from _route_to_tiles("edges", sources, targets, weights)
        yield from _route_to_tiles("edges", targets, sources, weights)


def _compute_affinities(
    sq_distances: np.ndarray, counts: np.ndarray, perplexity: float
) -> np.ndarray:
    """Return Gaussian affinities weighted by neighbour counts and normalized to sum to 1 per row.

    Each row's bandwidth is found by binary search to match the target perplexity.
    """
    shifted_distances = sq_distances - sq_distances[:, :1]
    shifted_distances /= np.maximum(
        shifted_distances.mean(axis=1, keepdims=True), 1e-300
    )
    log_precision = np.zeros((len(shifted_distances), 1))
    for iteration in range(16):
        precision = np.exp(log_precision)
        weights = counts * np.exp(-precision * shifted_distances)
        total = weights.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total)
            + precision
            * (weights * shifted_distances).sum(axis=1, keepdims=True)
            / total
        )
        log_precision += np.sign(entropy - np.log(perplexity)) * 8 / 2**iteration
    return weights / total


def _build_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a tile's graph and initial state. Edges are sorted by source; targets index local, then remote points."""
    tile, messages = _read_messages(batches)
    if tile is None:
        return
    local_indices, positions, mass = map(np.concatenate, zip(*messages["start"]))
    positions = positions[local_indices.argsort()].astype(np.complex64)
    mass = mass[local_indices.argsort()].astype(np.float32)
    sources, targets, weights = map(np.concatenate, zip(*messages["edges"]))
    target_tiles, target_indices = np.divmod(targets, 1 << POSITION_BITS)
    is_remote = target_tiles != tile
    target_indices[is_remote] = (
        len(positions) + np.unique(targets[is_remote], return_inverse=True)[1]
    )
    edge_keys, edge_indices = np.unique(
        (sources.astype(np.int64) << POSITION_BITS) + target_indices,
        return_inverse=True,
    )
    border_sources = sources[is_remote]
    border_tiles = target_tiles[is_remote]
    graph = {
        "degrees": np.bincount(edge_keys >> POSITION_BITS),
        "targets": edge_keys.astype(np.min_scalar_type(target_indices.max())),
        "weights": np.bincount(edge_indices, weights).astype(np.float32),
        "borders": {
            int(remote_tile): np.unique(border_sources[border_tiles == remote_tile])
            for remote_tile in np.unique(border_tiles)
        },
    }
    yield _build_message(tile, "graph", tile, graph)
    velocity = np.zeros_like(positions)
    gains = np.ones(2 * len(positions), np.float32)
    yield from _build_state_messages(tile, graph, positions, mass, velocity, gains)


def _build_state_messages(
    tile: int, graph: Mapping[str, Any], positions: np.ndarray, *extra_state: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield _build_message(tile, "state", tile, (positions, *extra_state))
    for remote_tile, border_indices in graph["borders"].items():
        yield _build_message(remote_tile, "border", tile, positions[border_indices])


def _make_tile_optimizer(
    sync_round: _SyncRound,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def optimize(graph: pa.Table, messages: pa.Table) -> pa.Table:
        batches = pa.concat_tables(
            [graph, messages], promote_options="default"
        ).to_batches()
        return pa.Table.from_batches(_optimize_tile(batches, sync_round))

    return optimize


def _optimize_tile(
    batches: Iterable[pa.RecordBatch], sync_round: _SyncRound
) -> Iterator[pa.RecordBatch]:
    """Run gradient steps on one tile's positions, stored as complex numbers, with all other points held fixed."""
    tile, messages = _read_messages(batches)
    (graph,), ((positions, mass, velocity, gains),) = (
        messages["graph"],
        messages["state"],
    )
    degrees = graph["degrees"]
    attraction_fn = build_attraction_fn(
        degrees,
        graph["targets"],
        graph["weights"] / np.repeat(mass * sync_round.n_rows, degrees),
    )
    remote_density = sync_round.grid.resampled(
        sync_round.density - sync_round.density_grid.density(positions, mass),
        sync_round.density_grid,
    )
    repulsion_fn = sync_round.grid.repulsion(remote_density, mass, sync_round.n_rows)

    for exaggeration, momentum in sync_round.steps:
        attraction = attraction_fn(
            np.concatenate([positions, *messages.get("border", [])])
        )
        gradient = (4 * (exaggeration * attraction - repulsion_fn(positions))).view(
            np.float32
        )
        gains = np.where(
            gradient * velocity.view(np.float32) < 0, gains + 0.2, gains * 0.8
        ).clip(min=0.01)
        velocity = momentum * velocity - (
            sync_round.learning_rate * gains * gradient
        ).view(np.complex64)
        positions = sync_round.grid.clipped(positions + velocity)
    yield from _build_state_messages(tile, graph, positions, mass, velocity, gains)


def _compute_density_and_extent(
    batch: pa.RecordBatch, grid: Grid
) -> tuple[np.ndarray, float]:
    positions, mass, *_ = map(
        np.concatenate, zip(*deserialize_values(batch["content"]))
    )
    return grid.density(positions, mass), float(
        np.abs(positions.view(np.float32)).max()
    )


def _merge_density(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], max(left[1], right[1])


def _unpack_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, (positions, *_) in zip(
            batch["block"].to_pylist(), deserialize_values(batch["content"])
        ):
            node_ids = (tile << POSITION_BITS) + np.arange(len(positions))
            yield pa.record_batch(
                {
                    "id": node_ids,
                    "tsne1": np.float64(positions.real),
                    "tsne2": np.float64(positions.imag),
                }
            )
