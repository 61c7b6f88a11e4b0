import numpy as np
import pytest

from tabspark.ml.trees.binning import bin_edges
from tabspark.plans.value_cells import compute_value_cells
from tests.support import create_feature_df

N_ROWS = 20_000
RNG = np.random.default_rng(0)
COLUMNS = {
    "signed": RNG.normal(size=N_ROWS),
    "crowd": np.where(
        RNG.random(N_ROWS) < 0.7,
        1e9 + RNG.random(N_ROWS),
        10 ** RNG.uniform(-200, 200, N_ROWS),
    ),
    "rare": (np.arange(N_ROWS) == 12_345).astype(float),
    "zeros": RNG.choice([0.0, -0.0], N_ROWS),
    "gaps": RNG.choice([np.nan, np.inf, 1.0, 2.0], N_ROWS),
    "missing": np.full(N_ROWS, np.nan),
}


@pytest.fixture(scope="module")
def rows(spark):
    return create_feature_df(spark, np.column_stack(list(COLUMNS.values())))


def test_value_cells_count_finite_values_exactly_regardless_of_partitioning(rows):
    results = zip(
        COLUMNS.values(),
        compute_value_cells(rows, 16),
        compute_value_cells(rows.repartition(3), 16),
        strict=True,
    )
    for column, cells, repartitioned_cells in results:
        values = np.sort(column[np.isfinite(column)])
        ends = np.cumsum(cells.counts)
        assert (
            cells.counts.sum() == len(values)
            and (cells.highs[:-1] < cells.lows[1:]).all()
        )
        assert np.array_equal(
            values[ends - cells.counts], cells.lows
        ) and np.array_equal(values[ends - 1], cells.highs)
        assert (cells.counts[cells.lows < cells.highs] <= len(values) / 16).all()
        assert np.array_equal(cells, repartitioned_cells)


def test_bin_edges_are_within_half_a_bin_of_quantiles_and_isolate_rare_value(rows):
    edges = dict(zip(COLUMNS, bin_edges(rows, 8)))
    for name in ("signed", "crowd"):
        ranks = np.searchsorted(np.sort(COLUMNS[name]), edges[name]) / N_ROWS
        assert ranks == pytest.approx(np.arange(1, 9) / 8, abs=1 / 16)
    finite_edges = {
        name: list(edges[name][np.isfinite(edges[name])])
        for name in ("rare", "zeros", "gaps", "missing")
    }
    assert finite_edges == {"rare": [0.5], "zeros": [0.0], "gaps": [1.5], "missing": []}
