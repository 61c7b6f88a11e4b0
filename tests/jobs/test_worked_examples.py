"""Test jobs on small synthetic tables against hand-calculated results."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabspark.jobs import (
    biopsy_features,
    districts,
    matrices,
    movies,
    passengers,
    saved_forest,
    screening,
)
from tabspark.jobs.datasets import BIOPSIES, DISTRICTS
from tests import brute_force as brute
from tests.support import assert_rows, load_table, to_pandas


@pytest.fixture
def table(data_dir, tmp_path):
    """Provide a function that writes a Parquet table and returns its directory.

    The table uses the schema of the dataset with the same name. Omitted columns are null, except the first, which
    defaults to sequential IDs.
    """

    def write_table(name, **columns):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        n_rows = max(map(len, columns.values()))
        all_columns = (
            dict.fromkeys(schema.names, [None] * n_rows)
            | {schema.names[0]: range(n_rows)}
            | columns
        )
        pq.write_table(
            pa.table(
                {name: list(values) for name, values in all_columns.items()}, schema
            ),
            tmp_path / f"{name}.parquet",
        )
        return str(tmp_path)

    return write_table


def ids_by_digest(n):
    """Return the IDs 0 to n - 1 in the hash order used for splitting and sampling."""
    return [int(row_id) for row_id in brute.first_by_digest(range(n), n)]


def test_sparse_matrices(spark, table):
    # A is [[1, 2], [0, 3]], with the 2 stored as two entries that are summed. B is [[-1, 0], [4, 0]].
    input_dir = table(
        "matrix_entries",
        matrix_name="AAAABBB",
        i=[0, 0, 0, 1, 0, 1, 1],
        j=[0, 1, 1, 1, 0, 0, 1],
        v=[1, 5, -3, 3, -1, 4, None],
    )
    cells = {
        "sum": [(0, 1, 2), (1, 0, 4), (1, 1, 3)],
        "product": [(0, 0, 7), (1, 0, 12)],
        "transpose": [(0, 0, 1), (1, 0, 2), (1, 1, 3)],
    }
    assert_rows(
        matrices.matrix_calculator(spark, input_dir),
        [(name, *cell) for name in cells for cell in cells[name]],
    )
    assert_rows(
        matrices.matrix_stats(spark, input_dir),
        [("A", 2, 3, 1.5, 0, 3), ("B", 2, 2, 0.75, -1, 4)],
    )
    assert_rows(
        matrices.matrix_reshape(spark, input_dir), [(0, 0, 1), (1, 0, 2), (4, 0, 3)]
    )


def test_dense_matrices(spark, table):
    input_dir = table("embeddings", embedding=[[1, 2], [3], None])
    assert_rows(
        matrices.gram_matrix(spark, input_dir),
        [(0, 0, 10.0), (0, 1, 2.0), (1, 0, 2.0), (1, 1, 4.0)],
    )
    expected = [(0, 0, 1.0, 6.0, 2.0), (0, 1, 2.0, 7.0, 4.0), (1, 0, 3.0, 8.0, 6.0)]
    assert_rows(matrices.array_scalar_math(spark, input_dir), expected)


def test_random_matrix_is_uniform_and_independent(spark, data_dir):
    matrix = (
        to_pandas(matrices.random_matrix(spark, data_dir))
        .pivot(index="i", columns="j", values="v")
        .to_numpy()
    )
    assert matrix.shape == (len(load_table(data_dir, "matrix_entries")), 3)
    frequencies = [
        (column == value).mean() for column in matrix.T for value in range(1, 10)
    ]
    frequencies += [
        (a == b).mean()
        for a, b in [*combinations(matrix.T, 2), (matrix[1:], matrix[:-1])]
    ]
    assert np.array(frequencies) == pytest.approx(1 / 9, abs=2 / math.sqrt(len(matrix)))


def test_movie_statistics_and_exports(spark, table):
    titles = ['Say "when",\nplease', " ", "", "D", "E"]
    input_dir = table(
        "movies",
        title=titles,
        genre=["a| b", "a", "a", "a", None],
        director=["X", "X", "X", "X", "x"],
        release_year=["1994.0", " 1996", "1995", "2001", "TBA"],
        rating=["2", "4", "3", "9", "7/10"],
    )
    assert_rows(
        movies.rating_by_decade(spark, input_dir), [(1990, 2, 3.0), (2000, 1, 9.0)]
    )
    assert_rows(
        movies.director_rating_stats(spark, input_dir),
        [("X", 4, 4, 4.5, 2.75, 3.5, 5.25, 3), ("x", 1, 0, *[None] * 5)],
    )
    box_stats = [("a", 4, 2.75, 3.5, 5.25, 2.0, 9.0, 0), ("b", 1, *[2.0] * 5, 0)]
    assert_rows(movies.genre_rating_box_stats(spark, input_dir), box_stats)
    assert list(
        to_pandas(movies.movie_sorted_export(spark, input_dir), "place").movie_id
    ) == [0, 2, 1, 3, 4]
    assert list(to_pandas(movies.csv_round_trip(spark, input_dir)).title) == [
        title or None for title in titles
    ]
    assert_rows(
        movies.table_profile(spark, input_dir).where("column_name = 'genre'"),
        [("genre", 5, 1, 2, "a", 3, True)],
    )
    numeric_stats = [
        ("release_year", 0.8, True, 4, 1, 1996.5),
        ("rating", 1.0, True, 4, 1, 4.5),
    ]
    assert_rows(
        movies.numeric_column_detection(spark, input_dir).where("is_numeric"),
        numeric_stats,
    )
    correlations_df = movies.movie_correlations(spark, input_dir).where(
        "column_a < column_b AND n_rows > 0"
    )
    assert_rows(correlations_df, [("rating", "release_year", 4, 1.0)])


def test_passenger_preprocessing(spark, table):
    test_id, *train_ids = ids = ids_by_digest(4)
    ages = [50.0, 10.0, None, 30.0]
    sexes = ["unseen", "male", None, "female"]
    input_dir = table(
        "passengers",
        passenger_id=ids,
        survived=[1] * 4,
        age=ages,
        fare=[5.0] * 4,
        sex=sexes,
        sibsp=[2, 0, 0, None],
    )
    assert_rows(
        passengers.stratified_split(spark, input_dir),
        [(row_id, 1, row_id == test_id) for row_id in ids],
    )
    assert (
        list(
            to_pandas(
                passengers.seeded_sample(spark, input_dir), "draw_no"
            ).passenger_id
        )
        == ids
    )
    features = [
        (3, 0, "mid", 3),
        (1, 1, "child", 0),
        (1, 1, None, None),
        (1, 1, "adult", 2),
    ]
    assert_rows(
        passengers.passenger_features(spark, input_dir),
        [(row_id, *row) for row_id, row in zip(ids, features)],
    )
    imputed_df = passengers.passenger_imputation(spark, input_dir).where(
        f"passenger_id = {train_ids[1]}"
    )
    assert_rows(imputed_df, [(train_ids[1], False, 20.0, 5.0, "female", None, None)])
    feature_names = [
        "age",
        "fare",
        "family_size",
        "sex_female",
        "sex_male",
        "age_group_adult",
        "age_group_child",
    ]
    assert (
        list(to_pandas(passengers.encoded_feature_names(spark, input_dir)).feature)
        == feature_names
    )

    design = (
        to_pandas(passengers.passenger_design_matrix(spark, input_dir))
        .set_index(["passenger_id", "feature"])
        .amount
    )
    assert design[test_id].to_dict() == {
        "age": pytest.approx(30 / math.sqrt(200 / 3)),
        "fare": 0,
        "family_size": 2,
    }
    assert design[train_ids[1]].to_dict() == {
        "age": 0,
        "fare": 0,
        "family_size": 0,
        "sex_female": 1,
        "age_group_adult": 1,
    }


def test_district_statistics_and_models(spark, table):
    ids = ids_by_digest(4)
    columns = dict.fromkeys(DISTRICTS.features, [2.0] * 4)
    columns |= {"med_inc": [4.0, 1.0, 2.0, 3.0], "med_house_val": [3.0, 3.0, 5.0, 7.0]}
    input_dir = table("districts", district_id=ids, **columns)
    assert_rows(
        districts.train_test_split(spark, input_dir),
        [(row_id, row_id == ids[0]) for row_id in ids],
    )
    assert_rows(
        districts.standard_scaling(spark, input_dir).where("is_test"),
        [(ids[0], True, math.sqrt(6), *[0.0] * 7)],
    )
    assert_rows(
        districts.income_regression(spark, input_dir), [(ids[0], 4.0, 3.0, 9.0)]
    )
    summary_df = districts.district_describe(spark, input_dir).where(
        "column_name = 'med_inc'"
    )
    assert_rows(
        summary_df, [("med_inc", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)]
    )
    terms_df = districts.polynomial_features(spark, input_dir).where(
        f"district_id = {ids[0]} AND term_no IN (8, 9)"
    )
    assert_rows(
        terms_df,
        [(ids[0], 8, "med_inc*med_inc", 16.0), (ids[0], 9, "med_inc*house_age", 8.0)],
    )
    correlations_df = (
        districts.district_correlations(spark, input_dir)
        .where("column_a < column_b")
        .dropna()
    )
    assert_rows(correlations_df, [("med_house_val", "med_inc", 4, 1 / math.sqrt(55))])


def test_feature_selection_curves_and_saved_forest_evaluation(spark, table):
    features = dict.fromkeys(BIOPSIES.features, [1.0] * 4) | {
        "worst_area": [1.0, 2.0, 3.0, 4.0],
        "mean_area": [8.0, 6.0, 4.0, 2.0],
    }
    table(
        "forest_leaves",
        tree_id=[0],
        leaf_value=[0.9],
        bounds=[[{"feature": "worst_area", "above": 1.0}]],
    )
    input_dir = table("biopsies", diagnosis=[0, 1, 0, 1], **features)
    assert_rows(
        biopsy_features.high_correlation_pairs(spark, input_dir),
        [("mean_area", "worst_area", 4, -1.0)],
    )
    scores_df = biopsy_features.univariate_feature_scores(spark, input_dir).where(
        "variance_keep AND kbest_keep"
    )
    assert_rows(
        scores_df.select("feature", "raw_variance", "f_score"),
        [("mean_area", 5.0, 0.5), ("worst_area", 1.25, 0.5)],
    )
    roc = to_pandas(
        biopsy_features.roc_curve(spark, input_dir).where("feature = 'worst_area'"),
        "point_no",
    )
    assert (
        list(zip(roc.fpr, roc.tpr)) == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]
        and roc.roc_auc[0] == 0.75
    )
    pr_curve = to_pandas(biopsy_features.precision_recall_curve(spark, input_dir))
    assert [*pr_curve.precision_score, pr_curve.average_precision[0]] == pytest.approx(
        [1, 1, 1 / 2, 2 / 3, 1 / 2, 5 / 6]
    )
    assert_rows(
        saved_forest.saved_forest_evaluation(spark, input_dir),
        [(2, 1, 0, 1, 0.75, 2 / 3, 1.0, 0.8, 0.75, 2 / 3)],
    )


def test_describes_headerless_csv(spark, tmp_path):
    (tmp_path / "screenings.csv").write_text("1,100,0,0,0,0,0,0,1\n3,?,0,0,0,0,0,0,0\n")
    summary_df = screening.screening_csv_describe(spark, str(tmp_path)).where(
        "column_name IN ('pregnancies', 'glucose')"
    )
    expected = [
        ("pregnancies", 2, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0),
        ("glucose", 1, 100.0, None, *[100.0] * 5),
    ]
    assert_rows(summary_df, expected)
