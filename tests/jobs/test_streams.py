import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabspark.jobs import saved_forest
from tabspark.jobs import streams as jobs
from tabspark.streaming import stored_tables
from tests.jobs.test_movie_files import parse_number
from tests.support import assert_rows, load_table, collect_rows, to_pandas


def write_landing_part(table, landing_dir, part, n_parts=4):
    """Write one part file to the landing directory. Rows are interleaved across parts to simulate late data."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(part, table.num_rows, n_parts))),
        landing_dir / f"part-{part}.parquet",
    )


def fail_after_storing(monkeypatch, failing_batch):
    """Inject a failure after a micro-batch is written but before Spark commits it to the checkpoint."""
    write_batch = stored_tables.write_batch

    def write_then_fail(path, batch_df, batch_no):
        write_batch(path, batch_df, batch_no)
        if batch_no == failing_batch:
            raise OSError("made-up failure for the test")

    for module in (stored_tables, jobs):
        monkeypatch.setattr(module, "write_batch", write_then_fail)


def expected_rows(spark, data_dir, job_name):
    """Compute the expected rows of a streaming job's output table in plain Python."""
    films = load_table(data_dir, "movies")
    if job_name == "stream_genre_counts":
        return Counter(
            re.split("[,|;]", g)[0].strip()
            for title, g in zip(films.title, films.genre)
            if title and g
        ).items()
    if job_name == "stream_daily_ratings":
        by_day = films.rating.map(
            lambda text: parse_number((text or "").strip())
        ).groupby(films.listed_at.dt.date)
        return [
            (
                day,
                len(ratings),
                ratings.count(),
                ratings.mean() if ratings.count() else None,
            )
            for day, ratings in by_day
        ]
    scored = to_pandas(saved_forest.forest_batch_scoring(spark, data_dir)).merge(
        load_table(data_dir, "biopsies")
    )
    groups = scored.probability.groupby(
        [scored.diagnosis.where(scored.diagnosis.isin([0, 1]), -1), scored.prediction]
    )
    return [
        (*map(int, key), len(probabilities), probabilities.mean())
        for key, probabilities in groups
    ]


@pytest.mark.parametrize(
    "name, source",
    [
        ("stream_genre_counts", "movies"),
        ("stream_daily_ratings", "movies"),
        ("stream_forest_scoring", "biopsies"),
    ],
)
def test_result_is_unaffected_by_batching_failures_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name, source
):
    options = (
        {"leaves_path": f"{odd_dir}/forest_leaves.parquet"}
        if source == "biopsies"
        else {}
    )
    table = pq.read_table(f"{odd_dir}/{source}.parquet")
    landing_dir = tmp_path / "landing"
    job = partial(getattr(jobs, name), spark, str(landing_dir), **options)
    resume = partial(job, str(tmp_path / "out"), files_per_batch=1)

    landing_dir.mkdir()
    assert resume().isEmpty()
    write_landing_part(table, landing_dir, 3)
    assert not resume().isEmpty()
    for part in range(3):
        write_landing_part(table, landing_dir, part)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_storing(patch, failing_batch=2)
        resume()

    expected = expected_rows(spark, odd_dir, name)
    assert_rows(job(), expected)
    assert_rows(resume(), expected)
    assert_rows(resume(), expected)
    if source == "biopsies":
        scored = saved_forest.forest_batch_scoring(spark, odd_dir)
        stored, unscored = (
            spark.read.parquet(str(tmp_path / "out" / sink))
            for sink in ("predictions", "unscored")
        )
        assert_rows(stored.drop("batch_no"), collect_rows(scored.dropna()))
        assert_rows(
            unscored.select("biopsy_id"),
            collect_rows(scored.where("probability IS NULL").select("biopsy_id")),
        )
