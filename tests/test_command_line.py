import pytest

from tabspark.__main__ import main
from tabspark.jobs.catalog import all_jobs
from tests.support import read_report


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tabspark.__main__.build_session", lambda master: spark)


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    main(
        [
            "seeded_sample",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--n-rows",
            "7",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_side_outputs_are_written_to_output_dir(odd_dir, tmp_path):
    main(["income_regression", "--input", odd_dir, "--output", str(tmp_path)])
    assert set(read_report(tmp_path)) == {"mse", "r2"}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
