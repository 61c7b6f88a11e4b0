import re
from pathlib import Path

from tabspark.jobs.catalog import all_jobs

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_readme_example_runs(spark, odd_dir, tmp_path, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": odd_dir, "output_dir": tmp_path})
    assert (
        "roc_auc" in capsys.readouterr().out
        and (tmp_path / "survival" / "metadata").is_dir()
    )


def test_readme_lists_every_job():
    assert set(all_jobs()) <= set(re.findall(r"`(\w+)`", README))
