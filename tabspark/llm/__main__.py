"""Run a text-corpus job from the command line: ``python -m tabspark.llm JOB --input PATH --output FOLDER``."""

from tabspark.__main__ import main
from tabspark.jobs.catalog import all_jobs
from tabspark.llm import jobs

if __name__ == "__main__":
    main(jobs=all_jobs([jobs]))
