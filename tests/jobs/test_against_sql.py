import pytest

from tabspark.jobs import sql
from tabspark.jobs.catalog import all_jobs
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(all_jobs()[job](spark, any_dir), sql.get_job_sql(job), any_dir)
