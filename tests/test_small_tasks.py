"""Tests that job output is unchanged when groups exceed the per-task row limit and must be split."""

import pytest

from islario.runtime.session import TASK_ROWS_SETTING
from tests.support import assert_matches_sql
from tests.test_jobs_against_sql import JOBS, STATEMENTS

SIZE_DEPENDENT_JOBS = [
    "income_choropleth",
    "education_level_shares",
    "island_stacked_bars",
    "trend_line_series",
    "income_revision_history",
    "register_income_panel",
    "observation_log",
    "contiguous_income_zones",
]


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_reference_sql_with_small_tasks(spark, tiny_dir, name):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "4")
    assert_matches_sql(JOBS[name](session, tiny_dir), STATEMENTS[name], tiny_dir)
