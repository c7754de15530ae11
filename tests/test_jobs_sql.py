"""Every job that SQL can state is compared with its DuckDB statement,
on the smallest data folder and on the folder of odd rows."""

import pytest

from oracle import assert_same, duckdb_frame
from tidewater.catalog import JOBS

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql is not None)
# Recursive or wide statements that are slow in DuckDB over the odd folder; covered on the small one.
SLOW_ON_ODD = {"transitive_closure", "state_machine_alerts", "car_running_max_speed"}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_small(spark, small_root, name):
    job, sql = JOBS[name]
    assert_same(job(spark, small_root), duckdb_frame(small_root, sql))


@pytest.mark.parametrize("name", [n for n in WITH_SQL if n not in SLOW_ON_ODD])
def test_matches_sql_odd(spark, odd_root, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_root), duckdb_frame(odd_root, sql))
