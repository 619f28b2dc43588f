"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on
the small copy with NULLs, repeated rows and repeated keys."""

import pytest

from sitelens.jobs import JOBS
from sitelens.oracles import oracle_queries
from tests.frames import diff, duck, duck_rows, spark_rows

ORACLES = oracle_queries()
ROOTS = ("sf0.01", "odd")


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, name, root_name):
    root = f"{data_dir}/{root_name}"
    got_cols, got = spark_rows(JOBS[name](spark, root))
    want_cols, want = duck_rows(duck(root), ORACLES[name])
    assert got_cols == want_cols
    problems = diff(got, want)
    assert not problems, "\n".join(problems)


def test_every_sql_names_a_job():
    assert set(ORACLES) <= set(JOBS)
