"""Each query with a DuckDB statement in the library returns the statement's rows."""

import os

import pytest

import oracle
from tickertide import jobs

NAMES = sorted(p.stem for p in oracle.LIBRARY.rglob("*.sql"))
ORDERED = {"mention_fact", "order_by_hour"}


def job(name):
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_matches_statement(spark, data_root, snapshot, name):
    folder = os.path.join(data_root, snapshot)
    df = job(name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, expected = oracle.duckdb_rows(folder, oracle.statement(name))
    assert df.columns == cols
    problem = oracle.diff(got, expected)
    assert not problem, problem
    if name in ORDERED:
        hours = [r[0] for r in got]
        assert hours == [r[0] for r in expected]


def test_every_query_with_sql_has_a_job():
    for name in NAMES:
        assert callable(job(name))
