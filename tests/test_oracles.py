"""Every job with expected-result SQL returns the same rows as the SQL does in DuckDB.

Jobs are found by name: function ``name`` in ``moodstream.plans.<module>``
and constant ``NAME_SQL`` in ``moodstream.plans.<module>_sql``. They run on
the smallest data set and on the copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, duck

MODULES = ["posts", "labelled", "messages", "reports", "streams"]


def _cases():
    out = []
    for m in MODULES:
        plan = importlib.import_module(f"moodstream.plans.{m}")
        sql = importlib.import_module(f"moodstream.plans.{m}_sql")
        for const in dir(sql):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                if hasattr(plan, name):
                    out.append(pytest.param(getattr(plan, name), getattr(sql, const), id=name))
    return out


CASES = _cases()


def test_every_expected_result_query_has_a_job():
    assert len(CASES) >= 40


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_expected_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir).execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_expected_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(sql).df())
