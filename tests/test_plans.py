"""Physical plans keep the properties the jobs rely on at scale: filters and
column pruning reach the scan, aggregations combine before they shuffle, top-k
reports never sort a whole group, and no job pairs rows by a cross join."""

from __future__ import annotations

import inspect

import pytest

from moodstream.plans import labelled, messages, posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_language_and_prunes_columns(spark, small_dir):
    plan = _plan(posts.happy_sentiment_breakdown(spark, small_dir))
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<lang:string,text:string>" in plan
    assert "partial_count" in plan


def test_author_profile_combines_before_shuffle(spark, small_dir):
    plan = _plan(posts.user_sentiment_profile(spark, small_dir))
    assert plan.index("hashpartitioning(user_id") < plan.index("partial_count")


def test_top_terms_limit_groups_before_shuffle(spark, small_dir):
    plan = _plan(posts.top_terms_by_label(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rankings_take_top_k_per_task(spark, small_dir):
    for job in (posts.hashtag_counts, posts.top_posting_users, posts.repeated_texts, posts.top_negative_users):
        assert "TakeOrderedAndProject" in _plan(job(spark, small_dir)), job.__name__


def _batch_jobs():
    out = []
    for module in (posts, labelled, messages):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", _batch_jobs())
def test_no_cross_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
