"""Physical-plan properties that keep the queries scalable."""

from __future__ import annotations

import os

import pytest

from tidings.plans import explore, feeds, history, labelling, landing, series, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_counts_reads_no_text_bodies(spark, folder):
    plan = _plan(series.daily_counts(spark, folder))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "description" not in read_schema and "author" not in read_schema


def test_keep_first_aggregates_before_the_shuffle(spark, folder):
    plan = _plan(landing.clean_articles(spark, folder))
    exchange = plan.index("Exchange hashpartitioning(url")
    # A partial aggregate sits below (after, in the text) the url exchange.
    assert "Aggregate" in plan[exchange:]


@pytest.mark.parametrize(
    "job",
    [
        explore.saved_search_counts,
        explore.explore_dashboard,
        series.top_country_trends,
        serving.newest_first,
        history.append_new_articles,
        feeds.ingest_newsapi_responses,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, folder, job):
    plan = _final_plan(job(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [landing.clean_articles, labelling.label_articles_for_ml, explore.saved_search_counts, series.publish_lag_profile],
)
def test_no_row_at_a_time_python(spark, folder, job):
    plan = _final_plan(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
