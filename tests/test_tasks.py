"""The number of tasks grows with the rows, whatever the session's shuffles are set to."""

import re

import pytest

from shoplens.operators import windows
from shoplens.plans import items, pages, visits
from shoplens.sources.schemas import ACCESS_LOG, USER_BEHAVIOR

ACTIONS = [(i % 7, i, i % 3, "pv", 1741000000 + 60 * i) for i in range(40)]


@pytest.fixture
def dealt(monkeypatch, capsys):
    """How many tasks a result's plan deals rows to by key, with one task for every ten rows."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)

    def of(result):
        capsys.readouterr()
        result.explain()
        return {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)}

    return of


def test_item_ranking_is_dealt_by_its_rows(spark, dealt):
    assert dealt(items.hot_items(spark.createDataFrame(ACTIONS, USER_BEHAVIOR))) == {48}


def test_sql_ranking_is_dealt_by_its_rows(spark, dealt):
    assert dealt(items.hot_items_sql(spark, spark.createDataFrame(ACTIONS, USER_BEHAVIOR))) == {96}


def test_pages_are_dealt_by_their_lines(spark, dealt):
    assert 480 in dealt(pages.hot_pages(spark.createDataFrame([(i, "made up") for i in range(40)], ACCESS_LOG)))


def test_sessions_are_dealt_by_their_actions(spark, dealt):
    assert dealt(visits.user_sessions(spark.createDataFrame(ACTIONS, USER_BEHAVIOR))) == {32}


def test_item_counts_are_dealt_by_their_rows(spark, dealt):
    counts = items.item_view_counts(spark.createDataFrame(ACTIONS, USER_BEHAVIOR))
    assert dealt(counts) == {48} and counts.rdd.getNumPartitions() == 48


def test_category_ranking_is_dealt_by_its_rows(spark, dealt, capsys):
    ranked = items.hot_items_per_category(spark.createDataFrame(ACTIONS, USER_BEHAVIOR))
    assert dealt(ranked) == {48}
    ranked.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_a_task_takes_four_million_rows(spark):
    assert windows.tasks_for(spark.range(1_000_000), 40) == 10
