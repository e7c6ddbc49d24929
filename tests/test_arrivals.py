"""Live jobs under record watermarks: equal to batch wherever micro-batches begin, and committed as a whole."""

import random

import pytest

from helpers import assert_same_rows, duckdb_rows, spark_rows
from shoplens.plans import pages, replay, streams
from shoplens.session import work_dir
from shoplens.sources.schemas import ACCESS_LOG
from shoplens.sources.tables import read_table
from shoplens.streaming import live
from shoplens.streaming.arrivals import Outputs, current_rows, final_ranking, ranking_changes

CHANGES = "op string, window_end long, rank int, item_id long"


@pytest.mark.parametrize("job, sql", [
    (streams.hot_pages_revisions_job, pages.HOT_PAGES_REVISIONS_DUCKDB),
    (streams.hot_pages_stream_job, pages.HOT_PAGES_DUCKDB),
    (streams.hot_items_stream_job, replay.HOT_ITEMS_STREAM_DUCKDB),
    (streams.hot_items_changelog_final_job, replay.HOT_ITEMS_STREAM_DUCKDB),
    (streams.marketing_by_channel_final_job, replay.MARKETING_BY_CHANNEL_FINAL_DUCKDB),
    (streams.page_views_stream_job, replay.PAGE_VIEWS_STREAM_DUCKDB),
    (streams.unique_visitors_stream_job, replay.UNIQUE_VISITORS_STREAM_DUCKDB),
    (streams.unique_visitors_bitmap_stream_job, replay.UNIQUE_VISITORS_BITMAP_STREAM_DUCKDB),
], ids=lambda v: getattr(v, "__name__", ""))
def test_live_results_equal_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_late_and_unreadable_lines_go_aside_once(spark, odd_dir):
    """Over four restarts, on rows with nulls, repeats and broken lines."""
    out = streams.hot_pages_run(spark, odd_dir, 4)
    late = Outputs(out).read(spark, "late").selectExpr("seq", "timestamp_seconds(t) AS ts", "ip", "url", "timestamp_seconds(watermark + 60) AS watermark")
    assert_same_rows(late, pages.HOT_PAGES_LATE_ROWS_DUCKDB, odd_dir)
    unreadable = Outputs(out).read(spark, "quarantine").select("seq")
    valid = duckdb_rows(pages.PAGE_LINES_DUCKDB + " SELECT seq FROM v WHERE NOT valid", odd_dir)
    assert spark_rows(unreadable) == valid
    assert_same_rows(final_ranking(out, spark, live.HOT_PAGES), pages.HOT_PAGES_DUCKDB, odd_dir)


def test_upserted_counts_are_those_of_all_windows(spark, sf_small):
    """The last count of each window and url ranks like the batch job."""
    out = streams.hot_pages_run(spark, sf_small, 2)
    counts = Outputs(out).read(spark, "counts")
    counts.createOrReplaceTempView("revised_counts")
    ranked = spark.sql("""SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS INT) AS rank, url, view_count
                          FROM (SELECT window_end, url, max_by(view_count, batch_id) AS view_count FROM revised_counts GROUP BY ALL)""").where("rank <= 3")
    assert_same_rows(ranked, pages.HOT_PAGES_DUCKDB, sf_small)


def test_a_request_is_not_stored_for_each_of_its_windows(spark):
    """One made-up request lies in 120 windows; its count is the same in all of them."""
    log = spark.createDataFrame([(1, "192.0.2.1 - - 03/03/2025:00:00:03 +0000 GET /made/up")], ACCESS_LOG)
    out = streams.in_arrival_order(log, "one-request", "seq", 1, lambda lines, base: [
        live.hot_pages_live(lines, f"{base}/out", f"{base}/ck", trigger=streams.AVAILABLE_NOW)]) + "/out"
    counts = Outputs(out).read(spark, "counts")
    assert counts.select("window_end").distinct().count() == counts.where("url = '/made/up' and view_count = 1").count() == 120
    assert spark.read.parquet(f"{out}/counts").count() <= 2


def test_readers_see_a_batch_only_when_it_is_committed(spark):
    """A crash between two outputs shows neither; the batch's second run replaces what the first one wrote."""
    outputs = Outputs(f"{work_dir(spark, 'commits')}/out")
    assert outputs.read(spark, "one") is None
    for name in ("one", "two"):
        outputs.write(name, spark.range(3), 0)
    outputs.commit(spark, 0, 17)
    outputs.write("one", spark.range(5), 1)
    assert outputs.read(spark, "one").count() == outputs.read(spark, "two").count() == 3
    for name in ("one", "two"):
        outputs.write(name, spark.range(4), 1)
    outputs.commit(spark, 1, None)
    assert outputs.read(spark, "one").count() == outputs.read(spark, "two").count() == 7
    assert outputs.latest(spark, 1) == 17


def test_a_changelog_gives_the_last_table(spark):
    """Made-up tables that follow each other: the changes between them add up to the last one."""
    rng = random.Random(2)
    tables = [spark.createDataFrame([], CHANGES.split(", ", 1)[1])]
    for _ in range(4):
        rows = [(w, r, rng.randint(1, 2)) for w in range(4) for r in range(1, rng.randint(1, 4))]
        tables.append(spark.createDataFrame(rows, tables[0].schema))
    changes = [ranking_changes(a, b, "window_end") for a, b in zip(tables, tables[1:])]
    whole = changes[0]
    for more in changes[1:]:
        whole = whole.unionByName(more)
    assert spark_rows(current_rows(whole)) == spark_rows(tables[-1])
    assert ranking_changes(tables[-1], tables[-1], "window_end").count() == 0
    twice = spark.createDataFrame([("+", 1, 1, 5), ("+", 1, 1, 5), ("-", 1, 1, 5), ("+", 1, 1, 5)], CHANGES)
    assert current_rows(twice).count() == 2


def test_an_empty_log_leaves_no_ranking(spark, sf_small):
    log = read_table(spark, sf_small, "access_log").where("false")
    base = streams.in_arrival_order(log, "no-lines", "seq", 2, lambda lines, base: [
        live.hot_pages_live(lines, f"{base}/out", f"{base}/ck", trigger=streams.AVAILABLE_NOW)])
    assert final_ranking(f"{base}/out", spark, live.HOT_PAGES).count() == 0
