"""Laws that tie the jobs to each other, checked on the sample and odd-row tables."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ads, items, marketing, payments
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_marketing_total_is_sum_of_channels(spark, data_dir):
    events = read_table(spark, data_dir, "marketing_events")
    by_channel = marketing.marketing_by_channel(events).groupBy("window_end").agg(
        F.sum("event_count").alias("s"))
    total = marketing.marketing_total(events)
    joined = total.join(by_channel, "window_end", "full_outer")
    assert joined.where(F.col("s").isNull() | F.col("event_count").isNull()
                        | (F.col("s") != F.col("event_count"))).count() == 0


def test_hot_items_are_the_top_of_the_counts(spark, data_dir):
    actions = read_table(spark, data_dir, "user_behavior")
    top = items.hot_items(actions)
    counts = items.item_view_counts(actions)
    assert top.join(counts, ["window_end", "item_id", "view_count"], "left_anti").count() == 0
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * actions.where(
        "behavior = 'pv' AND epoch_s IS NOT NULL").count()


def test_reconciliation_accounts_for_every_row(spark, data_dir):
    orders = read_table(spark, data_dir, "order_log")
    receipts = read_table(spark, data_dir, "receipt_log")
    pays = orders.where("tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL").count()
    for band in (payments.RECONCILE_BAND, None):
        out = payments.tx_pay_reconcile(orders, receipts, band=band)
        counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
        assert counts.get("matched", 0) + counts.get("unmatched_pay", 0) == pays
        assert counts.get("matched", 0) + counts.get("unmatched_receipt", 0) == receipts.count()


def test_click_cap_accounting(spark, data_dir):
    clicks = read_table(spark, data_dir, "ad_click_log")
    accepted, warnings = ads.ad_click_cap(clicks)
    summary = ads.ad_click_cap_summary(clicks)
    totals = summary.agg(F.sum("accepted"), F.sum("dropped")).first()
    assert totals[0] == accepted.count()
    assert totals[0] + totals[1] == clicks.count()
    over = summary.where("dropped > 0").select("user_id", "ad_id", "day")
    assert over.exceptAll(warnings.select("user_id", "ad_id", "day")).count() == 0
    assert warnings.select("user_id", "ad_id", "day").exceptAll(over).count() == 0
