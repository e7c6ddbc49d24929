"""Text-log ingest with a rejected output, and the publish/parse round trip of action lines."""

import os
import tempfile

from pyspark.sql import functions as F

from shoplens.sources.behavior_feed import parse_behavior_feed
from shoplens.sources.tables import numbered_lines, read_table, read_text_log
from shoplens.sources.topics import publish_lines, user_behavior_lines


def write_lines(lines):
    folder = tempfile.mkdtemp(prefix="lines-")
    path = os.path.join(folder, "log.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_text_logs_parse_with_rejects(spark):
    # Invented log lines: good rows, too few fields, a non-numeric id, an empty tx id.
    orders = write_lines(["9,create,,1704067200", "9,pay,tx9,1704067260", "x9,pay,tx9,1704067260",
                          "10,create,1704067200"])
    typed, rejected = read_text_log(spark, orders, "order_log")
    rows = {(r.seq, r.order_id, r.event_type, r.tx_id) for r in typed.collect()}
    assert rows == {(1, 9, "create", ""), (2, 9, "pay", "tx9")}
    assert {(r.seq, r.line) for r in rejected.collect()} == {(3, "x9,pay,tx9,1704067260"), (4, "10,create,1704067200")}
    clicks = write_lines(["7,42,hunan,changsha,1704067200", "7,42,hunan,1704067200"])
    typed, rejected = read_text_log(spark, clicks, "ad_click_log")
    assert typed.count() == 1 and rejected.count() == 1
    empty = write_lines([])
    typed, rejected = read_text_log(spark, empty, "receipt_log")
    assert typed.count() == 0


def test_line_numbers_follow_files_and_their_pieces(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = [f"{i},create,,{1704067200 + i}" for i in range(3000)]
    for part, start in enumerate(range(0, 3000, 300)):
        with open(os.path.join(folder, f"part-{part + 5}"), "w") as f:  # from part-5 to part-14
            f.write("\n".join(lines[start:start + 300]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # files are cut into pieces
    try:
        rows = numbered_lines(spark, folder).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(r.seq, r.line) for r in rows] == list(enumerate(lines, 1))


def test_published_lines_parse_back(spark, sf_small):
    actions = read_table(spark, sf_small, "user_behavior")
    lines = user_behavior_lines(actions)
    out = os.path.join(tempfile.mkdtemp(prefix="topic-"), "hotitems")
    publish_lines(lines, "hotitems", bootstrap_servers=None, fallback_path=out)
    published = spark.read.text(out)
    assert published.count() == actions.count()
    feed = published.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                            F.current_timestamp().alias("broker_ts"), "value")
    back = parse_behavior_feed(feed).where("valid").select("user_id", "item_id", "category_id", "behavior",
                                                           F.unix_seconds("ts").alias("epoch_s"))
    complete = actions.dropna()
    # a NULL behavior is published as empty text, which reads back as ''
    back = back.where(F.col("behavior") != "")
    assert back.exceptAll(complete).count() == 0 and complete.exceptAll(back).count() == 0
