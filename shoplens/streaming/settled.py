"""Live order outcomes and payment reconciliation, settled by grouping and joining whole micro-batches.

Rows are taken once the watermark has passed them: the largest event time seen
so far, of the slower log where there are two, minus the allowed delay.  Rows at or
behind the watermark of earlier micro-batches are late and dropped.  What later
rows can still change is kept in tables next to the output, which a replayed
micro-batch finds as its first attempt did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.time import duration_seconds
from shoplens.operators.joins import numbered
from shoplens.streaming.arrivals import Outputs
from shoplens.streaming.sinks import KeyedStore, write_batch

# Statuses that a later create or pay revises come first.
STATUSES = ("timeout", "pay_without_create", "paid", "paid_late")
#: Counts of reported rows are written as a whole every this many micro-batches.
SNAPSHOT_EVERY = 20


def _watermarks(outputs: Outputs, batch: DataFrame, batch_id: int, sides: tuple[str, ...], delay: int) -> tuple[int | None, int | None]:
    """The watermark before this batch and the one after it, over every ``side``; None while a side has no rows."""
    def lowest(seen: dict[str, int]) -> int | None:
        return min(seen.values()) - delay if len(seen) == len(sides) else None

    spark = batch.sparkSession
    before = dict(outputs.state(spark, "seen", "side string, t long", batch_id).collect())
    seen = dict(before)
    for side, newest in batch.groupBy("side").agg(F.max("t")).collect():
        seen[side] = max(newest, seen.get(side, newest))
    outputs.write("seen", spark.createDataFrame(list(seen.items()), "side string, t long").coalesce(1), batch_id)
    return lowest(before), lowest(seen)


def _passed(t: Column, watermark: int | None) -> Column:
    return F.lit(False) if watermark is None else t <= watermark


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _each_batch(rows: DataFrame, settle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def order_status_live(orders: DataFrame, out: str, checkpoint: str, timeout: int = 900, grace: int = 900,
                      delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Order outcomes as revisions: the latest row per order is its status.

    'timeout' is published once the watermark passes create + ``timeout``; a later pay
    revises it to 'paid_late'.  A pay with no create waits ``grace`` seconds before
    'pay_without_create' is published, and a later create revises it.  An order is
    forgotten ``timeout + grace`` seconds after its last event.
    """
    outputs = Outputs(f"{out.rstrip('/')}/_state")
    events = orders.where(F.col("epoch_s").isNotNull() & F.col("event_type").isin("create", "pay")).select(
        F.lit("order").alias("side"), "order_id", "event_type", F.col("epoch_s").alias("t"))

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        late, now = _watermarks(outputs, batch, batch_id, ("order",), duration_seconds(delay))
        rows = outputs.state(spark, "ahead", _schema(batch), batch_id).unionByName(batch.where(~_passed(F.col("t"), late)))
        outputs.write("ahead", rows.where(~_passed(F.col("t"), now)), batch_id)

        known = outputs.state(spark, "orders", "order_id long, created long, paid long, last long, sent int", batch_id)
        new = rows.where(_passed(F.col("t"), now)).select(
            "order_id", F.when(F.col("event_type") == "create", F.col("t")).alias("created"),
            F.when(F.col("event_type") == "pay", F.col("t")).alias("paid"), F.col("t").alias("last"), F.lit(None).cast("int").alias("sent"))
        found = known.unionByName(new).groupBy("order_id").agg(
            F.min("created").alias("created"), F.min("paid").alias("paid"), F.max("last").alias("last"), F.max("sent").alias("sent"))
        created, paid = F.col("created"), F.col("paid")
        status = (F.when(paid < created + timeout, 2).when(paid.isNotNull() & created.isNotNull(), 3)
                  .when(paid.isNull() & _passed(created + timeout, now), 0).when(created.isNull() & _passed(paid + grace, now), 1))
        found = found.withColumn("status", status).persist()
        revised = found.where(F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("sent")))
        label = F.get(F.array(*map(F.lit, STATUSES)), F.col("status"))
        write_batch(revised.select("order_id", label.alias("status"), F.timestamp_seconds("created").alias("create_ts"),
                                   F.timestamp_seconds("paid").alias("pay_ts")), out, batch_id)
        kept = found.where(~_passed(F.col("last") + timeout + grace, now))
        outputs.write("orders", kept.select("order_id", "created", "paid", "last", F.coalesce("status", "sent").alias("sent")), batch_id)
        found.unpersist()
        batch.unpersist()

    return _each_batch(events, settle, checkpoint, trigger)


def tx_pay_reconcile_live(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, lower: int = -5,
                          upper: int = 3, delay: str = "10 seconds", remember: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """One-to-one reconciliation: matches, unmatched pays and unmatched receipts to a folder of ``out`` each.

    The k-th pay of a transaction meets its k-th receipt.  They match if the receipt comes
    ``lower`` to ``upper`` seconds after the pay.  An unmatched row is reported when its
    wait has ended, by the slower log's watermark.  A transaction with an unmatched row
    keeps a small count, so that a partner that comes days later still meets the right
    row; ``remember`` frees it after such a time without new rows, for logs whose
    transactions surely don't return.
    """
    outputs = Outputs(f"{out.rstrip('/')}/_state")
    # Per transaction: pays reported without a receipt, minus receipts reported without a pay.
    reported = KeyedStore(f"{outputs.path}/reported", ["tx_id"], snapshot_every=SNAPSHOT_EVERY)
    pays = orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & F.col("epoch_s").isNotNull())
    pays = pays.select(F.lit("pay").alias("side"), "tx_id", F.col("epoch_s").alias("t"), "seq", "order_id", F.lit(None).cast("string").alias("pay_channel"))
    arrived = receipts.where(F.col("epoch_s").isNotNull()).select(
        F.lit("receipt").alias("side"), F.coalesce("tx_id", F.lit("")).alias("tx_id"), F.col("epoch_s").alias("t"), "seq", F.lit(None).cast("long").alias("order_id"), "pay_channel")

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        late, now = _watermarks(outputs, batch, batch_id, ("pay", "receipt"), duration_seconds(delay))
        rows = outputs.state(spark, "open", _schema(batch), batch_id).unionByName(batch.where(~_passed(F.col("t"), late)))
        ready = rows.where(_passed(F.col("t"), now))
        counts = reported.read(spark, only=ready.select("tx_id"), before_batch=batch_id) if batch_id else None
        if counts is not None and remember is not None:
            counts = counts.where(~_passed(F.col("last") + duration_seconds(remember) + 1, late))

        def side(name: str, sign: int) -> DataFrame:
            """The rows of one log with their places ``k``; rows reported earlier hold the first places."""
            placed = numbered(ready.where(F.col("side") == name), "tx_id", ["t", "seq"], "t")
            if counts is not None:
                first = F.greatest(F.coalesce("ahead", F.lit(0)) * sign, F.lit(0))
                placed = placed.join(counts.select("tx_id", "ahead"), "tx_id", "left").withColumn("k", F.col("k") + first)
            return placed

        pay = side("pay", 1).select("tx_id", "k", "order_id", F.col("seq").alias("pay_seq"), F.col("t").alias("pay_t"))
        receipt = side("receipt", -1).select("tx_id", "k", F.col("seq").alias("receipt_seq"), F.col("t").alias("receipt_t"), "pay_channel")
        pairs = pay.join(receipt, ["tx_id", "k"], "full_outer")
        if counts is not None:
            pairs = pairs.join(counts.select("tx_id", "ahead"), "tx_id", "left")
        else:
            pairs = pairs.withColumn("ahead", F.lit(0).cast("long"))
        pay_t, receipt_t = F.col("pay_t"), F.col("receipt_t")
        # A row whose place on the other side was reported earlier has missed its partner.
        missed = F.col("k") <= F.when(receipt_t.isNull(), -F.coalesce("ahead", F.lit(0))).otherwise(F.coalesce("ahead", F.lit(0)))
        over = F.when(receipt_t.isNull(), _passed(pay_t + upper + 1, now)).otherwise(_passed(receipt_t - lower + 1, now))
        alone = pay_t.isNull() | receipt_t.isNull()
        pairs = pairs.withColumns({"alone": alone, "waits": alone & ~missed & ~over, "matched": ~alone & (receipt_t - pay_t).between(lower, upper)}).persist()

        def write(outcome: str, found: DataFrame, pay_side: bool, receipt_side: bool) -> None:
            def of(present: bool, column: Column, name: str, kind: str) -> Column:
                return (column if present else F.lit(None).cast(kind)).alias(name)

            write_batch(found.select(
                "tx_id", of(pay_side, F.col("order_id"), "order_id", "long"), of(pay_side, F.col("pay_seq"), "pay_seq", "long"),
                of(pay_side, F.timestamp_seconds("pay_t"), "pay_ts", "timestamp"), of(receipt_side, F.col("receipt_seq"), "receipt_seq", "long"),
                of(receipt_side, F.timestamp_seconds("receipt_t"), "receipt_ts", "timestamp"), of(receipt_side, F.col("pay_channel"), "pay_channel", "string"),
                F.lit(outcome).alias("outcome")), f"{out}/{outcome}", batch_id)

        write("matched", pairs.where("matched"), True, True)
        write("unmatched_pay", pairs.where("not matched and not waits and pay_t is not null"), True, False)
        write("unmatched_receipt", pairs.where("not matched and not waits and receipt_t is not null"), False, True)

        left = pairs.where("alone and not waits").select("tx_id", F.when(F.col("pay_t").isNull(), -1).otherwise(1).cast("long").alias("ahead"), F.coalesce("pay_t", "receipt_t").alias("last"))
        if counts is not None:
            left = left.unionByName(counts)
        changed = left.groupBy("tx_id").agg(F.sum("ahead").alias("ahead"), F.max("last").alias("last"))
        current = F.col("ahead") != 0
        if remember is not None:
            current &= ~_passed(F.col("last") + duration_seconds(remember) + 1, now)
        reported.upsert(changed, batch_id, keep=current)
        waiting = pairs.where("waits").select(
            F.when(F.col("pay_t").isNull(), "receipt").otherwise("pay").alias("side"), "tx_id", F.coalesce("pay_t", "receipt_t").alias("t"),
            F.coalesce("pay_seq", "receipt_seq").alias("seq"), "order_id", "pay_channel")
        outputs.write("open", rows.where(~_passed(F.col("t"), now)).unionByName(waiting), batch_id)
        pairs.unpersist()
        batch.unpersist()

    return _each_batch(pays.unionByName(arrived), settle, checkpoint, trigger)
