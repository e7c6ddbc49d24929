"""Payment reconciliation between the order log's pays and the provider's receipts.

Pays are order-log rows with a non-empty transaction id and a time; receipts
are all receipt rows.  ``tx_pay_match`` lists every pay/receipt pair inside a
time band.  ``tx_pay_reconcile`` pairs them one to one (the k-th pay of a
transaction with its k-th receipt) and accounts for every row exactly once:
matched, unmatched pay or unmatched receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import band_join, pair_in_order
from shoplens.sources.tables import read_table

MATCH_BAND = (-3, 5)
RECONCILE_BAND = (-5, 3)
OUTCOMES = ("matched", "unmatched_pay", "unmatched_receipt")
COLUMNS = ["tx_id", "order_id", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts", "pay_channel"]


def pays_of(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & F.col("epoch_s").isNotNull())
            .select("tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("epoch_s").alias("pay_t")))


def receipts_of(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", F.col("seq").alias("receipt_seq"), F.col("epoch_s").alias("receipt_t"),
                           "pay_channel")


def _finish(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select("tx_id", "order_id", "pay_seq", F.timestamp_seconds("pay_t").alias("pay_ts"),
                     "receipt_seq", F.timestamp_seconds("receipt_t").alias("receipt_ts"), "pay_channel",
                     *(extra or []))


def tx_pay_match(orders: DataFrame, receipts: DataFrame, band: tuple[int, int] = MATCH_BAND) -> DataFrame:
    """Every pay/receipt pair of a transaction with receipt - pay inside ``band`` (inclusive)."""
    pairs = band_join(pays_of(orders), receipts_of(receipts), "tx_id", "pay_t", "receipt_t", band[0], band[1])
    return _finish(pairs)


def tx_pay_reconcile(orders: DataFrame, receipts: DataFrame,
                     band: tuple[int, int] | None = RECONCILE_BAND) -> DataFrame:
    """One-to-one reconciliation; ``band=None`` matches on the transaction id alone."""
    matched = None
    if band is not None:
        matched = (F.col("_r.receipt_t") - F.col("_l.pay_t")).between(band[0], band[1])
    out = pair_in_order(
        pays_of(orders), receipts_of(receipts), "tx_id",
        ["pay_t", "pay_seq"], ["receipt_t", "receipt_seq"], "pay_t", "receipt_t",
        matched, ["order_id", "pay_seq", "pay_t"], ["receipt_seq", "receipt_t", "pay_channel"],
        labels=OUTCOMES,
    )
    return _finish(out, ["outcome"])


def split_reconciliation(result: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(matched pairs, unmatched pays, unmatched receipts) for three outputs."""
    return tuple(result.where(F.col("outcome") == o) for o in OUTCOMES)


def tx_pay_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay/receipt pairs with the receipt 3 s before to 5 s after the pay."""
    return tx_pay_match(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "receipt_log"))


def tx_pay_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation with receipts 5 s before to 3 s after the pay."""
    return tx_pay_reconcile(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "receipt_log"))


def tx_pay_reconcile_key_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation on transaction id alone."""
    return tx_pay_reconcile(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "receipt_log"),
                            band=None)


TX_PAY_MATCH_DUCKDB = """
WITH p AS (SELECT * FROM order_log WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL)
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, make_timestamp(p.epoch_s * 1000000) AS pay_ts,
       r.seq AS receipt_seq, make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.pay_channel
FROM p JOIN receipt_log r ON r.tx_id = p.tx_id AND r.epoch_s - p.epoch_s BETWEEN -3 AND 5
"""

_RECONCILE_DUCKDB = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS k FROM order_log
           WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS k FROM receipt_log),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.seq AS ps, p.epoch_s AS pt,
             r.seq AS rs, r.epoch_s AS rt, r.pay_channel,
             p.seq IS NOT NULL AND r.seq IS NOT NULL AND ({cond}) AS ok
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND p.k = r.k)
SELECT tx_id, order_id, ps AS pay_seq, make_timestamp(pt * 1000000) AS pay_ts, rs AS receipt_seq,
       make_timestamp(rt * 1000000) AS receipt_ts, pay_channel, 'matched' AS outcome FROM j WHERE ok
UNION ALL
SELECT tx_id, order_id, ps, make_timestamp(pt * 1000000), NULL, NULL, NULL, 'unmatched_pay'
FROM j WHERE NOT ok AND ps IS NOT NULL
UNION ALL
SELECT tx_id, NULL, NULL, NULL, rs, make_timestamp(rt * 1000000), pay_channel, 'unmatched_receipt'
FROM j WHERE NOT ok AND rs IS NOT NULL
"""

TX_PAY_RECONCILE_DUCKDB = _RECONCILE_DUCKDB.format(cond="r.epoch_s - p.epoch_s BETWEEN -5 AND 3")
TX_PAY_RECONCILE_KEY_ONLY_DUCKDB = _RECONCILE_DUCKDB.format(cond="true")
