"""Fixed schemas of the shop's logs.

Every reader applies these schemas instead of inferring one, so a job reads
exactly the columns it names and a changed file layout fails loudly.
"""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

BEHAVIOR_FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
])

MARKETING_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    *MARKETING_EVENTS.fields,
])

AD_CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_feed": BEHAVIOR_FEED,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "marketing_feed": MARKETING_FEED,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
}

# Column order of the comma-separated text form of each log (no header).
TEXT_LAYOUTS = {
    "user_behavior": ["user_id", "item_id", "category_id", "behavior", "epoch_s"],
    "ad_click_log": ["user_id", "ad_id", "province", "city", "epoch_s"],
    "login_log": ["user_id", "ip", "state", "epoch_s"],
    "order_log": ["order_id", "event_type", "tx_id", "epoch_s"],
    "receipt_log": ["tx_id", "pay_channel", "epoch_s"],
    "marketing_events": ["user_id", "behavior", "channel", "epoch_ms"],
}
