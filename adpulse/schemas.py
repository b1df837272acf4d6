"""Explicit schemas of the input tables and of the typed click record."""

from pyspark.sql import types as T

CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

AD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("req_ts", T.TimestampType(), False),
    T.StructField("userid", T.StringType(), True),
    T.StructField("page", T.StringType(), True),
])

SEARCH_LOG = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("search_ts", T.TimestampType(), False),
    T.StructField("word", T.StringType(), True),
])

KEYWORD_LINES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

KV_DUMP = T.StructType([
    T.StructField("store_key", T.StringType(), False),
    T.StructField("store_values", T.ArrayType(T.StringType(), True), False),
])

IMPRESSION_LOG = T.StructType([
    T.StructField("impression_id", T.LongType(), False),
    T.StructField("shown_ts", T.TimestampType(), False),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("ad_id", T.LongType(), True),
])

CLICK_CALLBACKS = T.StructType([
    T.StructField("callback_id", T.LongType(), False),
    T.StructField("click_ts", T.TimestampType(), False),
    T.StructField("impression_id", T.LongType(), True),
])

# One parsed click: the five wire fields plus the record identity.
CLICKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ms", T.LongType(), False),
    T.StructField("ts_ms", T.LongType(), False),
    T.StructField("area", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("userid", T.StringType(), True),
    T.StructField("adid", T.StringType(), True),
])

TREND_SERIES = T.ArrayType(T.StructType([
    T.StructField("hm", T.StringType(), True),
    T.StructField("clicks", T.LongType(), True),
]))

STREAM_SCHEMAS = {
    "click_log": CLICK_LOG,
    "ad_requests": AD_REQUESTS,
    "search_log": SEARCH_LOG,
    "impression_log": IMPRESSION_LOG,
    "click_callbacks": CLICK_CALLBACKS,
}
