"""Declared schemas of the landed tables.

Reads apply these schemas instead of inferring one, so files whose columns
come in a different order are aligned by name and absent columns read as
null.  The ``REQUIRED_*`` tuples list the columns without which a table is
rejected.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RAW_BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("datetime", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
    ]
)
REQUIRED_BARS = ("symbol", "datetime", "open", "high", "low", "close")

RAW_POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("symbol", StringType()),
        StructField("datetime", StringType()),
        StructField("text", StringType()),
        StructField("likes", LongType()),
        StructField("retweets", LongType()),
        StructField("replies", LongType()),
        StructField("quotes", LongType()),
    ]
)
REQUIRED_POSTS = ("symbol", "datetime", "text")

HEADLINES = StructType(
    [
        StructField("headline_id", LongType()),
        StructField("symbol", StringType()),
        StructField("published_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("title", StringType()),
        StructField("publisher", StringType()),
    ]
)

CANDLE_PAYLOADS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("symbol", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

QUOTE_PAYLOADS = StructType(
    [
        StructField("quote_id", LongType()),
        StructField("symbol", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

FORECAST_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("symbol", StringType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

SENTIMENT_CACHE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("day", DateType()),
        StructField("positive_mean", DoubleType()),
        StructField("negative_mean", DoubleType()),
        StructField("neutral_mean", DoubleType()),
        StructField("news_count", LongType()),
        StructField("news_count_7d_avg", DoubleType()),
        StructField("news_count_30d_avg", DoubleType()),
        StructField("written_at", TimestampType()),
    ]
)

LEXICON = StructType(
    [
        StructField("word", StringType()),
        StructField("valence", DoubleType()),
        StructField("polarity", DoubleType()),
        StructField("subjectivity", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "bars": RAW_BARS,
    "posts": RAW_POSTS,
    "headlines": HEADLINES,
    "candle_payloads": CANDLE_PAYLOADS,
    "quote_payloads": QUOTE_PAYLOADS,
    "forecast_requests": FORECAST_REQUESTS,
    "sentiment_cache": SENTIMENT_CACHE,
    "lexicon": LEXICON,
}

REQUIRED_COLUMNS = {
    "bars": REQUIRED_BARS,
    "intraday_bars": (*REQUIRED_BARS, "volume"),
    "posts": REQUIRED_POSTS,
}
