"""Wire format of ad-click messages: ``epoch_millis province city user_id ad_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid message is five fields of decimal digits separated by single spaces.
VALID_LINE = r"^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+\z"
MESSAGE_KEY = ("msg_partition", "msg_offset")


def _fields(value: Column) -> Column:
    return F.split(value, " ")


# Largest epoch-millisecond value whose microseconds still fit 64 bits.
_MAX_MILLIS = 9_223_372_036_854_775


def _millis_to_timestamp(millis: Column) -> Column:
    return F.when(millis <= F.lit(_MAX_MILLIS), F.timestamp_millis(millis))


def _parsed_columns(value: Column) -> dict[str, Column]:
    parts = _fields(value)
    # ``get`` yields null past the end of a short line instead of failing.
    return {
        "ts": _millis_to_timestamp(F.get(parts, 0).try_cast("bigint")),
        "province": F.get(parts, 1),
        "city": F.get(parts, 2),
        "user_id": F.get(parts, 3).try_cast("bigint"),
        "ad_id": F.get(parts, 4).try_cast("bigint"),
    }


def is_valid_line(value: Column) -> Column:
    """True when the text is five digit fields and every number fits 64 bits."""
    parsed = _parsed_columns(value)
    fits = parsed["ts"].isNotNull() & parsed["user_id"].isNotNull() & parsed["ad_id"].isNotNull()
    return F.coalesce(value.rlike(VALID_LINE) & fits, F.lit(False))


def parse_lines(messages: DataFrame) -> DataFrame:
    """Typed clicks of the valid messages; works on batch and streaming frames.

    Invalid lines are left out here and kept by :func:`reject_lines`, so every
    message lands in exactly one of the two.
    """
    p = _parsed_columns(F.col("value"))
    return messages.where(is_valid_line(F.col("value"))).select(
        "msg_partition",
        "msg_offset",
        "ingest_ts",
        p["ts"].alias("ts"),
        p["province"].alias("province"),
        p["city"].alias("city"),
        p["user_id"].alias("user_id"),
        p["ad_id"].alias("ad_id"),
    )


def reject_lines(messages: DataFrame) -> DataFrame:
    """Messages whose value breaks the wire format, with the value as received."""
    return messages.where(~is_valid_line(F.col("value"))).select("msg_partition", "msg_offset", "ingest_ts", "value")


def format_lines(clicks: DataFrame) -> DataFrame:
    """Clicks back in the wire format, one unkeyed ``value`` per click."""
    return clicks.select(
        F.concat_ws(
            " ",
            F.unix_millis(F.col("ts")).cast("string"),
            F.col("province"),
            F.col("city"),
            F.col("user_id").cast("string"),
            F.col("ad_id").cast("string"),
        ).alias("value")
    )


def line_click_date(value: Column) -> Column:
    """UTC day (``yyyy-MM-dd``) of a valid message's click time; null for a rejected line."""
    return F.when(is_valid_line(value), click_date(_parsed_columns(value)["ts"]))


def line_province(value: Column) -> Column:
    """Province of a valid message; null for a rejected line."""
    return F.when(is_valid_line(value), _parsed_columns(value)["province"])


def click_date(ts: Column) -> Column:
    """UTC day of a click as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")
