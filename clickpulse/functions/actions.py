"""Typing of the raw action log, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text form of an action time: hour with one or two digits, the rest padded.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def parse_action_time(text: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text as a timestamp (session zone UTC); other forms give null."""
    return F.try_to_timestamp(text, F.lit(ACTION_TIME_FORMAT))


def parse_log_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd") if hasattr(F, "try_to_date") else F.to_date(text, "yyyy-MM-dd")


def parse_id_list(text: Column) -> Column:
    """Comma list of ids as ``array<bigint>``.

    Each element is cast with ``try_cast``, which trims surrounding white space
    and gives null for empty, decimal or non-numeric text; those elements are
    dropped and the rest kept in order with repeats.  No element left, or null
    text, gives null.
    """
    ids = F.filter(F.transform(F.split(text, ","), lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    return F.when(F.size(ids) > 0, ids)


def spread_repeats(raw: DataFrame) -> DataFrame:
    """Raw rows dealt out by session and time, so that identical ones meet in one task.

    For use before identical rows are merged or counted.  Spark would otherwise merge within
    each file split first; as few rows repeat, that holds nearly the whole split in memory
    and shuffles no less.
    """
    return raw.repartition("session_id", "action_time")


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Type the raw log: one output row per input row, repeats kept.

    ``date`` becomes a date and ``action_time`` a timestamp (unreadable text is
    null); an empty keyword and the ``-1`` click markers become null; the four
    id lists become ``array<bigint>``.  Other columns pass through unchanged.
    """
    return raw.select(
        parse_log_date(F.col("date")).alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time(F.col("action_time")).alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        F.nullif(F.col("click_category_id"), F.lit(-1).cast("bigint")).alias("click_category_id"),
        F.nullif(F.col("click_product_id"), F.lit(-1).cast("bigint")).alias("click_product_id"),
        *[parse_id_list(F.col(c)).alias(c) for c in LIST_COLUMNS],
        F.col("city_id"),
    )


def with_time_keys(df: DataFrame, ts: str = "action_time") -> DataFrame:
    """Add the text grouping keys of ``ts`` (UTC): day, hour, compact day and minute."""
    t = F.col(ts)
    return df.withColumns(
        {
            "date_key": F.date_format(t, "yyyy-MM-dd"),
            "hour_key": F.date_format(t, "yyyy-MM-dd_HH"),
            "day_key": F.date_format(t, "yyyyMMdd"),
            "minute_key": F.date_format(t, "yyyyMMddHHmm"),
        }
    )


def actions_of_kind(actions: DataFrame, kind: str) -> DataFrame:
    """Keep the actions of one kind by testing the matching column.

    ``category_click`` and ``product_click`` test the clicked id, ``order`` and
    ``pay`` the category list.  A row of several kinds passes each test.
    """
    tests = {
        "category_click": F.col("click_category_id").isNotNull(),
        "product_click": F.col("click_product_id").isNotNull(),
        "order": F.col("order_category_ids").isNotNull(),
        "pay": F.col("pay_category_ids").isNotNull(),
    }
    if kind not in tests:
        raise ValueError(f"unknown action kind {kind!r}; expected one of {sorted(tests)}")
    return actions.where(tests[kind])
