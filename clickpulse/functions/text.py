"""Text folding helpers used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def group_concat_distinct(c: Column, sep: str = ",") -> Column:
    """Aggregate: a group's distinct non-null strings, sorted by code point, joined by ``sep``.

    Duplicates are removed by exact value; ``collect_set`` merges partial sets
    map-side, so only distinct values cross the shuffle.
    """
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def join_sorted(c: Column, sep: str = ",") -> Column:
    """An already sorted array as ``sep``-joined text; an empty array gives ''."""
    return F.coalesce(F.array_join(c.cast("array<string>"), sep), F.lit(""))


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division (SQL ``div``), truncating toward zero."""
    return F.call_function("div", a, b)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half-up to ``scale`` decimals, as a double.

    Computed in exact integers, so 29/200 gives 0.15 (a double division would
    give 0.14499...).  A zero denominator gives 0.0.
    """
    unit = 10**scale
    scaled = int_div(numerator * (2 * unit) + denominator, denominator * 2)
    return F.when(denominator > 0, scaled / F.lit(float(unit))).otherwise(F.lit(0.0))


def fixed_decimal_text(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """``numerator / denominator`` as plain text with exactly ``scale`` decimals, half-up.

    Exact integer arithmetic, so the text never uses exponent notation and the
    last digit never depends on double rounding.  A zero or null denominator
    gives the text 'null'.
    """
    unit = 10**scale
    scaled = int_div(numerator.cast("bigint") * (2 * unit) + denominator, denominator * 2)
    text = F.concat(
        int_div(scaled, F.lit(unit)).cast("string"),
        F.lit("."),
        F.lpad((scaled % unit).cast("string"), scale, "0"),
    )
    return F.when(denominator > 0, text).otherwise(F.lit("null"))
