"""Derived attributes of the product and city dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SELF_OPERATED = "Self"
THIRD_PARTY = "Third Party"

# Area tiers: the two northern/eastern areas are A, south and central B,
# north-west and south-west C; every other area is D.
AREA_LEVELS = {
    "华北": "A",
    "华东": "A",
    "华南": "B",
    "华中": "B",
    "西北": "C",
    "西南": "C",
}
DEFAULT_AREA_LEVEL = "D"


def product_status(extend_info: Column) -> Column:
    """'Self' when the JSON object's ``product_status`` is 1 (number or text), else 'Third Party'.

    Broken JSON, a missing key, other values, empty text and null all read as
    third party.
    """
    # Within brackets, text behind the object breaks the JSON or becomes a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), extend_info, F.lit("]")))
    status = F.try_variant_get(parsed, "$[0].product_status", "string")
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when((status == F.lit("1")) & alone, F.lit(SELF_OPERATED)).otherwise(F.lit(THIRD_PARTY))


def with_product_status(products: DataFrame) -> DataFrame:
    """Products with their operating status read from ``extend_info``."""
    return products.select("product_id", "product_name", product_status(F.col("extend_info")).alias("product_status"))


def area_level(area: Column) -> Column:
    """Tier of an area name, compared exactly."""
    expr = None
    for level in sorted(set(AREA_LEVELS.values())):
        names = [name for name, lv in AREA_LEVELS.items() if lv == level]
        cond = area.isin(names)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(DEFAULT_AREA_LEVEL))


def with_area_level(df: DataFrame) -> DataFrame:
    return df.withColumn("area_level", area_level(F.col("area")))


def city_label(city_id: Column, city_name: Column) -> Column:
    """``id:name`` label of a city."""
    return F.concat_ws(":", city_id.cast("string"), city_name)
