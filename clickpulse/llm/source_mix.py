"""A training mix of sources with weights that change over the run.

Each source gets a target number of words.  Its weight follows a schedule over
training time; the schedule's integral says how many of the source's words the run
has asked for by any time.  Documents of a source stand in a seeded random order,
and the inverse of that integral turns a document's place in the order into its
training position between 0 and 1.  Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import WORD, read_documents

WEIGHTS = (3.0, 1.0, 2.0)
TRENDS = (0.0, -0.5, 0.5)
SHARE = 1.5
MOST_REPEATS = 2.0
BUCKET_BITS = 10


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], trends: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Target words per source from (source, source_size), one row a source.

    Targets follow the weights and add up to ``share`` of all words.  None exceeds
    ``most_repeats`` times its source; what is cut off goes to the others by
    weight.  In order of room per weight, the first sources are full and the others
    get the same number of words per unit of weight: the highest level that arises
    when the sources before one are taken as full.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("_n") % len(values) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_room = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumns({"_weight": pick(weights), "trend": pick(trends), "_most": F.col("source_size") * F.lit(float(most_repeats))})
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", left / F.sum("_weight").over(onward))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_most"), F.col("_level") * F.col("_weight")))
        .select("source", "source_size", "target", "trend")
    )


def time_of_demand(part: Column, trend: Column) -> Column:
    """Training time by which ``part`` (0 to 1) of a source's target has been asked for.

    The weight at time t is 1 + trend * (2t - 1), so the demand by t is
    t + trend * (t^2 - t); this is its inverse.
    """
    rest = F.lit(1.0) - trend
    return F.coalesce(2 * part / F.nullif(rest + F.sqrt(rest * rest + 4 * trend * part), F.lit(0.0)), F.lit(0.0))


def _scheduled(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    trends: Sequence[float] = TRENDS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """size, source_size, target, taken, positions and order of every row of ``docs``, with its columns under new names."""
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Null sources come last, as a key that joins and windows share, so texts are dealt out once for both.
    source = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    sized = docs.select(
        *[F.col(f"`{name}`").alias(_own(k)) for k, name in enumerate(docs.columns)],
        source.alias("source"), word_count("text").alias("size"), order.alias("order"),
        F.shiftrightunsigned(order, 64 - BUCKET_BITS).alias("bucket"),
    )
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, trends, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(targets, "source")
    within = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    rounds = F.sequence(F.lit(0), F.ceil(F.lit(float(most_repeats))).cast("int") - 1)
    positions = F.transform(
        F.filter(rounds, lambda k: k * F.col("source_size") + middle < F.col("target")),
        lambda k: time_of_demand((k * F.col("source_size") + middle) / F.col("target"), F.col("trend")),
    )
    return (
        sized.withColumn("upto", F.sum("size").over(within))
        .join(plan, ["source", "bucket"])
        .withColumn("positions", positions)
        .withColumn("taken", F.col("size") * F.size("positions"))
    )


def _own(k: int) -> str:
    """Name of the caller's column ``k`` while the mix is worked out, so that it clashes with no other."""
    return f"own_{k}"


def _given(docs: DataFrame, leave_out: Sequence[str] = ()) -> list[Column]:
    return [F.col(_own(k)).alias(name) for k, name in enumerate(docs.columns) if name.lower() not in leave_out]


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with size, source_size, target, taken and positions, sorted by first position.

    Options are ``weights``, ``trends``, ``share``, ``most_repeats`` and ``seed``.
    ``weights`` and ``trends`` go to the sources in code-point order, null last, and
    repeat.  ``positions`` holds one training position for each time the document is
    taken; it is empty for documents left out, which come last.  A source's taken
    words differ from its target by half a document at most.  A null text has no
    words.  Equal rows are documents of their own.  Columns of ``docs`` with these
    names are replaced.

    Running sums go over hash buckets of each source, so a source with a large part
    of all rows is spread over many tasks.
    """
    found = ("size", "source_size", "target", "taken", "positions")
    # Documents left out have no position: the second key spreads them over tasks.
    ordered = _scheduled(docs, **options).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "order")
    return ordered.select(*_given(docs, found), *found)


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, in training order, with its columns as they are."""
    mixed = _scheduled(docs, **options).withColumn("position", F.explode("positions"))
    return mixed.orderBy("position", "order").select(*_given(docs))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    return mix_sources(read_documents(spark, data_dir).select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", F.try_element_at("positions", F.lit(1)).alias("first_position")
    )
