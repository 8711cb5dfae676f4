"""Ad-click stream jobs on Structured Streaming.

Every job reads the message stream and hands each micro-batch to ``foreachBatch`` code that adds it
to stored tables (see :mod:`clickpulse.sinks.stored`).  Micro-batch ``b`` reads the tables as of
version ``b`` and commits version ``b + 1`` (version 0 is the starting state), so a batch
replayed after a restart reads the same state and changes nothing.  The stream's
checkpoint records which batches were committed, so a restart resumes where it stopped.

Messages taken before are kept as ranges of offsets (see :mod:`clickpulse.streaming.offsets`), and running
counts as the counts of each batch, merged now and then.  So neither a batch's state nor its writes grow with
the messages of earlier batches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse import schemas
from clickpulse.functions.ads import click_date, line_click_date, line_province, parse_lines, reject_lines
from clickpulse.operators import ads
from clickpulse.sinks.stored import CountTable, StoredTable
from clickpulse.streaming.offsets import RANGES, unseen, with_offsets

# Processing-time interval of the production ad stream.
BATCH_INTERVAL = "5 seconds"

BLACKLIST_STATE = "user_id bigint, listed_batch timestamp"
AD_STAT = "date string, province string, city string, ad_id bigint, click_count bigint"
PROVINCE_TOP3 = "date string, province string, rank int, ad_id bigint, click_count bigint"
TREND = "date string, hour string, minute string, ad_id bigint, click_count bigint"
QUARANTINE = "msg_partition int, msg_offset bigint, ingest_ts timestamp, value string"

# Tables kept by province have this many partitions for each day.
PROVINCE_PARTS = 4


def province_part(province: Column) -> Column:
    return F.pmod(F.hash(province), F.lit(PROVINCE_PARTS))


def _by_day() -> dict:
    return {"date": None}


def _by_province() -> dict:
    return {"date": None, "province_part": province_part(F.col("province"))}


@dataclass
class AdTables:
    """The stored tables of the ad stream under one root folder."""

    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def counts(self) -> CountTable:
        return CountTable(self.spark, self._path("ad_user_click_count"), schemas.AD_USER_CLICK_COUNT, ads.USER_AD_KEY, _by_day())

    @property
    def blacklist(self) -> StoredTable:
        return StoredTable(self.spark, self._path("ad_blacklist"), BLACKLIST_STATE)

    @property
    def ad_stat(self) -> CountTable:
        return CountTable(self.spark, self._path("ad_stat"), AD_STAT, ads.AD_STAT_KEY, _by_province())

    @property
    def province_top3(self) -> StoredTable:
        return StoredTable(self.spark, self._path("ad_province_top3"), PROVINCE_TOP3, _by_day())

    @property
    def trend(self) -> CountTable:
        return CountTable(self.spark, self._path("ad_click_trend"), TREND, ads.TREND_KEY, _by_day())

    @property
    def closed_minutes(self) -> StoredTable:
        """Per-minute counts emitted once final by the watermarked trend."""
        return StoredTable(self.spark, self._path("ad_click_trend_closed"), TREND)

    @property
    def quarantine(self) -> StoredTable:
        return StoredTable(self.spark, self._path("ad_click_rejects"), QUARANTINE)

    @property
    def filtered(self) -> StoredTable:
        return StoredTable(self.spark, self._path("filtered_clicks"), schemas.AD_CLICKS)

    def seen(self, job: str) -> StoredTable:
        """Offset ranges of the messages that stream ``job`` has taken."""
        return StoredTable(self.spark, self._path(f"seen_offsets/{job}"), RANGES)

    def seed(self, table: StoredTable, rows: DataFrame) -> None:
        """Write the starting state (version 0) unless it is already there."""
        table.append(rows, 0)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL}))
    return writer.start()


def _version(batch_id: int) -> int:
    return int(batch_id) + 1


def _run_together(*steps) -> None:
    """Run independent sink writes of one micro-batch as concurrent Spark jobs.

    Each step commits a table of its own; the batch fails if any step fails, and when it is
    retried, the tables that have its version keep it.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


@contextmanager
def _persisted(*frames: DataFrame):
    """Keep frames used by several writes of one micro-batch, so the batch is computed once, then release them."""
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for df in frames:
            df.unpersist()


@contextmanager
def _new_messages(tables: AdTables, job: str, batch: DataFrame, version: int):
    """The messages of ``batch`` that ``job`` has not taken before, and the step that notes their offsets."""
    seen = tables.seen(job)
    ranges = seen.read(before=version)
    with _persisted(unseen(batch, ranges)) as (fresh,):
        yield fresh, lambda: seen.replace(with_offsets(ranges, fresh), version)


def _touched(fresh: DataFrame) -> list[tuple] | None:
    """The (day, province part) pairs of the valid messages; None if there is no message at all."""
    place = fresh.select(line_click_date(F.col("value")), province_part(line_province(F.col("value"))))
    found = [tuple(r) for r in place.distinct().collect()]
    return [p for p in found if p[0] is not None] if found else None


def _days(touched: list[tuple]) -> list[tuple]:
    return sorted({p[:1] for p in touched})


def _ad_report_steps(tables: AdTables, kept: DataFrame, version: int, touched: list[tuple]) -> list:
    """Steps adding ``kept`` clicks to ad_stat, the touched provinces' top three and the trend.

    The top three of a touched (date, province) are ranked over its full running totals.  Of these,
    only the partitions that the batch touches are read.  Returns the steps, to be run together.
    """

    def stat_and_top() -> None:
        delta = ads.ad_stat(kept)
        tables.ad_stat.add(delta, version)
        stat = tables.ad_stat.read(before=version + 1, within=touched)
        groups = delta.select(*ads.PROVINCE_GROUP).distinct()
        new_top = ads.ad_province_top3(stat.join(groups, list(ads.PROVINCE_GROUP), "left_semi"))
        old_top = tables.province_top3.read(before=version, within=_days(touched))
        tables.province_top3.replace(ads.replace_groups(old_top, new_top, ads.PROVINCE_GROUP), version, within=_days(touched))

    def trend() -> None:
        tables.trend.add(ads.ad_click_trend(kept), version)

    return [stat_and_top, trend]


def start_blacklist_filtered_stream(
    messages: DataFrame, blacklist_path: str, tables: AdTables, checkpoint: str, trigger: dict | None = None,
    show: bool = True,
) -> StreamingQuery:
    """Parsed clicks minus blacklisted users; the blacklist is read afresh for every micro-batch.

    Each micro-batch is printed and appended to the ``filtered_clicks`` table.
    """
    spark, job = messages.sparkSession, "blacklist_filtered_stream"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        with _new_messages(tables, job, batch, version) as (fresh, note_offsets):
            if fresh.isEmpty():
                return
            blacklist = spark.read.schema(schemas.AD_BLACKLIST).parquet(blacklist_path)
            kept = ads.drop_blacklisted_clicks(parse_lines(fresh), blacklist, spread=ads.BUSY_USER_TASKS)
            if show:
                kept.show(truncate=False)
            _run_together(note_offsets, lambda: tables.filtered.append(kept, version))

    return _start(messages, handle, checkpoint, trigger, job)


def start_user_ad_counts_stream(
    messages: DataFrame, tables: AdTables, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add each micro-batch's per day-user-ad clicks to the stored counts."""
    job = "ad_user_click_counts_stream"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        with _new_messages(tables, job, batch, version) as (fresh, note_offsets):
            if not fresh.isEmpty():
                counts = ads.ad_user_click_counts(parse_lines(fresh))
                _run_together(note_offsets, lambda: tables.counts.add(counts, version))

    return _start(messages, handle, checkpoint, trigger, job)


def start_ad_report_stream(
    messages: DataFrame, tables: AdTables, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ad_stat totals, each touched province's top three and per-minute trends current.

    The top three are ranked over the full totals of each touched (date, province), never one
    batch alone.  Late clicks update their own day and minute.
    """
    job = "ad_report_stream"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        with _new_messages(tables, job, batch, version) as (fresh, note_offsets):
            touched = _touched(fresh)
            if touched is not None:
                _run_together(note_offsets, *_ad_report_steps(tables, parse_lines(fresh), version, touched))

    return _start(messages, handle, checkpoint, trigger, job)


def start_watermarked_trend(
    messages: DataFrame, tables: AdTables, checkpoint: str, delay: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Per-minute clicks per ad with native windowed state bounded by a watermark on click time.

    A minute is emitted once the watermark passes its end and its state is then
    dropped; clicks arriving later than ``delay`` behind the newest click are
    discarded.  Each emitted minute is appended as part of the batch's version.
    """
    # One watermark, on click time, bounds both the de-duplication and the window state.
    clicks = parse_lines(messages).withWatermark("ts", delay).dropDuplicatesWithinWatermark(
        ["msg_partition", "msg_offset"]
    )
    minutes = (
        clicks.groupBy(F.window("ts", "1 minute").alias("w"), "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(
            click_date(F.col("w.start")).alias("date"),
            F.date_format("w.start", "HH").alias("hour"),
            F.date_format("w.start", "mm").alias("minute"),
            "ad_id",
            "click_count",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            tables.closed_minutes.append(batch, _version(batch_id))

    writer = (
        minutes.writeStream.queryName("ad_click_trend_watermarked")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(**(trigger or {"processingTime": BATCH_INTERVAL}))
    )
    return writer.start()


def blacklist_hour_batches(
    clicks: DataFrame, listed: DataFrame, stored: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Apply the hourly blacklist rule to clicks of one or more whole ingest hours.

    Batches are the ingest hours, in time order.  A user listed before an hour
    loses that hour's clicks; the rest are added to the day-user-ad counts, and
    a user is listed at the end of the first hour in which a (date, ad) their
    kept clicks touched reaches ``threshold``.  Because a user's listing depends
    only on that user's own counts, the hours inside one micro-batch are
    handled together: per (date, user, ad) a running sum over hours plus the
    stored count gives each user's first listing hour, and their clicks after
    it are dropped.  All of this is joins, aggregation and windows keyed by
    user, so it runs distributed however many hours one batch holds.

    ``clicks`` carry ``hour`` (start of the ingest hour); ``listed`` is the
    blacklist so far (``user_id``, ``listed_batch``, null for the starting
    list); ``stored`` are the stored counts.  Returns the kept clicks and the
    newly listed users.
    """
    bl = listed.select("user_id", F.col("listed_batch").alias("_listed_batch"), F.lit(True).alias("_known"))
    joined = ads.join_users(clicks, bl, "left", ads.BUSY_USER_TASKS)
    earlier_ok = F.col("_known").isNull() | (
        F.col("_listed_batch").isNotNull() & (F.col("hour") <= F.col("_listed_batch"))
    )
    kept0 = joined.where(earlier_ok)
    candidates = kept0.where(F.col("_known").isNull()).withColumn("date", click_date(F.col("ts")))
    per_hour = candidates.groupBy("date", "user_id", "ad_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    base = ads.stored_counts(stored).withColumnRenamed("click_count", "stored")
    running = per_hour.join(base, list(ads.USER_AD_KEY), "left").withColumn(
        "total",
        F.coalesce(F.col("stored"), F.lit(0))
        + F.sum("n").over(
            Window.partitionBy(*ads.USER_AD_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    new_listed = (
        running.where(F.col("total") >= int(threshold))
        .groupBy("user_id")
        .agg(F.min("hour").alias("listed_batch"))
    )
    kept = (
        ads.join_users(kept0, new_listed.withColumnRenamed("listed_batch", "_new_batch"), "left", ads.BUSY_USER_TASKS)
        .where(F.col("_new_batch").isNull() | (F.col("hour") <= F.col("_new_batch")))
        .select(*clicks.columns)
    )
    return kept, new_listed


def start_ad_stream_job(
    messages: DataFrame, tables: AdTables, checkpoint: str, threshold: int, trigger: dict | None = None
) -> StreamingQuery:
    """The ad stream job: quarantine rejects, filter blacklisted users, count, list heavy clickers.

    Starting state (version 0 of the blacklist and counts tables) must be
    seeded first.  Per micro-batch: rejected lines go to quarantine; clicks of
    users listed before their ingest hour are dropped; the kept clicks are
    added to the day-user-ad counts and to ad_stat, the touched
    provinces' top three and the per-minute trend; users whose count for a
    touched (date, ad) reaches ``threshold`` are appended to the blacklist
    with the ingest hour that listed them.
    """
    job = "ad_stream_job"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        with _new_messages(tables, job, batch, version) as (fresh, note_offsets):
            touched = _touched(fresh)
            if touched is None:
                return
            clicks = parse_lines(fresh).withColumn("hour", F.date_trunc("hour", "ingest_ts"))
            listed = tables.blacklist.read(before=version)
            stored = tables.counts.read(before=version, within=_days(touched))
            kept, new_listed = blacklist_hour_batches(clicks, listed, stored, threshold)
            with _persisted(kept, new_listed):
                # These need only the messages: they run while the kept clicks are computed.
                _run_together(note_offsets, lambda: tables.quarantine.append(reject_lines(fresh), version), kept.count)
                _run_together(
                    lambda: tables.counts.add(ads.ad_user_click_counts(kept), version),
                    lambda: tables.blacklist.append(new_listed.select("user_id", "listed_batch"), version),
                    *_ad_report_steps(tables, kept, version, touched),
                )

    return _start(messages, handle, checkpoint, trigger, job)
