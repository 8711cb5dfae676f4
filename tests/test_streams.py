"""Stream jobs over file sources: multi-batch results, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import ads
from clickpulse.streaming import ad_streams
from clickpulse.streaming.source import read_ad_stream
from tests.conftest import as_bag

UTC = dt.timezone.utc
DRAIN = {"availableNow": True}

# Made-up ad-click messages, one list per ingest hour; the last line is junk.
BATCHES = [
    [
        (0, 0, dt.datetime(2020, 10, 27, 7, 0, 1, tzinfo=UTC), "1603782000000 1 1 7 3"),
        (1, 0, dt.datetime(2020, 10, 27, 7, 0, 2, tzinfo=UTC), "1603782001000 1 1 7 3"),
        (2, 0, dt.datetime(2020, 10, 27, 7, 1, 0, tzinfo=UTC), "1603782059999 1 1 8 3"),
        (2, 0, dt.datetime(2020, 10, 27, 7, 1, 0, tzinfo=UTC), "1603782059999 1 1 8 3"),
    ],
    [
        (3, 0, dt.datetime(2020, 10, 27, 8, 0, 1, tzinfo=UTC), "1603782060000 1 1 7 3"),
        (4, 0, dt.datetime(2020, 10, 27, 8, 0, 2, tzinfo=UTC), "1603782060000 1 2 8 4"),
        (5, 0, dt.datetime(2020, 10, 27, 8, 0, 3, tzinfo=UTC), "1603782030000 1 2 9 3"),
        (6, 0, dt.datetime(2020, 10, 27, 8, 0, 4, tzinfo=UTC), "junk"),
    ],
]


def _write_batches(spark, folder: str, batches) -> None:
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schemas.AD_CLICK_LOG).coalesce(1)
        df.write.mode("overwrite").parquet(f"{folder}/part={i:05d}")
        # The file source picks files up in modification order; make it explicit.
        stamp = 1_600_000_000 + i
        for name in os.listdir(f"{folder}/part={i:05d}"):
            os.utime(f"{folder}/part={i:05d}/{name}", (stamp, stamp))


def _source(spark, folder: str):
    return read_ad_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def _stream_job(spark, root: str, messages_dir: str, threshold: int):
    tables = ad_streams.AdTables(spark, f"{root}/tables")
    tables.seed(tables.blacklist, spark.createDataFrame([], ad_streams.BLACKLIST_STATE))
    tables.seed(tables.counts, spark.createDataFrame([], schemas.AD_USER_CLICK_COUNT))
    q = ad_streams.start_ad_stream_job(_source(spark, messages_dir), tables, f"{root}/checkpoint", threshold, DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    return tables


def test_ad_stream_job_two_batches(spark):
    work = tempfile.mkdtemp(prefix="adstream-")
    messages = f"{work}/messages"
    _write_batches(spark, messages, BATCHES)
    # Without watermark-only batches the last committed batch is the one holding data.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        _check_two_batches(spark, work, messages)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


def _check_two_batches(spark, work, messages):
    tables = _stream_job(spark, f"{work}/run", messages, threshold=2)

    assert [(r.user_id, r.listed_batch) for r in tables.blacklist.read().collect()] == [
        (7, dt.datetime(2020, 10, 27, 7, 0))
    ]
    counts = as_bag(tables.counts.read().select("user_id", "ad_id", "click_count").collect())
    assert counts == as_bag([(7, 3, 2), (8, 3, 1), (8, 4, 1), (9, 3, 1)])
    stat = as_bag(tables.ad_stat.read().select("city", "ad_id", "click_count").collect())
    assert stat == as_bag([("1", 3, 3), ("2", 3, 1), ("2", 4, 1)])
    top = as_bag(tables.province_top3.read().select("province", "ad_id", "click_count").collect())
    assert top == as_bag([("1", 3, 4), ("1", 4, 1)])
    trend = as_bag(tables.trend.read().select("hour", "minute", "ad_id", "click_count").collect())
    assert trend == as_bag([("07", "00", 3, 4), ("07", "01", 4, 1)])
    assert [r.value for r in tables.quarantine.read().collect()] == ["junk"]

    before = {name: as_bag(getattr(tables, name).read().collect()) for name in ("blacklist", "counts", "ad_stat", "trend")}
    # Restart on the same checkpoint: nothing new to read, nothing changes.
    _stream_job(spark, f"{work}/run", messages, threshold=2)
    # Replay the last batch: drop its commit so the restarted query runs it again.
    commits = f"{work}/run/checkpoint/commits"
    assert sorted(n for n in os.listdir(commits) if n.isdigit()) == ["0", "1"]
    os.remove(f"{commits}/1")
    if os.path.exists(f"{commits}/.1.crc"):
        os.remove(f"{commits}/.1.crc")
    _stream_job(spark, f"{work}/run", messages, threshold=2)
    after = {name: as_bag(getattr(tables, name).read().collect()) for name in before}
    assert after == before


def test_hour_rule_does_not_depend_on_batch_boundaries(spark, odd_dir):
    """The whole log in one micro-batch or split into several gives the same blacklist and counts."""
    log = spark.read.schema(schemas.AD_CLICK_LOG).parquet(f"{odd_dir}/ad_click_log.parquet")
    days = sorted(r.d for r in log.select(F.to_date("ingest_ts").alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    parts = [log.where(F.to_date("ingest_ts") < F.lit(cut)), log.where(F.to_date("ingest_ts") >= F.lit(cut))]
    work = tempfile.mkdtemp(prefix="adsplit-")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{work}/messages/part={i:05d}")
        stamp = 1_600_000_000 + i
        for name in os.listdir(f"{work}/messages/part={i:05d}"):
            os.utime(f"{work}/messages/part={i:05d}/{name}", (stamp, stamp))
    stored = spark.read.schema(schemas.AD_USER_CLICK_COUNT).parquet(f"{odd_dir}/ad_user_click_count.parquet")

    def run(root, source):
        tables = ad_streams.AdTables(spark, f"{root}/tables")
        tables.seed(tables.blacklist, spark.createDataFrame([], ad_streams.BLACKLIST_STATE))
        tables.seed(tables.counts, stored)
        q = ad_streams.start_ad_stream_job(source, tables, f"{root}/checkpoint", 5, DRAIN)
        q.awaitTermination()
        return tables

    split = run(f"{work}/split", _source(spark, f"{work}/messages"))
    whole = run(f"{work}/whole", read_ad_stream(spark, f"{odd_dir}/ad_click_log.parquet"))
    # The seed plus at least one version per data batch (a watermark-only batch may follow).
    assert len(split.blacklist.versions()) >= 3
    assert as_bag(split.blacklist.read().collect()) == as_bag(whole.blacklist.read().collect())
    assert as_bag(ads.stored_counts(split.counts.read()).collect()) == as_bag(
        ads.stored_counts(whole.counts.read()).collect()
    )
    assert as_bag(split.province_top3.read().collect()) == as_bag(whole.province_top3.read().collect())


def test_report_stream_equals_batch_totals_over_several_batches(spark):
    work = tempfile.mkdtemp(prefix="adreport-")
    _write_batches(spark, f"{work}/messages", BATCHES)
    tables = ad_streams.AdTables(spark, f"{work}/tables")
    q = ad_streams.start_ad_report_stream(_source(spark, f"{work}/messages"), tables, f"{work}/checkpoint", DRAIN)
    q.awaitTermination()
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], schemas.AD_CLICK_LOG)
    clicks = ads.parse_ad_clicks(all_rows)
    assert as_bag(tables.ad_stat.read().collect()) == as_bag(ads.ad_stat(clicks).collect())
    assert as_bag(tables.trend.read().collect()) == as_bag(ads.ad_click_trend(clicks).collect())
    assert as_bag(tables.province_top3.read().collect()) == as_bag(ads.ad_province_top3(ads.ad_stat(clicks)).collect())


def test_watermarked_trend_drops_only_late_clicks(spark):
    work = tempfile.mkdtemp(prefix="adwm-")
    base = dt.datetime(2020, 10, 27, 7, 0, tzinfo=UTC)

    def msg(offset, arrive_min, click_min, user):
        arrive = base + dt.timedelta(minutes=arrive_min)
        click = base + dt.timedelta(minutes=click_min)
        return [(offset, 0, arrive, f"{int(click.timestamp() * 1000)} 1 1 {user} 3")]

    batches = [
        msg(0, 0, 0, 7),
        msg(1, 30, 30, 7),
        msg(2, 120, 120, 7),
        # Made-up click arriving two hours late, after its minute was emitted.
        msg(3, 121, 0, 8),
        msg(4, 240, 240, 7),
    ]
    _write_batches(spark, f"{work}/messages", batches)
    tables = ad_streams.AdTables(spark, f"{work}/tables")
    q = ad_streams.start_watermarked_trend(
        _source(spark, f"{work}/messages"), tables, f"{work}/checkpoint", "10 minutes", DRAIN
    )
    q.awaitTermination()
    got = as_bag(tables.closed_minutes.read().select("hour", "minute", "click_count").collect())
    assert ("07", "00", 1) in got and ("07", "30", 1) in got and ("09", "00", 1) in got
    assert [g for g in got if g[:2] == ("07", "00")] == [("07", "00", 1)]


def test_messages_far_behind_and_repeated_late_are_counted_once(spark):
    # Made-up messages: the second file is 12 hours behind, the third repeats one of the first file.
    hour = lambda h: dt.datetime(2020, 10, 27, h, 0, 1, tzinfo=UTC)
    batches = [
        [(0, 0, hour(20), "1603828800000 1 1 7 3"), (1, 0, hour(20), "1603828801000 1 1 8 3")],
        [(0, 1, hour(8), "1603785600000 1 1 9 3")],
        [(0, 0, hour(20), "1603828800000 1 1 7 3"), (1, 1, hour(9), "1603789200000 1 1 9 4")],
    ]
    root = tempfile.mkdtemp(prefix="late-")
    _write_batches(spark, f"{root}/messages", batches)
    tables = ad_streams.AdTables(spark, f"{root}/tables")
    q = ad_streams.start_ad_report_stream(_source(spark, f"{root}/messages"), tables, f"{root}/checkpoint", DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    assert sorted((r.ad_id, r.click_count) for r in tables.ad_stat.read().collect()) == [(3, 3), (4, 1)]


def test_a_line_break_behind_a_message_is_rejected(spark):
    rows = [(0, 0, BATCHES[0][0][2], "1603782000000 1 1 7 3\n"), (1, 0, BATCHES[0][0][2], "1603782000000 1 1 7 3")]
    messages = spark.createDataFrame(rows, schemas.AD_CLICK_LOG)
    assert [r.msg_offset for r in ads.parse_ad_clicks(messages).collect()] == [1]
    assert [r.msg_offset for r in ads.ad_click_rejects(messages).collect()] == [0]


def test_merges_of_stored_tables(spark):
    key, group = ["date", "ad_id"], ["date"]
    table = lambda rows: spark.createDataFrame(rows, "date string, ad_id long, click_count long")
    old = table([("d1", 1, 5), ("d1", 2, 4), ("d1", 3, 3), ("d2", 1, 9)])
    new = table([("d1", 2, 7), ("d3", 1, 1)])
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(ads.merge_overwrite(old, new, key)) == [("d1", 1, 5), ("d1", 2, 7), ("d1", 3, 3), ("d2", 1, 9), ("d3", 1, 1)]
    # Day d1 shrinks from three ads to one.
    assert rows(ads.replace_groups(old, new, group)) == [("d1", 2, 7), ("d2", 1, 9), ("d3", 1, 1)]
