"""Stream job entry points over a folder of input tables.

Each job streams the stored ad-click log from its first message, processes all
of it (``availableNow``), and returns the state table it maintains.  State and
checkpoints go to a new folder under the work root for every run.  In
production the same ``start_*`` functions run on a Kafka source with the
5-second processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import ads
from clickpulse.plans.ad_jobs import BLACKLIST_THRESHOLD
from clickpulse.plans.sqltext import PARSED_CLICKS
from clickpulse.session import prepare, run_folder
from clickpulse.sources import tables as src
from clickpulse.streaming import ad_streams
from clickpulse.streaming.source import read_ad_stream

DRAIN = {"availableNow": True}


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_stream(prepare(spark), src.table_path(data_dir, "ad_click_log"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tables(spark: SparkSession, job: str) -> tuple[ad_streams.AdTables, str]:
    root = run_folder(spark, job)
    return ad_streams.AdTables(spark, f"{root}/tables"), f"{root}/checkpoint"


def blacklist_filtered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log minus blacklisted users; returns every micro-batch's rows."""
    tables, checkpoint = _tables(spark, "blacklist_filtered_stream")
    blacklist_path = src.table_path(data_dir, "ad_blacklist")
    _run(
        ad_streams.start_blacklist_filtered_stream(
            _messages(spark, data_dir), blacklist_path, tables, checkpoint, DRAIN, show=True
        )
    )
    return tables.filtered.read()


def ad_user_click_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored day-user-ad counts current from the stream; returns the final table."""
    tables, checkpoint = _tables(spark, "ad_user_click_counts_stream")
    tables.seed(tables.counts, src.read_ad_user_click_count(prepare(spark), data_dir))
    _run(ad_streams.start_user_ad_counts_stream(_messages(spark, data_dir), tables, checkpoint, DRAIN))
    return tables.counts.read()


def _ad_reports(spark: SparkSession, data_dir: str, job: str) -> ad_streams.AdTables:
    tables, checkpoint = _tables(spark, job)
    _run(ad_streams.start_ad_report_stream(_messages(spark, data_dir), tables, checkpoint, DRAIN))
    return tables


def ad_stat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_reports(spark, data_dir, "ad_stat_stream").ad_stat.read()


def ad_province_top3_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_reports(spark, data_dir, "ad_province_top3_stream").province_top3.read()


def ad_click_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_reports(spark, data_dir, "ad_click_trend_stream").trend.read()


def ad_click_trend_watermarked(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Per-minute counts with state bounded by a click-time watermark; returns the emitted minutes."""
    tables, checkpoint = _tables(spark, "ad_click_trend_watermarked")
    _run(ad_streams.start_watermarked_trend(_messages(spark, data_dir), tables, checkpoint, delay, DRAIN))
    return tables.closed_minutes.read()


def ad_stream_job(spark: SparkSession, data_dir: str, threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """Run the full ad stream job; returns the final blacklist with the hour that listed each user."""
    spark = prepare(spark)
    tables, checkpoint = _tables(spark, "ad_stream_job")
    starting = ads.read_blacklist(src.read_ad_blacklist(spark, data_dir)).select(
        "user_id", F.lit(None).cast("timestamp").alias("listed_batch")
    )
    tables.seed(tables.blacklist, starting)
    tables.seed(tables.counts, src.read_ad_user_click_count(spark, data_dir))
    _run(ad_streams.start_ad_stream_job(_messages(spark, data_dir), tables, checkpoint, threshold, DRAIN))
    return tables.blacklist.read()


AD_STREAM_JOB_SQL = f"""
WITH c AS ({PARSED_CLICKS}),
s0 AS (SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id FROM ad_blacklist),
k AS (SELECT strftime(ts, '%Y-%m-%d') AS date, user_id, ad_id, date_trunc('hour', ingest_ts) AS hr, count(*) AS n
      FROM c WHERE user_id NOT IN (SELECT user_id FROM s0) GROUP BY 1, 2, 3, 4),
st AS (SELECT date, user_id, ad_id, sum(click_count) AS sc FROM ad_user_click_count GROUP BY 1, 2, 3),
cum AS (SELECT k.user_id, k.hr,
               coalesce(st.sc, 0) + sum(k.n) OVER (PARTITION BY k.date, k.user_id, k.ad_id ORDER BY k.hr
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
        FROM k LEFT JOIN st ON k.date = st.date AND k.user_id = st.user_id AND k.ad_id = st.ad_id)
SELECT user_id, CAST(NULL AS TIMESTAMP) AS listed_batch FROM s0
UNION ALL
SELECT user_id, min(hr) AS listed_batch FROM cum WHERE total >= {BLACKLIST_THRESHOLD} GROUP BY user_id
"""
