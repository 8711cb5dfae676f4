"""Ad-click batch jobs: parsing, quarantine, counts, blacklist and keyed-table merges."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import ads
from clickpulse.plans.sqltext import PARSED_CLICKS
from clickpulse.session import prepare, run_folder
from clickpulse.sinks.stored import CountTable, StoredTable
from clickpulse.sinks.tables import replace_table
from clickpulse.sources import tables as src

# Daily clicks of one user on one ad at which the user is blacklisted.
BLACKLIST_THRESHOLD = 20

AD_STAT_SCHEMA = "date string, province string, city string, ad_id bigint, click_count bigint"
PROVINCE_TOP3_SCHEMA = "date string, province string, rank int, ad_id bigint, click_count bigint"
TREND_SCHEMA = "date string, hour string, minute string, ad_id bigint, click_count bigint"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks of the whole log, each delivered message once."""
    return ads.parse_ad_clicks(src.read_ad_click_log(prepare(spark), data_dir))


def parse_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir)


PARSE_AD_CLICKS_SQL = PARSED_CLICKS


def quarantine_rejects(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the unparseable messages to the quarantine table at ``target`` and read it back."""
    rejects = ads.ad_click_rejects(src.read_ad_click_log(prepare(spark), data_dir))
    replace_table(rejects, target)
    return spark.read.schema(rejects.schema).parquet(target)


def ad_click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_rejects(spark, data_dir, run_folder(spark, "ad_click_rejects"))


AD_CLICK_REJECTS_SQL = """
SELECT DISTINCT msg_partition, msg_offset, CAST(ingest_ts AS TIMESTAMP) AS ingest_ts, value FROM ad_click_log
WHERE NOT regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+')
"""


def read_blacklist(spark: SparkSession, data_dir: str, jdbc: dict[str, str] | None = None) -> DataFrame:
    """The distinct blacklisted users, from the stored table or, with ``jdbc`` options, a database table."""
    if jdbc:
        return ads.read_blacklist(spark.read.format("jdbc").options(**jdbc).load())
    return ads.read_blacklist(src.read_ad_blacklist(prepare(spark), data_dir))


READ_BLACKLIST_SQL = "SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id FROM ad_blacklist"


def ad_user_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_user_click_counts(clicks(spark, data_dir))


AD_USER_CLICK_COUNTS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d') AS date, user_id, ad_id, count(*) AS click_count
FROM ({PARSED_CLICKS}) GROUP BY 1, 2, 3
"""


def lookup_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ads.ad_user_click_counts(clicks(spark, data_dir))
    return ads.lookup_click_counts(keys, src.read_ad_user_click_count(spark, data_dir))


LOOKUP_CLICK_COUNTS_SQL = f"""
SELECT k.date, k.user_id, k.ad_id, coalesce(s.c, 0) AS stored_count
FROM ({AD_USER_CLICK_COUNTS_SQL}) k
LEFT JOIN (SELECT date, user_id, ad_id, sum(click_count) AS c FROM ad_user_click_count GROUP BY 1, 2, 3) s
  ON k.date = s.date AND k.user_id = s.user_id AND k.ad_id = s.ad_id
"""


def derive_blacklist(spark: SparkSession, data_dir: str, threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    return ads.derive_blacklist(ads.ad_user_click_counts(clicks(spark, data_dir)), threshold)


DERIVE_BLACKLIST_SQL = f"""
SELECT DISTINCT user_id FROM ({AD_USER_CLICK_COUNTS_SQL}) WHERE click_count >= {BLACKLIST_THRESHOLD}
"""


def drop_blacklisted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.drop_blacklisted_clicks(clicks(spark, data_dir), src.read_ad_blacklist(spark, data_dir))


DROP_BLACKLISTED_CLICKS_SQL = f"""
SELECT * FROM ({PARSED_CLICKS}) WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""


def ad_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_stat(clicks(spark, data_dir))


AD_STAT_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d') AS date, province, city, ad_id, count(*) AS click_count
FROM ({PARSED_CLICKS}) GROUP BY 1, 2, 3, 4
"""


def ad_province_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_province_top3(ads.ad_stat(clicks(spark, data_dir)))


def province_top3_sql(stat_sql: str) -> str:
    return f"""
SELECT date, province, CAST(rank AS INTEGER) AS rank, ad_id, click_count FROM (
  SELECT date, province, ad_id, click_count,
         row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank
  FROM (SELECT date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count
        FROM ({stat_sql}) GROUP BY 1, 2, 3)
) WHERE rank <= 3
"""


AD_PROVINCE_TOP3_SQL = province_top3_sql(AD_STAT_SQL)


def ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_click_trend(clicks(spark, data_dir))


AD_CLICK_TREND_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute,
       ad_id, count(*) AS click_count
FROM ({PARSED_CLICKS}) GROUP BY 1, 2, 3, 4
"""


def approx_daily_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.approx_daily_ad_reach(clicks(spark, data_dir))


def ad_click_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-to-ingest delay per ingest hour and bus partition (no blacklist)."""
    return ads.ad_click_latency(clicks(spark, data_dir))


def user_ad_count_store(spark: SparkSession, path: str) -> CountTable:
    return CountTable(spark, path, schemas.AD_USER_CLICK_COUNT, ads.USER_AD_KEY, {"date": None})


def merge_user_ad_counts(spark: SparkSession, data_dir: str, target: str | None = None, batch: int = 1) -> DataFrame:
    """Add the log's day-user-ad counts to the running counts stored at ``target``, and read them back.

    An empty table starts from the ``ad_user_click_count`` table of ``data_dir``.  ``batch`` numbers the
    logs that are added, from 1 on; one that has been added already is not added again.  Without a
    target, a new table is made in the work folder.
    """
    store = user_ad_count_store(prepare(spark), target or run_folder(spark, "ad_user_click_count"))
    store.append(src.read_ad_user_click_count(spark, data_dir), 0)
    store.add(ads.ad_user_click_counts(clicks(spark, data_dir)), batch)
    return store.read()


MERGE_USER_AD_COUNTS_SQL = f"""
SELECT date, user_id, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT date, user_id, ad_id, click_count FROM ad_user_click_count
  UNION ALL SELECT date, user_id, ad_id, click_count FROM ({AD_USER_CLICK_COUNTS_SQL})
) GROUP BY 1, 2, 3
"""


def _merge_into(table: StoredTable, new: DataFrame, merge) -> DataFrame:
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = table.touched(new)
        table.replace(merge(table.read(within=touched), new), within=touched)
    finally:
        new.unpersist()
    return table.read()


def upsert_into(table: StoredTable, new: DataFrame, keys) -> DataFrame:
    """Put the rows of ``new`` in place of the stored ones with the same ``keys``, and read the table back.

    Only the partitions that ``new`` touches are read and written, and readers see all of the merge or none.
    """
    return _merge_into(table, new, lambda old, rows: ads.merge_overwrite(old, rows, keys))


def replace_groups_into(table: StoredTable, new: DataFrame, group_keys) -> DataFrame:
    """Put the groups of ``new`` in place of the stored ones as a whole; reads and writes as :func:`upsert_into`."""
    return _merge_into(table, new, lambda old, rows: ads.replace_groups(old, rows, group_keys))


def append_blacklist(
    spark: SparkSession, data_dir: str, threshold: int = BLACKLIST_THRESHOLD, target: str | None = None
) -> DataFrame:
    """Append the log's heavy clickers to the blacklist stored at ``target``; only users not yet listed are written.

    Returns every listed user, with ``newly_listed`` marking the additions.  An empty table starts from the
    ``ad_blacklist`` table of ``data_dir``.  Without a target, a new table is made in the work folder.
    """
    store = StoredTable(prepare(spark), target or run_folder(spark, "ad_blacklist"), schemas.AD_BLACKLIST)
    store.append(src.read_ad_blacklist(spark, data_dir), 0)
    derived = ads.derive_blacklist(ads.ad_user_click_counts(clicks(spark, data_dir)), threshold)
    version, listed = store.next_version(), ads.read_blacklist(store.read())
    added = derived.join(listed, "user_id", "left_anti")
    store.append(added.select("user_id", F.current_timestamp().alias("listed_at")), version)
    return ads.append_blacklist(store.read(before=version), store.read())


APPEND_BLACKLIST_SQL = f"""
SELECT user_id, bool_and(newly) AS newly_listed FROM (
  SELECT CAST(user_id AS BIGINT) AS user_id, false AS newly FROM ad_blacklist
  UNION ALL SELECT user_id, true FROM ({DERIVE_BLACKLIST_SQL})
) GROUP BY user_id
"""


def write_ad_lines(lines: DataFrame, target: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Publish wire-format lines as unkeyed messages: to a Kafka topic or a text folder.

    ``kafka_options`` needs ``kafka.bootstrap.servers`` and ``topic``.
    """
    if kafka_options:
        lines.select("value").write.format("kafka").options(**kafka_options).save()
    elif target:
        lines.select("value").write.mode("overwrite").text(target)
    else:
        raise ValueError("give a text folder or Kafka options")


def publish_ad_lines_to(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write every parsed click as an unkeyed text message to the folder ``target``."""
    write_ad_lines(ads.publish_lines(clicks(spark, data_dir)), target)
    return spark.read.text(target)


def publish_ad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_ad_lines_to(spark, data_dir, run_folder(spark, "ad_lines"))


PUBLISH_AD_LINES_SQL = f"""
SELECT CAST(epoch_ms(ts) AS VARCHAR) || ' ' || province || ' ' || city || ' ' || CAST(user_id AS VARCHAR) || ' '
       || CAST(ad_id AS VARCHAR) AS value
FROM ({PARSED_CLICKS})
"""
