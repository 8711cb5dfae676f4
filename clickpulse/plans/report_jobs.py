"""Report jobs: compute a report, tag it with the run's task id and append it.

Report tables stay in a folder that the caller names and only grow, over runs and
applications; every row of one run carries the same ``task_id`` so runs can be told
apart.  Called without report tables, a job appends to new ones in the work folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import join_sorted
from clickpulse.operators import areas, categories, funnel, sampling, sessions
from clickpulse.params import TaskParams
from clickpulse.plans.action_jobs import ingest_user_actions_to, typed_actions
from clickpulse.plans.area_jobs import TOP_K as AREA_TOP_K
from clickpulse.plans.category_jobs import TOP_K
from clickpulse.plans.funnel_jobs import TARGET_FLOW
from clickpulse.plans.session_jobs import DEFAULT_TASK, SAMPLE_SEED, SAMPLE_SIZE, task_actions
from clickpulse.session import new_task_id, prepare, run_folder, work_root
from clickpulse.sinks.tables import append_report
from clickpulse.sources import tables as src

WEEKLY_HISTORY = (
    "start_date date, end_date date, task_id string, session_count bigint, top_category_id bigint, "
    "top_category_clicks bigint, convert_rate string, area_product_count bigint"
)


class ReportTables:
    """The report tables in one folder.

    With ``jdbc`` options (``url`` and credentials), rows are also appended to the
    database's tables of the same names.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, jdbc: dict[str, str] | None = None):
        self.spark = prepare(spark)
        self.folder = (folder or run_folder(spark, "reports")).rstrip("/")
        self.jdbc = jdbc

    def append(self, table: str, rows: DataFrame, task_id: str) -> DataFrame:
        """Append ``rows`` under ``task_id`` and return them as stored."""
        jdbc = self.jdbc and {**self.jdbc, "dbtable": table}
        return append_report(rows, f"{self.folder}/{table}", task_id, jdbc)

    def read(self, table: str, task_ids: list[str]) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}").where(F.col("task_id").isin(task_ids))


class SessionTask:
    """The cohort of one session-analysis task, its actions and the reports on them.

    ``actions`` are typed actions of the task's log dates.  The cohort feeds every
    report, so it is checkpointed to the shared folder named by ``spark.checkpoint.dir``:
    later reports read it back instead of re-running the session aggregation, and a lost
    executor costs a re-read, not a recomputation.  Each report reads only its own
    columns of the actions.
    """

    def __init__(self, actions: DataFrame, users: DataFrame, params: TaskParams):
        work_root(actions.sparkSession)
        self.log = actions
        self.cohort = sessions.session_cohort(actions, users, params).checkpoint(eager=True)
        self.actions = sessions.cohort_actions(actions, self.cohort)

    def aggr_stat(self) -> DataFrame:
        return sessions.session_length_ratios(self.cohort)

    def random_extract(self, n: int, seed: int) -> tuple[DataFrame, DataFrame]:
        """The sampled sessions, and all their actions."""
        quotas = sampling.sample_quotas(sessions.sessions_per_hour(self.cohort), n)
        sample = sampling.sample_sessions(self.cohort, quotas, seed)
        rows = sample.select(
            "session_id",
            F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("start_time"),
            join_sorted(F.col("search_keywords")).alias("search_keywords"),
            join_sorted(F.col("click_category_ids")).alias("click_category_ids"),
        )
        # Sampled sessions are in the cohort, so whole rows of the log need not be shuffled to match them with it.
        return rows, sampling.sample_session_details(self.log, sample)

    def top_categories(self) -> DataFrame:
        return categories.top_categories(self.actions, TOP_K).drop("rank")

    def top_sessions(self) -> DataFrame:
        touches = categories.category_sessions(self.actions)
        return categories.top_sessions_per_category(touches, TOP_K, TOP_K).select("category_id", "session_id", "click_count")

    def reports(self, n: int, seed: int) -> dict[str, DataFrame]:
        """Rows of all session reports by table name."""
        sample, details = self.random_extract(n, seed)
        return {
            "session_aggr_stat": self.aggr_stat(),
            "session_random_extract": sample,
            "session_detail": details,
            "top10_category": self.top_categories(),
            "top10_session": self.top_sessions(),
        }


def _session_task(spark: SparkSession, data_dir: str, params: TaskParams) -> SessionTask:
    return SessionTask(task_actions(prepare(spark), data_dir, params), src.read_user_info(spark, data_dir), params)


def _area_top(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    counts = areas.area_product_clicks(areas.clicks_with_area(actions, src.read_city_area(spark, data_dir)))
    with_info = areas.product_clicks_with_info(counts, src.read_product_info(spark, data_dir))
    return areas.area_top_products(with_info, AREA_TOP_K).drop("rank")


def _append_all(tables: ReportTables, reports: dict[str, DataFrame], task_id: str) -> dict[str, DataFrame]:
    """Append each report to its own table, as concurrent Spark jobs."""
    append: Callable = inheritable_thread_target(tables.spark)(tables.append)
    with ThreadPoolExecutor(len(reports)) as pool:
        running = {name: pool.submit(append, name, rows, task_id) for name, rows in reports.items()}
        return {name: job.result() for name, job in running.items()}


def session_aggr_stat_report(
    spark: SparkSession, data_dir: str, params=DEFAULT_TASK, task_id=None, tables: ReportTables | None = None
) -> DataFrame:
    """Append the cohort's duration and depth shares as one tagged row."""
    rows = _session_task(spark, data_dir, params).aggr_stat()
    return (tables or ReportTables(spark)).append("session_aggr_stat", rows, task_id or new_task_id())


def session_random_extract_report(
    spark: SparkSession,
    data_dir: str,
    params=DEFAULT_TASK,
    n=SAMPLE_SIZE,
    seed=SAMPLE_SEED,
    task_id=None,
    tables: ReportTables | None = None,
) -> DataFrame:
    """Append the hour-stratified sample and, to ``session_detail``, its sessions' actions."""
    sample, details = _session_task(spark, data_dir, params).random_extract(n, seed)
    reports = {"session_random_extract": sample, "session_detail": details}
    return _append_all(tables or ReportTables(spark), reports, task_id or new_task_id())["session_random_extract"]


def top10_category_report(
    spark: SparkSession, data_dir: str, params=DEFAULT_TASK, task_id=None, tables: ReportTables | None = None
) -> DataFrame:
    """Append the cohort's ten most popular categories."""
    rows = _session_task(spark, data_dir, params).top_categories()
    return (tables or ReportTables(spark)).append("top10_category", rows, task_id or new_task_id())


def top10_session_report(
    spark: SparkSession, data_dir: str, params=DEFAULT_TASK, task_id=None, tables: ReportTables | None = None
) -> DataFrame:
    """Append, per top category, its ten most-clicking cohort sessions."""
    rows = _session_task(spark, data_dir, params).top_sessions()
    return (tables or ReportTables(spark)).append("top10_session", rows, task_id or new_task_id())


def page_convert_report(
    spark: SparkSession, data_dir: str, flow=TARGET_FLOW, task_id=None, tables: ReportTables | None = None
) -> DataFrame:
    """Append the target flow's packed conversion rates over the whole log."""
    packed = funnel.packed_page_conversion(typed_actions(spark, data_dir), flow)
    return (tables or ReportTables(spark)).append("page_convert", packed, task_id or new_task_id())


def area_top3_report(
    spark: SparkSession, data_dir: str, task_id=None, tables: ReportTables | None = None
) -> DataFrame:
    """Append the top three known products per area, ties kept."""
    top = _area_top(spark, data_dir, typed_actions(spark, data_dir))
    return (tables or ReportTables(spark)).append("area_top3", top, task_id or new_task_id())


def run_session_analysis(
    spark: SparkSession,
    data_dir: str,
    params: TaskParams = DEFAULT_TASK,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    tables: ReportTables | None = None,
) -> DataFrame:
    """Run all five session reports of one task over one cohort under one new task id.

    Returns one row per report with the number of rows appended for this task.
    """
    task_id = new_task_id()
    reports = _session_task(spark, data_dir, params).reports(n, seed)
    written = _append_all(tables or ReportTables(spark), reports, task_id)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(task_id).alias("task_id")
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def session_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_session_analysis(spark, data_dir)


def run_stored_task(
    spark: SparkSession,
    data_dir: str,
    stored_actions: str,
    params: TaskParams,
    tables: ReportTables,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> str:
    """Append every report of one task, computed from the stored action table; returns its task id.

    Only the date partitions of the task are read.  ``data_dir`` holds the dimensions.
    """
    actions = src.read_stored_actions(prepare(spark), stored_actions, params.start_date, params.end_date)
    reports = SessionTask(actions, src.read_user_info(spark, data_dir), params).reports(n, seed)
    reports["page_convert"] = funnel.packed_page_conversion(actions, params.target_page_flow)
    reports["area_top3"] = _area_top(spark, data_dir, actions)
    task_id = new_task_id()
    _append_all(tables, reports, task_id)
    return task_id


def run_weeks(
    spark: SparkSession,
    data_dir: str,
    stored_actions: str,
    params: TaskParams,
    tables: ReportTables,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Run every report for each seven days from the task's start date on; the last seven hold its end date.

    The other filters of ``params`` apply to each run.  Returns one row per run, read
    back from the report tables: sessions, first category, conversion rates and products.
    """
    runs = []
    start = params.start_date
    while start <= params.end_date:
        end = start + dt.timedelta(days=6)
        week = replace(params, start_date=start, end_date=end)
        task_id = run_stored_task(spark, data_dir, stored_actions, week, tables, n, seed)
        runs.append((start, end, task_id))
        start = end + dt.timedelta(days=1)
    ids = [task_id for _, _, task_id in runs]
    first = F.min(F.struct(-F.col("click_count"), -F.col("order_count"), -F.col("pay_count"), "category_id", "click_count"))
    top = tables.read("top10_category", ids).groupBy("task_id").agg(first.alias("top"))
    area = tables.read("area_top3", ids).groupBy("task_id").agg(F.count("*").alias("area_product_count"))
    return (
        spark.createDataFrame(runs, "start_date date, end_date date, task_id string")
        .join(tables.read("session_aggr_stat", ids).select("task_id", "session_count"), "task_id")
        .join(top, "task_id", "left")
        .join(tables.read("page_convert", ids), "task_id")
        .join(area, "task_id", "left")
        .select(
            "start_date",
            "end_date",
            "task_id",
            "session_count",
            F.col("top.category_id").alias("top_category_id"),
            F.col("top.click_count").alias("top_category_clicks"),
            "convert_rate",
            F.coalesce("area_product_count", F.lit(0)).alias("area_product_count"),
        )
    )


def weekly_task_history(
    spark: SparkSession,
    data_dir: str,
    params: TaskParams | None = None,
    tables: ReportTables | None = None,
    stored_actions: str | None = None,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Run all reports week by week over the typed action table at ``stored_actions``.

    Without one, the action log of ``data_dir`` is stored first.  Without ``params`` the weeks cover
    all log dates, for users aged 20 to 50.
    """
    if stored_actions is None:
        stored_actions = run_folder(spark, "user_visit_action")
        ingest_user_actions_to(spark, data_dir, stored_actions)
    if params is None:
        first, last = src.read_stored_actions(spark, stored_actions).agg(F.min("date"), F.max("date")).first()
        if first is None:
            return spark.createDataFrame([], WEEKLY_HISTORY)
        params = replace(DEFAULT_TASK, start_date=first, end_date=last)
    return run_weeks(spark, data_dir, stored_actions, params, tables or ReportTables(spark), n, seed)
