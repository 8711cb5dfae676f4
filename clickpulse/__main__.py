"""Command-line runner: ``python -m clickpulse <command> ...`` (or through ``spark-submit``).

Commands:

* ``run JOB --data DIR [--out PATH] [--target PATH]`` runs one batch job of ``clickpulse.plans``
  (for example ``top_categories`` or ``area_top_products``) and shows or writes
  its rows.  Jobs that store a table (``ingest_user_actions``, ``load_user_info``,
  ``merge_user_ad_counts``, ``append_blacklist``) keep it at ``--target``, for later runs and other applications.
* ``session-analysis --data DIR --reports DIR --start-date D --end-date D [filters]``
  appends all five session reports of one task, under one task id, to the report tables
  in the ``--reports`` folder; with ``--weekly`` it appends every report for each seven days of
  the task, from the table that ``ingest_user_actions`` stored at ``--stored-actions``.
* ``report JOB --data DIR --reports DIR [--flow PAGES] [filters]`` appends one report, for example
  ``page_convert_report`` or ``area_top3_report``.
* ``ad-stream --state DIR (--kafka-servers S --topic T | --messages PATH)``
  starts the ad-click stream job with its 5-second trigger (``--once`` drains
  what is there and stops); ``--data`` seeds the blacklist and stored counts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import functions as F

from clickpulse.params import TaskParams
from clickpulse.plans import (
    action_jobs,
    ad_jobs,
    area_jobs,
    behaviour_jobs,
    category_jobs,
    funnel_jobs,
    report_jobs,
    session_jobs,
)
from clickpulse.session import build_session

JOB_MODULES = (action_jobs, session_jobs, category_jobs, funnel_jobs, area_jobs, ad_jobs, behaviour_jobs)


def _find_job(name: str, modules=JOB_MODULES):
    for module in modules:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _list(text: str | None, cast=str):
    return None if text is None else tuple(cast(x) for x in text.split(",") if x != "")


def _given(job, name: str, **options) -> dict:
    """The options that were set; an error if ``job`` does not take one of them."""
    given = {k: v for k, v in options.items() if v is not None}
    if unknown := set(given) - set(inspect.signature(job).parameters):
        raise SystemExit(f"{name!r} takes no {', '.join(sorted(unknown))}")
    return given


def _run_job(spark, args) -> None:
    job = _find_job(args.job)
    df = job(spark, args.data, **_given(job, args.job, target=args.target))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


def _report_tables(spark, args) -> report_jobs.ReportTables:
    return report_jobs.ReportTables(spark, args.reports, {"url": args.jdbc_url} if args.jdbc_url else None)


def _task(args) -> TaskParams:
    """The task of the command line; filters that are not set let every session pass."""
    flow = _list(args.flow, int)
    return TaskParams(
        start_date=args.start_date,
        end_date=args.end_date,
        start_age=args.start_age,
        end_age=args.end_age,
        professionals=_list(args.professionals),
        cities=_list(args.cities),
        sex=_list(args.sex),
        keywords=_list(args.keywords),
        category_ids=_list(args.category_ids, int),
        **({} if flow is None else {"target_page_flow": flow}),
    )


def _report(spark, args) -> None:
    if not args.job.endswith("_report"):
        raise SystemExit(f"{args.job!r} is no report")
    job = _find_job(args.job, (report_jobs,))
    filters = (args.start_date, args.end_date, args.start_age, args.end_age, args.professionals, args.cities, args.sex, args.keywords, args.category_ids)
    if any(f is not None for f in filters) and not (args.start_date and args.end_date):
        raise SystemExit("filters need --start-date and --end-date")
    options = _given(
        job, args.job, params=_task(args) if args.start_date else None, flow=_list(args.flow, int), n=args.sample_size, seed=args.seed
    )
    job(spark, args.data, tables=_report_tables(spark, args), **options).show(truncate=False)


def _session_analysis(spark, args) -> None:
    if not (args.start_date and args.end_date):
        raise SystemExit("session-analysis needs --start-date and --end-date")
    task, tables = _task(args), _report_tables(spark, args)
    if args.weekly:
        job, stored = report_jobs.weekly_task_history, args.stored_actions
    else:
        job, stored = report_jobs.run_session_analysis, None
    options = _given(job, args.command, stored_actions=stored, n=args.sample_size, seed=args.seed)
    job(spark, args.data, task, tables=tables, **options).show(truncate=False)


def _ad_stream(spark, args) -> None:
    from clickpulse.operators import ads
    from clickpulse.sources import tables as src
    from clickpulse.streaming import ad_streams
    from clickpulse.streaming.source import read_ad_stream

    tables = ad_streams.AdTables(spark, f"{args.state}/tables")
    if args.data:
        starting = ads.read_blacklist(src.read_ad_blacklist(spark, args.data)).select(
            "user_id", F.lit(None).cast("timestamp").alias("listed_batch")
        )
        tables.seed(tables.blacklist, starting)
        tables.seed(tables.counts, src.read_ad_user_click_count(spark, args.data))
    kafka = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic} if args.kafka_servers else None
    messages = read_ad_stream(spark, args.messages, kafka_options=kafka)
    trigger = {"availableNow": True} if args.once else None
    query = ad_streams.start_ad_stream_job(messages, tables, f"{args.state}/checkpoint", args.threshold, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse", description="Clickstream analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the rows as Parquet here instead of showing them")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--target", help="where a job that stores a table keeps it")

    sa = sub.add_parser("session-analysis", help="run the five session reports of one task")
    sa.add_argument("--weekly", action="store_true", help="run every report for each seven days of the task")
    sa.add_argument("--stored-actions", help="action table that ingest_user_actions has stored, for --weekly")

    rp = sub.add_parser("report", help="append one report to its table")
    rp.add_argument("job")
    for command in (sa, rp):
        command.add_argument("--data", required=True)
        command.add_argument("--reports", required=True, help="folder of the report tables")
        command.add_argument("--jdbc-url", help="database that the rows are also appended to")
        command.add_argument("--start-date")
        command.add_argument("--end-date")
        command.add_argument("--start-age", type=int)
        command.add_argument("--end-age", type=int)
        for name in ("professionals", "cities", "sex", "keywords", "category-ids"):
            command.add_argument(f"--{name}", help="comma list")
        command.add_argument("--flow", help="comma list of the target flow's pages")
        command.add_argument("--sample-size", dest="sample_size", type=int)
        command.add_argument("--seed", type=int)

    st = sub.add_parser("ad-stream", help="run the ad-click stream job")
    st.add_argument("--state", required=True, help="shared folder for state tables and checkpoint")
    st.add_argument("--data", help="folder with ad_blacklist and ad_user_click_count to start from")
    st.add_argument("--kafka-servers")
    st.add_argument("--topic")
    st.add_argument("--messages", help="folder of Parquet message files instead of Kafka")
    st.add_argument("--threshold", type=int, default=ad_jobs.BLACKLIST_THRESHOLD)
    st.add_argument("--once", action="store_true", help="process what is available, then stop")

    args = parser.parse_args(argv)
    spark = build_session()
    commands = {"run": _run_job, "report": _report, "session-analysis": _session_analysis, "ad-stream": _ad_stream}
    commands[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
