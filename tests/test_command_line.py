"""The command line: own page flows, task filters and tables that several runs share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.__main__ import main
from clickpulse.params import TaskParams
from clickpulse.plans import action_jobs, funnel_jobs, report_jobs
from clickpulse.sinks.stored import StoredTable
from clickpulse import schemas
from tests.conftest import as_bag


def test_a_report_over_an_own_page_flow(spark, sf_small, tmp_path):
    common = ["--data", sf_small, "--reports", str(tmp_path)]
    main(["report", "page_convert_report", *common, "--flow", "2,3,5"])
    stored = spark.read.parquet(f"{tmp_path}/page_convert").drop("task_id")
    assert as_bag(stored.collect()) == as_bag(funnel_jobs.packed_page_conversion(spark, sf_small, (2, 3, 5)).collect())
    with pytest.raises(SystemExit, match="takes no flow"):
        main(["report", "area_top3_report", *common, "--flow", "1,2"])
    with pytest.raises(SystemExit, match="start-date"):
        main(["report", "top10_category_report", *common, "--start-age", "20"])


def test_a_report_with_task_filters(spark, sf_small, tmp_path):
    filters = ["--start-date", "2024-03-02", "--end-date", "2024-03-09", "--sex", "male"]
    main(["report", "session_aggr_stat_report", "--data", sf_small, "--reports", str(tmp_path), *filters])
    task = TaskParams("2024-03-02", "2024-03-09", sex=("male",))
    stored = spark.read.parquet(f"{tmp_path}/session_aggr_stat").drop("task_id")
    assert as_bag(stored.collect()) == as_bag(report_jobs.session_aggr_stat_report(spark, sf_small, task).drop("task_id").collect())


def test_profiles_are_replaced_in_a_table_that_runs_share(spark, sf_small, odd_dir, tmp_path):
    target = str(tmp_path / "profiles")
    for data in (odd_dir, sf_small):
        main(["run", "load_user_info", "--data", data, "--target", target, "--show", "1"])
    shared = StoredTable(spark, target, schemas.USER_INFO)
    assert shared.versions() == [0, 1]
    assert shared.read().agg(F.count("*")).first()[0] == spark.read.parquet(f"{sf_small}/user_info.parquet").count()
    assert as_bag(shared.read().collect()) == as_bag(action_jobs.load_user_info(spark, sf_small).collect())
