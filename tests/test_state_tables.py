"""Stored tables: what readers see after partial, later, replayed and failed writes; offset ranges."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import ads
from clickpulse.plans import ad_jobs
from clickpulse.sinks.stored import CountTable, StoredTable
from clickpulse.streaming.offsets import RANGES, unseen, with_offsets
from tests.conftest import as_bag

BY_DAY = {"date": None}


def _counts(spark, rows):
    return spark.createDataFrame(rows, schemas.AD_USER_CLICK_COUNT)


def _new_path() -> str:
    return tempfile.mkdtemp(prefix="stored-") + "/t"


def _files(path: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_replaced_days_leave_the_others_alone(spark):
    table = StoredTable(spark, _new_path(), schemas.AD_USER_CLICK_COUNT, BY_DAY)
    assert table.read().count() == 0
    table.append(_counts(spark, [("2024-03-01", 1, 1, 5), ("2024-03-02", 1, 1, 7)]), 0)
    second = _counts(spark, [("2024-03-02", 1, 1, 9), ("2024-03-02", 2, 1, 1)])
    table.replace(second, 1, within=table.touched(second))
    table.append(_counts(spark, [("2024-03-03", 3, 3, 3)]), 2)
    assert as_bag(table.read().collect()) == as_bag(
        [("2024-03-01", 1, 1, 5), ("2024-03-02", 1, 1, 9), ("2024-03-02", 2, 1, 1), ("2024-03-03", 3, 3, 3)]
    )
    assert as_bag(table.read(before=1).collect()) == as_bag([("2024-03-01", 1, 1, 5), ("2024-03-02", 1, 1, 7)])
    assert as_bag(table.read(before=2, within=["2024-03-02"]).collect()) == as_bag(
        [("2024-03-02", 1, 1, 9), ("2024-03-02", 2, 1, 1)]
    )
    # A replayed batch finds its version and changes nothing.
    before = _files(table.path)
    table.replace(second, 1, within=table.touched(second))
    assert table.read(within=["2024-03-02"]).count() == 2 and _files(table.path) == before
    assert table.versions() == [0, 1, 2]
    assert sorted(table.touched(table.read())) == [("2024-03-01",), ("2024-03-02",), ("2024-03-03",)]


def test_appended_versions_and_odd_partition_values(spark):
    table = StoredTable(spark, _new_path(), schemas.AD_BLACKLIST)
    table.append(spark.createDataFrame([(1, None)], schemas.AD_BLACKLIST), 0)
    table.append(spark.createDataFrame([(2, None)], schemas.AD_BLACKLIST), 3)
    table.append(spark.createDataFrame([(3, None)], schemas.AD_BLACKLIST), 2005)
    assert sorted(r.user_id for r in table.read().collect()) == [1, 2, 3]
    assert sorted(r.user_id for r in table.read(before=3).collect()) == [1]
    assert table.latest(before=3) == 0 and table.latest(before=2005) == 3 and table.has(3) and not table.has(1)
    named = StoredTable(spark, _new_path(), "name string, n bigint", {"name": None, "half": F.col("n") % 2})
    rows = [("a/b c=%1", 1), ("a/b c=%1", 2), (None, 3), ("ü", 4)]
    named.append(spark.createDataFrame(rows, "name string, n bigint"))
    assert as_bag(named.read().collect()) == as_bag(rows)
    assert as_bag(named.read(within=[("a/b c=%1", 0), (None,)]).collect()) == as_bag([("a/b c=%1", 2), (None, 3)])


def test_a_failed_write_leaves_the_table_and_readers_keep_their_files(spark):
    table = StoredTable(spark, _new_path(), schemas.AD_USER_CLICK_COUNT, BY_DAY)
    table.replace(_counts(spark, [("2024-03-01", 1, 1, 5)]))
    reader = table.read()
    broken = table.read().withColumn("click_count", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(broken)
    assert table.versions() == [0] and table.read().count() == 1
    table.replace(_counts(spark, [("2024-03-01", 1, 1, 6)]))
    assert [r.click_count for r in reader.collect()] == [5]
    assert [r.click_count for r in table.read().collect()] == [6]


def test_counts_add_only_their_batch_and_merge_now_and_then(spark):
    table = CountTable(spark, _new_path(), schemas.AD_USER_CLICK_COUNT, ads.USER_AD_KEY, BY_DAY, most_parts=3)
    table.append(_counts(spark, [("d0", 1, 1, 100), ("d0", 1, 1, 1), ("d1", 1, 1, 10)]), 0)
    quiet = {p.folder for p in table.parts() if p.values == ("d0",)}
    for version in range(1, 8):
        for _ in range(2):
            table.add(_counts(spark, [("d1", 1, 1, 1), ("d1", version, 2, 1)]), version)
        assert len([p for p in table.parts() if p.values == ("d1",)]) <= 3
    assert {p.folder for p in table.parts() if p.values == ("d0",)} == quiet
    expected = [("d0", 1, 1, 101), ("d1", 1, 1, 17)] + [("d1", k, 2, 1) for k in range(1, 8)]
    assert as_bag(table.read().collect()) == as_bag(expected)
    assert as_bag(table.read(before=2, within=["d1"]).collect()) == as_bag([("d1", 1, 1, 11), ("d1", 1, 2, 1)])


def test_merges_write_only_the_days_they_touch(spark):
    table = StoredTable(spark, _new_path(), "date string, ad_id bigint, click_count bigint", BY_DAY)
    rows = lambda x: spark.createDataFrame(x, table.schema)
    table.append(rows([("d1", 1, 5), ("d1", 2, 4), ("d2", 1, 9)]))
    untouched = {p.folder for p in table.parts() if p.values == ("d2",)}
    merged = ad_jobs.upsert_into(table, rows([("d1", 2, 7), ("d3", 1, 1)]), ["date", "ad_id"])
    assert as_bag(merged.collect()) == as_bag([("d1", 1, 5), ("d1", 2, 7), ("d2", 1, 9), ("d3", 1, 1)])
    replaced = ad_jobs.replace_groups_into(table, rows([("d1", 3, 3)]), ["date"])
    assert as_bag(replaced.collect()) == as_bag([("d1", 3, 3), ("d2", 1, 9), ("d3", 1, 1)])
    assert {p.folder for p in table.parts() if p.values == ("d2",)} == untouched


def test_offset_ranges_equal_a_set_of_offsets(spark):
    rng = random.Random(6)
    # Made-up deliveries of two bus partitions: gaps, repeats and offsets on both sides of a block's edge.
    offsets = [(p, o) for p in (0, 1) for o in [*range(65_500, 65_580), *range(200_000, 200_040)] if rng.random() < 0.9]
    rng.shuffle(offsets)
    ranges, taken = spark.createDataFrame([], RANGES), set()
    for at in range(0, len(offsets), 70):
        batch = offsets[at : at + 70] + rng.sample(offsets[: at + 70], 20)
        messages = spark.createDataFrame([(p, o, "text") for p, o in batch], "msg_partition int, msg_offset bigint, value string")
        fresh = unseen(messages, ranges)
        found = [(r.msg_partition, r.msg_offset) for r in fresh.collect()]
        assert len(found) == len(set(found)) and set(found) == set(batch) - taken
        taken |= set(batch)
        ranges = spark.createDataFrame(with_offsets(ranges, fresh).collect(), RANGES)
    kept = [(r.msg_partition, r.first, r.last) for r in ranges.collect()]
    assert sorted((p, o) for p, a, b in kept for o in range(a, b + 1)) == sorted(taken)
    gaps = sum((p, o) not in taken for p, o in {(p, o + 1) for p, o in taken})
    assert len(kept) == gaps
