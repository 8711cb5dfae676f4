"""Shards keep the training order of the mix."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.llm import sharding


def test_slots_follow_the_order_of_the_files(spark, tmp_path):
    # Every document is taken twice, a full pass apart.
    mix = spark.range(0, 600, 1, 3).select((F.col("id") % 300).alias("doc_id"), F.lit("x").alias("text"), F.col("id").alias("position"))
    mix.write.parquet(str(tmp_path / "mix"))
    found = sharding.assign_shards_in_order(spark.read.parquet(str(tmp_path / "mix")), shards=4)
    assert found.columns == ["doc_id", "text", "position", "shard", "slot"]
    shards = {}
    for r in found.collect():
        shards.setdefault(r.shard, []).append((r.slot, r.position))
    assert sorted(p for rows in shards.values() for _, p in rows) == list(range(600))
    for rows in shards.values():
        rows.sort()
        assert [slot for slot, _ in rows] == list(range(150))
        assert [p for _, p in rows] == sorted(p for _, p in rows)
