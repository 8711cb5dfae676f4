"""Chance that a visitor pays soon, learned from the action log."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["sessions", "recent_sessions", "paying_sessions"]


def visitor_features(actions: DataFrame, until: dt.datetime, days: int) -> DataFrame:
    """Per user with an action before ``until``: logarithms of the sessions, recent ones and paying ones."""
    recent = F.col("action_time") >= F.lit(until - dt.timedelta(days=days))
    visits = (
        actions.where(F.col("action_time") < F.lit(until))
        .groupBy("user_id", "session_id")
        .agg(F.max(recent).alias("recent"), F.max(F.col("pay_category_ids").isNotNull()).alias("paid"))
    )
    return visits.groupBy("user_id").agg(
        F.log1p(F.count("*")).alias("sessions"),
        F.log1p(F.count_if("recent")).alias("recent_sessions"),
        F.log1p(F.count_if("paid")).alias("paying_sessions"),
    )


def purchase_forecast(actions: DataFrame, cutoff: dt.datetime, days: int = 7) -> DataFrame:
    """``score`` from 0 to 1 that each visitor seen before ``cutoff`` pays in the ``days`` after it.

    A logistic regression learns from the ``days`` before the cutoff who of the visitors
    known by then paid.  Nothing at or after the cutoff is read.  Where no visitor was
    known by then, every score is 0.
    """
    actions = actions.where(F.col("action_time") < F.lit(cutoff)).select(
        "user_id", "session_id", "action_time", "pay_category_ids"
    )
    start = cutoff - dt.timedelta(days=days)
    payers = actions.where((F.col("action_time") >= F.lit(start)) & F.col("pay_category_ids").isNotNull())
    payers = payers.select("user_id").distinct().withColumn("label", F.lit(1.0))
    known = visitor_features(actions, start, days).join(payers, "user_id", "left").fillna(0.0, ["label"])
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    visitors = vector.transform(visitor_features(actions, cutoff, days))
    examples = vector.transform(known)
    if examples.isEmpty():
        return visitors.select("user_id", F.lit(0.0).alias("score"))
    model = LogisticRegression(regParam=0.01).fit(examples)
    return model.transform(visitors).select("user_id", vector_to_array("probability")[1].alias("score"))
