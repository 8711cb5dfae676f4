"""Session summaries, the filtered cohort and its duration and depth reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import ratio_half_up

SUMMARY_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
    "search_keywords",
    "click_category_ids",
)
PROFILE_COLUMNS = ("age", "professional", "city", "sex")

# Duration buckets in seconds, both ends inclusive; 0 seconds is in none.
VISIT_LENGTH_BUCKETS = (
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
)
# Depth buckets in actions, both ends inclusive.
STEP_LENGTH_BUCKETS = (
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
)
# The log is summarized in at least this many parts, so that each task holds few of its rows.
SUMMARY_PARTS = 64


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """One row per session of typed actions.

    user_id is the smallest user id of the session; start/end are the earliest
    and latest readable times and visit_length their gap in whole seconds;
    step_length counts rows (repeats included); keywords and clicked
    categories are distinct and sorted.

    Collecting sets keeps a task's rows in memory until they are sorted by session.  So the
    rows are first dealt out by session and hour, in small parts whatever the size of the file
    splits; each part is aggregated, and the results are merged by session.  A long
    session spreads over the parts of its hours.
    """
    parts = max(SUMMARY_PARTS, int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        actions.repartition(parts, "session_id", F.date_trunc("hour", "action_time"))
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
            F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
        .withColumn("visit_length", F.unix_seconds("end_time") - F.unix_seconds("start_time"))
        .select(*SUMMARY_COLUMNS)
    )


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with the user's age, profession, city and sex; unknown users are dropped.

    Both sides are large, so this is a shuffle join on user_id.  A single heavy
    user (a crawler account) makes one join key hot; adaptive execution's skew
    join splits that partition, since the profile side has one row per key.
    """
    profiles = users.select("user_id", *PROFILE_COLUMNS)
    return sessions.join(profiles, "user_id", "inner").select(*SUMMARY_COLUMNS, *PROFILE_COLUMNS)


def age_between(start_age: int | None, end_age: int | None) -> Column | None:
    """Inclusive age range; None (no filter) unless both bounds are set."""
    if start_age is None or end_age is None:
        return None
    return F.coalesce(F.col("age").between(int(start_age), int(end_age)), F.lit(False))


def attributes_in(
    professionals: Sequence[str] | None, cities: Sequence[str] | None, sex: Sequence[str] | None
) -> Column | None:
    """Exact membership of each set attribute; a null attribute fails."""
    conds = [
        F.coalesce(F.col(name).isin(list(values)), F.lit(False))
        for name, values in (("professional", professionals), ("city", cities), ("sex", sex))
        if values is not None
    ]
    return _all(conds)


def interests_overlap(keywords: Sequence[str] | None, category_ids: Sequence[int] | None) -> Column | None:
    """Sessions sharing at least one whole keyword and one clicked category with the lists."""
    conds = []
    if keywords is not None:
        conds.append(_overlaps("search_keywords", F.array(*[F.lit(k) for k in keywords]).cast("array<string>")))
    if category_ids is not None:
        conds.append(
            _overlaps("click_category_ids", F.array(*[F.lit(int(c)) for c in category_ids]).cast("array<bigint>"))
        )
    return _all(conds)


def _overlaps(column: str, values: Column) -> Column:
    return F.coalesce(F.arrays_overlap(F.col(column), values), F.lit(False))


def _all(conds: list[Column]) -> Column | None:
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _keep(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def filter_sessions_by_age(sessions: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    return _keep(sessions, age_between(start_age, end_age))


def filter_sessions_by_attributes(
    sessions: DataFrame,
    professionals: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    sex: Sequence[str] | None = None,
) -> DataFrame:
    return _keep(sessions, attributes_in(professionals, cities, sex))


def filter_sessions_by_interests(
    sessions: DataFrame, keywords: Sequence[str] | None = None, category_ids: Sequence[int] | None = None
) -> DataFrame:
    return _keep(sessions, interests_overlap(keywords, category_ids))


def session_cohort(actions: DataFrame, users: DataFrame, params) -> DataFrame:
    """The filtered session set shared by all session reports.

    ``actions`` are typed actions already restricted to the task's log dates.
    Summaries are joined to profiles and every set filter is applied in one
    ``where``, so Catalyst can evaluate them together after the join.
    """
    enriched = enrich_sessions(summarize_sessions(actions), users)
    cond = _all(
        [
            c
            for c in (
                age_between(params.start_age, params.end_age),
                attributes_in(params.professionals, params.cities, params.sex),
                interests_overlap(params.keywords, params.category_ids),
            )
            if c is not None
        ]
    )
    return _keep(enriched, cond)


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Typed actions of the cohort's sessions (membership by session, repeats kept).

    Each task keeps its part of the session ids in a hash table and streams the actions past it,
    instead of sorting them: there are many actions to a session.
    """
    ids = cohort.select("session_id").hint("shuffle_hash")
    return actions.join(ids, "session_id", "left_semi").select(*actions.columns)


def _bucket_counts(sessions: DataFrame, measure: str, buckets) -> list[Column]:
    out = []
    for label, low, high in buckets:
        cond = F.col(measure) >= low if high is None else F.col(measure).between(low, high)
        out.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(label))
    return out


def _histogram(sessions: DataFrame, measure: str, buckets) -> DataFrame:
    """One aggregation pass, then one row per bucket (zero-filled by construction)."""
    counts = sessions.agg(*_bucket_counts(sessions, measure, buckets))
    pairs = ", ".join(f"'{label}', `{label}`" for label, _, _ in buckets)
    return counts.selectExpr(f"stack({len(buckets)}, {pairs}) as (bucket, session_count)")


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per duration bucket; 0-second and timeless sessions fall in none."""
    return _histogram(sessions, "visit_length", VISIT_LENGTH_BUCKETS)


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per depth bucket; every session falls in exactly one."""
    return _histogram(sessions, "step_length", STEP_LENGTH_BUCKETS)


def session_length_ratios(sessions: DataFrame) -> DataFrame:
    """One row: the session count and each bucket's share, rounded half-up to 2 places.

    A single global aggregation (partial counts per task, one tiny merge); an
    empty cohort gives count 0 and every share 0.0.
    """
    counts = sessions.agg(
        F.count(F.lit(1)).alias("session_count"),
        *_bucket_counts(sessions, "visit_length", [(f"v_{b[0]}", b[1], b[2]) for b in VISIT_LENGTH_BUCKETS]),
        *_bucket_counts(sessions, "step_length", [(f"s_{b[0]}", b[1], b[2]) for b in STEP_LENGTH_BUCKETS]),
    )
    total = F.col("session_count")
    return counts.select(
        total.alias("session_count"),
        *[
            ratio_half_up(F.col(f"v_{label}"), total, 2).alias(f"visit_length_{label}_ratio")
            for label, _, _ in VISIT_LENGTH_BUCKETS
        ],
        *[
            ratio_half_up(F.col(f"s_{label}"), total, 2).alias(f"step_length_{label}_ratio")
            for label, _, _ in STEP_LENGTH_BUCKETS
        ],
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC date and hour of their start; timeless sessions are not counted."""
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def approx_session_length_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start date: exact session count, approximate median and 90th percentile duration.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so no
    group's values are ever gathered; rank error is about 1/accuracy.
    """
    q = F.percentile_approx("visit_length", [0.5, 0.9], accuracy)
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("session_count"), q.alias("q"))
        .select(
            "date",
            "session_count",
            F.col("q")[0].cast("bigint").alias("p50_visit_length"),
            F.col("q")[1].cast("bigint").alias("p90_visit_length"),
        )
    )
