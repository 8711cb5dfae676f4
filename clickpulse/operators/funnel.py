"""Page-flow funnel: transitions between consecutive pages and one-hop conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import fixed_decimal_text


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(step, from_page, to_page)`` for each adjacent pair of the flow, step from 1."""
    flow = [int(p) for p in flow]
    if len(flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    return [(i + 1, a, b) for i, (a, b) in enumerate(zip(flow, flow[1:]))]


# Sessions are cut into chunks of this many seconds of action time before
# ordering, so one very long session is ordered by many tasks, not one.
CHUNK_SECONDS = 600


def action_walk(actions: DataFrame) -> DataFrame:
    """Each timed action with the next one of its session: ``next_page``, ``next_time`` and ``enters``.

    Rows are ordered by time, then page id; rows without a time or a session are left
    out.  ``enters`` marks a session's first row; its last has a null ``next_time``.
    To keep a hot session from landing in a single task, rows are ordered per (session,
    10-minute chunk).  Only the first and last row of each chunk are then ordered per
    session, which joins the chunks.  Both parts read the same shuffled rows.
    """
    keyed = actions.where(F.col("action_time").isNotNull() & F.col("session_id").isNotNull()).select(
        "session_id",
        "page_id",
        "action_time",
        F.floor(F.unix_seconds("action_time") / CHUNK_SECONDS).alias("chunk"),
    )
    in_chunk = Window.partitionBy("session_id", "chunk").orderBy("action_time", "page_id")
    placed = keyed.withColumns(
        {
            "next_page": F.lead("page_id").over(in_chunk),
            "next_time": F.lead("action_time").over(in_chunk),
            "place": F.row_number().over(in_chunk),
        }
    )
    columns = ["session_id", "page_id", "action_time", "next_page", "next_time", "enters"]
    inner = placed.where("place > 1 and next_time is not null").withColumn("enters", F.lit(False))
    in_session = Window.partitionBy("session_id").orderBy("chunk", "place")
    ends = F.col("next_time").isNull()
    edges = placed.where("place = 1 or next_time is null").select(
        "session_id",
        "page_id",
        "action_time",
        F.when(ends, F.lead("page_id").over(in_session)).otherwise(F.col("next_page")).alias("next_page"),
        F.when(ends, F.lead("action_time").over(in_session)).otherwise(F.col("next_time")).alias("next_time"),
        (F.row_number().over(in_session) == 1).alias("enters"),
    )
    return inner.select(columns).unionByName(edges)


def page_transitions(actions: DataFrame) -> DataFrame:
    """Each timed action's page paired with the next timed page of its session."""
    return action_walk(actions).where("next_page is not null").select(
        "session_id", F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page")
    )


def _is_pair(a: int, b: int, from_col: str = "from_page", to_col: str = "to_page") -> Column:
    return (F.col(from_col) == F.lit(a)) & (F.col(to_col) == F.lit(b))


def target_page_transitions(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Transitions equal to one of the flow's adjacent pairs (order matters).

    The pairs are literals, so this is a plain filter inside the scan's code
    generation rather than a join.
    """
    cond = None
    for _, a, b in flow_pairs(flow):
        c = _is_pair(a, b)
        cond = c if cond is None else cond | c
    return transitions.where(cond)


def _stack_steps(row: DataFrame, flow: Sequence[int], value_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn one wide row with per-step columns into one row per step."""
    pairs = flow_pairs(flow)
    parts = []
    for step, a, b in pairs:
        vals = ", ".join(f"`{c.format(step=step)}`" for c in value_cols)
        parts.append(f"{step}, cast({a} as bigint), cast({b} as bigint), {vals}")
    cols = ", ".join(["step", "from_page", "to_page", *names])
    return row.selectExpr(f"stack({len(pairs)}, {', '.join(parts)}) as ({cols})").withColumn(
        "step", F.col("step").cast("int")
    )


def _pair_count_columns(flow: Sequence[int]) -> list[Column]:
    return [
        F.count_if(F.coalesce(_is_pair(a, b), F.lit(False))).alias(f"pair_{step}") for step, a, b in flow_pairs(flow)
    ]


def page_pair_counts(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """One row per adjacent pair of the flow with its number of transitions (0 if none)."""
    row = transitions.agg(*_pair_count_columns(flow))
    return _stack_steps(row, flow, ["pair_{step}"], ["pair_count"])


def entry_page_views(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Action rows (not sessions) on the flow's first page."""
    first = int(flow[0])
    return actions.agg(F.count_if(F.col("page_id") == F.lit(first)).alias("entry_views"))


def _funnel_row(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Entry views and every pair count as one row, from one global aggregation.

    Transitions and entry-page actions are unioned and counted together, so the
    two measures meet without a join; both sides pre-aggregate per task.
    """
    pairs = page_transitions(actions).select("from_page", "to_page", F.lit(False).alias("entry"))
    entries = actions.select(
        F.lit(None).cast("bigint").alias("from_page"),
        F.lit(None).cast("bigint").alias("to_page"),
        (F.col("page_id") == F.lit(int(flow[0]))).alias("entry"),
    )
    return pairs.unionByName(entries).agg(
        F.count_if(F.coalesce(F.col("entry"), F.lit(False))).alias("entry_views"),
        *_pair_count_columns(flow),
    )


def _denominator(step: int) -> Column:
    return F.col("entry_views") if step == 1 else F.col(f"pair_{step - 1}")


def page_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Per step: pair count and its rate over the previous step (the entry views for step 1).

    Rates are unrounded doubles, may exceed 1, and are null over a zero count.
    """
    row = _funnel_row(actions, flow)
    rates = [
        F.when(_denominator(step) > 0, F.col(f"pair_{step}") / _denominator(step)).alias(f"rate_{step}")
        for step, _, _ in flow_pairs(flow)
    ]
    row = row.select("*", *rates)
    return _stack_steps(row, flow, ["pair_{step}", "rate_{step}"], ["pair_count", "rate"])


def packed_page_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """The flow's rates as one text ``from_to=rate|...`` in step order, 6 decimals half-up."""
    row = _funnel_row(actions, flow)
    entries = [
        F.concat(F.lit(f"{a}_{b}="), fixed_decimal_text(F.col(f"pair_{step}"), _denominator(step), 6))
        for step, a, b in flow_pairs(flow)
    ]
    return row.select(F.concat_ws("|", *entries).alias("convert_rate"))


def session_flow_reach(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Per session, how many leading steps of the flow it visits in order (``steps_reached``).

    A session reaches step ``i`` when it has timed actions on pages
    ``flow[0..i-1]`` at strictly increasing times.  Only actions on the flow's pages are
    shuffled, once, by session; the earliest match of each step is then a minimum over
    the session.
    """
    flow = [int(p) for p in flow]
    session = Window.partitionBy("session_id")
    matched = (
        actions.where(F.col("action_time").isNotNull() & F.col("page_id").isin(flow))
        .groupBy("session_id", "page_id", "action_time")
        .agg(F.lit(0).alias("steps_reached"))
        .withColumn("since", F.lit(None).cast("timestamp"))
    )
    for step, page in enumerate(flow):
        later = F.col("page_id") == F.lit(page)
        if step:
            later &= F.col("action_time") > F.col("since")
        matched = matched.withColumn("since", F.min(F.when(later, F.col("action_time"))).over(session)).withColumn(
            "steps_reached", F.col("steps_reached") + F.col("since").isNotNull().cast("int")
        )
    reached = matched.groupBy("session_id").agg(F.max("steps_reached").alias("steps_reached"))
    return reached.where("steps_reached > 0")


def session_funnel_by_hour(sessions: DataFrame, actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Per start date and hour, the sessions and the share of them reaching each flow step in order.

    ``sessions`` are session summaries (for the start time); one row per
    (date, hour, step).  Sessions without a readable start are not counted.
    """
    flow = [int(p) for p in flow]
    reach = session_flow_reach(actions, flow)
    per_session = (
        sessions.where(F.col("start_time").isNotNull())
        .select("session_id", F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"))
        .join(reach, "session_id", "left")
    )
    counts = per_session.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[
            F.count_if(F.coalesce(F.col("steps_reached") >= step, F.lit(False))).alias(f"reached_{step}")
            for step in range(1, len(flow) + 1)
        ],
    )
    pairs = ", ".join(f"{step}, cast({page} as bigint), `reached_{step}`" for step, page in enumerate(flow, start=1))
    long = counts.selectExpr("date", "hour", "sessions", f"stack({len(flow)}, {pairs}) as (step, page_id, reached_sessions)")
    return long.select(
        "date",
        "hour",
        F.col("step").cast("int").alias("step"),
        "page_id",
        "sessions",
        "reached_sessions",
        (F.col("reached_sessions") / F.col("sessions")).alias("reached_share"),
    )
