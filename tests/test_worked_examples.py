"""Small hand-worked inputs with results worked out by hand, including edge rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.functions.actions import normalize_actions
from clickpulse.functions.dimensions import with_product_status
from clickpulse.operators import areas, categories, funnel, sessions
from clickpulse.params import TaskParams
from clickpulse.sinks.tables import publish_view

# Made-up actions for the tests: one date, five sessions, user 9 has no profile.
ACTIONS = [
    ("s1", 1, "7:00:00", 1, "apple pie", -1, -1, None, None, 0),
    ("s1", 1, "7:00:02", 3, None, 11, 1, None, None, 0),
    ("s1", 1, "7:00:01", 2, "apple", -1, -1, None, None, 0),
    ("s1", 1, "7:00:03", 1, None, 1, 1, None, None, 0),
    ("s2", 2, "9:59:30", 1, None, 1, 2, None, None, 1),
    ("s2", 2, "10:00:00", 2, None, -1, -1, "1,11", None, 1),
    ("s2", 2, "10:00:01", 2, None, 11, 2, None, None, 2),
    ("s2", 2, "10:00:30", 3, None, -1, -1, None, "7", 2),
    ("s3", 2, "11:00:00", 5, None, -1, -1, "11", None, 9),
    ("s4", 3, "12:00:00", 1, None, 1, 3, None, None, 9),
    ("s5", 9, "13:00:00", 1, "tea", -1, -1, None, None, 9),
    ("s5", 9, "13:00:05", 2, "tea", -1, -1, None, None, 9),
]
USERS = [(1, "u1", "n1", 20, "p", "c", "male"), (2, "u2", "n2", 50, "p", "c", "female"), (3, "u3", "n3", 51, "p", "c", "male")]
PRODUCTS = [(1, "p1", '{"product_status": 1}'), (2, "p2", '{"product_status": 0}'), (3, "p3", '{"product_status": 0}')]
# Invented cities: one of tier A alone, two of one area, one of an area without a tier.
CITIES = [(0, "Northgate", "华北"), (1, "Eastport", "华东"), (2, "Eastfield", "华东"), (9, "Overseas", "海外")]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        ("2020-10-27", u, s, p, f"2020-10-27 {t}", kw, cc, cp, oc, None, pc, None, city)
        for s, u, t, p, kw, cc, cp, oc, pc, city in ACTIONS
    ]
    return spark.createDataFrame(rows, schemas.RAW_ACTIONS)


@pytest.fixture(scope="module")
def actions(raw):
    return normalize_actions(raw)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, schemas.USER_INFO)


TASK = TaskParams(start_date="2020-10-27", end_date="2020-10-27", start_age=20, end_age=50)


def test_session_summaries(actions):
    got = {r.session_id: r for r in sessions.summarize_sessions(actions).collect()}
    assert {k: (r.visit_length, r.step_length) for k, r in got.items()} == {
        "s1": (3, 4),
        "s2": (60, 4),
        "s3": (0, 1),
        "s4": (0, 1),
        "s5": (5, 2),
    }
    assert got["s1"].search_keywords == ["apple", "apple pie"]
    assert got["s1"].click_category_ids == [1, 11]
    assert got["s3"].search_keywords == [] and got["s3"].click_category_ids == []


def test_cohort_and_ratios(actions, users):
    cohort = sessions.session_cohort(actions, users, TASK)
    assert sorted(r.session_id for r in cohort.collect()) == ["s1", "s2", "s3"]
    row = sessions.session_length_ratios(cohort).collect()[0].asDict()
    assert row["session_count"] == 3
    nonzero = {k: v for k, v in row.items() if k != "session_count" and v != 0.0}
    assert nonzero == {
        "visit_length_1s_3s_ratio": 0.33,
        "visit_length_30s_60s_ratio": 0.33,
        "step_length_1_3_ratio": 0.33,
        "step_length_4_6_ratio": 0.67,
    }


def test_top_categories_and_sessions(actions, users):
    cohort = sessions.session_cohort(actions, users, TASK)
    cohort_actions = sessions.cohort_actions(actions, cohort)
    top = categories.top_categories(cohort_actions, 10)
    assert [tuple(r) for r in top.collect()] == [(1, 11, 2, 2, 0), (2, 1, 2, 1, 0), (3, 7, 0, 0, 1)]
    clicks = categories.top_category_clicks(cohort_actions, top)
    assert sorted((r.category_id, r.session_id) for r in clicks.collect()) == [(1, "s1"), (1, "s2"), (11, "s1"), (11, "s2")]
    ranked = categories.top_sessions_per_category(categories.category_sessions(cohort_actions), 10)
    assert sorted(tuple(r) for r in ranked.collect()) == [
        (1, 1, "s1", 1),
        (1, 2, "s2", 1),
        (11, 1, "s1", 1),
        (11, 2, "s2", 1),
    ]


def test_page_conversion_with_missing_pairs(actions):
    rows = funnel.page_conversion(actions, [1, 2, 3, 4, 5]).orderBy("step").collect()
    assert [r.pair_count for r in rows] == [3, 2, 0, 0]
    assert rows[0].rate == pytest.approx(0.6)
    assert rows[1].rate == pytest.approx(2 / 3)
    assert rows[2].rate == 0.0 and rows[3].rate is None
    packed = funnel.packed_page_conversion(actions, [1, 2, 3, 4, 5]).collect()[0].convert_rate
    assert packed == "1_2=0.600000|2_3=0.666667|3_4=0.000000|4_5=null"
    assert funnel.entry_page_views(actions, [1, 2]).collect()[0].entry_views == 5


def test_area_top_products(spark, actions):
    cities = spark.createDataFrame(CITIES, schemas.CITY_AREA)
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCT_INFO)
    counts = areas.area_product_clicks(areas.clicks_with_area(actions, cities))
    top = areas.area_top_products(areas.product_clicks_with_info(counts, products), 3)
    got = sorted((r.area, r.area_level, r.product_id, r.city_infos, r.click_count, r.product_status) for r in top.collect())
    assert got == sorted(
        [
            ("华北", "A", 1, "0:Northgate", 2, "Self"),
            ("华东", "A", 2, "1:Eastport,2:Eastfield", 2, "Third Party"),
            ("海外", "D", 3, "9:Overseas", 1, "Third Party"),
        ]
    )


def test_bucket_edges(spark):
    durations = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801, None]
    df = spark.createDataFrame([(f"s{i}", d, 1) for i, d in enumerate(durations)], "session_id string, visit_length long, step_length long")
    got = {r.bucket: r.session_count for r in sessions.visit_length_histogram(df).collect()}
    assert got == {
        "1s_3s": 2,
        "4s_6s": 2,
        "7s_9s": 2,
        "10s_30s": 2,
        "30s_60s": 2,
        "1m_3m": 2,
        "3m_10m": 2,
        "10m_30m": 2,
        "30m": 1,
    }
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    df = spark.createDataFrame([(f"s{i}", 0, s) for i, s in enumerate(steps)], "session_id string, visit_length long, step_length long")
    got = {r.bucket: r.session_count for r in sessions.step_length_histogram(df).collect()}
    assert got == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}
    assert sum(got.values()) == len(steps)


def test_half_up_share_and_empty_cohort(spark):
    rows = [(f"s{i}", 2 if i < 29 else 0, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "session_id string, visit_length long, step_length long")
    assert sessions.session_length_ratios(df).collect()[0].visit_length_1s_3s_ratio == 0.15
    empty = sessions.session_length_ratios(df.limit(0)).collect()[0]
    assert empty.session_count == 0 and all(v == 0.0 for k, v in empty.asDict().items() if k != "session_count")


def test_normalize_odd_values(spark):
    # Made-up raw rows with padded, repeated, empty and unreadable values.
    rows = [
        ("2024-03-01", 1, "a", 1, "2024-03-01 07:05:45", "", -1, None, "5, 5,", " 7 ", "", "x, 9", 1),
        ("2024-03-01", 1, "a", 1, "2024-03-01T07:05:45Z", "  台灯 ", None, -1, None, None, ",", None, None),
        ("2024-03-01", 1, "a", 1, "N/A", "Lamp", 0, 0, "0", None, None, None, 999),
    ]
    got = normalize_actions(spark.createDataFrame(rows, schemas.RAW_ACTIONS)).collect()
    assert got[0].action_time == dt.datetime(2024, 3, 1, 7, 5, 45)
    assert got[0].search_keyword is None and got[0].click_category_id is None
    assert got[0].order_category_ids == [5, 5] and got[0].order_product_ids == [7]
    assert got[0].pay_category_ids is None and got[0].pay_product_ids == [9]
    assert got[1].action_time is None and got[1].search_keyword == "  台灯 "
    assert got[1].pay_category_ids is None and got[1].click_product_id is None
    assert got[2].action_time is None and got[2].click_category_id == 0 and got[2].order_category_ids == [0]


def test_product_status_variants(spark):
    # Made-up extra-information texts, from well-formed to broken.
    texts = [
        ('{"product_status": 1}', "Self"),
        ('{"product_status": "1"}', "Self"),
        ('{"product_status":1,"warehouse":"w1","tags":["a"]}', "Self"),
        ('{"product_status": 0}', "Third Party"),
        ('{"product_status": 2}', "Third Party"),
        ('{"brand_tier": "b"}', "Third Party"),
        ("{product_status: 1", "Third Party"),
        ("", "Third Party"),
        (None, "Third Party"),
    ]
    df = spark.createDataFrame([(i, "p", t) for i, (t, _) in enumerate(texts)], schemas.PRODUCT_INFO)
    got = [r.product_status for r in with_product_status(df).orderBy("product_id").collect()]
    assert got == [want for _, want in texts]


def test_filters_are_exact(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 20, "teacher", "桐城", "female", ["desk lamp"], [0]),
            ("b", 2, 50, "teacher ", "桐城", "female", ["  desk lamp "], [17]),
            ("c", 3, None, "engineer", "梅城", "FEMALE", ["DESK LAMP", "umbrella"], [42]),
            ("d", 4, 51, None, None, None, ["desk"], []),
        ],
        "session_id string, user_id long, age int, professional string, city string, sex string,"
        " search_keywords array<string>, click_category_ids array<long>",
    )

    def ids(d):
        return sorted(r.session_id for r in d.collect())

    assert ids(sessions.filter_sessions_by_age(df, 20, 50)) == ["a", "b"]
    assert ids(sessions.filter_sessions_by_age(df, 20, None)) == ["a", "b", "c", "d"]
    assert ids(sessions.filter_sessions_by_attributes(df, ["teacher", "engineer"], ["桐城", "梅城"], ["female"])) == ["a"]
    assert ids(sessions.filter_sessions_by_interests(df, ["desk lamp", "umbrella"], [0, 17, 42])) == ["a", "c"]
    assert ids(sessions.filter_sessions_by_interests(df, None, None)) == ["a", "b", "c", "d"]


def test_category_kinds_are_independent(spark):
    rows = [("2024-03-01", 1, "a", 1, "2024-03-01 1:00:00", None, 5, 1, "5,5,6", None, "6", None, 1)]
    actions = normalize_actions(spark.createDataFrame(rows, schemas.RAW_ACTIONS))
    got = sorted(tuple(r) for r in categories.category_counts(actions).collect())
    assert got == [(5, 1, 2, 0), (6, 0, 1, 1)]
    assert sorted(r.category_id for r in categories.active_categories(actions).collect()) == [5, 6]
    kinds = sorted(tuple(r) for r in categories.category_events(actions).collect())
    assert kinds == [(5, "click"), (5, "order"), (5, "order"), (6, "order"), (6, "pay")]


def test_session_across_midnight_counts_at_start_hour(spark, users):
    rows = [
        ("2024-03-01", 1, "m", 1, "2024-03-01 23:59:50", None, None, None, None, None, None, None, 1),
        ("2024-03-02", 1, "m", 2, "2024-03-02 0:00:10", None, None, None, None, None, None, None, 1),
    ]
    actions = normalize_actions(spark.createDataFrame(rows, schemas.RAW_ACTIONS))
    s = sessions.summarize_sessions(actions)
    assert s.collect()[0].visit_length == 20
    hourly = sessions.sessions_per_hour(s).collect()
    assert [(r.date, r.hour, r.session_count) for r in hourly] == [(dt.date(2024, 3, 1), 23, 1)]


def test_transitions_across_chunks_equal_plain_lead(spark):
    rnd = random.Random(7)
    rows = []
    # Made-up long sessions: actions hours apart, empty chunks, equal times on chunk edges.
    for s in range(5):
        t = 0
        for _ in range(200):
            t += rnd.choice([0, 1, 59, 599, 600, 601, 3600, 7200])
            hh, rest = divmod(t, 3600)
            day, hh = divmod(hh, 24)
            mm, ss = divmod(rest, 60)
            rows.append(
                ("2024-03-01", 1, f"s{s}", rnd.randint(1, 8), f"2024-03-{1 + day:02d} {hh}:{mm:02d}:{ss:02d}",
                 None, None, None, None, None, None, None, 1)
            )
    actions = normalize_actions(spark.createDataFrame(rows, schemas.RAW_ACTIONS))
    got = sorted(tuple(r) for r in funnel.page_transitions(actions).collect())
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    plain = (
        actions.select("session_id", F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("to_page"))
        .where(F.col("to_page").isNotNull())
    )
    assert got == sorted(tuple(r) for r in plain.collect())
    assert len(got) == len(rows) - 5


def test_published_view_answers_sql(spark, actions):
    publish_view(sessions.summarize_sessions(actions), "session_summary_view")
    got = spark.sql("select session_id from session_summary_view where step_length = 4 order by 1").collect()
    assert [r.session_id for r in got] == ["s1", "s2"]


def test_session_flow_reach_matches_in_order_scan(spark):
    rnd = random.Random(11)
    flow = [1, 2, 3, 4]
    rows, want = [], {}
    # Made-up sessions: random pages, equal times, repeats and pages out of order.
    for s in range(40):
        pages = [(rnd.randint(0, 12), rnd.randint(1, 5)) for _ in range(rnd.randint(1, 12))]
        for sec, page in pages:
            rows.append(("2024-03-01", 1, f"s{s}", page, f"2024-03-01 9:00:{sec:02d}",
                         None, None, None, None, None, None, None, 1))
        # Greedy earliest match: step k needs its page strictly after step k-1's time.
        reached, last = 0, -1
        for page in flow:
            times = [sec for sec, p in pages if p == page and sec > last]
            if not times:
                break
            reached, last = reached + 1, min(times)
        if reached:
            want[f"s{s}"] = reached
    actions = normalize_actions(spark.createDataFrame(rows, schemas.RAW_ACTIONS))
    got = {r.session_id: r.steps_reached for r in funnel.session_flow_reach(actions, flow).collect()}
    assert got == want


def test_product_status_needs_one_whole_json_object(spark):
    texts = ['{"product_status": 1}', "{'product_status': 1}", '{"product_status": 1} junk', '{"product_status": 1}, 2', ' {"product_status": "1"} ']
    products = spark.createDataFrame([(k, "p", t) for k, t in enumerate(texts)], schemas.PRODUCT_INFO)
    got = [r.product_status for r in with_product_status(products).orderBy("product_id").collect()]
    assert got == ["Self", "Third Party", "Third Party", "Third Party", "Self"]
