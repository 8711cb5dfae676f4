"""Visitor behaviour and log audit, worked out by hand on a few made-up actions."""

from __future__ import annotations

import datetime as dt

import pytest

from clickpulse.operators.audit import action_log_audit
from clickpulse.operators.behaviour import (
    also_bought_products,
    cohort_retention_by_week,
    page_engagement,
    search_term_results,
)

ACTION = """session_id string, page_id long, action_time timestamp, search_keyword string, click_category_id long,
pay_category_ids array<long>"""


def at(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 10, minute, second)


def actions(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (6 - len(row))) for row in rows], ACTION)


def test_page_engagement(spark):
    made = actions(
        spark,
        [("a", 1, at(0)), ("a", 2, at(0, 30)), ("a", 1, at(25)), ("b", 1, at(5)), ("c", 2, at(1)), ("c", 3, at(2)), ("c", 9, None)],
    )
    found = {r.page_id: r.asDict() for r in page_engagement(made).collect()}
    names = ("view_count", "session_count", "entry_count", "exit_count", "bounce_count", "exit_rate", "avg_seconds")
    assert {page: tuple(r[n] for n in names) for page, r in found.items()} == {
        # Page 1: entered and left in a, and the only page of b.  Page 2: 24.5 minutes in a, one in c.
        1: (3, 2, 2, 2, 1, pytest.approx(2 / 3), 30.0),
        2: (2, 2, 1, 0, 0, 0.0, (1470 + 60) / 2),
        3: (1, 1, 0, 1, 0, 1.0, None),
    }


def test_search_term_results(spark):
    made = actions(
        spark,
        [
            ("a", 1, at(5), " Tea　"), ("a", 1, at(6), "tea"), ("a", 1, at(7), None, 3),
            # b clicks before it searches, and pays in the second in which it does.
            ("b", 1, at(1), None, 3), ("b", 1, at(2), "TEA"), ("b", 1, at(2), None, None, [4]),
            ("c", 1, at(1), "  "), ("c", 1, None, "tea"), ("c", 1, at(3), "cup"),
        ],
    )
    found = {r.term: (r.search_count, r.session_count, r.clicked_sessions, r.paid_sessions, r.paid_rate) for r in search_term_results(made, made).collect()}
    assert found == {"tea": (3, 2, 1, 1, 0.5), "cup": (1, 1, 0, 0, 0.0)}


def test_cohort_retention_by_week(spark):
    day = lambda d: dt.datetime(2024, 3, d, 12)
    # Weeks start on 4, 11 and 18 March.  User 9 has no profile.
    seen = [(1, day(4)), (1, day(10)), (1, day(18)), (2, day(5)), (2, day(11)), (3, day(12)), (9, day(25)), (1, None)]
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    found = cohort_retention_by_week(spark.createDataFrame(seen, "user_id long, action_time timestamp"), users).collect()
    assert sorted((r.cohort_week.day, r.activity_week.day, r.weeks_later, r.cohort_users, r.retained_users, r.retention) for r in found) == [
        (4, 11, 1, 2, 1, 0.5),
        (4, 18, 2, 2, 1, 0.5),
        (11, 18, 1, 1, 0, 0.0),
    ]


def test_also_bought_products(spark):
    # Baskets {1, 2, 3}, {1, 2} and {3}; product 8 is not in the catalogue.
    paid = [("a", [1, 2, 2]), ("a", [3]), ("b", [2, 1, 8]), ("c", [3]), ("d", None)]
    products = spark.createDataFrame([(k, f"p{k}") for k in range(1, 6)], "product_id long, product_name string")
    found = also_bought_products(spark.createDataFrame(paid, "session_id string, pay_product_ids array<long>"), products, k=1)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, "p2", 2, 1.0, pytest.approx(1.5)),
        (2, 1, 1, "p1", 2, 1.0, pytest.approx(1.5)),
        (3, 1, 1, "p1", 1, 0.5, pytest.approx(0.75)),
    ]


def test_action_log_audit(spark):
    one = ("2024-03-01", 1, "a", "2024-03-01 9:00:00", 5, 0)
    raw = [
        one, one,  # delivered twice
        ("2024-03-01", 2, "a", "N/A", -1, None),  # a second user in session a, and no time
        ("2024-03-02", 1, "a", "2024-03-01 23:59:59", 6, 77),  # filed a day late; unknown product and city
        ("2024-03-02", 3, "b", "2024-03-02 1:00:00", None, 0),  # a user without a profile
    ]
    schema = "date string, user_id long, session_id string, action_time string, click_product_id long, city_id long"
    keys = lambda name, *known: spark.createDataFrame([(k,) for k in known], f"{name} long")
    found = action_log_audit(spark.createDataFrame(raw, schema), keys("user_id", 1, 2), keys("product_id", 5), keys("city_id", 0))
    assert {tuple(r) for r in found.collect()} == {
        ("2024-03-01", 3, 1, 1, 0, 0, 0, 0, 3),
        ("2024-03-02", 2, 0, 0, 1, 1, 1, 1, 1),
    }
