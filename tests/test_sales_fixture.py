"""Sales analyses on a small hand-built extract with ties, two addresses and a
customer without lines; expected answers are worked out by hand."""

from __future__ import annotations

import pytest

from ledgerline.plans import sales
from ledgerline.sources.schemas import SALES_RAW

# Made-up extract: customer A has two address rows, B has one order of two lines,
# C and D tie at 70, F appears only as a customer without lines of its own.
LINES = [
    (1, "o1", "A", 100.0, "Pune"),
    (2, "o2", "A", 100.0, "Mumbai"),
    (3, "o3", "B", 90.0, "Goa"),
    (4, "o3", "B", 30.0, "Goa"),
    (5, "o4", "C", 70.0, "Goa"),
    (6, "o5", "D", 70.0, "Goa"),
    (7, "o6", "E", 10.0, "Goa"),
]


def _raw(spark):
    rows = [
        (rid, oid, "2024-08-01", "2024-08-03", "Standard", cid, f"Name {cid}", "Consumer", "IN", city, "MH",
         "01234", "West", "P1", "Tech", "Phones", "Phone", s, 1, 0.0, 1.0)
        for rid, oid, cid, s, city in LINES
    ]
    rows.append(rows[0])  # the same line loaded twice
    return spark.createDataFrame(rows, SALES_RAW)


@pytest.fixture()
def frames(spark):
    raw = _raw(spark)
    return sales.normalize_orders_of(raw), sales.customer_names_of(raw)


def test_lines_above_average(frames):
    lines, _ = frames
    rows = sales.lines_above_average_of(lines).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 5, 6]
    assert {r.avg_sales for r in rows} == {67.14}


def test_customer_max_lines_keeps_ties(frames):
    rows = sales.customer_max_lines_of(*frames).collect()
    assert sorted((r.customer_id, r.order_id) for r in rows if r.customer_id == "A") == [("A", "o1"), ("A", "o2")]
    assert sorted(r.order_id for r in rows) == ["o1", "o2", "o3", "o4", "o5", "o6"]


def test_totals_do_not_fan_out_over_addresses(frames):
    got = {r.customer_id: r.total_sales for r in sales.customer_totals_of(*frames).collect()}
    assert got == {"A": 200.0, "B": 120.0, "C": 70.0, "D": 70.0, "E": 10.0}


def test_two_baselines(frames):
    line_avg = {r.customer_id for r in sales.customers_above_line_average_of(*frames).collect()}
    cust_avg = {r.customer_id for r in sales.customers_above_average_of(*frames).collect()}
    assert line_avg == {"A", "B", "C", "D"}
    assert cust_avg == {"A", "B"}


def test_ranks_and_line_numbers(frames):
    ranks = {r.customer_id: r.sales_rank for r in sales.customer_rank_of(*frames).collect()}
    assert ranks == {"A": 1, "B": 2, "C": 3, "D": 3, "E": 5}
    board = sales.sales_leaderboard_of(*frames).collect()
    assert [r.sales_rank for r in board] == [1, 2, 3, 3, 5]
    lines, names = frames
    numbers = {(r.order_id, r.sales): r.order_rank for r in sales.customer_line_numbers_of(lines, names).collect()}
    assert numbers == {("o1", 100.0): 1, ("o2", 100.0): 2, ("o3", 90.0): 1, ("o3", 30.0): 2,
                       ("o4", 70.0): 1, ("o5", 70.0): 1, ("o6", 10.0): 1}


def test_top_ranked_keeps_ties_and_top_k_cuts_them(spark, frames):
    assert sorted(r.customer_id for r in sales.top_ranked_customers_of(*frames, k=3).collect()) == ["A", "B", "C", "D"]
    top = sales._named_totals_sorted(*frames, ascending=False, k=2).collect()
    bottom = sales._named_totals_sorted(*frames, ascending=True, k=2).collect()
    assert [r.customer_id for r in top] == ["A", "B"]
    assert [r.customer_id for r in bottom] == ["E", "C"]


def test_single_line_customers_and_max_value(frames):
    assert [r.customer_id for r in sales.single_order_customers_of(*frames).collect()] == ["C", "D", "E"]
    got = {r.customer_id: r.highest_order_value for r in sales.customer_max_value_of(*frames).collect()}
    assert got == {"A": 100.0, "B": 90.0, "C": 70.0, "D": 70.0, "E": 10.0}


def test_postal_code_keeps_value_not_zeros(spark):
    codes = {r.postal_code for r in sales.normalize_customers_of(_raw(spark)).collect()}
    assert codes == {1234}
