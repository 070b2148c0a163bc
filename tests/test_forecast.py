"""Forecasts against plain ones on the latest months, which they must not have seen."""

from __future__ import annotations

import os

import pytest
from oracle import duck

from ledgerline.plans import forecast


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_forecast_is_no_worse_than_the_yearly_mean(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = forecast.demand_forecast(spark, data_dir).toPandas()
    plain = duck(data_dir, """
        WITH l AS (SELECT DISTINCT row_id, product_id, CAST(order_date AS DATE) AS d, quantity FROM sales_raw),
        s AS (SELECT date_trunc('month', MAX(d)) - INTERVAL 2 MONTH AS first FROM l)
        SELECT product_id, COALESCE(SUM(quantity) FILTER (d < first AND d >= first - INTERVAL 12 MONTH), 0) / 12 AS mean,
               COALESCE(SUM(quantity) FILTER (date_trunc('month', d) = first), 0) AS m0,
               COALESCE(SUM(quantity) FILTER (date_trunc('month', d) = first + INTERVAL 1 MONTH), 0) AS m1,
               COALESCE(SUM(quantity) FILTER (date_trunc('month', d) = first + INTERVAL 2 MONTH), 0) AS m2
        FROM l, s GROUP BY product_id""").set_index("product_id")
    assert len(got) == 6 * len(plain) and not got.duplicated(["product_id", "month"]).any()
    assert (got.forecast_units >= 0).all() and got[~got.is_trial].actual_units.isna().all()
    trial = got[got.is_trial].sort_values("month")
    for product, rows in trial.groupby("product_id"):
        assert rows.actual_units.tolist() == plain.loc[product, ["m0", "m1", "m2"]].tolist()
    error = (trial.forecast_units - trial.actual_units).abs().sum()
    assert error <= 1.05 * sum((plain["mean"] - plain[m]).abs().sum() for m in ("m0", "m1", "m2"))


def test_trial_forecasts_do_not_know_the_trial(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "sales_raw.parquet"))
    raw.selectExpr("* except (quantity)", "if(order_date >= '2024-10-01', 1000, quantity) as quantity").write.parquet(str(tmp_path / "sales_raw.parquet"))
    before, after = (
        {(r.product_id, r.month): r.forecast_units for r in forecast.demand_forecast(spark, d).where("is_trial").collect()}
        for d in (odd_dir, str(tmp_path))
    )
    assert before == pytest.approx(after) and len(before) > 0


def _ranked_right(score, label):
    ranks = score.rank()
    good, bad = label.sum(), (~label).sum()
    return (ranks[label].sum() - good * (good + 1) / 2) / (good * bad)


def test_repurchase_scores_rank_customers_and_fit_the_share_who_return(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = forecast.repurchase_scores(spark, data_dir).toPandas().set_index("customer_id")
    want = duck(data_dir, """
        WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM sales_raw WHERE customer_id IS NOT NULL),
        c AS (SELECT MAX(d) - 90 AS cut FROM d)
        SELECT customer_id, COUNT(*) FILTER (d <= cut) AS dates, BOOL_OR(d > cut) AS back FROM d, c GROUP BY customer_id""").set_index("customer_id")
    assert len(got) == len(want) and got.score.between(0, 1).all()
    seen = want[want.dates > 0]
    assert got.trial_score.isna().sum() == got.came_back.isna().sum() == len(want) - len(seen)
    trial = got.loc[seen.index]
    back = trial.came_back.astype(bool)
    assert (back == seen.back).all() and abs(trial.trial_score.mean() - back.mean()) <= 0.05
    assert _ranked_right(trial.trial_score, back) >= _ranked_right(seen.dates, back) - 0.02
