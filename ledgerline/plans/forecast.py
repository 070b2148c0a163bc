"""What products will sell and which customers will return, each with a trial on the latest months.

Both jobs learn from the past only: for the trial, everything is fitted on what was known before it,
so the trial's rows show how good the predictions are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.sales import order_lines_of
from ledgerline.session import reliable_checkpoint
from ledgerline.sources.tables import read_table

#: Months forecast at once, and as many in the trial.
HORIZON = 3
#: Weight of a month against the one after it; the one that did best before is used.
DECAYS = [1.0, 0.97, 0.94, 0.9, 0.8]
#: Days in which a customer is to return.
RETURN_DAYS = 90


def _month(date: Column | str) -> Column:
    """Months as whole numbers, so that neighbours differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def _levels(monthly: DataFrame, before: int) -> DataFrame:
    """(product_id, levels): mean monthly units up to the month ``before``, for each of ``DECAYS``.

    Recent months weigh more. Months before a product's first sale don't count against it.
    """
    def level(decay: float) -> Column:
        age = before - 1 - F.col("month")
        months = before - F.min("month")
        weights = months if decay == 1 else (1 - F.pow(F.lit(decay), months)) / (1 - decay)
        return F.greatest(F.sum(F.col("units") * F.pow(F.lit(decay), age)) / weights, F.lit(0.0))

    return monthly.where(F.col("month") < before).groupBy("product_id").agg(F.array(*map(level, DECAYS)).alias("levels"))


def _forecast(monthly: DataFrame, before: int) -> DataFrame:
    """(product_id, forecast_units) for each month from ``before`` on, made from earlier months.

    The decay is the one whose forecasts were nearest to the last ``HORIZON`` of those months.
    """
    past = before - HORIZON
    tried = _levels(monthly, past).withColumn("month", F.explode(F.sequence(F.lit(past), F.lit(before - 1))))
    units = F.coalesce("units", F.lit(0))
    errors = tried.join(monthly, ["product_id", "month"], "left").agg(
        *[F.sum(F.abs(F.col("levels")[i] - units)) for i in range(len(DECAYS))]
    ).first()
    best = min(range(len(DECAYS)), key=lambda i: errors[i] or 0)
    return _levels(monthly, before).select("product_id", F.col("levels")[best].alias("forecast_units"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product in the latest three months, forecast without them, and in the next three."""
    lines = order_lines_of(read_table(spark, data_dir, "sales_raw"), ["product_id", "order_date", "quantity"])
    monthly = reliable_checkpoint(
        lines.groupBy("product_id", _month("order_date").alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return spark.createDataFrame([], "product_id string, month date, is_trial boolean, forecast_units double, actual_units bigint")
    first = last - HORIZON + 1
    parts = []
    for start, trial in ((first, True), (last + 1, False)):
        months = F.explode(F.sequence(F.lit(start), F.lit(start + HORIZON - 1))).alias("month")
        rows = monthly.select("product_id").distinct().select("product_id", months, F.lit(trial).alias("is_trial"))
        parts.append(rows.join(_forecast(monthly, start), "product_id", "left"))
    return parts[0].unionByName(parts[1]).join(monthly, ["product_id", "month"], "left").select(
        "product_id",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "is_trial",
        F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
        F.when(F.col("is_trial"), F.coalesce("units", F.lit(0))).alias("actual_units"),
    )


def _known(days: DataFrame, until: Column) -> DataFrame:
    """What was known of each customer on the day ``until``, as one vector."""
    seen = days.where(F.col("order_date") <= until).groupBy("customer_id").agg(
        F.log(F.count(F.lit(1)).cast("double")).alias("often"),
        F.log1p(F.date_diff(until, F.max("order_date")).cast("double")).alias("ago"),
        F.log1p(F.date_diff(until, F.min("order_date")).cast("double")).alias("since"),
    )
    return VectorAssembler(inputCols=["often", "ago", "since"], outputCol="features").transform(seen)


def _returned(days: DataFrame, after: Column) -> DataFrame:
    """Customers who bought in the ``RETURN_DAYS`` days after a day."""
    within = (F.col("order_date") > after) & (F.col("order_date") <= F.date_add(after, RETURN_DAYS))
    return days.where(within).select("customer_id").distinct().withColumn("returned", F.lit(True))


def _return_scores(days: DataFrame, today: Column) -> DataFrame:
    """(customer_id, score): the probability of a purchase in the days after ``today``.

    A logistic regression on how often and how lately customers had bought, fitted on who returned in
    the last ``RETURN_DAYS`` days before ``today``. Without earlier customers to learn from, it is 0.5.
    """
    then = F.date_sub(today, RETURN_DAYS)
    known = _known(days, then).join(_returned(days, then), "customer_id", "left")
    learnt = reliable_checkpoint(known.select("features", F.coalesce("returned", F.lit(False)).cast("double").alias("label")))
    if learnt.isEmpty():
        return _known(days, today).select("customer_id", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=1e-4).fit(learnt)
    return model.transform(_known(days, today)).select("customer_id", vector_to_array("probability")[1].alias("score"))


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer buys again within 90 days, with the same for the latest 90 days.

    ``trial_score`` was predicted from what was known before them and ``came_back`` tells what
    happened; both are NULL for customers who came later.
    """
    lines = read_table(spark, data_dir, "sales_raw").where("customer_id is not null")
    days = reliable_checkpoint(lines.select("customer_id", F.to_date("order_date").alias("order_date")).distinct())
    last = days.agg(F.max("order_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "customer_id string, score double, trial_score double, came_back boolean")
    cut = F.date_sub(F.lit(last), RETURN_DAYS)
    trial = _return_scores(days, cut).withColumnRenamed("score", "trial_score").join(_returned(days, cut), "customer_id", "left")
    return _return_scores(days, F.lit(last)).join(trial, "customer_id", "left").select(
        "customer_id", "score", "trial_score",
        F.when(F.col("trial_score").isNotNull(), F.coalesce("returned", F.lit(False))).alias("came_back"),
    )
