"""Predictive reports: which closed requests close overdue, and how many requests will come.

Both are distributed Spark jobs. The classifier target-encodes the categorical members with
one grouped aggregate over the training rows and fits Spark ML's logistic regression (a
distributed gradient method); the forecast is a seasonal average computed with grouped
aggregates and an equi-join on weekday.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.plans import star
from civicstar.plans.star import hours_between, open_time, read_fact, with_members
from civicstar.sources.tables import new_run_dir

# Categorical members whose overdue rate (learned on training rows) becomes a feature.
ENCODED_COLUMNS = (
    "type", "queue", "department", "source", "neighborhood", "police_district",
    "request_dtl_key", "location_dtl_key",
)
SMOOTHING = 20.0


def _closed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    fact = read_fact(spark, sf_dir).filter(F.col("status") == "CLOSED")
    rows = with_members(
        spark,
        sf_dir,
        fact,
        {
            "source": ["source"],
            "request_dtl": ["type", "queue", "department"],
            "location": ["neighborhood"],
            "location_dtl": ["police_district"],
        },
    )
    ts = open_time()
    return rows.select(
        "request_id",
        F.col("on_time").eqNullSafe("OVERDUE").cast("int").alias("label"),
        *[F.col(c).cast("string").alias(c) for c in ENCODED_COLUMNS],
        F.coalesce(hours_between(ts, F.col("sla_date")), F.lit(-1.0)).alias("sla_hours"),
        F.col("sla_date").isNull().cast("double").alias("no_sla"),
        F.hour(ts).cast("double").alias("open_hour"),
        F.weekday("open_date").cast("double").alias("open_weekday"),
        F.month("open_date").cast("double").alias("open_month"),
    )


def count_overdue(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Training rows and overdue ones for every value of every column, counted in one pass.

    Returns ``feature`` (the column's name), ``value``, ``requests`` and ``overdue``. The counts are
    written, so the joins that follow know their size and never count again.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    counts = (
        train.select("label", F.explode(values).alias("v"))
        .groupBy("v.feature", "v.value")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("label").alias("overdue"))
    )
    path = new_run_dir(train.sparkSession, "overdue-counts")
    counts.write.partitionBy("feature").parquet(path)
    schema = "value STRING, requests BIGINT, overdue BIGINT, feature STRING"
    return train.sparkSession.read.schema(schema).parquet(path)


def target_encode(rows: DataFrame, counts: DataFrame, column: str, prior: float) -> DataFrame:
    """Add ``te_<column>``: the smoothed overdue rate of the column's value in the training rows."""
    rate = (F.col("overdue") + F.lit(prior * SMOOTHING)) / (F.col("requests") + F.lit(SMOOTHING))
    rates = counts.where(F.col("feature") == column).select("value", rate.alias(f"te_{column}"))
    out = rows.join(rates, rows[column].eqNullSafe(rates["value"]), "left").drop("value")
    return out.withColumn(f"te_{column}", F.coalesce(F.col(f"te_{column}"), F.lit(prior)))


def predict_late_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overdue probability of held-out closed requests (request_id divisible by 5), learned
    from the other closed requests."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = _closed_requests(spark, sf_dir)
    held_out = F.col("request_id") % 5 == 0
    train = rows.filter(~held_out)
    counts = count_overdue(train, ENCODED_COLUMNS)
    # Every training row counts once for each column, so any of them gives the overall rate.
    overall = counts.where(F.col("feature") == ENCODED_COLUMNS[0]).agg(F.sum("overdue") / F.sum("requests"))
    prior = float(overall.first()[0] or 0.0)
    encoded = rows
    for c in ENCODED_COLUMNS:
        encoded = target_encode(encoded, counts, c, prior)
    features = [f"te_{c}" for c in ENCODED_COLUMNS] + [
        "sla_hours", "no_sla", "open_hour", "open_weekday", "open_month",
    ]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(encoded.filter(~held_out))
    scored = model.transform(encoded.filter(held_out))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "request_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


HORIZON_DAYS = 28
# A day counts half as much as one so many days later.
HALF_LIFE_DAYS = 182


def forecast_daily_requests(
    spark: SparkSession,
    sf_dir: str,
    horizon_days: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
    until: str | None = None,
) -> DataFrame:
    """Forecast new requests per day and type for the ``horizon_days`` after the last open date.

    forecast(type, day) = level(type) * factor(weekday of day), where level is the type's mean
    daily count over all history (quiet days count as zero) and factor is the weekday's mean daily
    count divided by the overall one, pooled over all types so that it stays stable for rare types.
    In all means, a day's weight halves with every ``half_life`` days of age. ``until`` cuts the
    history at that date, to backtest the forecast against what happened next.
    """
    fact = read_fact(spark, sf_dir).where("open_date IS NOT NULL")
    if until is not None:
        fact = fact.filter(F.col("open_date") <= F.lit(until).cast("date"))
    # The facts are read once, and reduced to days and members before types are joined.
    path = new_run_dir(spark, "daily-requests")
    fact.groupBy("request_dtl_key", "open_date").agg(F.count(F.lit(1)).alias("requests")).write.parquet(path)
    daily = spark.read.schema("request_dtl_key BIGINT, open_date DATE, requests BIGINT").parquet(path)
    first, last = daily.agg(F.min("open_date"), F.max("open_date")).first()
    if last is None:
        return spark.createDataFrame(
            [], "type string, day date, weekday int, forecast_requests double"
        )
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(last), "open_date") / F.lit(float(half_life)))
    by_type = (
        with_members(spark, sf_dir, daily, {"request_dtl": ["type"]})
        .groupBy("type", F.weekday("open_date").alias("weekday"))
        .agg(F.sum(F.col("requests") * weight).alias("weighed"))
    )
    # The weight of all days of a weekday, whether or not they had requests.
    days = [0.0] * 7
    for age in range((last - first).days + 1):
        days[(last - _dt.timedelta(days=age)).weekday()] += 0.5 ** (age / half_life)
    weighed = dict(by_type.groupBy("weekday").agg(F.sum("weighed")).collect())  # seven rows at most
    mean = sum(weighed.values()) / sum(days)
    factors = {d: weighed.get(d, 0.0) / days[d] / mean for d in range(7) if days[d]}
    level = by_type.groupBy("type").agg((F.sum("weighed") / F.lit(sum(days))).alias("level"))
    horizon = [last + _dt.timedelta(days=h) for h in range(1, horizon_days + 1)]
    # Each type row gains its ``horizon_days`` future days (a fixed-size literal list).
    future = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(day).alias("day"),
                    F.lit(day.weekday() + 1).alias("weekday"),
                    F.lit(float(factors.get(day.weekday(), 1.0))).alias("factor"),
                )
                for day in horizon
            ]
        )
    )
    return level.select("type", "level", future.alias("f")).select(
        "type",
        F.col("f.day").alias("day"),
        F.col("f.weekday").cast("int").alias("weekday"),
        (F.col("level") * F.col("f.factor")).alias("forecast_requests"),
    )
