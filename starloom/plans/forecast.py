"""Monthly sales forecast from the monthly sales history.

A linear trend plus month-of-year seasonality, fitted with Spark ML's
least-squares regression on the monthly totals (one row per month, so the
fit is small however large the fact is).  Future months are generated from
the last observed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.analytics import monthly_totals
from starloom.session import checkpoint_dir

SEASON_COLUMNS = [f"_m{i}" for i in range(2, 13)]


def _features(df: DataFrame) -> DataFrame:
    """Month index (trend) and eleven month-of-year indicators."""
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    out = df.withColumn("_t", idx)
    for i, name in enumerate(SEASON_COLUMNS, start=2):
        out = out.withColumn(name, (F.month("month") == i).cast("double"))
    return out


def fit_monthly_model(history: DataFrame):
    """Fit sales ~ trend + season on (month, total_sales) rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = _features(history.where(F.col("total_sales").isNotNull())
                      .withColumn("label", F.col("total_sales").cast("double")))
    assembler = VectorAssembler(inputCols=["_t", *SEASON_COLUMNS], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                             solver="normal").fit(assembler.transform(train))
    return assembler, model


def forecast_months(history: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``history``
    (columns month, total_sales) with a 95% band from the fit's RMSE."""
    assembler, model = fit_monthly_model(history)
    last = history.agg(F.max("month").alias("_last"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"),
                         "_last").select(F.add_months("_last", F.col("_h")).alias("month"))
    scored = model.transform(assembler.transform(_features(future)))
    rmse = float(model.summary.rootMeanSquaredError)
    return scored.select(
        "month",
        F.col("prediction").alias("forecast_sales"),
        (F.col("prediction") - 1.96 * rmse).alias("lower_95"),
        (F.col("prediction") + 1.96 * rmse).alias("upper_95")).orderBy("month")


def monthly_sales_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Total monthly sales forecast for the next ``horizon`` months."""
    checkpoint_dir(fact.sparkSession)
    # Fitting reads the history many times; the fact is read once.
    return forecast_months(monthly_totals(fact).checkpoint(), horizon)
