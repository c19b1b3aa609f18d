"""Monthly net-sales forecast per region: a linear trend fitted to the recent months.

The fit is closed-form least squares from five sums per region, so it is
one aggregation over the monthly history, computed in Spark.  Fitting only
the last ``window`` months follows the current level and growth rather than
the ramp-up years; optional calendar-month offsets add seasonality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schema import NET_COLUMN


def monthly_history(curated: DataFrame) -> DataFrame:
    """Net sales per (SalesRegion, month index); the month index is year*12 + month - 1."""
    dated = curated.where(F.col("Orderdate").isNotNull())
    t = (F.year("Orderdate") * 12 + F.month("Orderdate") - 1).alias("t")
    return dated.groupBy("SalesRegion", t).agg(F.coalesce(F.sum(NET_COLUMN), F.lit(0)).cast("double").alias("net"))


def fit_trend_season(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-region intercept and slope, and per-(region, calendar month) mean residual."""
    sums = history.groupBy("SalesRegion").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("sx"),
        F.sum("net").alias("sy"),
        F.sum(F.col("t").cast("double") * F.col("t")).alias("sxx"),
        F.sum(F.col("t") * F.col("net")).alias("sxy"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    trend = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    ).select("SalesRegion", "intercept", "slope", "last_t")
    resid = history.join(trend, "SalesRegion").withColumn(
        "resid", F.col("net") - (F.col("intercept") + F.col("slope") * F.col("t"))
    )
    season = resid.groupBy("SalesRegion", (F.col("t") % 12).alias("moy")).agg(F.avg("resid").alias("seasonal"))
    return trend, season


def monthly_net_sales_forecast(
    curated: DataFrame,
    horizon: int = 3,
    last_t: int | None = None,
    window: int = 24,
    seasonal: bool = False,
) -> DataFrame:
    """Forecast net sales per region for the ``horizon`` months after the history's last month.

    ``last_t`` (year*12 + month - 1) fixes the last observed month; by
    default it is the latest month present in any region.  The trend is
    fitted on the last ``window`` months; with ``seasonal`` the mean residual
    of each calendar month over the whole history is added.
    """
    history = monthly_history(curated)
    if last_t is not None:
        history = history.where(F.col("t") <= last_t)
    end = history.agg(F.max("t")).first()[0]
    if end is None:
        end = 0
    # Every region has all months of the window; one without sales is a zero, not a gap.
    months = history.groupBy("SalesRegion").agg(F.min("t").alias("first")).select(
        "SalesRegion",
        F.explode(F.sequence(F.greatest(F.least("first", F.lit(end - 1)), F.lit(end - window + 1)), F.lit(end))).alias("t"),
    )
    sold = history.select(F.col("SalesRegion").alias("_region"), F.col("t").alias("_t"), "net")
    same = F.col("SalesRegion").eqNullSafe(F.col("_region")) & (F.col("t") == F.col("_t"))
    recent = months.join(sold, same, "left").select("SalesRegion", "t", F.coalesce("net", F.lit(0.0)).alias("net"))
    trend, _ = fit_trend_season(recent)
    if seasonal:
        _, season = fit_trend_season(history)
    else:
        season = history.limit(0).select("SalesRegion", F.lit(0).alias("moy"), F.lit(0.0).alias("seasonal"))
    future = trend.withColumn("t", F.explode(F.sequence(F.lit(end + 1), F.lit(end + horizon))))
    fc = future.join(season, (future["SalesRegion"] == season["SalesRegion"]) & ((future["t"] % 12) == season["moy"]), "left")
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("seasonal"), F.lit(0.0))
    return fc.select(
        future["SalesRegion"],
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        ((F.col("t") % 12) + 1).cast("int").alias("month"),
        value.alias("forecast_net"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("trend"),
        F.coalesce(F.col("seasonal"), F.lit(0.0)).alias("seasonal"),
    )
