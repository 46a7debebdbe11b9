"""Daily cost forecasts per (workspace, SKU family) series, and their serving view.

Usage is first reduced to one row per day and series (see
:func:`tessera.operators.billing.usage_subtotals`), so a forecast group
holds at most one row per calendar day however many usage rows fed it,
and a workspace with a large share of the usage costs no more than any
other. Each series is then fitted independently inside
``groupBy(...).applyInPandas``.

The model is additive, after Taylor and Letham, "Forecasting at Scale"
(2018): a piecewise-linear trend with regularised changepoints, weekly and
yearly Fourier seasonality, and US federal holidays, fitted by ridge least
squares in NumPy. The 80% band comes from the 10th and 90th percentiles of
the in-sample residuals, widened with the forecast distance.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import checkpoint_root

HORIZON_DAYS = 93
INTERVAL = 0.8
MIN_HISTORY = 10
SERIES_KEYS = ("workspace_id", "sku")

FORECAST_SCHEMA = (
    "ds DATE, yhat DOUBLE, yhat_upper DOUBLE, yhat_lower DOUBLE, y DOUBLE, dbus DOUBLE, "
    "sku STRING, workspace_id STRING, training_date DATE"
)


def series_rows(subtotals: DataFrame) -> DataFrame:
    """Complete days of each series: y = cost at list price, both y and dbus present."""
    return subtotals.select(
        "ds", "sku", "workspace_id", F.col("cost_at_list_price").alias("y"), "dbus"
    ).where(F.col("y").isNotNull() & F.col("dbus").isNotNull())


def short_series(series: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """History-only rows of series with ``min_history`` or fewer complete days:
    the estimate and both bounds equal the actual."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS))
    short = series.withColumn("_n", n).where(F.col("_n") <= min_history)
    return short.select(
        "ds", F.col("y").alias("yhat"), F.col("y").alias("yhat_upper"), F.col("y").alias("yhat_lower"),
        "y", "dbus", "sku", "workspace_id",
    )


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        w = 2.0 * np.pi * k * t_days / period
        cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols) if cols else np.empty((len(t_days), 0))


def _holidays(dates: pd.DatetimeIndex) -> np.ndarray:
    from pandas.tseries.holiday import USFederalHolidayCalendar

    cal = USFederalHolidayCalendar().holidays(dates.min() - pd.Timedelta(days=1), dates.max() + pd.Timedelta(days=1))
    on = dates.isin(cal).astype(float)
    after = dates.isin(cal + pd.Timedelta(days=1)).astype(float)
    return np.column_stack([on, after])


def _design(days: np.ndarray, dates: pd.DatetimeIndex, span: float, changepoints: np.ndarray) -> np.ndarray:
    t = days / span
    hinge = np.maximum(0.0, t[:, None] - changepoints[None, :]) if len(changepoints) else np.empty((len(t), 0))
    return np.column_stack([
        np.ones_like(t), t, hinge,
        _fourier(days, 7.0, 3), _fourier(days, 365.25, 6), _holidays(dates),
    ])


def fit_predict(history: pd.DataFrame, horizon: int = HORIZON_DAYS, interval: float = INTERVAL,
                n_changepoints: int = 10, ridge: float = 1.0) -> pd.DataFrame:
    """Estimates and band for each history day and ``horizon`` following days.

    ``history`` has columns ds (date), y. Returns ds, yhat, yhat_lower, yhat_upper.
    """
    h = history.sort_values("ds")
    dates = pd.DatetimeIndex(pd.to_datetime(h["ds"]))
    y = h["y"].to_numpy(dtype=float)
    origin = dates[0]
    days = ((dates - origin) / pd.Timedelta(days=1)).to_numpy(dtype=float)
    span = max(days[-1], 1.0)
    cut = int(len(days) * 0.8)
    changepoints = np.unique(np.quantile(days[: max(cut, 2)] / span, np.linspace(0, 1, n_changepoints + 2)[1:-1]))
    x = _design(days, dates, span, changepoints)
    scale = float(np.abs(y).max()) or 1.0
    penalty = np.full(x.shape[1], ridge)
    penalty[:2] = 1e-6
    beta = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ (y / scale)) * scale
    fitted = x @ beta
    resid = y - fitted
    lo_q, hi_q = np.quantile(resid, [(1 - interval) / 2, 1 - (1 - interval) / 2])
    lo_q, hi_q = min(lo_q, 0.0), max(hi_q, 0.0)
    future = pd.date_range(dates[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
    all_dates = dates.append(future)
    all_days = ((all_dates - origin) / pd.Timedelta(days=1)).to_numpy(dtype=float)
    yhat = _design(all_days, all_dates, span, changepoints) @ beta
    ahead = np.maximum(0.0, all_days - days[-1])
    widen = np.sqrt(1.0 + ahead / max(len(days), 1))
    return pd.DataFrame({
        "ds": all_dates.date,
        "yhat": yhat,
        "yhat_lower": yhat + lo_q * widen,
        "yhat_upper": yhat + hi_q * widen,
    })


def forecast_group(pdf: pd.DataFrame, as_of, horizon: int = HORIZON_DAYS, interval: float = INTERVAL,
                   min_history: int = MIN_HISTORY) -> pd.DataFrame:
    """Forecast rows of one series (its complete days only); actuals joined back."""
    pdf = pdf.sort_values("ds")
    ws, sku = pdf["workspace_id"].iloc[0], pdf["sku"].iloc[0]
    if len(pdf) <= min_history:
        out = pd.DataFrame({"ds": pdf["ds"], "yhat": pdf["y"], "yhat_upper": pdf["y"], "yhat_lower": pdf["y"]})
    else:
        out = fit_predict(pdf[["ds", "y"]], horizon, interval)
    actual = pdf[["ds", "y", "dbus"]]
    out = out.merge(actual, on="ds", how="left")
    out["sku"] = sku
    out["workspace_id"] = ws
    out["training_date"] = as_of
    return out[["ds", "yhat", "yhat_upper", "yhat_lower", "y", "dbus", "sku", "workspace_id", "training_date"]]


def forecast_series(series: DataFrame, as_of, horizon: int = HORIZON_DAYS, interval: float = INTERVAL,
                    min_history: int = MIN_HISTORY) -> DataFrame:
    """One forecast per (workspace_id, sku) series, fitted in parallel.

    Fitting is CPU-bound while the daily series are small, so adaptive
    execution would coalesce their shuffle into a few tasks and fit most
    series one after another. The series are therefore hash-partitioned on
    their keys into one partition per core (a count adaptive execution
    keeps), and the grouping reuses that partitioning without a second
    shuffle.
    """

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast_group(pdf, as_of, horizon, interval, min_history)

    parts = max(1, series.sparkSession.sparkContext.defaultParallelism)
    spread = series.repartition(parts, *SERIES_KEYS)
    return spread.groupBy(*SERIES_KEYS).applyInPandas(fn, FORECAST_SCHEMA)


def detail_query(forecast: str, half_window: int = 7) -> str:
    """Spark SQL of the serving view over a forecast table: see :func:`forecast_detail`."""
    smoothed = ", ".join(
        f"CAST(sum(CAST({c} AS DECIMAL(38, 12))) OVER days AS DOUBLE) / count({c}) OVER days AS {c}_ma"
        for c in ("forecast_list_cost", "forecast_list_cost_upper", "forecast_list_cost_lower")
    )
    return f"""
        SELECT date, workspace_id, dbus, sku, past_list_cost, past_list_cost IS NULL AS is_prediction,
               coalesce(past_list_cost, forecast_list_cost) AS list_cost,
               forecast_list_cost, forecast_list_cost_lower, forecast_list_cost_upper, {smoothed},
               upper_anomaly_alert, lower_anomaly_alert, on_trend, training_date
        FROM (
            SELECT ds AS date, workspace_id, dbus, sku, y AS past_list_cost, training_date,
                   greatest(yhat, 0D) AS forecast_list_cost,
                   greatest(yhat_lower, 0D) AS forecast_list_cost_lower,
                   greatest(yhat_upper, 0D) AS forecast_list_cost_upper,
                   y > yhat_upper AS upper_anomaly_alert, y < yhat_lower AS lower_anomaly_alert,
                   CASE WHEN y IS NOT NULL THEN y >= yhat_lower AND y <= yhat_upper END AS on_trend
            FROM {forecast}
        )
        WINDOW days AS (PARTITION BY workspace_id, sku ORDER BY date ROWS BETWEEN {half_window} PRECEDING AND {half_window} FOLLOWING)
    """


def forecast_detail(forecast: DataFrame, half_window: int = 7) -> DataFrame:
    """Serving view: clamped estimates, actual-else-forecast cost, smoothed band, anomaly flags.

    Flags compare the actual with the raw (unclamped) band and are NULL on
    future days. Moving averages cover ``half_window`` rows either side
    within the series, fewer at the ends; they are computed as a decimal
    sum over the frame divided by its row count.
    """
    return forecast.sparkSession.sql(detail_query("{forecast}", half_window), forecast=forecast)


def cost_outlook(detail: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """History, past cost and expected cost of each series of a serving view.

    ``past_cost`` sums the actual costs of the ``horizon`` days that end on the
    series' last day with one, ``expected_cost`` the estimates of all days
    after its history, NULL if there are none.
    """
    last = F.max(F.when(~F.col("is_prediction"), F.col("date"))).over(Window.partitionBy(*SERIES_KEYS))
    recent = ~F.col("is_prediction") & (F.col("date") > F.date_sub("last_day", horizon))
    return detail.withColumn("last_day", last).groupBy(*SERIES_KEYS).agg(
        F.count_if(~F.col("is_prediction")).alias("history_days"),
        F.max("last_day").alias("last_day"),
        F.count_if("is_prediction").alias("future_days"),
        F.sum(F.when(recent, F.col("past_list_cost"))).alias("past_cost"),
        F.sum(F.when(F.col("is_prediction"), F.col("forecast_list_cost"))).alias("expected_cost"),
    )


def mask_last_actual(detail: DataFrame) -> DataFrame:
    """Blanks each series' latest actual cost, because that day is incomplete."""
    last = F.max(F.when(F.col("past_list_cost").isNotNull(), F.col("date"))).over(Window.partitionBy(*SERIES_KEYS))
    return detail.select(
        "date", "workspace_id", "sku",
        F.when(F.col("date") == last, F.lit(None).cast("double")).otherwise(F.col("past_list_cost")).alias(
            "past_list_cost"
        ),
        "forecast_list_cost",
    )


def cost_by_sku(detail: DataFrame) -> DataFrame:
    """Actual-else-forecast cost per SKU family and date across all workspaces."""
    return (
        detail.where(F.col("workspace_id") == "ALL")
        .groupBy("sku", "date")
        .agg(F.sum("list_cost").alias("list_cost"))
    )


def top_workspaces(detail: DataFrame, sku: str = "ALL_PURPOSE", k: int = 5) -> DataFrame:
    """The ``k`` workspaces with the largest cost on one family, ties by id."""
    per = (
        detail.where((F.col("sku") == sku) & (F.col("workspace_id") != "ALL"))
        .groupBy("workspace_id")
        .agg(F.sum("list_cost").alias("list_cost"))
    )
    top = per.orderBy(F.desc("list_cost"), F.asc("workspace_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("list_cost"), F.asc("workspace_id")))
    return top.select("workspace_id", "list_cost", rank.cast("int").alias("rank"))


def top_workspace_series(detail: DataFrame, top: DataFrame, sku: str = "ALL_PURPOSE") -> DataFrame:
    """Daily cost of the chosen workspaces on one family, in date order."""
    from tessera.operators.joins import keep_members

    rows = keep_members(detail.where(F.col("sku") == sku), top, "workspace_id")
    return rows.groupBy("workspace_id", "date").agg(F.sum("list_cost").alias("list_cost")).orderBy(
        "date", "workspace_id"
    )


def anomaly_days(forecast: DataFrame) -> DataFrame:
    """History days whose actual cost lies outside the forecast band, with the excess.

    ``excess`` is the distance beyond the violated bound: positive above the
    band, negative below it. Bounds are the raw (unclamped) ones, as in the
    serving view's flags.
    """
    y, lo, hi = F.col("y"), F.col("yhat_lower"), F.col("yhat_upper")
    out = forecast.where(y.isNotNull() & ((y > hi) | (y < lo)))
    return out.select(
        F.col("ds").alias("date"), "workspace_id", "sku",
        y.alias("actual"), F.col("yhat").alias("expected"), lo.alias("lower"), hi.alias("upper"),
        F.when(y > hi, F.lit("above")).otherwise(F.lit("below")).alias("direction"),
        F.when(y > hi, y - hi).otherwise(y - lo).alias("excess"),
    )


def backtest(series: DataFrame, last_day: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """How the forecast would have predicted each series over the ``days`` up to ``last_day``.

    Each series is fitted to its complete days before that time only, and
    compared with those in it. Series too short to fit, or without a day to
    compare, give no row.
    """
    checkpoint_root(series.sparkSession)
    keys = list(SERIES_KEYS)
    cutoff = last_day - dt.timedelta(days=days)
    known = F.col("ds") <= F.lit(cutoff)
    tested = series.groupBy(*keys).agg(
        F.count_if(known).alias("history_days"), F.count_if(~known).alias("test_days"), F.max(F.when(known, F.col("ds"))).alias("last_known")
    ).where((F.col("history_days") > MIN_HISTORY) & (F.col("test_days") > 0)).checkpoint()
    # A forecast starts after the last known day of its series, which can lie before the cutoff.
    first_start = tested.agg(F.min("last_known")).first()[0] or cutoff
    history = series.where(known).join(tested, keys, "left_semi")
    predicted = forecast_series(history, cutoff, horizon=(last_day - first_start).days).select("ds", *keys, "yhat", "yhat_lower", "yhat_upper")
    sums = series.where(~known).join(predicted, ["ds", *keys]).groupBy(*keys).agg(
        F.sum("y").alias("actual_cost"),
        F.sum(F.greatest("yhat", F.lit(0.0))).alias("predicted_cost"),
        F.count_if(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))).alias("days_in_band"),
    )
    return tested.join(sums, keys).select(
        *keys, "history_days", "test_days", "actual_cost", "predicted_cost",
        (F.try_divide("predicted_cost", "actual_cost") - 1).alias("cost_error"), "days_in_band",
    )
