"""Daily rides per pickup cell a week ahead, with a trend that may change.

Each cell has its own Poisson regression on at most a few months of daily counts: a weekly
pattern times a trend whose growth rate may change at evenly spread days. Priors pull the
growth, its changes and the weekday effects towards zero, so a quiet cell is forecast near its
mean while a busy one follows its own trend. Spark counts the rides and spreads the cells; one
fit sees one row per day, however many rides the cell has.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import geo
from ridelens.functions import time as T
from ridelens.sources.tables import as_tables

#: Days between two places where the growth rate may change.
CHANGE_EVERY = 7
#: Standard deviations of the priors, as logarithms of the count: growth and its changes over the whole
#: training time, and the effect of a weekday.
GROWTH_SD, CHANGE_SD, WEEKDAY_SD = 0.5, 0.5, 0.3

FORECAST_SCHEMA = "cell_y long, cell_x long, day_number long, prediction double"


def _design(days: np.ndarray, train_days: int) -> np.ndarray:
    """Level, growth, changes of growth and weekdays for day numbers that count from the first training day."""
    changes = np.arange(CHANGE_EVERY, train_days - CHANGE_EVERY, CHANGE_EVERY)
    growth = (days[:, None] - np.concatenate([[0], changes])[None, :]).clip(min=0) / train_days
    return np.hstack([np.ones((len(days), 1)), growth, days[:, None] % 7 == np.arange(7)[None, :]]).astype(float)


def forecast_counts(counts: np.ndarray, ahead: int) -> np.ndarray:
    """Expected counts of the ``ahead`` days after ``counts``, which holds one number per day, not all of them 0."""
    days = len(counts)
    x = _design(np.arange(days), days)
    changes = x.shape[1] - 9
    precision = np.concatenate([[1e-6, GROWTH_SD ** -2], np.full(changes, CHANGE_SD ** -2), np.full(7, WEEKDAY_SD ** -2)])
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(counts.mean())

    def loss(w):
        eta = np.minimum(x @ w, 50)
        return np.exp(eta).sum() - counts @ eta + precision @ (w * w) / 2

    for _ in range(50):  # Newton steps, halved until the loss falls
        rate = np.exp(np.minimum(x @ weights, 50))
        step = np.linalg.solve((x * rate[:, None]).T @ x + np.diag(precision), x.T @ (counts - rate) - precision * weights)
        before, size = loss(weights), 1.0
        while loss(weights + size * step) > before and size > 1e-4:
            size /= 2
        weights = weights + size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return np.exp(np.minimum(_design(np.arange(days, days + ahead), days) @ weights, 50))


def _forecast_cell(train_days: int, ahead: int):
    def fit(cell: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(train_days)
        counts[cell["day_number"]] = cell["rides"]
        return pd.DataFrame({"cell_y": cell["cell_y"].iloc[0], "cell_x": cell["cell_x"].iloc[0],
                             "day_number": np.arange(train_days, train_days + ahead),
                             "prediction": forecast_counts(counts, ahead)})

    return fit


def zone_trend_forecast(spark, source, as_of=T.AS_OF, lookback_days: int = 90, holdout_days: int = 7,
                        horizon_days: int = 7, cell: float = geo.CELL_DEG) -> DataFrame:
    """Expected rides per pickup cell for each held-out day (with the actual count) and each day from ``as_of`` on.

    ``as_of`` is a UTC midnight. Rides of any status count; cells without a ride in training have no rows.
    """
    t = as_tables(spark, source)
    start = T.as_utc(as_of) - timedelta(days=lookback_days)
    train_days = lookback_days - holdout_days
    first_day = start.toordinal() - 719163  # days since 1970-01-01
    counts = t.rides.where(T.in_window("created_at", as_of, days=lookback_days)).groupBy(
        geo.cell_index("pickup_lat", cell).alias("cell_y"), geo.cell_index("pickup_lon", cell).alias("cell_x"),
        (T.floor_div(T.micros("created_at"), T.US_PER_DAY) - first_day).alias("day_number")).agg(
        F.count(F.lit(1)).alias("rides"))
    forecast = counts.where(F.col("day_number") < train_days).groupBy("cell_y", "cell_x").applyInPandas(
        _forecast_cell(train_days, holdout_days + horizon_days), FORECAST_SCHEMA)
    held_out = F.col("day_number") < lookback_days
    return forecast.join(counts, ["cell_y", "cell_x", "day_number"], "left").select(
        (F.lit(cell) * F.col("cell_y").cast("double")).alias("zone_lat"),
        (F.lit(cell) * F.col("cell_x").cast("double")).alias("zone_lon"),
        F.date_from_unix_date((F.col("day_number") + first_day).cast("int")).alias("day"),
        F.when(held_out, "holdout").otherwise("forecast").alias("kind"), "prediction",
        F.when(held_out, F.coalesce("rides", F.lit(0))).cast("long").alias("actual"))
