"""Estimates for days on which a series has no quote."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidyrates.config import SERIES

NOISE = (0.0, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)  # a single quote's variance, in units of a day's movement


def _run(values: np.ndarray, days: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """The level after each value and its variance, from the values up to it (a Kalman filter)."""
    level, spread = np.empty(len(values)), np.empty(len(values))
    level[0], spread[0] = values[0], noise
    for i in range(1, len(values)):
        ahead = spread[i - 1] + abs(days[i] - days[i - 1])
        gain = ahead / (ahead + noise)
        level[i], spread[i] = level[i - 1] + gain * (values[i] - level[i - 1]), (1 - gain) * ahead
    return level, spread


class Bridge:
    """Levels between quotes, from runs over the series in both directions."""

    def __init__(self, values: np.ndarray, days: np.ndarray, noise: float):
        self.days, self.noise = days, noise
        self.ahead = _run(values, days, noise)
        self.back = tuple(x[::-1] for x in _run(values[::-1], days[::-1], noise))

    def between(self, before: np.ndarray, after: np.ndarray, day: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected quote on a day between two quotes, given by their places, and its standard deviation."""
        first = self.ahead[1][before] + day - self.days[before]
        last = self.back[1][after] + self.days[after] - day
        weight = last / (first + last)
        return weight * self.ahead[0][before] + (1 - weight) * self.back[0][after], np.sqrt(weight * first + self.noise)


def _business_days(dates: np.ndarray) -> np.ndarray:
    """Dates as numbers of business days; weekend days lie between Friday and Monday."""
    week, day = np.divmod((dates - np.datetime64("1970-01-05")).astype(int), 7)
    return 5 * week + np.minimum(day, 4 + (day - 4) / 3)


def estimate_missing(quotes: DataFrame, certainty: float = 0.9, series=SERIES) -> DataFrame:
    """An ``estimate`` of the central rate for every business day that a series lacks between its first and last quote.

    The logarithm of a rate is taken to drift at random from day to day, with every quote a little
    off.  How much off is chosen per series so that each quote is best foretold by the others.  How far the
    foretold ones miss also sets the bounds: ``low`` and ``high`` hold the true rate with
    chance ``certainty``.  Needs one quote per series and day, above zero; a series is as long as its
    span of days at most, and is handled whole by one task.
    """

    def estimates(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rate_date")
        dates, values = rows["rate_date"].to_numpy().astype("datetime64[D]"), np.log(rows["central_rate"].to_numpy())
        calendar = np.arange(dates[0], dates[-1] + 1)
        missing = calendar[np.is_busday(calendar) & ~np.isin(calendar, dates)]
        days, inner = _business_days(dates), np.arange(1, len(dates) - 1)
        best = None
        for noise in NOISE:
            bridge = Bridge(values, days, noise)
            if not len(inner):
                best = bridge, 0.0, np.array([0.02])  # nothing to learn from: a cautious guess
                break
            expected, spread = bridge.between(inner - 1, inner + 1, days[inner])
            off = np.abs(expected - values[inner])
            if best is None or np.median(off) < best[1]:
                best = bridge, np.median(off), off / spread
        after = np.searchsorted(dates, missing)
        expected, spread = best[0].between(after - 1, after, _business_days(missing))
        reach = spread * np.quantile(best[2], min(1.0, certainty * (1 + 1 / len(best[2]))))
        return pd.DataFrame({
            **{name: rows[name].iloc[0] for name in series}, "rate_date": missing.astype("datetime64[s]").astype(object),
            "estimate": np.exp(expected), "low": np.exp(expected - reach), "high": np.exp(expected + reach),
        })

    rows = quotes.where("central_rate > 0").selectExpr(*series, "rate_date", "double(central_rate) AS central_rate")
    keys = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in series)
    return rows.groupBy(*series).applyInPandas(estimates, f"{keys}, rate_date date, estimate double, low double, high double")
