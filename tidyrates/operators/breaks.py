"""Lasting changes of level in series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidyrates.config import SERIES

SEGMENTS = "segment int, first_date date, last_date date, observations bigint, level double, change double"
SWEEP = 16  # steps after which useless cuts are looked for
TIE = 1e-9  # costs this close count as equal, so that rounding decides nothing


def best_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut ``values`` so that squared distances from each segment's mean, plus ``penalty`` per cut, are least.

    The best division of every tail is found from the back.  A cut that is already worse
    than one further ahead is dropped for good, so a series with clear levels costs little
    more than its length.  In a tie fewer cuts win, then the earliest.
    """
    n = len(values)
    values = values - values.mean() if n else values
    sums, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(values * values))
    last = n - shortest  # the last start of a segment
    starts = np.arange(max(0, last + 1))
    best = squares[n] - squares[starts] - (sums[n] - sums[starts]) ** 2 / (n - starts)  # a single segment at first
    cuts, following = np.zeros(n + 1, int), np.full(n + 1, n)
    # Possible ends of a first segment: where, the sums and squares before, the best cost behind, and from which start on an end is of no use.
    held, size = np.empty((5, len(starts))), 0
    for start in range(last, -1, -1):
        if (new := start + shortest) <= last:
            held[:, size] = new, sums[new], squares[new], best[new], -1
            size += 1
        if not size:
            continue
        ends, before, squared, behind, dropped = held[:, :size]
        distance = before - sums[start]
        distance *= distance
        distance /= ends - start
        without = squared - squares[start]
        without -= distance
        without += behind
        least = without.min() + penalty
        if least < best[start] - TIE:
            total = without + penalty
            equal = np.flatnonzero(total <= least + TIE)
            places = ends[equal].astype(int)
            chosen = np.lexsort((places, cuts[places]))[0]
            if total[equal[chosen]] < best[start] - TIE:
                best[start], cuts[start], following[start] = total[equal[chosen]], cuts[places[chosen]] + 1, places[chosen]
        if start % SWEEP == 0:
            dropped[(without > best[start] + 2 * TIE) & (dropped < 0)] = start - shortest
            useful = np.flatnonzero(dropped < start)
            held[:, : len(useful)], size = held[:, useful], len(useful)
    found, at = [], 0
    while n and following[at] < n:
        at = int(following[at])
        found.append(at)
    return found


def level_segments(quotes: DataFrame, shortest: int = 20, penalty: float = 1.0, series=SERIES) -> DataFrame:
    """Cut each series where its central rate moves to a lasting new level; one row per segment.

    Levels are compared as logarithms, so a series' unit doesn't matter.  ``quotes`` has one
    row per series and day with a rate above zero: a series is as long as its span of days
    at most, and is handled whole by one task.
    """

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rate_date")
        logs = np.log(rows["central_rate"].to_numpy())
        edges = [0, *best_cuts(logs, shortest, penalty), len(rows)]
        days, pairs = rows["rate_date"].to_numpy(), list(zip(edges, edges[1:]))
        levels = np.array([np.exp(logs[a:b].mean()) for a, b in pairs])
        return pd.DataFrame({
            **{name: rows[name].iloc[0] for name in series},
            "segment": range(1, len(pairs) + 1), "first_date": [days[a] for a, _ in pairs], "last_date": [days[b - 1] for _, b in pairs],
            "observations": [b - a for a, b in pairs], "level": levels, "change": [None, *(levels[1:] / levels[:-1] - 1)],
        })

    rows = quotes.where("central_rate > 0").selectExpr(*series, "rate_date", "double(central_rate) AS central_rate")
    keys = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in series)
    return rows.groupBy(*series).applyInPandas(segments, f"{keys}, {SEGMENTS}")
