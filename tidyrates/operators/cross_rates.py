"""Monthly moves that contradict what all sources and currencies together imply."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import SERIES

MONTH = ["rate_year", "month_num"]


def monthly_moves(monthly: DataFrame) -> DataFrame:
    """Add each series' ``last_rate`` of the calendar month before and its ``move``, the logarithm of their ratio."""
    index, series = F.col("rate_year") * 12 + F.col("month_num"), Window.partitionBy(*SERIES).orderBy("month")
    rate = F.col("avg_central_rate").cast("double")
    rows = monthly.where("avg_central_rate > 0").withColumn("month", index)
    rows = rows.withColumn("last_rate", F.when(F.lag("month").over(series) == F.col("month") - 1, F.lag(rate).over(series)))
    return rows.where("last_rate is not null").withColumn("move", F.ln(rate / F.col("last_rate"))).drop("month")


def _currency_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve one month's equations; where only differences are fixed, the smallest effects are taken."""
    names = sorted(set(cells["currency"]))
    place = {name: i for i, name in enumerate(names)}
    matrix, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    one, other = cells["currency"].map(place), cells["other"].map(place)
    np.add.at(matrix, (one, other), cells["weight"])
    np.add.at(right, one, cells["moved"])
    effects = np.linalg.lstsq(matrix, right, rcond=1e-9)[0]
    return pd.DataFrame({**{name: cells[name].iloc[0] for name in MONTH}, "currency": names, "effect": effects})


def contradictions(monthly: DataFrame, least_gap: float = 0.05) -> DataFrame:
    """Moves more than ``least_gap`` off the sum of an effect of their source and one of their currency.

    The effects of a month are those with the least squared gaps.  A source's effect is the mean
    of what its currencies' effects leave of its moves; put into the equations, that leaves
    one equation per currency.  Spark adds these up over all sources, so a month comes down to a
    table of currencies by currencies.  Currencies are few, however many sources there are.
    """
    moves = monthly_moves(monthly)
    source_month = [*MONTH, "source_id"]
    grouped = moves.groupBy(*source_month).agg(F.collect_list(F.struct("currency", "move")).alias("own"), F.avg("move").alias("mean"))
    pairs = grouped.select(*MONTH, "own", "mean", F.inline("own")).select(*MONTH, F.size("own").alias("n"), "currency", "move", "mean", F.explode("own.currency").alias("other"))
    same = (F.col("currency") == F.col("other")).cast("double")
    cells = pairs.groupBy(*MONTH, "currency", "other").agg(
        F.sum(same - 1 / F.col("n")).alias("weight"), F.sum(same * (F.col("move") - F.col("mean"))).alias("moved")
    )
    effects = cells.groupBy(*MONTH).applyInPandas(_currency_effects, "rate_year int, month_num int, currency string, effect double")
    left = moves.join(effects, [*MONTH, "currency"]).withColumn("left", F.col("move") - F.col("effect"))
    gaps = left.withColumn("gap", F.col("left") - F.avg("left").over(Window.partitionBy(*source_month)))
    expected = F.col("last_rate") * F.exp(F.col("move") - F.col("gap"))
    return gaps.where(F.abs("gap") > least_gap).select(*SERIES, *MONTH, "avg_central_rate", expected.alias("expected_rate"), "gap")
