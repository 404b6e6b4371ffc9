"""Levels, republished rates, contradictions and foreign files, against plain versions on made-up rows."""

import datetime as dt
import glob
import itertools
import random
from decimal import Decimal as D

import numpy as np
import pytest

from tidyrates.operators import breaks, cross_rates, gaps, summaries

DAY = dt.date(2024, 1, 1)  # a Monday


def cuts_by_all_ends(values, shortest, penalty):
    """Best (cost, cuts, places) of every beginning, trying every last segment."""
    best = {0: (-penalty, -1, [])}
    for end in range(shortest, len(values) + 1):
        tried = []
        for start in best:
            if end - start >= shortest:
                part, (cost, n, places) = values[start:end], best[start]
                tried.append((round(cost + penalty + ((part - part.mean()) ** 2).sum(), 9), n + 1, [*places, start]))
        best[end] = min(tried)
    return best[len(values)][2][1:] if len(values) >= shortest else []


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    levels = np.repeat(draw.choice([0, 1, 3], 8), draw.integers(2, 30, 8))
    values = levels + draw.choice([0, 0.1, 0.6]) * draw.standard_normal(len(levels))
    assert breaks.best_cuts(values, 5, 1.0) == cuts_by_all_ends(values, 5, 1.0)


def test_shifts_are_found_and_single_errors_are_not(spark):
    rates = [D(10)] * 30 + [D(1000)] + [D(10)] * 29 + [D(40)] * 25
    rows = [(1, "A", DAY + dt.timedelta(i), r) for i, r in enumerate(rates)] + [(2, "B", DAY, D(5)), (2, "B", DAY + dt.timedelta(1), D(0))]
    quotes = spark.createDataFrame(rows, "source_id long, currency string, rate_date date, central_rate decimal(18,4)")
    found = breaks.level_segments(quotes, penalty=25.0).orderBy("source_id", "segment").collect()
    assert [(r.source_id, r.segment, r.first_date, r.observations) for r in found] == [(1, 1, DAY, 60), (1, 2, DAY + dt.timedelta(60), 25), (2, 1, DAY, 1)]
    assert found[0].change is None and found[1].level == pytest.approx(40)
    assert breaks.level_segments(quotes.limit(0)).count() == 0


def test_contradictions_across_a_chain_of_sources(spark):
    """No source quotes both A and D; three others link them."""
    quoted = {1: "AB", 2: "BC", 3: "CD", 4: "AB", 5: "BC", 6: "CD", 7: "AD"}
    effect, local = dict(zip("ABCD", (1.0, 1.1, 0.9, 1.3))), {s: 1 + s / 10 for s in quoted}
    rows = [(s, c, 2024, m, D(str(round(100 * (effect[c] * local[s]) ** (m - 1), 6)))) for s, held in quoted.items() for c in held for m in (1, 2)]
    schema = "source_id long, currency string, rate_year int, month_num int, avg_central_rate decimal(38,6)"
    monthly = spark.createDataFrame(rows, schema)
    assert cross_rates.contradictions(monthly).count() == 0
    wrong = [(*r[:4], r[4] * 2) if r[:4] == (7, "D", 2024, 2) else r for r in rows]
    found = cross_rates.contradictions(spark.createDataFrame(wrong, schema)).collect()
    assert max(found, key=lambda r: abs(r.gap)).source_id == 7
    later = [(1, "A", 2024, 4, D(5)), (1, "B", 2024, 4, D(900))]  # no month before: no move
    assert cross_rates.contradictions(spark.createDataFrame(rows + later, schema)).count() == 0


def test_missing_days_are_estimated(spark):
    """A tenth of a random walk is hidden: about nine in ten hidden rates lie within their bounds."""
    draw, rows, hidden = np.random.default_rng(1), [], {}
    for source in range(6):
        rate = 5 * np.exp(np.cumsum(draw.standard_normal(500) * 0.01))
        for i in range(500):
            day = DAY + dt.timedelta(i)
            if i % 499 and draw.random() < 0.1:
                hidden[source, day] = rate[i]
            elif day.weekday() < 5 or draw.random() < 0.1:
                rows.append((source, "A", day, D(str(round(rate[i], 4)))))
    rows += [(98, "A", DAY, D(1)), (99, "A", DAY, D(2)), (99, "A", DAY + dt.timedelta(3), D(2)), (99, "B", DAY, D(0))]
    quotes = spark.createDataFrame(rows, "source_id long, currency string, rate_date date, central_rate decimal(18,4)")
    found = {(r.source_id, r.rate_date): r for r in gaps.estimate_missing(quotes).collect()}
    weekdays = {key for key in hidden if key[1].weekday() < 5}
    assert set(found) == weekdays | {(99, DAY + dt.timedelta(1)), (99, DAY + dt.timedelta(2))}
    assert all(0 < r.low <= r.estimate <= r.high for r in found.values())
    assert 0.8 < np.mean([found[key].low <= hidden[key] <= found[key].high for key in weekdays]) < 0.98


def test_spans_are_answered_from_summaries(spark):
    """Ranks are off by at most half a percent, for spans of any length."""
    draw = random.Random(1)
    days = [DAY + dt.timedelta(i) for i in range(0, 500)]
    rates = {(s, day): draw.randrange(1, 10_000) for s in range(12) for day in days}
    changes = {}
    for (s, day), rate in rates.items():
        if day > DAY:
            changes.setdefault(day.year * 12 + day.month - 1, []).append(rate / rates[s, day - dt.timedelta(1)] - 1)
    rows = [(s, "A", day, D(rate)) for (s, day), rate in rates.items()] + [(50, "A", DAY, D(0)), (50, "A", days[1], D(5))]
    stored = summaries.monthly_changes(spark.createDataFrame(rows, "source_id long, currency string, rate_date date, central_rate decimal(18,4)"))
    for months in (1, 5, 12):
        for r in summaries.change_quantiles(stored, months).collect():
            until = r.rate_year * 12 + r.month_num - 1
            held = sorted(x for m in range(until - months + 1, until + 1) for x in changes.get(m, []))
            assert r.observations == len(held)
            for name, p in summaries.PERCENTILES.items():
                slack = 0.005 * len(held) + 1
                low, high = max(1, int(p * len(held) - slack)), min(len(held), int(p * len(held) + slack) + 1)
                assert held[low - 1] <= r[name] <= held[high - 1]
FILE = '''buying\tName\tcentral\tselling\tDay\tOffice\tNo.\tYear\tMonth\tExtra
1.5\tEURO\t1.6\t1.7\t2024-07-01\t1\t30\t2024\tJuly\tx
1.5\t" EURO\n"\t1.6\t1.7\t2024-07-02\t1\t4\t2024\t""\t
1.5\tEURO\tn/a\t1.7\t2024-07-01\t1\t5\t2024\tJuly\tx
1.5\tEURO\t1.60001\t1.7\t2024-07-01\t1\t6\t2024\tJuly\tx
1.5\tEURO      \t1.6\t1.7\t2024-07-01\t1\t7\t2024\tJuly\tx
1.5\t\t1.6\t1.7\t2024-07-01\t1\t8\t2024\tJuly\tx
1.5\tEURO\t1.6\t1.7\t2024\t1\t9\t2024\tJuly\tx
1.5\tEURO\t1.6\t1.7\t2024-07-01\t1\t10\t99999\tJuly\tx
1.5\tEURO\t1.6
'''
