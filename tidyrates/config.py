"""Parameters of the cleaning job and the fixed shape of the quote extract."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Columns of the raw quote extract, in stored order.
QUOTE_COLUMNS = (
    "quote_id",
    "source_id",
    "rate_date",
    "currency",
    "rate_year",
    "rate_month",
    "buying_rate",
    "central_rate",
    "selling_rate",
    "captured_at",
)

# Fields a quote must carry to be loaded.
REQUIRED_FIELDS = (
    "rate_date",
    "currency",
    "rate_year",
    "rate_month",
    "buying_rate",
    "central_rate",
    "selling_rate",
)

RATE_COLUMNS = ("buying_rate", "central_rate", "selling_rate")

# A series is one currency as published by one source.
SERIES = ("source_id", "currency")

# One quote per source, day and currency.
QUOTE_KEY = ("source_id", "rate_date", "currency")


@dataclass(frozen=True)
class CleaningConfig:
    """Settings of the cleaning job.

    ``as_of`` is the extraction day: quotes dated after it are future rows and
    the annual reports compare each December with the month of ``as_of``.
    Shares are decimals (``Decimal("0.01")`` is 1%) so that a share exactly at
    the threshold is compared exactly.
    """

    as_of: date = date(2024, 7, 12)
    dropped_weekdays: tuple[int, ...] = (1,)  # Spark dayofweek: Sunday = 1
    min_label_share: Decimal = Decimal("0.01")
    min_year_share: Decimal = Decimal("0.01")
    fence_k: Decimal = Decimal("1.5")
    outlier_columns: tuple[str, ...] = RATE_COLUMNS
    # Column whose own value stands in for a missing neighbour, per rate column.
    # Selling rates fall back to the central rate, so published repaired
    # values stay reproducible; the other two fall back to themselves.
    edge_fallback: tuple[tuple[str, str], ...] = (
        ("buying_rate", "buying_rate"),
        ("central_rate", "central_rate"),
        ("selling_rate", "central_rate"),
    )
    max_repair_rounds: int = 10

    def __post_init__(self):
        # At most 1 / share labels or years are kept; they are broadcast, so the share bounds their number.
        if min(self.min_label_share, self.min_year_share) < Decimal("0.0001"):
            raise ValueError("minimum shares must be at least 0.0001")

    def fallback_for(self, column: str) -> str:
        return dict(self.edge_fallback).get(column, column)
