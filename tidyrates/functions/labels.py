"""Standard currency labels.

Scraped labels carry outer spaces, mixed case and spelling variants.  The
standard label trims leading and trailing U+0020 spaces only (tabs, no-break
spaces and inner spaces stay), converts to upper case and then merges the known
variants below.  Labels that match no rule keep their trimmed upper-case text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact variants that are renamed as a whole.
EXACT_ALIASES = {
    "DANISH KRONA": "DANISH KRONE",
    "DANISH KRONER": "DANISH KRONE",
}

# Ordered contains-rules: the first text found in the label decides it.
CONTAINS_RULES = (
    ("POUND", "POUND STERLING"),
    ("EURO", "EURO"),
    ("SDR", "SDR"),
    ("SWISS", "SWISS FRANC"),
)


def standard_label(c) -> Column:
    """The standard label of a raw currency label; null stays null."""
    raw = F.col(c) if isinstance(c, str) else c
    label = F.upper(F.trim(raw))  # Spark's trim removes U+0020 spaces only
    expr = None
    for variant, target in EXACT_ALIASES.items():
        cond = label == F.lit(variant)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    for needle, target in CONTAINS_RULES:
        expr = expr.when(label.contains(needle), F.lit(target))
    return expr.otherwise(label)
