"""tidyrates: profile, clean and analyse panels of daily exchange-rate quotes on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows, so the same code runs on a laptop
and on a large cluster.  Series are processed all at once, keyed by
``(source_id, currency)``.
"""

from tidyrates.config import CleaningConfig

__all__ = ["CleaningConfig"]
