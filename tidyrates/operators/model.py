"""A learned score for the chance that a quote carries a corrupted rate.

Features describe a quote against its own series: how far each rate lies from
the mean of the neighbouring quotes (log ratio), how far buying and selling
lie from the central rate, the row spread relative to the rate level and how
many rates break their series-year fences.  Corruptions such as a tenfold
rate move one rate away from both its neighbours and the other two rates,
while genuine moves shift all three together.  A logistic regression on these
features is trained with Spark ML; features are built with window functions
over series-partitioned rows, so scoring is one distributed pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrates.config import RATE_COLUMNS
from tidyrates.operators.outliers import neighbour_means

FEATURES = (
    "dev_buying",
    "dev_central",
    "dev_selling",
    "buy_vs_central",
    "sell_vs_central",
    "rel_spread",
    "fence_breaks",
)


def _abs_log_ratio(a, b) -> Column:
    a, b = F.col(a).cast("double"), F.col(b).cast("double")
    ok = (a > 0) & (b > 0)
    return F.when(ok, F.abs(F.log(a / b))).otherwise(F.lit(5.0))


def quote_features(marked: DataFrame) -> DataFrame:
    """Add the model features to series-partitioned rows carrying ``spread`` and ``flagged_columns``."""
    rows = neighbour_means(marked, RATE_COLUMNS)
    central = F.col("central_rate").cast("double")
    out = rows.withColumns(
        {
            "dev_buying": _abs_log_ratio("buying_rate", "mean_buying_rate"),
            "dev_central": _abs_log_ratio("central_rate", "mean_central_rate"),
            "dev_selling": _abs_log_ratio("selling_rate", "mean_selling_rate"),
            "buy_vs_central": _abs_log_ratio("buying_rate", "central_rate"),
            "sell_vs_central": _abs_log_ratio("selling_rate", "central_rate"),
            "rel_spread": F.when(central > 0, F.col("spread") / central).otherwise(F.lit(1.0)),
            "fence_breaks": F.size("flagged_columns").cast("double"),
        }
    )
    return out.drop(*[f"mean_{c}" for c in RATE_COLUMNS])


def train_error_model(training: DataFrame, label: str = "label") -> PipelineModel:
    """Fit the scaler and logistic regression on rows with features and a 0/1 label."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.001),
        ]
    )
    return pipeline.fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``error_score``, the model's probability that the quote is an error."""
    scored = model.transform(rows)
    return scored.withColumn("error_score", vector_to_array("probability")[1]).drop(
        "_raw", "_features", "rawPrediction", "probability", "prediction"
    )
