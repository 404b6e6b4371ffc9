"""Jobs over the analyst review log: current verdicts, rule agreement and the error model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.config import CleaningConfig
from tidyrates.operators import model as error_model
from tidyrates.operators import outliers, reviews
from tidyrates.plans.stages import OUTLIER_SQL, QuoteStages
from tidyrates.sources.extract import read_table
from tidyrates.sources.sinks import materialize, run_dir

DEFAULT = CleaningConfig()


def latest_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current verdict per reviewed quote, from the review log."""
    return reviews.latest_verdicts(read_table(spark, data_dir, "quote_reviews"))


_LATEST_VERDICTS_CTE = """
verdicts AS (
  SELECT quote_id, CASE WHEN arg_max(verdict = 'error', (reviewed_at, verdict = 'error')) THEN 'error' ELSE 'valid' END AS verdict,
         max(reviewed_at) AS reviewed_at, count(*) AS reviews,
         (count(*) FILTER (WHERE verdict = 'error') > 0 AND count(*) FILTER (WHERE verdict = 'valid') > 0) AS disagreement
  FROM quote_reviews WHERE verdict IS NOT NULL GROUP BY quote_id
)"""

LATEST_REVIEW_VERDICTS_SQL = "WITH" + _LATEST_VERDICTS_CTE + "\nSELECT * FROM verdicts"


def review_agreement(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per year: rule-based outlier flags crossed with the analysts' current verdicts."""
    st = QuoteStages.from_folder(spark, data_dir, config)
    marked = outliers.mark_outliers(st.prepared_by_series, config.outlier_columns, config.fence_k)
    return reviews.agreement(marked, latest_review_verdicts(spark, data_dir))


REVIEW_AGREEMENT_SQL = OUTLIER_SQL + "," + _LATEST_VERDICTS_CTE + """
SELECT f.rate_year, f.is_outlier AS flagged, v.verdict, count(*) AS quotes
FROM flagged f JOIN verdicts v USING (quote_id) GROUP BY ALL"""


def held_out(quote_id) -> F.Column:
    """Quotes whose verdicts are kept out of training, to measure the model honestly."""
    return (F.col(quote_id) % 5) == 0


def quote_error_model(
    spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, model_dir: str | None = None
) -> DataFrame:
    """Score every prepared quote for the chance that one of its rates is an error.

    Trains on analyst verdicts except those of held-out quotes, saves the model
    under ``model_dir`` (default: a new folder in the shared folder) and scores
    all prepared rows with the saved model, without reading reviews.
    """
    st = QuoteStages.from_folder(spark, data_dir, config)
    marked = outliers.mark_outliers(st.prepared_by_series, config.outlier_columns, config.fence_k)
    folder = run_dir(spark, "quote_error_model")
    features = error_model.quote_features(marked).select("quote_id", *error_model.FEATURES)
    features = materialize(spark, features, f"{folder}/features")  # read to choose the training rows and by the scoring
    verdicts = latest_review_verdicts(spark, data_dir).select(
        "quote_id", (F.col("verdict") == "error").cast("double").alias("label")
    )
    reviewed = features.join(verdicts, "quote_id", "inner").filter(~held_out("quote_id"))
    training = materialize(spark, reviewed, f"{folder}/training")  # training reads its rows several times
    fitted = error_model.train_error_model(training)
    path = model_dir or f"{folder}/model"
    fitted.write().overwrite().save(path)
    saved = PipelineModel.load(path)
    return error_model.score(saved, features).select("quote_id", "error_score")
