"""Shared helpers for training, saving, scoring and evaluating models."""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans.staging import stage
from kithgate.sources.store import Store

REGULARISATION = 0.002
MAX_ITERATIONS = 50
TOLERANCE = 1e-4

# Number of score bins for the ROC curve. Binning bounds the size of the unpartitioned window.
SCORE_BANDS = 10_000


def train(examples: DataFrame, num_features: int, store: Store, name: str) -> str:
    """Fit and save a logistic regression on `label` and a `features` array of length `num_features`; return its path.

    One all-zero example per label acts as a weak prior and keeps the fit well defined on single-class data.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id AS label", f"array_repeat(0D, {num_features}) AS features"
    )
    vectors = (
        examples.select("label", "features")
        .union(prior)
        .withColumn("features", array_to_vector("features"))
    )
    model = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(vectors)
    path = f"{store.root}/models/{name}/{uuid4().hex}"
    model.save(path)
    return path


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, replacing `features` with the predicted probability, `score`."""
    model = LogisticRegressionModel.load(model_path)
    passthrough_columns = [name for name in df.columns if name != "features"]
    predictions = model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scored: DataFrame, label_column: str = "label") -> DataFrame:
    """Return one row with the number of `examples`, the mean label and score, and the area under the ROC curve."""
    return (
        scored.groupBy(F.expr(f"int(score * {SCORE_BANDS}) AS band"))
        .agg(
            F.expr("count(1) AS n"),
            F.expr(f"sum(double({label_column})) AS yes"),
            F.expr("sum(score) AS scores"),
        )
        .selectExpr("*", "sum(n - yes) OVER (ORDER BY band) - (n - yes) / 2 AS beaten")
        .selectExpr(
            "coalesce(sum(n), 0) AS examples",
            "sum(yes) / sum(n) AS mean_label",
            "sum(scores) / sum(n) AS mean_score",
            "try_divide(sum(yes * beaten), sum(yes) * sum(n - yes)) AS area_under_roc",
        )
    )


def publish_scores(
    store: Store, name: str, model_path: str, holdout: DataFrame
) -> DataFrame:
    """Score the holdout set; publish `<name>_score`, `<name>_quality` and the model path as `<name>_model`."""
    scored = stage(score(holdout, model_path)).frame
    version = store.latest().publish(
        {f"{name}_score": scored, f"{name}_quality": evaluate_scores(scored)},
        {f"{name}_model": model_path},
    )
    return version.read(f"{name}_score")
