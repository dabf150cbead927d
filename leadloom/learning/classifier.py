"""Shared training, persistence and evaluation for all classifiers: logistic regression on hashed tokens."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.runtime import materialize, estimate_task_count
from leadloom.sources.exports import reserve_output_dir, export_table_if_absent
from leadloom.sources.files import Location

HASHED_FEATURES = 2**15
HOLD_OUT_EVERY = 5
MAX_ITERATIONS = 40
TOLERANCE = 1e-3
# Fallback score when no model can be fitted because the training set is missing a class.
NEUTRAL_SCORE = 0.5

_SCORE_BINS = 10_000


def is_held_out(key_col: str) -> Column:
    """Flag holdout rows by group key, so that related rows never leak across the train/test split."""
    return (F.col(key_col) % HOLD_OUT_EVERY == 0).alias("held_out")


def train_and_score(
    examples_df: DataFrame,
    output_dir: str,
    penalty: float = 1.0,
    run_id: str | None = None,
) -> DataFrame:
    """Train a model and score all rows. Expects ``tokens``, a nullable boolean ``label``, ``held_out`` and any keys.

    Writes ``model``, ``scores`` and holdout metrics (``quality``) under ``output_dir`` and returns the stored scores.
    Holdout labels are excluded from training. Fails if ``output_dir`` is already used, unless ``run_id`` resumes it.
    """
    reserve_output_dir(examples_df.sparkSession, output_dir, run_id)
    train(
        examples_df.filter("label IS NOT NULL AND NOT held_out"),
        f"{output_dir}/model",
        penalty,
    )
    scores_df = export_table_if_absent(
        score(examples_df, f"{output_dir}/model"), f"{output_dir}/scores"
    )
    export_table_if_absent(
        evaluate_scores(scores_df.filter("label IS NOT NULL AND held_out")),
        f"{output_dir}/quality",
    )
    return scores_df.drop("label")


def train(labelled_df: DataFrame, model_path: str, penalty: float = 1.0) -> None:
    """Fit and save a model, unless a class is missing. The L2 regularization strength is ``penalty`` / row count."""
    train_df = materialize(
        _hash_features(labelled_df).selectExpr("features", "double(label) AS label")
    )
    class_counts = [row["count"] for row in train_df.groupBy("label").count().collect()]
    if len(class_counts) < 2:
        return
    train_df = train_df.coalesce(
        estimate_task_count(train_df.sparkSession, sum(class_counts))
    )
    estimator = LogisticRegression(
        regParam=penalty / sum(class_counts),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    Location(labelled_df.sparkSession, model_path).create_once(
        lambda staging_dir: estimator.fit(train_df).save(staging_dir.uri)
    )


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``tokens`` with ``score``, the saved model's predicted probability of the positive class."""
    passthrough_cols = [name for name in examples_df.columns if name != "tokens"]
    if not Location(examples_df.sparkSession, model_path).exists():
        return examples_df.select(
            *passthrough_cols, F.lit(NEUTRAL_SCORE).alias("score")
        )
    predictions_df = LogisticRegressionModel.load(model_path).transform(
        _hash_features(examples_df)
    )
    return predictions_df.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row with class counts, ``accuracy`` at a 0.5 threshold and ROC AUC, computed from a histogram."""
    histogram_df = scores_df.groupBy(
        F.floor(F.col("score") * _SCORE_BINS).alias("bin")
    ).agg(F.count_if("label").alias("yes"), F.expr("count_if(NOT label) AS no"))
    return histogram_df.withColumn(
        "no_so_far", F.sum("no").over(Window.orderBy("bin"))
    ).selectExpr(
        "coalesce(sum(yes), 0) AS positives",
        "coalesce(sum(no), 0) AS negatives",
        f"try_divide(sum(if(bin >= {_SCORE_BINS // 2}, yes, no)), sum(yes + no)) AS accuracy",
        "try_divide(sum(yes * (no_so_far - no / 2)), 1D * sum(yes) * sum(no)) AS roc_auc",
    )


def _hash_features(examples_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(examples_df)
