"""Scoring queries that train classifiers on manual labels and historical outcomes.

Each query saves its ``model``, ``scores`` and holdout ``quality`` metrics under ``output`` (default: the shared folder).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.learning import examples
from leadloom.learning.classifier import NEUTRAL_SCORE, train_and_score
from leadloom.queries.matching import reviewed_pairs
from leadloom.queries.trial import SUFFIXES
from leadloom.runtime import new_workspace
from leadloom.sources.tables import read_table, read_tables


def learned_result_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each search result is a company's own page."""
    tables = read_tables(
        spark, data_dir, "search_results", "result_labels", "directory_domains"
    )
    examples_df = examples.build_result_examples(*tables, SUFFIXES)
    return train_and_score(
        examples_df, output or new_workspace(spark, "result-filter"), penalty=10
    )


def learned_duplicate_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each pair submitted for review refers to the same company."""
    examples_df = examples.build_pair_examples(
        reviewed_pairs(spark, data_dir), SUFFIXES
    )
    return train_and_score(
        examples_df, output or new_workspace(spark, "duplicate-matcher")
    )


def learned_draft_approval(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each draft's approval probability and flag whether to regenerate it."""
    examples_df = examples.build_draft_examples(
        *read_tables(spark, data_dir, "completions", "leads")
    )
    scores = train_and_score(
        examples_df, output or new_workspace(spark, "draft-approval")
    )
    return scores.withColumn("regenerate", F.col("score") < NEUTRAL_SCORE)


def learned_reply_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each lead replies."""
    examples_df = examples.build_reply_examples(
        read_table(spark, data_dir, "leads"), SUFFIXES
    )
    return train_and_score(
        examples_df, output or new_workspace(spark, "reply-propensity"), penalty=5
    )
