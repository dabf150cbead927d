"""Training corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the columns of ``docs``. Empty input gives empty
output, text is never truncated, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.decontamination import decontaminate
from leadloom.llm.language import filter_by_language_score
from leadloom.llm.queries import (
    train_production_language_model,
    plan_production_mix,
    read_corpus_table,
)
from leadloom.llm.sharding import (
    assign_shards,
    partition_by_shard,
    add_epoch_numbers,
    write_shards,
)
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.runtime import new_workspace, stage, temporary_staging


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score too low for every language, including those with null text or no letters.

    If there are no ``lang`` labels to train on, all texts with a letter are kept. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_production_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the smallest id.

    Null and blank texts share a fingerprint, so they form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full.

    Null and empty texts are kept, and null benchmark items never match. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting each document zero to two times. Null counts as a source.

    Null and blank texts are never sampled. Duplicate rows are treated as separate documents.
    """
    return plan_production_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``epoch``, ``slot`` and ``shard`` columns, and partition the rows by shard.

    All rows are kept, including null texts. Duplicate rows get successive epochs and are sharded independently.
    """
    return partition_by_shard(
        assign_shards(add_epoch_numbers(docs), apart_by=["epoch"])
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    Only the final output is retained, as one directory per shard.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_staging():
        for _, stage_fn in upstream_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), release_shuffles=True)
        return write_shards(
            final_stage(spark, docs, sf_dir), new_workspace(spark, "corpus")
        )
