"""Queries that apply each corpus operator to a full table with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.decontamination import find_contamination
from leadloom.llm.language import LanguageModel, identify_language, train_language_model
from leadloom.llm.license_rules import RULES
from leadloom.llm.licenses import scan_licenses
from leadloom.llm.mixing import Mix, mix_sources
from leadloom.llm.negatives import mine_hard_negatives
from leadloom.llm.neighbours import find_nearest_neighbours
from leadloom.llm.passages import remove_repeated_passages
from leadloom.llm.personal_data import CORE_KINDS, find_personal_data
from leadloom.llm.quantising import Quantiser
from leadloom.llm.sharding import assign_shards, write_shards
from leadloom.llm.simhash import near_duplicate_groups
from leadloom.llm.toxicity import score_toxicity, train_toxicity_model
from leadloom.llm.whitening import fit_whitening, identity_error, whiten
from leadloom.llm.words import WHITESPACE_CLASS
from leadloom.llm.wrappers import extract_main_text
from leadloom.runtime import new_workspace, repartition_if_small
from leadloom.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOXIC_FROM = 0.3
NEIGHBOURS, QUERY_STRIDE = 20, 20
WHITENING_CODES = Quantiser(scale=64, offset=1_000_000)
WHITENED_COMPONENTS = 32
ANCHOR_STRIDE = 100
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from all training. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def train_production_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on ``docs``, excluding the holdout set."""
    return train_language_model(docs.filter(~is_held_out()))


def plan_production_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size, with source weights 5:2:1 and at most two epochs per document."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    model = train_production_language_model(
        read_corpus_table(spark, data_dir, "documents")
    )
    predictions = identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text as a single line, with its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    page_texts = articles.select(
        "page_id", "url", F.array_join("blocks", " ").alias("text")
    )
    return page_texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with a count and hash of the matching benchmark item ids.

    A match is any 10-gram of an item, or the entire item if it has fewer than ten words.
    """
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts and hash for the four core PII kinds, plus its spans of all kinds."""
    core_spans = F.filter("pii_spans", lambda span: span["kind"].isin(*CORE_KINDS))
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(pii_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in CORE_KINDS
        ),
        F.sha2(_format_structs(core_spans), 256).alias("base_sha256"),
        _format_structs(F.col("pii_spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards in the shared directory and return each document's shard, slot and text hash."""
    assigned = assign_shards(read_corpus_table(spark, data_dir, "documents"))
    written = write_shards(assigned, new_workspace(spark, "shards"))
    return written.select(
        "doc_id", "shard", "slot", F.sha2("text", 256).alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a hash of the rest."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    whitespace_pattern = rf"[{WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("clean_text", F.lit("")), whitespace_pattern, " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, with its source's size and target.

    ``pieces`` lists the placement of those words as ``epoch:shard:words`` for each block.
    """
    usage = plan_production_mix(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    ).usage()
    return usage.withColumn(
        "pieces", _format_structs(F.col("pieces"), ("epoch", "shard", "words"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout set's labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    return score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_windows",
        "worst_window",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project embeddings onto the top 32 principal components at unit variance and report the whitening error."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(vectors, WHITENING_CODES, WHITENED_COMPONENTS)
    whitened = whiten(vectors, model)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "axis").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
        # At tens of millions of rows the deviation overflows a long, and only this column retains the value.
        F.col("deviation").alias("wide_deviation"),
    )


def mine_production_negatives(vectors: DataFrame) -> DataFrame:
    """Mine 10 hard negatives for each of the 5 positives of every vector whose id is divisible by 100."""
    return mine_hard_negatives(
        vectors, vectors.filter(F.col("vec_id") % ANCHOR_STRIDE == 0)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and its MIT, Apache and GPL match positions, including suppressed matches."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_matches = F.filter(
        "license_matches", lambda match: match["rule"].isin(base_rule_ids)
    )
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, licenses)), ',') AS labels",
        "license_score AS score",
        "license_terms AS terms",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def _format_structs(
    items: Column, fields: tuple[str, ...] = ("kind", "start", "end")
) -> Column:
    return F.array_join(
        F.transform(
            items, lambda item: F.concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )
