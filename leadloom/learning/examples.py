"""Feature engineering for each classifier. Examples have key columns, ``held_out``, ``label`` and ``tokens``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES, link_domain, root_domain
from leadloom.functions.drafts import LONG_DASH, check_style_violations
from leadloom.functions.emails import is_valid_email, email_tier_sql
from leadloom.functions.names import name_key, with_name_score
from leadloom.functions.searches import is_listicle
from leadloom.functions.sql import let, literal, literals
from leadloom.functions.text import normalize_text, or_else
from leadloom.learning.classifier import is_held_out
from leadloom.operators.discovery import RESULT_KEY, with_blocklist_flag
from leadloom.operators.drafting import get_distinct_drafts
from leadloom.operators.joins import lookup_join
from leadloom.runtime import repartition_if_small

_LETTER_RUN = r"\p{L}+"
_SIMILARITY_THRESHOLDS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)


def build_result_examples(
    results_df: DataFrame,
    labels_df: DataFrame,
    blocklist_df: DataFrame,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Build examples for detecting company pages from a search result's URL, title, snippet and blocklist flag."""
    deduped_df = (
        repartition_if_small(results_df, *RESULT_KEY)
        .dropDuplicates(RESULT_KEY)
        .join(labels_df, RESULT_KEY, "left")
    )
    href = F.col("href")
    tokens = F.concat(
        _categorical_tokens(
            listed=F.col("listed"),
            listicle=is_listicle(F.col("title")),
            site_name_ending=F.right(F.substring_index("domain", ".", 1), F.lit(4)),
            link_depth=F.regexp_count(href, F.lit("/[^/]")),
            has_address=F.col("body").contains("@"),
        ),
        _word_tokens("href"),
        _word_tokens("title"),
        _word_tokens("body"),
    )
    flagged_df = with_blocklist_flag(
        deduped_df.withColumn("domain", link_domain(href, suffixes)), blocklist_df
    )
    label = F.col("is_company").alias("label")
    return flagged_df.select(
        *RESULT_KEY, is_held_out("query_seq"), label, tokens.alias("tokens")
    )


def build_pair_examples(
    pairs_df: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Build entity resolution examples from ``reviewed_pairs``, using company name, domain and email similarity."""
    normalized_cols = {}
    for side, source in (("a", "request"), ("b", "lead")):
        name = F.col(f"{source}.company_name")
        domain = root_domain(F.col(f"{source}.domain"), suffixes)
        normalized_cols |= {
            f"key_{side}": name_key(name),
            f"letters_{side}": _normalize_alphanumeric(name),
            f"domain_{side}": domain,
            f"host_{side}": _normalize_alphanumeric(F.col(f"{source}.domain")),
            f"site_{side}": _normalize_alphanumeric(F.substring_index(domain, ".", 1)),
            f"email_{side}": or_else(
                normalize_text(F.col(f"{source}.contact_email")), None
            ),
        }
    scored_df = with_name_score(pairs_df.withColumns(normalized_cols), "key_a", "key_b")

    def email_domain(side: str) -> Column:
        return F.substring_index(f"email_{side}", "@", -1)

    tokens = F.concat(
        _categorical_tokens(
            same_domain=F.expr("domain_a = domain_b"),
            same_address=F.expr("email_a = email_b"),
            same_mail_host=email_domain("a") == email_domain("b"),
            mails_to_lead=email_domain("a") == F.col("domain_b"),
            same_search=F.expr("request.source_query = lead.source_query"),
            one_site_extends_other=F.expr(
                "contains(host_a, site_b) OR contains(host_b, site_a)"
            ),
        ),
        _threshold_tokens("name_score", "score / 100", _SIMILARITY_THRESHOLDS),
        _threshold_tokens(
            "name_spelling",
            _edit_similarity_sql("letters_a", "letters_b"),
            _SIMILARITY_THRESHOLDS,
        ),
        _threshold_tokens(
            "site_spelling",
            _edit_similarity_sql("site_a", "site_b"),
            _SIMILARITY_THRESHOLDS,
        ),
        _threshold_tokens(
            "shared_words",
            "size(array_intersect(split(key_a, ' '), split(key_b, ' ')))",
            (1, 2, 3),
        ),
    )
    label = F.col("same_company").alias("label")
    return scored_df.select(
        "request_seq",
        "lead_id",
        is_held_out("request_seq"),
        label,
        tokens.alias("tokens"),
    )


def build_draft_examples(completions_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """Build examples for predicting draft approval from length, style and mentions of the company."""
    drafts_df = lookup_join(
        get_distinct_drafts(completions_df),
        leads_df.selectExpr("id AS lead_id", "company_name"),
        "lead_id",
    )
    text = F.col("text")
    company = or_else(normalize_text(F.col("company_name")), None)
    tokens = F.concat(
        _categorical_tokens(
            model=F.col("model_name"),
            names_company=F.lower(text).contains(company),
            placeholder=text.rlike(
                r"\[[^\[\]\n]{2,40}\]|\{[^{}\n]{2,40}\}|<[^<>\n]{2,40}>"
            ),
            long_dash=text.rlike(LONG_DASH),
            doubled_comma=text.rlike(r",\s*+,"),
            opening=F.regexp_extract(F.lower(text), r"\p{L}+", 0),
            **check_style_violations(F.col("body")),
        ),
        _threshold_tokens("words", "word_count", (20, 50, 80, 110, 130, 150, 171, 250)),
        _threshold_tokens(
            "company_words",
            f"size(array_intersect({_tokenize_sql('company_name')}, {_tokenize_sql('text')}))",
            (1, 2, 3),
        ),
    )
    label = F.col("approved").alias("label")
    return drafts_df.select(
        "completion_id",
        "lead_id",
        is_held_out("lead_id"),
        label,
        tokens.alias("tokens"),
    )


def build_reply_examples(
    leads_df: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Build examples for predicting whether a lead replies, using only features available before outreach."""
    email = normalize_text(F.col("contact_email"))
    status = F.col("status")
    tokens = F.concat(
        _categorical_tokens(
            category=F.col("category"),
            source=F.col("email_source"),
            mode=F.col("processing_mode"),
            tier=F.when(
                is_valid_email(F.col("contact_email")),
                F.expr(email_tier_sql("lower(contact_email)")),
            ),
            mails_own_domain=F.substring_index(email, "@", -1)
            == normalize_text(F.col("domain")),
            ending=F.regexp_extract(root_domain(F.col("domain"), suffixes), r"\..*", 0),
            search_wording=F.substring_index("source_query", " ", 2),
        ),
        _word_tokens("company_name"),
    )
    label = (
        F.when(status.isin(*V.REPLY_STATUSES), True)
        .when(status == V.NO_RESPONSE, False)
        .alias("label")
    )
    return repartition_if_small(leads_df, "id").select(
        "id", is_held_out("id"), label, tokens.alias("tokens")
    )


def _categorical_tokens(**features: Column) -> Column:
    """Encode each feature as a ``name=value`` token, treating null as its own category."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def _word_tokens(column: str) -> Column:
    """Emit one token per sequence of letters, prefixed with the column name."""
    return F.expr(
        f"transform({_tokenize_sql(column)}, term -> concat('{column}:', term))"
    )


def _threshold_tokens(name: str, value_sql: str, thresholds: Sequence[float]) -> Column:
    """Emit one token per threshold that the value meets, so a linear model can fit nonlinear effects."""
    thresholds_met_sql = (
        f"filter(array({literals(thresholds)}), step -> number >= step)"
    )
    return F.expr(
        let(
            "number",
            value_sql,
            f"transform({thresholds_met_sql}, step -> concat('{name}>=', string(step)))",
        )
    )


def _tokenize_sql(column: str) -> str:
    return (
        f"regexp_extract_all(lower(coalesce({column}, '')), {literal(_LETTER_RUN)}, 0)"
    )


def _normalize_alphanumeric(text: Column) -> Column:
    return or_else(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", ""), None)


def _edit_similarity_sql(col_a: str, col_b: str) -> str:
    return f"1 - levenshtein({col_a}, {col_b}) / greatest(length({col_a}), length({col_b}))"
