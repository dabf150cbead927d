"""Fuzzy matching of company names, ignoring case, word order and extra words."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import or_empty, split_words

DUPLICATE_THRESHOLD = 90


def name_key(name: Column) -> Column:
    """Return a name's distinct lowercase words, sorted and joined by spaces, or '' for a blank or null name."""
    return F.array_join(
        F.sort_array(F.array_distinct(split_words(F.lower(or_empty(name))))), " "
    )


def with_name_score(pairs_df: DataFrame, key_a: str, key_b: str) -> DataFrame:
    """Add ``score``, the token-set similarity (0 to 100) of two ``name_key`` columns.

    A blank name scores 0, and a name whose tokens all occur in the other scores 100. Otherwise each
    name is reordered with the shared tokens first. The score is the best pairwise ratio among those two strings
    and the shared tokens alone, where ratio = 200 * longest common subsequence length / combined length.
    """
    token_diffs_df = pairs_df.selectExpr(
        "*",
        f"array_join(array_except(split({key_a}, ' '), split({key_b}, ' ')), ' ') AS _rest_a",
        f"array_join(array_except(split({key_b}, ' '), split({key_a}, ' ')), ' ') AS _rest_b",
    )
    min_length = f"least(length({key_a}), length({key_b}))"
    prefix_length = f"length({key_a}) - length(_rest_a)"
    shared_length = f"greatest({prefix_length} - 1, 0)"
    score_sql = f"""CASE WHEN {min_length} = 0 THEN 0D WHEN _rest_a = '' OR _rest_b = '' THEN 100D
        ELSE greatest(200D * ({prefix_length} + _common) / (length({key_a}) + length({key_b})),
                      200D * {shared_length} / ({shared_length} + {min_length})) END AS score"""
    lcs_df = token_diffs_df.withColumn(
        "_common", _common_subsequence_length("_rest_a", "_rest_b")
    )
    return lcs_df.selectExpr("* EXCEPT (_rest_a, _rest_b, _common)", score_sql)


def _common_subsequence_length(col_a: str, col_b: str) -> Column:
    """Compute the longest common subsequence (LCS) length with a bit-parallel algorithm (Crochemore et al., 2001).

    ``levenshtein`` is not equivalent, because it counts a substitution as one edit rather than two.
    The helpers are nested so that they are serialized with the task and executors need not import them.
    """

    def lcs_length(a: str, b: str) -> int:
        char_masks: dict[str, int] = {}
        for index, char in enumerate(a):
            char_masks[char] = char_masks.get(char, 0) | 1 << index
        unmatched = full_mask = (1 << len(a)) - 1
        for char in b:
            matches = unmatched & char_masks.get(char, 0)
            unmatched = (unmatched + matches) | (unmatched - matches)
        return len(a) - (unmatched & full_mask).bit_count()

    def to_code_points(texts: pd.Series, width: int, pad_value: int) -> np.ndarray:
        code_points = texts.to_numpy(f"U{width}").view(np.int32).reshape(-1, width)
        return np.where(
            np.arange(width) < texts.str.len().to_numpy()[:, None],
            code_points,
            pad_value,
        )

    def lcs_lengths_vectorized(a: pd.Series, b: pd.Series) -> np.ndarray:
        """Compute LCS lengths for a batch of pairs whose strings have at most 64 characters (one machine word)."""
        code_points_a = to_code_points(a, 64, -1)
        unmatched = np.full(len(a), 2**64 - 1, np.uint64)
        for chars in to_code_points(b, int(b.str.len().max()), -2).T:
            matches = unmatched & np.packbits(
                code_points_a == chars[:, None], bitorder="little"
            ).view("<u8")
            unmatched = (unmatched + matches) | (unmatched - matches)
        return 64 - np.bitwise_count(unmatched)

    @F.pandas_udf("int")
    def common_subsequence(a: pd.Series, b: pd.Series) -> pd.Series:
        text_lengths = np.array([texts.fillna("").str.len() for texts in (a, b)])
        non_empty = text_lengths.min(axis=0) > 0
        fits_uint64 = text_lengths.max(axis=0) <= 64
        lcs_lengths = np.zeros(len(a), np.int32)
        if (vectorizable := non_empty & fits_uint64).any():
            lcs_lengths[vectorizable] = lcs_lengths_vectorized(
                a[vectorizable], b[vectorizable]
            )
        lcs_lengths[non_empty & ~fits_uint64] = list(
            map(lcs_length, a[non_empty & ~fits_uint64], b[non_empty & ~fits_uint64])
        )
        return pd.Series(lcs_lengths)

    # Mark the UDF nondeterministic to block predicate pushdown on the score, which would evaluate it twice per pair.
    return common_subsequence.asNondeterministic()(col_a, col_b)
