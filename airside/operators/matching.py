"""Fuzzy-match misspelled names without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.names import column
from airside.functions.text import plain_form
from airside.storage import checkpoint

# Patterns for a single edit at position ``at`` of a normalised name. The question mark is a
# single-character wildcard and never occurs in a normalised name.
_SUBSTITUTION_EXPR = "overlay(form, binary('?'), at, 1)"
_INSERTION_EXPR = "overlay(form, binary('?'), at, 0)"
_DELETION_EXPR = "overlay(form, binary(''), at, 1)"


def fuzzy_match_names(
    df: DataFrame, reference_df: DataFrame, name_column: str
) -> DataFrame:
    """Match each distinct name to reference names within edit distance 1 after normalisation.

    Returns the closest as ``matched_name`` (ties broken by code point order), its ``edit_distance``
    and the ``candidate_count``. Both DataFrames must contain ``name_column``.

    Candidates come from an equi-join on single-wildcard patterns. No candidate is missed, and at
    most 36 distinct normalised reference names match a pattern, so bucket sizes stay bounded.
    """
    query_df = checkpoint(_normalise_names(df, name_column))
    lookup_df = checkpoint(
        _normalise_names(reference_df, name_column)
        .groupBy("form_id", "form")
        .agg(
            F.min(column(name_column)).alias("known_name"),
            F.count("*").alias("spellings"),
        )
    )
    query_patterns_df = _hash_edit_patterns(
        query_df.drop(name_column).distinct(),
        _SUBSTITUTION_EXPR,
        _INSERTION_EXPR,
        _DELETION_EXPR,
    )
    lookup_patterns_df = _hash_edit_patterns(
        lookup_df, f"if(at > length(form), form, {_SUBSTITUTION_EXPR})"
    )
    candidates_df = (
        query_patterns_df.join(
            lookup_patterns_df.toDF("known_id", "pattern").hint("merge"), "pattern"
        )
        .select("form_id", "known_id")
        .distinct()
    )
    # The join keys are hashes and may collide, so verify each pair on the normalised names.
    matches_df = (
        candidates_df.join(
            lookup_df.toDF("known_id", "known_form", "known_name", "spellings"),
            "known_id",
        )
        .join(query_df, "form_id")
        .withColumn("distance", F.levenshtein("form", "known_form", threshold=1))
        .filter("distance >= 0")
        .groupBy(column(name_column))
        .agg(
            F.min_by("known_name", F.struct("distance", "known_name")).alias(
                "matched_name"
            ),
            F.min("distance").alias("edit_distance"),
            F.sum("spellings").alias("candidate_count"),
        )
    )
    return (
        query_df.select(column(name_column))
        .join(matches_df, name_column, "left")
        .fillna(0, "candidate_count")
    )


def _normalise_names(df: DataFrame, name_column: str) -> DataFrame:
    normalised_df = (
        df.select(column(name_column))
        .distinct()
        .withColumn("form", plain_form(name_column))
    )
    return normalised_df.withColumn("form_id", F.xxhash64("form"))


def _hash_edit_patterns(normalised_df: DataFrame, *edit_exprs: str) -> DataFrame:
    """Hash the edit patterns of each non-empty name at every position up to one past its end."""
    hash_exprs = ", ".join(f"xxhash64({edit_expr})" for edit_expr in edit_exprs)
    return (
        normalised_df.filter("form != ''")
        # Normalised names are ASCII, and slicing bytes is much faster than slicing characters.
        .withColumn("form", F.col("form").cast("binary"))
        .withColumn("at", F.expr("explode(sequence(1, length(form) + 1))"))
        .selectExpr("form_id", f"explode(array({hash_exprs})) AS pattern")
    )
