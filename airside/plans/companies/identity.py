"""Entity resolution for company symbols and name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.components import connected_components
from airside.operators.joins import with_group_stats
from airside.operators.matching import fuzzy_match_names
from airside.plans.companies.directory import load_directory, profile_extract
from airside.sources.landing import read_landed
from airside.storage import checkpoint

LINKING_FIELDS = ("company_name", "ticker", "website")


def resolve_identity_groups(records: DataFrame) -> DataFrame:
    """Group symbols into connected components based on shared field values.

    Each symbol gets an edge only to the minimum symbol with the same value, so the edge count
    grows linearly rather than quadratically with the number of symbols sharing that value.
    """
    # Add a self-loop for every symbol so that isolated nodes are preserved.
    field_values = checkpoint(
        records.withColumn("itself", F.col("symbol"))
        .unpivot("symbol", [*LINKING_FIELDS, "itself"], "field", "value")
        .dropna()
        .distinct()
    )
    edges = with_group_stats(
        field_values, ["field", "value"], {"first": F.min("symbol")}, "symbol"
    )
    components = connected_components(
        edges.selectExpr("symbol AS node", "first AS neighbour")
    )
    group_aggs = {"group_symbol": F.min("node"), "group_size": F.count("*")}
    labelled = with_group_stats(components, ["component"], group_aggs, spread_by="node")
    return labelled.selectExpr("node AS symbol", *group_aggs)


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols of the same or related companies by shared names, tickers and websites."""
    return resolve_identity_groups(profile_extract(spark, data_dir))


def company_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match company names from manual ratings that have no exact match in the directory."""
    listed_names = checkpoint(
        load_directory(spark, data_dir).select("company_name").distinct()
    )
    manual_names = (
        read_landed(spark, data_dir, "manual_ratings").select("company_name").distinct()
    )
    return fuzzy_match_names(
        manual_names.join(listed_names, "company_name", "left_anti"),
        listed_names,
        "company_name",
    )
