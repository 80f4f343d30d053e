"""ESG risk ratings, where a lower score is better."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.numbers import plain_decimal
from airside.operators.duplicates import get_latest_per_key
from airside.operators.joins import lookup, patch_rows, with_group_stats
from airside.operators.ordering import rank_distinct_values
from airside.operators.projections import nan_to_null
from airside.plans.companies.directory import FETCH_ORDER, load_directory
from airside.sources.landing import filter_by_kind, read_landed
from airside.sources.lineage import stages
from airside.sources.warehouse import Warehouse
from airside.sources.web_pages import FieldSelector, read_records
from airside.storage import checkpoint

# HTML selector for each field on a rating page. Peer companies' values may appear first, so the
# overall rating fields use the last match.
RATING_FIELDS = {
    "esg_score": FieldSelector("div", "Sz(36) Wt(600)", -1),
    "percentile_text": FieldSelector("span", "Bd($line) Sz(12)", -1),
    "risk_level": FieldSelector("div", "Sz(s) Wt(500)", -1),
    "environment_score": FieldSelector("div", "Box(ib) Top(9)", 0),
    "social_score": FieldSelector("div", "Box(ib) Top(9)", 1),
    "governance_score": FieldSelector("div", "Box(ib) Top(9)", 2),
}
SCORE_COLUMNS = ("esg_score", "environment_score", "social_score", "governance_score")


def with_numeric_scores(ratings: DataFrame) -> DataFrame:
    """Parse the four score columns as numbers; values that are not plain decimals become null."""
    return ratings.withColumns({name: plain_decimal(name) for name in SCORE_COLUMNS})


def get_current_ratings(pages: DataFrame, manual_ratings: DataFrame) -> DataFrame:
    """Return each company's latest manual rating, falling back to its latest scraped rating."""
    rating_pages = filter_by_kind(pages, "rating").selectExpr(
        *FETCH_ORDER, "subject AS company_name", "html"
    )
    scraped = with_numeric_scores(read_records(rating_pages, RATING_FIELDS))
    latest_scraped = get_latest_per_key(scraped, ["company_name"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    latest_manual = get_latest_per_key(
        nan_to_null(manual_ratings), ["company_name"], ["entry_id"]
    )
    return patch_rows(
        latest_scraped.withColumn("origin", F.lit("page")),
        latest_manual.drop("entry_id", "entered_at").withColumn(
            "origin", F.lit("manual")
        ),
        ["company_name"],
    )


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the landed rating pages and manual ratings."""
    pages = read_landed(spark, data_dir, "landed_pages")
    return get_current_ratings(pages, read_landed(spark, data_dir, "manual_ratings"))


@stages("esg_ratings", sources=["landed_pages", "manual_ratings"])
def esg_ratings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract ratings from the landed pages, apply manual overrides and stage the result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.stage("esg_ratings", load_ratings(spark, data_dir))


def esg_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's score within its industry and overall. Equal scores share a rank."""
    listings = (
        load_directory(spark, data_dir).select("company_name", "industry").distinct()
    )
    scores = load_ratings(spark, data_dir).select("company_name", "esg_score")
    joined = lookup(checkpoint(listings), scores, ["company_name"], "industry", "inner")
    rated = checkpoint(joined.dropna())
    peer_aggs = {"peer_count": F.count("*"), "peer_mean": F.avg("esg_score")}
    peer_ranks = rank_distinct_values(rated, "esg_score", "peer_rank", ["industry"])
    overall_ranks = rank_distinct_values(rated, "esg_score", "overall_rank")
    join_ranks = partial(lookup, spread_by="company_name", keyed_like=rated)
    return (
        with_group_stats(rated, ["industry"], peer_aggs, spread_by="company_name")
        .transform(join_ranks, peer_ranks, ["industry", "esg_score"])
        .transform(join_ranks, overall_ranks, ["esg_score"])
        .select(*rated.columns, *peer_aggs, "peer_rank", "overall_rank")
    )
