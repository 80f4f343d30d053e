"""Read raw feeds and documents from the landing zone, one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "flight_days": """
        row_id bigint, company_name string, airport string, flight_date string,
        departures bigint, arrivals bigint, received_at timestamp_ntz""",
    "price_rows": """
        row_id bigint, ticker string, price_date string, open_price string, high_price string,
        low_price string, close_price string, adj_close string, volume string,
        scraped_at timestamp_ntz""",
    "case_counts": """
        row_id bigint, location_name string, continent string, case_date string,
        total_cases double, new_cases double, stringency_index double, population string,
        received_at timestamp_ntz""",
    "flight_reports": """
        report_id bigint, company_name string, airport string, published_at timestamp_ntz,
        template_json string""",
    "report_words": "report_id bigint, page_no int, x double, y double, word string",
    "traffic_workbooks": """
        workbook_id bigint, company_name string, published_at timestamp_ntz, file_bytes binary""",
    "landed_pages": """
        page_id bigint, page_kind string, subject string, fetched_at timestamp_ntz, html string""",
    "landed_files": """
        file_id bigint, file_kind string, file_name string, file_charset string,
        landed_at timestamp_ntz, file_bytes binary""",
    "watchlist": "company_name string, ticker string, country string",
    "company_fixes": "company_name string, new_name string, is_dropped boolean, new_country string",
    "manual_ratings": """
        entry_id bigint, company_name string, esg_score double, percentile_text string,
        risk_level string, environment_score double, social_score double, governance_score double,
        entered_at timestamp_ntz""",
}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


def landed_path(data_dir: str, table: str) -> str:
    """Return the path of a landed table's file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(landed_path(data_dir, table))


def stream_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table as a stream that picks up new files as they appear."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def filter_by_kind(documents: DataFrame, *kinds: str) -> DataFrame:
    """Filter landed pages or files to the given kinds."""
    kind_col = "page_kind" if "page_kind" in documents.columns else "file_kind"
    return documents.filter(F.col(kind_col).isin(*kinds))
