from dataclasses import replace

from airside.plans.companies import company_directory, esg_ratings
from airside.plans.steps import inner_join
from tests.support.builders import land
from tests.support.odd_rows import EARLY
from tests.support.plans import executed_nodes


def list_exchanges(df):
    return [
        node.nodeName() for node in executed_nodes(df) if "Exchange" in node.nodeName()
    ]


def test_skewed_ticker_is_distributed_across_buckets(spark, warehouse, tmp_path):
    land(tmp_path, "watchlist", [(f"Company {n}", "HOT", None) for n in range(4000)])
    land(tmp_path, "price_rows", [(1, "HOT", "2021-10-05", *["2"] * 6, EARLY)])
    joined_df = inner_join(spark, str(tmp_path), warehouse)
    assert not list_exchanges(joined_df)
    counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1300
