import pytest
from airside.operators.filters import drop_rows_by_id

ROWS = [(n, f"wide {n}") for n in range(30_000)]


def is_listed(row_id):
    return row_id % 3 == 0 or row_id % 1024 in (63, 64, 1023) or 5000 <= row_id < 12_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Create 12 Parquet files with several row groups each, under a path that needs escaping."""
    path = str(tmp_path_factory.mktemp("rows") / "100% wide é")
    df = spark.range(len(ROWS), numPartitions=12).selectExpr(
        "id", "'wide ' || id AS payload"
    )
    df.write.option("parquet.block.size", 8000).parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def listed(spark):
    ids = [row_id for row_id, _ in ROWS if is_listed(row_id)]
    return spark.createDataFrame(zip([*ids, *ids[:99], None, -1]), "id bigint")


def test_handles_empty_id_list_and_empty_table(spark, listed):
    assert drop_rows_by_id(spark.range(5), listed.limit(0), "id").count() == 5
    assert drop_rows_by_id(spark.range(0), listed, "id").isEmpty()
