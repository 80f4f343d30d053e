import pyarrow.parquet as pq
import pytest
from airside.operators.profiling import profile_table


@pytest.mark.parametrize("name", ["", "..", "../tables", "a/b", "*", "_hidden"])
def test_rejects_path_traversal_and_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace_table(name, spark.range(1))
