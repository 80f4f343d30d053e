"""Test that edge-case input is not truncated or rejected, using synthetic pages, files and rows."""

import pytest

from airside.jobs import JOBS
from airside.operators.profiling import estimate_frequent_values
from tests.support.builders import land
from tests.support.odd_rows import EARLY

LAYOUT = [
    ("source_file_id", "bigint"),
    ("record_no", "bigint"),
    ("cells", "map<string,string>"),
]
ICON = "<svg><title/><style/></svg>"
HIDDEN_TABLES = (
    "<iframe><table><td>a</table></iframe><template><table><td>b</table></template>"
)


@pytest.fixture
def on_page(spark, tmp_path):
    def run_job(job, kind, html):
        return JOBS[job](
            spark, land(tmp_path / job, "landed_pages", [(1, kind, "S", EARLY, html)])
        )

    return run_job


def test_small_min_share_is_honoured_or_raises(spark):
    df = spark.range(24_000).selectExpr("string(id % 12000) AS cell")
    assert estimate_frequent_values(df, ["cell"], min_share=0.00008).count() == 12_000
    with pytest.raises(ValueError, match="min_share"):
        estimate_frequent_values(df, ["cell"], min_share=1e-6)
