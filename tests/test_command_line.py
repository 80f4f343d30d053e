import re
from datetime import date

import pytest

from airside.__main__ import main
from airside.jobs import JOBS
from airside.sources.warehouse import TableShrinkageError


def test_every_job_is_listed_with_a_description(capsys):
    main([])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_max_loss_preserves_table_when_row_count_drops(spark, sample_dir, warehouse):
    warehouse.replace_table("esg_ratings", spark.range(10_000).toDF("esg_score"))
    path_args = ["--data", str(sample_dir), "--warehouse", warehouse.root]
    with pytest.raises(TableShrinkageError, match="of 10000 rows"):
        main(["esg_ratings", *path_args, "--max-loss", "esg_ratings=0.5"])
    with pytest.raises(SystemExit):
        main(["esg_ratings", *path_args, "--max-loss", "esg_ratings=50"])
    assert warehouse.read("esg_ratings").count() == 10_000


@pytest.mark.parametrize(
    "arguments",
    [
        "nothing --data x",
        "melt",
        "melt --data x --set limit",
        "melt --data x --set limit=1",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
