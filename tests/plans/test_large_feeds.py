"""Test that large feeds are split into partitions of bounded size, using synthetic rows."""

import gzip
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from airside.jobs import JOBS
from airside.operators import spread
from airside.plans.cases.cleaning import load_clean_cases
from airside.plans.flights.models import fill_held_out_days, forecast_month
from airside.plans.flights.repair import load_repaired_flights, filter_plausible_days
from airside.plans.marts.impact import load_watched_days
from airside.plans.prices.cleaning import load_clean_prices
from airside.plans.quality.ledger import case_fates, flight_fates, price_fates
from airside.sources.landing import read_landed
from tests.support.builders import land, build_landed_table
from tests.support.odd_rows import EARLY, LATE
from tests.support.plans import executed_nodes

DAYS, KEYS, ROWS_PER_TASK = 420, 13, 500

# The first key's days are generated twice to introduce skew.
FEED_ROWS, TASKS = DAYS * (KEYS + 1), 12


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    rng = random.Random(0)
    feeds = {"flight_days": [], "price_rows": [], "case_counts": []}
    key_offsets = [(key, offset) for key in (0, *range(KEYS)) for offset in range(DAYS)]
    for row_id, (key, offset) in enumerate(key_offsets):
        day = date(2020, 7, 15) + timedelta(offset - (rng.random() < 0.05))
        landed_at = LATE if rng.random() < 0.02 else EARLY
        counts = [rng.choice([None, -5, 900, *range(40, 90)]) for _ in range(2)]
        prices = [rng.choice(["-", "900", *map(str, range(10, 30))]) for _ in range(5)]
        cases = (
            1.0 * offset,
            rng.randrange(50) / 2,
            70.0 if offset % 200 > 190 else offset % 7,
        )
        series_key = (f"company {key // 2 if key < 4 else key}", f"airport {key}")
        feeds["flight_days"].append(
            (row_id, *series_key, f"{day:%d.%m.%y}", *counts, landed_at)
        )
        feeds["price_rows"].append(
            (row_id, f"T{key}", str(day), *prices, "1", landed_at)
        )
        feeds["case_counts"].append(
            (row_id, f"land {key}", None, str(day), *cases, "9000", landed_at)
        )
    watchlist = [
        (f"company {key}", f"T{key // 3}", f"land {key // 2}")
        for key in range(KEYS - 1)
    ]
    feeds["watchlist"] = [*watchlist, (f"company {KEYS - 1}", None, None)]
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, rows in feeds.items():
        land(landing_dir, name, build_landed_table(name, rows))
    return str(landing_dir)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_large_shuffle_task_counts(df):
    """Return the partition count of each shuffle that writes more than half of a feed's rows."""
    return [
        node.numPartitions()
        for node in executed_nodes(df)
        if node.nodeName() == "Exchange"
        and node.metrics().apply("shuffleRecordsWritten").value() > FEED_ROWS / 2
    ]


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (load_repaired_flights, 1),
        (load_clean_prices, 1),
        (load_clean_cases, 1),
        (JOBS["row_ordinal"], 1),
        (load_watched_days, 1),
        (JOBS["sigma_filter"], 1),
        (JOBS["flights_covid_regression"], 3),
        (JOBS["fill_gaps_monthly_mean"], 1),
        (JOBS["lockdown_impact"], 4),
        (JOBS["sigma_clip_converged"], 1),
    ],
)
def test_partitions_scale_with_row_count_without_extra_shuffles(
    spark, landing, small_tasks, build, shuffles
):
    expected_tasks = max(TASKS, spark.sparkContext.defaultParallelism)
    assert (
        get_large_shuffle_task_counts(build(spark, landing))
        == [expected_tasks] * shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_flights_repair",
        "sigma_filter_rejects",
        "gap_fill_model",
        "flight_forecast",
    ],
)
def test_compressible_rows_are_not_coalesced_into_one_partition(
    spark, landing, small_tasks, name
):
    assert len(JOBS[name](spark, landing).inputFiles()) >= TASKS / 2


@pytest.mark.parametrize(
    ("fates", "feed"),
    [
        (flight_fates, "flight_days"),
        (price_fates, "price_rows"),
        (case_fates, "case_counts"),
    ],
)
def test_row_outcomes_are_counted_in_one_shuffle(
    spark, landing, small_tasks, fates, feed
):
    expected_tasks = max(TASKS, spark.sparkContext.defaultParallelism)
    assert get_large_shuffle_task_counts(fates(read_landed(spark, landing, feed))) == [
        expected_tasks
    ]


@pytest.fixture
def buffered(monkeypatch):
    """Return a function that makes the feeds exceed the task limit for unbuffered shuffle writes."""

    def lower_thresholds():
        monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
        monkeypatch.setattr(spread, "UNBUFFERED_TASKS", TASKS - 1, raising=False)

    return lower_thresholds


def test_iterative_sigma_clip_prunes_arrivals_from_batches(
    spark, landing, buffered, capsys
):
    buffered()
    JOBS["sigma_clip_converged"](spark, landing).explain("formatted")
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "arrivals" not in plan


@pytest.fixture
def model_sorts(spark, landing, small_tasks):
    """Count the Sort nodes in a model's plan. Each buffers its own copy of a partition's rows."""

    def count_sorts(model, *args):
        days_df = filter_plausible_days(read_landed(spark, landing, "flight_days"))
        return sum(
            node.nodeName() == "Sort" for node in executed_nodes(model(days_df, *args))
        )

    return count_sorts


def test_gap_model_does_not_sort_by_weekday(model_sorts):
    assert model_sorts(fill_held_out_days, F.dayofmonth("flight_date") == 5) == 3


def test_forecast_sorts_rows_once(model_sorts):
    assert model_sorts(forecast_month, date(2021, 8, 1)) == 1
