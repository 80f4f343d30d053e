"""Test that every deterministic job matches its SQL or brute-force reference implementation."""

import pytest

from airside.jobs import JOBS
from tests.support.expected import BRUTE_FORCE, SQL

TESTED_BY_ACCURACY = {
    "box_stats_approx",
    "flight_forecast",
    "gap_fill_model",
    "profile_distinct_approx",
    "recovery_clusters",
    "report_region_detect",
    "value_counts_approx",
}


def test_every_job_has_reference_or_accuracy_test():
    assert JOBS.keys() == {*SQL, *BRUTE_FORCE, *TESTED_BY_ACCURACY}
