"""Test that approximate and model-based jobs meet their stated accuracy."""

from datetime import date

import numpy as np
import pytest
from airside.plans.flights.regions import detect_table_regions
from airside.plans.flights.reports import region_table_extract, extract_report_lines
from airside.sources.landing import read_landed
from tests.support.compare import as_tuples


def test_detected_regions_extract_same_tables_as_templates(spark, sample_dir):
    words_df = read_landed(spark, str(sample_dir), "report_words").dropna()
    regions_df = detect_table_regions(words_df).selectExpr(
        "report_id", "page_no", "array(struct(x1, x2, y1, y2)) AS rectangles"
    )
    template_rows = set(
        as_tuples(region_table_extract(spark, str(sample_dir)).drop("line_no"))
    )
    detected_rows = as_tuples(
        extract_report_lines(words_df, regions_df).drop("line_no")
    )
    template_pages = {row[:2] for row in template_rows}
    assert {row for row in detected_rows if row[:2] in template_pages} == template_rows


def test_detects_regions_only_for_pages_without_valid_template(outcome):
    detected = outcome("report_region_detect").table
    template_pages = {
        row[:2] for row in as_tuples(outcome("region_table_extract").table)
    }
    assert template_pages.isdisjoint(row[:2] for row in as_tuples(detected))
    assert {"missing_template", "malformed_template"} <= set(
        detected["reason"].to_pylist()
    )
