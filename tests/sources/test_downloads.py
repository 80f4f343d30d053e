"""Test loading files from a directory into the document readers, using synthetic files."""

import pytest

from airside.sources import documents
from airside.sources.landing import read_landed
from tests.support.builders import land


@pytest.mark.parametrize(("small_bytes", "is_spread"), [(10**6, True), (1, False)])
def test_only_small_inputs_are_repartitioned_for_decoding(
    spark, tmp_path, monkeypatch, small_bytes, is_spread
):
    monkeypatch.setattr(documents, "SMALL_BYTES_PER_CORE", small_bytes)
    pages_df = read_landed(
        spark, land(tmp_path / "50% of them", "landed_pages", []), "landed_pages"
    )
    assert (documents.repartition_for_decoding(pages_df) is not pages_df) == is_spread
