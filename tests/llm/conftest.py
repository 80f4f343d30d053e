"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest

from airside.llm.batches import BATCH_SETTING
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, table, write_corpus
from tests.support.compare import as_tuples


@pytest.fixture(scope="package", autouse=True)
def own_batch_size(spark):
    """Prevent the corpus operators' small Arrow batch size from leaking into other tests."""
    original_batch_size = spark.conf.get(BATCH_SETTING, None)
    yield
    if original_batch_size is None:
        spark.conf.unset(BATCH_SETTING)


@pytest.fixture(scope="package")
def frame(spark):
    return lambda rows, schema=DOCUMENTS_SCHEMA: spark.createDataFrame(
        table(rows, schema)
    ).repartition(3)


@pytest.fixture(scope="package")
def sample(sample_dir):
    """Rows of the three sample tables, with edge-case documents appended."""
    table_names = ("documents", "labels", "benchmark")
    tables = {
        name: as_tuples(pq.read_table(sample_dir / f"{name}.parquet"))
        for name in table_names
    }
    tables["documents"] += EDGE_CASE_ROWS
    return tables


@pytest.fixture(scope="package")
def texts(sample):
    """The sample's ``(doc_id, text)`` pairs, with null text replaced by an empty string."""
    return [(doc_id, text or "") for doc_id, text, *_ in sample["documents"]]


@pytest.fixture(scope="package")
def corpus_dir(sample, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), **sample)
