from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh32_intdigest

from airside.llm.fingerprints import find_chunk_boundaries, with_fingerprints
from tests.llm.texts import EDGE_CASE_ROWS, prose
from tests.support.compare import as_tuples


def reference_chunks(data):
    """Split data into content-defined chunks byte by byte, with a target size of 32 bytes."""
    boundaries, rolling_hash = [0], 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (
            2 * rolling_hash + (xxh32_intdigest(bytes([byte])) >> 16)
        ) % 2**16
        size = end - boundaries[-1]
        if (
            size == 256
            or end == len(data)
            or size >= 8
            and rolling_hash < (4096 if size > 32 else 1024)
        ):
            boundaries.append(end)
    return [data[start:end] for start, end in pairwise(boundaries)]


def reference_containment(query_text, target_text):
    query_chunks, target_chunks = (
        set(reference_chunks((text or "").encode()))
        for text in (query_text, target_text)
    )
    return (
        sum(map(len, query_chunks & target_chunks)) / sum(map(len, query_chunks))
        if query_chunks
        else float(not target_chunks)
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.binary(max_size=2000))
@example(prose(1, 2000).encode())
@example(b"".join(bytes([byte]) * 600 for byte in range(20)))
def test_chunk_boundaries_match_reference_rolling_hash(data):
    spans = pairwise([0, *find_chunk_boundaries(data)])
    assert [data[start:end] for start, end in spans] == reference_chunks(data)


def test_fingerprints_match_iff_texts_match(frame):
    rows = as_tuples(
        with_fingerprints(frame(EDGE_CASE_ROWS)).select("text", "fingerprint")
    )
    distinct = {(text or "", fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and ("", "") in distinct
    assert len(distinct) == len(dict(distinct)) == len(set(dict(distinct).values()))
