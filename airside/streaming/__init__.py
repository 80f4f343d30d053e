"""Streaming jobs. Each call processes all available input, then returns its output table.

Calling a job again with the same warehouse resumes from its checkpoint. Results do not depend on
arrival order or micro-batch boundaries.
"""

from airside.streaming.flights import stream_gap_monitor, stream_monthly_flights
from airside.streaming.latest import stream_case_latest, stream_profile_upsert
from airside.streaming.prices import stream_csv_ingest, stream_price_dedup

__all__ = [
    "stream_case_latest",
    "stream_csv_ingest",
    "stream_gap_monitor",
    "stream_monthly_flights",
    "stream_price_dedup",
    "stream_profile_upsert",
]
