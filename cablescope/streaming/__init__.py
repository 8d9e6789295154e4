"""Structured Streaming jobs over landed sample files.

Sources are folders (or single files) of Parquet samples read with the
declared schemas. Every sink writes one folder per micro-batch id with
overwrite, so a replayed batch after a failure rewrites the same output and
never duplicates it; the checkpoint decides which batches are done.
"""

from cablescope.streaming.hourly import run_hourly_peaks
from cablescope.streaming.latest_state import run_latest_state
from cablescope.streaming.feed import run_downstream_feed

__all__ = ["run_downstream_feed", "run_hourly_peaks", "run_latest_state"]
