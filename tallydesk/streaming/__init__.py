"""Structured Streaming jobs.

Each job takes `out_dir` and a `Pace`, stores its checkpoint and tables in a subfolder named after the job, and
returns its stored result when the stream ends. Restarting with the same folder resumes from the checkpoint.

No rows are dropped by watermarks. Results are corrected hours later and rows arrive out of order, so aggregations
keep per-key state on disk in RocksDB for the whole election. Timers are used only for buffered polls.
"""

from tallydesk.streaming.archiving import archive_result_files, archive_wire_files
from tallydesk.streaming.comparison import stream_source_comparison
from tallydesk.streaming.live import live_results_loop, live_state_summary_loop
from tallydesk.streaming.states import stream_county_totals, stream_file_ingest
from tallydesk.streaming.whole_night import live_raw_files_loop, publish_from_raw_files
from tallydesk.streaming.wire import (
    stream_latest_results,
    stream_race_calls,
    stream_reporting_sessions,
    stream_update_windows,
)

__all__ = [
    "archive_result_files",
    "archive_wire_files",
    "live_raw_files_loop",
    "live_results_loop",
    "live_state_summary_loop",
    "publish_from_raw_files",
    "stream_county_totals",
    "stream_file_ingest",
    "stream_latest_results",
    "stream_race_calls",
    "stream_reporting_sessions",
    "stream_source_comparison",
    "stream_update_windows",
]
