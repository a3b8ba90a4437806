"""Validate raw downloads and parse them into typed tables."""

from tallydesk.plans.ingest.gates import feed_file_gates, poll_feed_gates
from tallydesk.plans.ingest.lookups import (
    lookup_version_history,
    supporting_tables_load,
)
from tallydesk.plans.ingest.readers import (
    read_county_files,
    read_map_files,
    read_result_files,
    read_wire_files,
)
from tallydesk.plans.ingest.whole_files import whole_result_files

__all__ = [
    "feed_file_gates",
    "lookup_version_history",
    "poll_feed_gates",
    "read_county_files",
    "read_map_files",
    "read_result_files",
    "read_wire_files",
    "supporting_tables_load",
    "whole_result_files",
]
