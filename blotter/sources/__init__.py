"""Readers and writers: raw text folders, headed CSV reports, versioned keyed tables."""

from blotter.sources.lines import number_lines, scan_lines
from blotter.sources.sinks import (
    format_line,
    read_headed_csv,
    read_result_lines,
    write_headed_csv,
    write_lines,
)
from blotter.sources.store import BatchLog, KeyedTable, VersionedTable

__all__ = ["number_lines", "scan_lines", "format_line", "read_headed_csv", "read_result_lines",
           "write_headed_csv", "write_lines", "BatchLog", "KeyedTable", "VersionedTable"]
