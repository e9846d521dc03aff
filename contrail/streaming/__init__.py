"""Incremental jobs on Structured Streaming.

* ``IncrementalFlights``: as files land, append their lines to Bronze, merge
  their versions into Silver and refresh the affected daily routes and hourly
  groups, so every table always equals a full rebuild.
* ``AlertStream``: keeps the quality alert list current as log rows arrive.

Both are driven by a streaming source (a manifest or log folder) through
``foreachBatch`` with a checkpoint, so a restart neither repeats nor loses input.
"""

from contrail.streaming.sources import (
    CsvLineSource,
    TableLineSource,
    log_stream,
    manifest_stream,
)
from contrail.streaming.incremental import IncrementalFlights
from contrail.streaming.alerts import AlertStream

__all__ = [
    "CsvLineSource",
    "TableLineSource",
    "log_stream",
    "manifest_stream",
    "IncrementalFlights",
    "AlertStream",
]
