"""Where rows come from and where tables go.

* ``feed``: the lines of delivered files, from a lines table plus the file manifest.
* ``csv_landing``: the same lines read straight from landed CSV files, each file
  with its own header.
* ``tables``: stored layers, by path (``<root>/Tables/<name>``) or by catalog name.
* ``quality_log``: the append-only log of check results.
* ``snapshots``: numbered full snapshots for tables kept current by streaming jobs.
"""

from contrail.sources.feed import feed_lines, logical_run_time, manifest
from contrail.sources.tables import CatalogTables, PathTables

__all__ = [
    "feed_lines",
    "logical_run_time",
    "manifest",
    "CatalogTables",
    "PathTables",
]
