"""contrail: a PySpark engine that turns delivered departure files into checked,
report-ready tables.

Layers follow the raw / cleaned / aggregated pattern:

* Bronze: every delivered line as text, with lineage.
* Silver: one typed, cleaned row per flight, chosen by a fixed version order.
* Gold: daily route performance with delay z-scores, and hourly volume.

Every layer is checked, the checks are appended to a quality log, and a failed
``ERROR`` check stops the later layers. Reports and BI measures are DataFrame
functions over the Gold tables; ``contrail.streaming`` keeps the layers current as
new files land.
"""

from contrail.config import FlightParams, REQUIRED_COLUMNS, TableNames

__all__ = ["FlightParams", "REQUIRED_COLUMNS", "TableNames"]
