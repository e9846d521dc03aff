"""Incremental Bronze, Silver and Gold, batch by batch as files land.

Per batch of newly landed files:

1. Bronze: the files' lines are appended under ``bronze/batch=<id>``.
2. Winners: of each flight in the batch, the best version so far. Versions that took the
   lead are appended to a log, one folder per batch, parted by date. Most flights have one
   version only; they are told by a hash of their id, and only the versions of the others are
   brought together. Winners are kept *before* the key filter: a late, better version without
   an origin removes a flight.
3. Silver: the log's entries with keys, without those that a later entry replaced. These are
   listed in a second log, so no entry is ever rewritten.
4. Gold: the flights that came and went change the stored counts of their route-days, and every
   day of an affected route (the old and the new one of a moved flight) is scored again, because
   one changed day shifts the route's z-scores. Hourly groups change likewise. The daily
   table is stored in buckets of routes, the hourly one by date, and the others stay as they
   are.

Changed dates and Gold partitions are committed through a versions log after all data is written; a replayed batch rewrites only its own folders, and a restart resumes cleanly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from contrail.config import FlightParams
from contrail.functions import strip_spaces
from contrail.operators.cleaning import (
    CLEANED_COLUMNS,
    clean_departures,
    count_versions,
    finish_silver,
    flight_winners,
    silver_flights,
    version_tasks,
)
from contrail.operators.gold import (
    DAILY_COLUMNS,
    DAILY_KEYS,
    HOURLY_COLUMNS,
    HOURLY_KEYS,
    ROUTE_KEYS,
    apply_changes,
    count_changes,
    daily_rates,
    gold_daily,
    gold_hourly,
    score_routes,
)
from contrail.sources.feed import BRONZE_SCHEMA, bronze_projection, manifest
from contrail.sources.snapshots import PART, PartitionedSnapshots

SILVER, DAILY, HOURLY = "silver", "daily", "hourly"
LAYERS = ("bronze", SILVER, DAILY, HOURLY)
STATE_COLUMNS = CLEANED_COLUMNS + ("silver_loaded_at", "loaded_batch")
# Counts kept beside the Gold tables, from which changes can be taken off again.
DAILY_COUNTS = ("scheduled_flights", "operated_flights", "cancelled_flights", "passenger_count",
                "on_time_flights", "delay_total", "known_passengers")
HOURLY_COUNTS = ("scheduled_flights", "passenger_throughput", "delayed_flights", "known_passengers")

# Hashes of flights that are sent to every task, in about 200 MB; more are shuffled.
BROADCAST_FLIGHTS = 3_000_000


def date_key(ts: str = "scheduled_dep_ts") -> Column:
    """Partition key of a flight or hourly group: its scheduled date, or ``none``."""
    return F.coalesce(F.date_format(F.to_date(ts), "yyyy-MM-dd"), F.lit("none"))


def _match(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where NULL equals NULL."""
    cond: Column = reduce(
        lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys]
    )
    return left.join(right, cond, how)


def _keys(rows: DataFrame, key: Column) -> list[str]:
    """The distinct partition keys of ``rows``: buckets or dates, so few."""
    return sorted(r["k"] for r in rows.select(key.alias("k")).distinct().collect())


class IncrementalFlights:
    """Keeps the layers current from a manifest stream; see the module docstring.

    ``lines`` gives the lines of a batch's files (``TableLineSource`` or
    ``CsvLineSource``). ``layers`` names the tables to keep, Bronze first; each Gold table
    needs Silver. The batch time is the logical time of the batch (its latest delivery)
    unless ``wall_clock`` is set or no file has one.

    ``route_buckets`` parts the daily table. A batch writes a file for each bucket it touches,
    so take as many as give files of a good size, and keep the number for the life of ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lines,
        params: FlightParams = FlightParams(),
        wall_clock: bool = False,
        layers: Sequence[str] = LAYERS,
        route_buckets: int = 16,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = lines
        self.params = params
        self.wall_clock = wall_clock
        self.layers = set(layers)
        self.route_key = F.pmod(F.hash(*ROUTE_KEYS), F.lit(route_buckets)).cast("string")
        self.parts = PartitionedSnapshots(spark, f"{self.root}/state")

    # Readers -----------------------------------------------------------------

    def bronze(self) -> DataFrame:
        """The landed lines; an empty table before the first batch."""
        try:
            return self.spark.read.parquet(f"{self.root}/bronze").drop("batch")
        except AnalysisException:
            return self.spark.createDataFrame([], BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        batches = [version for version, _ in self.parts.latest(SILVER).values()]
        if not batches:
            return self._empty(SILVER)
        entries = self._log("winners", self._state_schema(), max(batches) + 1)
        replaced = self._log("replaced", "flight_id string, loaded_batch int, batch int", max(batches) + 1)
        if replaced is not None:
            entries = entries.join(replaced, ["flight_id", "loaded_batch"], "left_anti")
        return self._finish(entries)

    def daily(self) -> DataFrame:
        return self._table(DAILY).select(*DAILY_COLUMNS)

    def hourly(self) -> DataFrame:
        return self._table(HOURLY).select(*HOURLY_COLUMNS)

    def _table(self, name: str) -> DataFrame:
        stored = self.parts.read(name, self.parts.current(name))
        return self._empty(name) if stored is None else stored

    def _empty(self, name: str) -> DataFrame:
        """The table as it is without any line."""
        never = F.lit(None).cast("timestamp")
        silver = silver_flights(self.spark.createDataFrame([], BRONZE_SCHEMA), never, self.params, 0)
        if name == SILVER:
            return silver
        return gold_daily(silver, never, self.params) if name == DAILY else gold_hourly(silver, never)

    # One batch -----------------------------------------------------------------

    def _batch_time(self, latest: datetime | None) -> datetime:
        if self.wall_clock or latest is None:
            return datetime.now(timezone.utc).replace(microsecond=0)
        t = latest.astimezone() if latest.tzinfo is None else latest
        return t.astimezone(timezone.utc)

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        files = manifest(files)
        seen = files.agg(F.count("*").alias("n"), F.max("delivered_at").alias("t")).first()
        if not seen["n"]:
            return
        now = self._batch_time(seen["t"])
        landed = self._land(files, now, batch_id)
        if SILVER not in self.layers:
            return
        won, lost, rivals = self._merge(landed, now, batch_id)
        moved = self._finish(won).withColumn("change", F.lit(1))
        if lost is not None:
            moved = moved.unionByName(self._finish(lost).withColumn("change", F.lit(-1)))
        changes = count_changes(moved, HOURLY_KEYS if HOURLY in self.layers else DAILY_KEYS, self.params).persist()
        log = self._changed_dates(changes, batch_id)
        if log:
            dates = [key for _, key, _, _ in log]
            if DAILY in self.layers:
                log += self._refresh_daily(changes, now, batch_id)
            if HOURLY in self.layers:
                log += self._refresh_hourly(changes, dates, now, batch_id)
            self.parts.commit(log)
        changes.unpersist()
        rivals.unpersist()

    def _finish(self, winners: DataFrame) -> DataFrame:
        return finish_silver(winners, F.col("silver_loaded_at"), self.params)

    def _land(self, files: DataFrame, now: datetime, batch_id: int) -> DataFrame:
        """Appends the lines of the batch's files to Bronze (rewritten whole on a replay)."""
        path = f"{self.root}/bronze/batch={batch_id:010d}"
        lines = bronze_projection(self.lines.lines_for(files), now)
        lines.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(lines.schema).parquet(path)

    def _state_schema(self):
        """Of the winners log, with the batch that wrote an entry."""
        fresh = self._versions(self.spark.createDataFrame([], BRONZE_SCHEMA), datetime.now(timezone.utc), 0)
        return fresh.withColumn("batch", F.lit(0)).schema

    def _versions(self, lines: DataFrame, now: datetime, batch_id: int) -> DataFrame:
        return clean_departures(lines, self.params).withColumns(
            {"silver_loaded_at": F.lit(now).cast("timestamp"), "loaded_batch": F.lit(batch_id)}
        )

    def _log(self, name: str, schema, before: int) -> DataFrame | None:
        """Entries of a log that batches before this one wrote."""
        try:
            log = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        return log.filter(F.col("batch") < before).drop("batch", PART)

    def _merge(
        self, landed: DataFrame, now: datetime, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None, DataFrame]:
        """The flights whose winner this batch changed: their new versions, appended to the
        log, and their old ones. Last, all versions of the batch's flights that have several, which
        are kept in memory, so that the log is searched once."""
        lines, nameless = count_versions(landed)
        log = self._log("winners", self._state_schema(), batch_id)
        shared = self._shared_flights(landed, log, lines).persist()
        sent = F.broadcast(shared) if shared.count() <= BROADCAST_FLIGHTS else shared
        flight = F.xxhash64(strip_spaces("flight_id")) == F.col("flight")
        single = self._versions(landed.join(sent, flight, "left_anti"), now, batch_id)
        rivals = self._versions(landed.join(sent, flight, "left_semi"), now, batch_id)
        if log is not None:
            rivals = rivals.unionByName(log.join(sent, flight, "left_semi"))
        rivals = rivals.persist()
        best = flight_winners(rivals, lines, nameless).filter(F.col("loaded_batch") == batch_id)
        changed = single.unionByName(best)
        path = f"{self.root}/winners/batch={batch_id}"
        parted = changed.withColumn(PART, date_key()).hint("rebalance", PART)
        parted.write.mode("overwrite").partitionBy(PART).parquet(path)
        won = self.spark.read.schema(changed.schema).parquet(path).select(*STATE_COLUMNS)
        lost = None
        if log is not None:
            earlier = rivals.filter(F.col("loaded_batch") < batch_id)
            lost = flight_winners(_match(earlier, best.select("flight_id"), ["flight_id"], "left_semi"), lines, nameless)
            replaced = lost.select("flight_id", "loaded_batch")
            replaced.write.mode("overwrite").parquet(f"{self.root}/replaced/batch={batch_id}")
        shared.unpersist()
        return won, lost, rivals

    def _shared_flights(self, landed: DataFrame, log: DataFrame | None, lines: int) -> DataFrame:
        """Hashes of the batch's flights that have further versions, in the batch or the log.
        Two flights of one hash are only compared in vain."""
        seen = landed.select(F.xxhash64(strip_spaces("flight_id")).alias("flight"), F.lit(True).alias("landed"))
        if log is not None:
            seen = seen.unionAll(log.select(F.xxhash64("flight_id"), F.lit(False)))
            lines += log.count()
        # Nearly all differ, so counting them before the shuffle would only take memory.
        dealt = seen.repartition(version_tasks(seen, lines), "flight")
        counts = dealt.groupBy("flight").agg(F.count("*").alias("n"), F.max("landed").alias("landed"))
        return counts.filter("n > 1 AND landed").select("flight")

    def _changed_dates(self, changes: DataFrame, batch_id: int) -> list[tuple]:
        """The versions log rows of Silver: the dates that hold a changed flight, before or after,
        with their number of flights."""
        before = self.parts.latest(SILVER, before=batch_id)
        by_date = changes.groupBy(date_key("flight_date").alias("k")).agg(F.sum("scheduled_flights").alias("n"))
        return [(SILVER, r["k"], batch_id, before.get(r["k"], (0, 0))[1] + r["n"]) for r in by_date.collect()]

    def _refresh_daily(self, changes: DataFrame, now: datetime, batch_id: int) -> list[tuple]:
        """Changes the counts of the touched route-days and scores all days of their routes again."""
        routes = changes.select(*ROUTE_KEYS).distinct()
        buckets = _keys(routes, self.route_key)
        counts = changes.select(*DAILY_KEYS, *DAILY_COUNTS)
        before = self.parts.read(DAILY, self.parts.current(DAILY, before=batch_id), buckets)
        if before is not None:
            counts = counts.unionByName(_match(before, routes, ROUTE_KEYS, "left_semi").select(*counts.columns))
        rates = daily_rates(apply_changes(counts, DAILY_KEYS, DAILY_COUNTS, "passenger_count"))
        daily = score_routes(rates, now, self.params, keep=("delay_total", "known_passengers"))
        if before is not None:
            daily = _match(before, routes, ROUTE_KEYS, "left_anti").unionByName(daily)
        return self.parts.write(daily, self.route_key, DAILY, batch_id, buckets)

    def _refresh_hourly(self, changes: DataFrame, dates: list[str], now: datetime, batch_id: int) -> list[tuple]:
        """Changes the counts of the touched hourly groups; the others of their dates stay as they are."""
        counts = changes.withColumnRenamed("passenger_count", "passenger_throughput").select(*HOURLY_KEYS, *HOURLY_COUNTS)
        before = self.parts.read(HOURLY, self.parts.current(HOURLY, before=batch_id), dates)
        if before is not None:
            counts = counts.unionByName(_match(before, changes, HOURLY_KEYS, "left_semi").select(*counts.columns))
        hourly = apply_changes(counts, HOURLY_KEYS, HOURLY_COUNTS, "passenger_throughput").withColumn(
            "gold_loaded_at", F.lit(now).cast("timestamp")
        ).select(*HOURLY_COLUMNS, "known_passengers")
        if before is not None:
            hourly = _match(before, changes, HOURLY_KEYS, "left_anti").unionByName(hourly)
        return self.parts.write(hourly, date_key("flight_date"), HOURLY, batch_id, dates)

    # The stream ------------------------------------------------------------------

    def start(self, files_stream: DataFrame, checkpoint: str | None = None) -> StreamingQuery:
        """Process everything available in the manifest stream, then stop. The
        checkpoint records committed batches, so a restart resumes after them."""
        return (
            files_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
