"""Quality alerts kept current while rows are appended to the quality log.

Spark's streaming state holds the log rows of each run. A batch touches only the runs it has
rows for, and hands each of them on as a whole. Of these and the runs that were the latest of
their stage so far, the latest ones stay, and their failed checks are the alerts. So what is
rewritten per batch is one run per stage, however long the log; a row that arrives late for an
old run can make that run the latest again.

For a long log, keep the state on disk: set ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.checklog import alerts_from_latest, check_state, combine_check_state, latest_run_rows
from contrail.sources.snapshots import SnapshotStore

LATEST, ALERTS = "latest_runs", "alerts"


class AlertStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.root}/state")

    def alerts(self) -> DataFrame | None:
        return self.store.read(ALERTS)

    def process_batch(self, runs: DataFrame, batch_id: int) -> None:
        """Takes the runs that have new rows, each with all its ``rows``."""
        runs = runs.persist()  # a second action would go through the streaming state again
        if not runs.isEmpty():
            checks = combine_check_state(check_state(runs.select(F.inline("rows"))))
            before = self.store.read(LATEST, before=batch_id)
            if before is not None:
                checks = checks.unionByName(before.join(runs.select("run_id"), "run_id", "left_anti"))
            latest = self.store.write(latest_run_rows(checks), LATEST, batch_id)
            self.store.write(alerts_from_latest(latest), ALERTS, batch_id)
            self.store.commit([LATEST, ALERTS], batch_id)
        runs.unpersist()

    def start(self, log_rows: DataFrame, checkpoint: str | None = None) -> StreamingQuery:
        runs = log_rows.groupBy("run_id").agg(F.collect_list(F.struct(*log_rows.columns)).alias("rows"))
        return (
            runs.writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
