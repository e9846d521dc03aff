"""Work per task and rows moved stay bounded as the feed grows."""

from pyspark.sql import functions as F

from contrail.operators import cleaning
from contrail.sources.feed import feed_lines
from tests.compare import normalized
from tests.rows import EDGE_ROWS, bronze_frame


def test_versions_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    """Made-up lines, among them several without an id."""
    blank = [(flight_id, *EDGE_ROWS[0][1:5], str(delay), *EDGE_ROWS[0][6:]) for flight_id in (None, "", "  ") for delay in (5, 7)]
    cleaned = cleaning.clean_departures(bronze_frame(spark, EDGE_ROWS + blank))
    want = normalized(cleaning.dedup_latest(cleaned, ["flight_id"], cleaning.version_order()).collect())
    monkeypatch.setattr(cleaning, "VERSIONS_PER_TASK", 1, raising=False)
    winners = cleaning.flight_winners(cleaned)
    assert normalized(winners.collect()) == want
    tasks = winners.select(F.spark_partition_id()).rdd.getNumPartitions()
    assert tasks >= len(EDGE_ROWS + blank)


def test_lines_are_read_once_where_few_lack_an_id(spark, monkeypatch, capsys):
    """Two of the made-up lines have no id."""
    cleaned = cleaning.clean_departures(bronze_frame(spark, EDGE_ROWS))
    want = normalized(cleaning.dedup_latest(cleaned, ["flight_id"], cleaning.version_order()).collect())
    monkeypatch.setattr(cleaning, "VERSIONS_PER_TASK", 5)
    winners = cleaning.flight_winners(cleaned)
    assert normalized(winners.collect()) == want
    winners.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "Union" not in plan


def test_lines_are_not_shuffled_to_find_those_of_delivered_files(spark, capsys):
    lines = bronze_frame(spark, EDGE_ROWS)
    files = lines.select(F.col("source_file").alias("file_name")).distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = feed_lines(lines, files)
        assert found.count() == len(EDGE_ROWS)
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_versions_are_not_sorted_before_they_are_dealt_out(spark, monkeypatch, capsys):
    """However many shuffle partitions there are, no task sorts a whole input split."""
    monkeypatch.setattr(cleaning, "VERSIONS_PER_TASK", 1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        cleaning.flight_winners(cleaning.clean_departures(bronze_frame(spark, EDGE_ROWS))).explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    plan = capsys.readouterr().out
    named = plan[: plan.rindex("Window [")]
    assert "Sort" in named and "Sort" not in named[named.rindex("Exchange"):]
