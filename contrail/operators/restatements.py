"""What late files and corrections change: published figures, the fate of each line, and what
a load that ignores late lines would lose."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import FlightParams
from contrail.functions import blank
from contrail.operators.cleaning import clean_departures, dedup_latest, drop_missing_keys, flight_winners, has_keys, version_order
from contrail.operators.gold import DAILY_KEYS, daily_rates, route_day_facts, score_routes

#: Daily figures that reports publish.
FIGURES = (
    "scheduled_flights", "cancelled_flights", "passenger_count", "avg_delay_min", "on_time_pct", "delay_anomaly_flag",
)
#: What two versions of a flight must share to say the same.
COMPARED = ("origin", "dest", "scheduled_dep_ts", "actual_dep_ts", "delay_min", "status", "pax_count")


def gold_restatements(
    bronze: DataFrame, files: DataFrame, as_of: datetime | Column, params: FlightParams = FlightParams()
) -> DataFrame:
    """Route-days whose published figures differ between a build from the files delivered by
    ``as_of`` and one from all files, or that only one of them has.

    Both builds come from one pass: of each flight, the best early and the best later version
    are kept, and the better of the two is the winner of the full build. The daily figures of
    both are then counted and scored side by side, and set against each other by an aggregation
    in which a NULL date is a date like any other."""
    early = F.col("delivered_at") <= (as_of if isinstance(as_of, Column) else F.lit(as_of))
    delivered = files.select("file_name", early.alias("early"))
    cleaned = clean_departures(bronze, params).filter(~blank("flight_id"))
    versions = cleaned.join(delivered, F.col("source_file") == F.col("file_name"))
    best = dedup_latest(versions, ["flight_id", "early"], version_order())
    last = F.row_number().over(Window.partitionBy("flight_id").orderBy(*version_order())) == 1
    builds = F.array_compact(F.array(F.when(F.col("last"), "after"), F.when(F.col("early"), "before")))
    flights = drop_missing_keys(best.withColumn("last", last)).withColumns(
        {"build": F.explode(builds), "flight_date": F.to_date("scheduled_dep_ts")}
    )
    rates = daily_rates(route_day_facts(flights, params, within=("build",)))
    daily = score_routes(rates, F.lit(None), params, within=("build",))

    sides = {f"{name}_{build}": F.max(F.when(F.col("build") == build, F.col(name))) for name in FIGURES for build in ("before", "after")}
    compared = daily.groupBy(*DAILY_KEYS).agg(
        F.count_if(F.col("build") == "before").alias("old"), F.count_if(F.col("build") == "after").alias("new"),
        *[side.alias(name) for name, side in sides.items()],
    )
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").when(~same, "changed")
    return compared.withColumn("change", change).filter("change is not null").select(*DAILY_KEYS, "change", *sides)


def feed_line_outcomes(bronze: DataFrame, files: DataFrame, params: FlightParams = FlightParams()) -> DataFrame:
    """Per file, what the cleaning made of its lines: the flight's kept line (in Silver, or
    rejected for lack of an airport), one that says the same as the kept line, an outdated one,
    or one without a flight id. The kinds add up to the file's lines.

    A file's lines that say the same as the kept ones include those kept from it, so counts per
    file tell the kinds apart and no line has to be recognised again. Lines without an id, which
    would all meet in one place, are only counted."""
    cleaned = clean_departures(bronze, params).filter(~blank("flight_id"))
    kept = flight_winners(cleaned).select(
        F.col("flight_id").alias("id"), F.struct(*COMPARED).alias("kept"), F.col("source_file").alias("kept_from"), has_keys().alias("valid")
    )
    said = cleaned.select("flight_id", "source_file", F.struct(*COMPARED).alias("said")).join(kept, F.col("flight_id") == F.col("id"))
    counts = {
        "lines": bronze.groupBy("source_file").agg(
            F.count("*").alias("lines"), F.count_if(blank("flight_id")).alias("unidentified_lines")
        ),
        "same": said.groupBy("source_file").agg(F.count_if(F.col("said").eqNullSafe(F.col("kept"))).alias("same")),
        "kept": kept.groupBy(F.col("kept_from").alias("source_file")).agg(
            F.count_if("valid").alias("silver_lines"), F.count_if(~F.col("valid")).alias("rejected_lines")
        ),
    }
    stacked = None
    for frame in counts.values():
        stacked = frame if stacked is None else stacked.unionByName(frame, allowMissingColumns=True)
    names = ("lines", "unidentified_lines", "same", "silver_lines", "rejected_lines")
    totals = stacked.groupBy("source_file").agg(*[F.sum(name).alias(name) for name in names])
    filled = files.join(totals, F.col("file_name") == F.col("source_file"), "left").fillna(0, list(names))
    repeated = F.col("same") - F.col("silver_lines") - F.col("rejected_lines")
    return filled.select(
        "file_name", "delivered_at", "lines", "silver_lines", repeated.alias("repeated_lines"),
        (F.col("lines") - F.col("unidentified_lines") - F.col("same")).alias("outdated_lines"), "rejected_lines", "unidentified_lines",
    )


def watermark_losses(
    bronze: DataFrame, files: DataFrame, max_days: int = 30, params: FlightParams = FlightParams()
) -> DataFrame:
    """Per watermark of 0 to ``max_days`` days, what an incremental load loses that ignores lines
    delivered more than that after their scheduled departure.

    A line counts from some watermark on. Of each flight only the best line per such watermark
    matters, and the reduced result changes only where one beats all with a shorter watermark.
    So every flight is compared with its full result once per change, not once per watermark."""
    days = F.ceil((F.unix_micros("delivered_at") - F.unix_micros("scheduled_dep_ts")) / F.lit(86_400_000_000))
    counts_from = F.least(F.greatest(F.coalesce(days, F.lit(0)), F.lit(0)), F.lit(max_days + 1)).cast("int")
    delivered = files.select("file_name", F.col("delivered_at").cast("timestamp").alias("delivered_at"))
    lines = clean_departures(bronze, params).join(delivered, F.col("source_file") == F.col("file_name")).withColumn("first", counts_from)
    ignored = lines.filter("first > 0").groupBy((F.col("first") - 1).alias("last")).agg(F.count("*").alias("ignored_lines"))

    flight = Window.partitionBy("flight_id")
    by_quality, by_watermark = flight.orderBy(*version_order()), flight.orderBy("first")
    result = F.when(has_keys(), F.struct(*COMPARED))
    leading = (
        dedup_latest(lines.filter(~blank("flight_id")), ["flight_id", "first"], version_order())
        .select("flight_id", "first", result.alias("now"), F.row_number().over(by_quality).alias("rank"), F.first(result).over(by_quality).alias("full"))
        .withColumn("best", F.min("rank").over(by_watermark)).filter("rank = best")
        .withColumns({"last": F.lead("first", 1, max_days + 1).over(by_watermark) - 1, "earlier": F.lag("first").over(by_watermark)})
    )
    # Before its first line counts, a flight has no result.
    before = F.when(F.col("earlier").isNull(), F.struct(F.lit(0).alias("first"), (F.col("first") - 1).alias("last"), F.lit(None).cast(leading.schema["now"].dataType).alias("now")))
    spans = leading.select("full", F.explode(F.array_compact(F.array(F.struct("first", "last", "now"), before))).alias("span")).select("full", "span.*")
    lost = spans.filter("first <= last").filter(~F.col("now").eqNullSafe(F.col("full")))
    kinds = lost.groupBy("first", "last").agg(
        F.count_if(F.col("now").isNull()).alias("missing_flights"), F.count_if(F.col("full").isNull()).alias("extra_flights"),
        F.count_if(F.col("now").isNotNull() & F.col("full").isNotNull()).alias("outdated_flights"),
    )
    route_day = lost.select("first", "last", F.explode(F.array_compact(F.array("now", "full"))).alias("of")).select(
        "first", "last", F.to_date("of.scheduled_dep_ts").alias("flight_date"), "of.origin", "of.dest"
    )
    watermark = F.explode(F.sequence("first", "last")).alias("watermark_days")
    affected = (
        route_day.distinct().select(watermark, *DAILY_KEYS).distinct()
        .groupBy("watermark_days").agg(F.count("*").alias("affected_route_days"))
    )
    stacked = (
        ignored.withColumn("first", F.lit(0)).unionByName(kinds, allowMissingColumns=True)
        .select(watermark, "ignored_lines", "missing_flights", "extra_flights", "outdated_flights")
        .unionByName(affected, allowMissingColumns=True)
        .unionByName(bronze.sparkSession.range(max_days + 1).select(F.col("id").cast("int").alias("watermark_days")), allowMissingColumns=True)
    )
    names = ("ignored_lines", "missing_flights", "extra_flights", "outdated_flights", "affected_route_days")
    return stacked.groupBy("watermark_days").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
