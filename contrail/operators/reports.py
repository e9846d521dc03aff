"""Report queries over the Gold tables: flight-weighted KPIs and summaries,
unweighted BI measures, trends, top-k lists, slices, search and a calendar view.

Flight-weighted values are ratios of sums over flights. Unweighted measures
average the rounded daily values, so every route-day counts once. The two give
different numbers on purpose.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import route_label
from contrail.functions.metrics import CANCELLED
from contrail.operators.checklog import check_unit
from contrail.operators.quality import one_row


WEIGHTED_COLUMNS = (
    "scheduled_flights",
    "operated_flights",
    "cancelled_flights",
    "on_time_flights",
    "passenger_count",
    "avg_delay_min",
    "on_time_pct",
    "cancellation_rate",
)

ALERT_COLUMNS = (
    "flight_date",
    "route",
    "avg_delay_min",
    "delay_z_score",
    "cancellation_rate",
    "scheduled_flights",
)


def _ratio(num: Column, den: Column, zero: Column | None) -> Column:
    r = F.when(den != 0, num.cast("double") / den.cast("double"))
    return r if zero is None else F.coalesce(r, zero)


def _weighted(zero_as: float | None) -> list[Column]:
    zero = None if zero_as is None else F.lit(zero_as)
    sched, oper = F.sum("scheduled_flights"), F.sum("operated_flights")
    canc, ontime = F.sum("cancelled_flights"), F.sum("on_time_flights")
    delay = F.coalesce(F.sum("delay_total"), F.lit(0))
    return [
        sched.alias("scheduled_flights"),
        oper.alias("operated_flights"),
        canc.alias("cancelled_flights"),
        ontime.alias("on_time_flights"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
        _ratio(delay, oper, zero).alias("avg_delay_min"),
        _ratio(ontime, oper, zero).alias("on_time_pct"),
        _ratio(canc, sched, zero).alias("cancellation_rate"),
    ]


def network_kpis(facts: DataFrame) -> DataFrame:
    """One row of network totals and unrounded flight-weighted ratios over the
    route-day facts (``route_day_facts``); NULL on a zero denominator."""
    return facts.agg(*_weighted(None))


def route_summary(facts: DataFrame) -> DataFrame:
    """Per route, totals and flight-weighted ratios over all its days; a zero
    denominator gives 0.0 and all-NULL passengers give 0."""
    return facts.groupBy("route").agg(*_weighted(0.0)).select("route", *WEIGHTED_COLUMNS)


def network_trend(daily: DataFrame) -> DataFrame:
    """Flight-weighted on-time share per non-NULL date, in date order."""
    return (
        daily.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            _ratio(F.sum("on_time_flights"), F.sum("operated_flights"), F.lit(0.0)).alias(
                "on_time_pct"
            )
        )
        .orderBy("flight_date")
    )


def route_trends(daily: DataFrame) -> DataFrame:
    """Per route, its (date, rounded on-time share) series in date order. One
    element per day, so a route's list is bounded by the calendar."""
    points = daily.filter(F.col("flight_date").isNotNull() & F.col("on_time_pct").isNotNull())
    return points.groupBy("route").agg(
        F.sort_array(F.collect_list(F.struct("flight_date", "on_time_pct"))).alias("trend")
    )


def data_coverage(daily: DataFrame) -> DataFrame:
    """First and last date, number of dates and of routes."""
    return daily.agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.countDistinct("flight_date").alias("days"),
        F.countDistinct("route").alias("routes"),
    )


def anomaly_count_by_route(daily: DataFrame) -> DataFrame:
    """Flagged route-days per route, 0 when none."""
    return daily.groupBy("route").agg(F.count_if("delay_anomaly_flag").alias("anomaly_days"))


def anomaly_alerts(daily: DataFrame) -> DataFrame:
    """All flagged route-days."""
    return daily.filter(F.col("delay_anomaly_flag")).select(*ALERT_COLUMNS)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` from 1. The limit runs first
    (a top-k per partition, then a merge), so the rank window sees only k rows."""
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank)


def top_routes_weighted(summary: DataFrame, k: int = 10) -> DataFrame:
    """Routes by flight-weighted mean delay, descending; ties by route."""
    order = [F.col("avg_delay_min").desc_nulls_last(), F.col("route").asc()]
    return _ranked(summary, order, k).select("rank", "route", *WEIGHTED_COLUMNS)


def top_anomalies(daily: DataFrame, k: int = 12) -> DataFrame:
    """Flagged route-days by absolute z-score, descending; ties by route, then
    date (NULL last). The limit applies after the flag filter."""
    order = [
        F.abs("delay_z_score").desc(),
        F.col("route").asc(),
        F.col("flight_date").asc_nulls_last(),
    ]
    return _ranked(anomaly_alerts(daily), order, k).select("rank", *ALERT_COLUMNS)


def _equal_filter(df: DataFrame, **params) -> DataFrame:
    for name, value in params.items():
        if value is not None:
            df = df.filter(F.col(name) == F.lit(value))
    return df


def report_slice(
    daily: DataFrame,
    route: str | None = None,
    flight_date: date | str | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Daily rows equal to every given parameter; z-scores stay those of the whole
    table. An unknown route gives no rows."""
    d = F.to_date(F.lit(flight_date)) if isinstance(flight_date, str) else flight_date
    out = _equal_filter(daily, route=route, origin=origin)
    return out if d is None else out.filter(F.col("flight_date") == F.lit(d))


def hourly_slice(
    hourly: DataFrame,
    route: str | None = None,
    flight_date: date | str | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Hourly rows equal to every given parameter."""
    return report_slice(hourly, route=route, flight_date=flight_date, origin=origin)


def anomaly_search(alerts: DataFrame, q: str = "", route: str | None = None) -> DataFrame:
    """Alerts whose ``'<yyyy-MM-dd> <route>'`` (the route alone for a NULL date)
    contains ``q`` trimmed, ignoring case; an empty ``q`` matches all."""
    out = _equal_filter(alerts, route=route)
    needle = (q or "").strip()
    if not needle:
        return out
    text = F.concat_ws(" ", F.date_format("flight_date", "yyyy-MM-dd"), F.col("route"))
    return out.filter(F.lower(text).contains(F.lower(F.lit(needle))))


# Unweighted BI measures ------------------------------------------------------


def unweighted_mean(c: str, places: int) -> Column:
    """Mean of a column rounded to ``places`` decimals, summed as exact integers of
    ``10**-places`` units, so the result does not depend on summation order."""
    scale = 10**places
    units = F.round(F.col(c) * F.lit(float(scale))).cast("long")
    return (F.sum(units).cast("double") / (F.count(units) * F.lit(float(scale)))).alias(c)


def _measures() -> list[Column]:
    return [
        unweighted_mean("avg_delay_min", 2),
        unweighted_mean("on_time_pct", 4),
        unweighted_mean("cancellation_rate", 4),
        F.count_if("delay_anomaly_flag").alias("anomalous_days"),
    ]


def measure_avg_delay(daily: DataFrame, *by: str) -> DataFrame:
    return daily.groupBy(*by).agg(unweighted_mean("avg_delay_min", 2))


def measure_on_time_pct(daily: DataFrame, *by: str) -> DataFrame:
    return daily.groupBy(*by).agg(unweighted_mean("on_time_pct", 4))


def measure_cancellation_rate(daily: DataFrame, *by: str) -> DataFrame:
    return daily.groupBy(*by).agg(unweighted_mean("cancellation_rate", 4))


def measure_anomalous_days(daily: DataFrame, *by: str) -> DataFrame:
    return daily.groupBy(*by).agg(F.count_if("delay_anomaly_flag").alias("anomalous_days"))


def measure_passenger_throughput(hourly: DataFrame, *by: str) -> DataFrame:
    return hourly.groupBy(*by).agg(
        F.sum("passenger_throughput").cast("long").alias("passenger_throughput")
    )


def kpi_cards(daily: DataFrame) -> DataFrame:
    """The four KPI cards over the whole daily table."""
    return daily.agg(*_measures())


def route_measures_unweighted(daily: DataFrame) -> DataFrame:
    """Per route, the unweighted measures over all its days."""
    return daily.groupBy("route").agg(*_measures())


def on_time_trend_unweighted(daily: DataFrame, route: str | None = None) -> DataFrame:
    """Unweighted mean on-time share per non-NULL date, optionally for one route."""
    return (
        _equal_filter(daily, route=route)
        .filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(unweighted_mean("on_time_pct", 4))
        .orderBy("flight_date")
    )


def throughput_by_hour(
    hourly: DataFrame, flight_date: date | str | None = None, origin: str | None = None
) -> DataFrame:
    """Passenger throughput per scheduled hour, optionally for one date and origin."""
    sliced = report_slice(hourly, flight_date=flight_date, origin=origin)
    return (
        sliced.filter(F.col("scheduled_dep_hour").isNotNull())
        .groupBy("scheduled_dep_hour")
        .agg(F.sum("passenger_throughput").cast("long").alias("passenger_throughput"))
        .orderBy("scheduled_dep_hour")
    )


def top_routes_unweighted(daily: DataFrame, k: int = 15) -> DataFrame:
    """Routes by unweighted mean daily delay, descending, NULLs last; ties by route."""
    per_route = daily.groupBy("route").agg(unweighted_mean("avg_delay_min", 2))
    order = [F.col("avg_delay_min").desc_nulls_last(), F.col("route").asc()]
    return _ranked(per_route, order, k).select("rank", "route", "avg_delay_min")


# Calendar view -----------------------------------------------------------------


def calendar_join(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every date from the first to the last flight date of either table, with
    both tables summed to the date first, so no row is counted twice."""
    d = (
        daily.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            F.sum("scheduled_flights").alias("daily_scheduled_flights"),
            F.count_if("delay_anomaly_flag").alias("anomaly_days"),
        )
    )
    h = (
        hourly.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            F.sum("scheduled_flights").alias("hourly_scheduled_flights"),
            F.sum("passenger_throughput").alias("passenger_throughput"),
        )
    )
    span = d.select("flight_date").unionByName(h.select("flight_date")).agg(
        F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")
    )
    calendar = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("flight_date")
    )
    counts = ("daily_scheduled_flights", "anomaly_days", "hourly_scheduled_flights",
              "passenger_throughput")
    return (
        calendar.join(d, "flight_date", "left")
        .join(h, "flight_date", "left")
        .select(
            "flight_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
        .orderBy("flight_date")
    )


# Route report documents ----------------------------------------------------


def _metrics() -> Column:
    """The flight-weighted values under the names that documents use."""
    return F.struct(
        F.col("scheduled_flights").alias("scheduledFlights"),
        F.col("operated_flights").alias("operatedFlights"),
        F.col("cancelled_flights").alias("cancelledFlights"),
        F.col("on_time_flights").alias("onTimeFlights"),
        F.col("passenger_count").alias("passengerCount"),
        F.col("avg_delay_min").alias("avgDelay"),
        F.col("on_time_pct").alias("onTimePct"),
        F.col("cancellation_rate").alias("cancellationRate"),
    )


def route_reports(daily: DataFrame, facts: DataFrame) -> DataFrame:
    """One JSON document per route: flight-weighted metrics, the on-time trend and
    the flagged days (by |z| descending, then date)."""
    summary = route_summary(facts).select(
        "route",
        _metrics().alias("metrics"),
    )
    trend = route_trends(daily).select(
        "route",
        F.transform(
            "trend",
            lambda p: F.struct(
                F.date_format(p["flight_date"], "yyyy-MM-dd").alias("date"),
                p["on_time_pct"].alias("value"),
            ),
        ).alias("trend"),
    )
    flagged = anomaly_alerts(daily).select(
        "route",
        F.struct(
            (-F.abs("delay_z_score")).alias("k1"),
            F.col("flight_date").alias("k2"),
            F.date_format("flight_date", "yyyy-MM-dd").alias("date"),
            F.coalesce(F.col("avg_delay_min"), F.lit(0.0)).alias("avgDelay"),
            F.col("delay_z_score").alias("zScore"),
            F.col("cancellation_rate").alias("cancellationRate"),
            F.col("scheduled_flights").alias("flightCount"),
        ).alias("a"),
    )
    anomalies = flagged.groupBy("route").agg(
        F.transform(
            F.sort_array(F.collect_list("a")),
            lambda a: F.struct(
                a["date"].alias("date"),
                a["avgDelay"].alias("avgDelay"),
                a["zScore"].alias("zScore"),
                a["cancellationRate"].alias("cancellationRate"),
                a["flightCount"].alias("flightCount"),
            ),
        ).alias("anomalies")
    )
    empty = F.array().cast("array<struct<date:string,value:double>>")
    empty_a = F.array().cast(
        "array<struct<date:string,avgDelay:double,zScore:double,"
        "cancellationRate:double,flightCount:bigint>>"
    )
    doc = (
        summary.join(trend, "route", "left")
        .join(anomalies, "route", "left")
        .select(
            "route",
            F.to_json(
                F.struct(
                    F.col("route"),
                    F.col("metrics"),
                    F.coalesce(F.col("trend"), empty).alias("trend"),
                    F.coalesce(F.col("anomalies"), empty_a).alias("anomalies"),
                ),
                {"ignoreNullFields": "false"},
            ).alias("report"),
        )
    )
    return doc


def write_route_reports(reports: DataFrame, folder: str) -> None:
    """One JSON document per line, one line per route."""
    reports.select("report").write.mode("overwrite").text(folder)


# Network report document -----------------------------------------------------


def _finite(value: str) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), F.col(value))


def network_report(facts: DataFrame, daily: DataFrame, checks: DataFrame, rows: dict[str, int]) -> DataFrame:
    """One JSON document for the whole network: date coverage, flight-weighted metrics, the rows
    of each layer, the on-time trend, the flagged days (by |z| descending, then route and date)
    and all quality checks. The trend is bounded by the calendar, the checks by their number.
    NULL, NaN and infinity are null."""
    iso = {name: F.date_format(name, "yyyy-MM-dd") for name in ("first_date", "last_date", "flight_date")}
    coverage = data_coverage(daily).select(
        iso["last_date"].alias("generatedAt"),
        F.struct(iso["first_date"].alias("start"), iso["last_date"].alias("end"), "days").alias("coverage"),
    )
    metrics = network_kpis(facts).select(_metrics().alias("metrics"))
    trend = network_trend(daily).agg(
        F.sort_array(F.collect_list(F.struct(iso["flight_date"].alias("date"), F.col("on_time_pct").alias("value")))).alias("trend")
    )
    flagged = anomaly_alerts(daily).select(
        F.struct(
            (-F.abs("delay_z_score")).alias("by"), F.col("route").alias("of"), F.col("flight_date").isNull().alias("undated"), "flight_date",
            F.struct(
                iso["flight_date"].alias("date"), "route", F.col("avg_delay_min").alias("avgDelay"), F.col("delay_z_score").alias("zScore"),
                F.col("cancellation_rate").alias("cancellationRate"), F.col("scheduled_flights").alias("flightCount"),
            ).alias("day"),
        ).alias("flagged")
    )
    anomalies = flagged.agg(F.sort_array(F.collect_list("flagged"))["day"].alias("anomalies"))
    layer = F.array_position(F.array(*map(F.lit, ("bronze", "silver", "gold"))), F.col("pipeline_stage"))
    listed = checks.select(
        F.struct(
            layer.alias("by"), F.col("check_name").alias("of"),
            F.struct(
                F.col("pipeline_stage").alias("layer"), F.col("check_name").alias("name"), _finite("check_value").alias("actual"),
                _finite("threshold").alias("threshold"), "passed", check_unit().alias("type"),
            ).alias("check"),
        ).alias("listed")
    )
    quality = listed.agg(F.sort_array(F.collect_list("listed"))["check"].alias("quality"))
    names = {"bronze_rows": "bronzeRows", "silver_rows": "silverRows", "daily_rows": "goldDailyRows", "hourly_rows": "goldHourlyRows"}
    pipeline = F.struct(*[F.lit(rows[name]).cast("long").alias(label) for name, label in names.items()])
    parts = ("generatedAt", "coverage", "metrics", "pipeline", "trend", "anomalies", "quality")
    whole = one_row(coverage, metrics, trend, anomalies, quality).withColumn("pipeline", pipeline)
    return whole.select(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("report"))


# Measure cube ------------------------------------------------------------------

#: The slicers that are set, and the columns they fix.
SLICINGS = {
    "date": ("flight_date",), "origin": ("origin",), "route": ("route",),
    "origin+date": ("origin", "flight_date"), "route+date": ("route", "flight_date"),
}


def measure_cube(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """The report page's measures for every choice of its slicers: one row per slicing and
    combination of values. Both tables are stacked, so that one aggregation over grouping sets
    gives all slicings; only the whole network is counted apart, as it has a row even without
    flights."""
    slicers = ("flight_date", "origin", "route")
    stacked = daily.select(*slicers, "avg_delay_min", "on_time_pct", "cancellation_rate", "delay_anomaly_flag").unionByName(
        hourly.select(*slicers, "passenger_throughput"), allowMissingColumns=True
    )
    measures = [*_measures(), F.sum("passenger_throughput").cast("long").alias("passenger_throughput")]
    sets = [[F.col(name) for name in names] for names in SLICINGS.values()]
    left_out = {sum(4 >> k for k, name in enumerate(slicers) if name not in names): slicing for slicing, names in SLICINGS.items()}
    slicing = F.coalesce(*[F.when(F.grouping_id() == bits, name) for bits, name in left_out.items()])
    sliced = stacked.groupingSets(sets, *slicers).agg(slicing.alias("slicing"), *measures)
    whole = stacked.agg(F.lit("all").alias("slicing"), *measures)
    columns = ("slicing", *slicers, "avg_delay_min", "on_time_pct", "cancellation_rate", "anomalous_days", "passenger_throughput")
    return sliced.unionByName(whole, allowMissingColumns=True).select(*columns)


# Delay bucket mix ------------------------------------------------------------


def delay_bucket_mix(silver: DataFrame) -> DataFrame:
    """Flights and passengers per date, route and delay bucket of Silver; the
    buckets of one route-day sum to its scheduled flights."""
    return silver.groupBy("flight_date", "origin", "dest", "delay_bucket").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("pax_count").cast("long").alias("passengers"),
    ).select(
        "flight_date",
        route_label().alias("route"),
        "delay_bucket",
        "flights",
        "passengers",
    )


def route_delay_percentiles(
    silver: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Per route, the exact delay quantiles of its operated flights, interpolated between
    neighbours. Spark counts flights per delay before the shuffle, so a busy route costs
    one count per distinct delay. A date range leaves out flights without a date."""
    flights = silver.where(F.col("status") != F.lit(CANCELLED))
    if first_date is not None:
        flights = flights.where(F.col("flight_date") >= F.lit(first_date))
    if last_date is not None:
        flights = flights.where(F.col("flight_date") <= F.lit(last_date))
    shares = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    return (
        flights.groupBy("origin", "dest")
        .agg(
            F.count("*").alias("operated_flights"),
            F.percentile("delay_min", list(shares.values())).alias("quantiles"),
        )
        .select(
            "origin", "dest", route_label().alias("route"), "operated_flights",
            *[F.col("quantiles")[i].alias(name) for i, name in enumerate(shares)],
        )
    )
