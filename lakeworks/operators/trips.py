"""Trip analytics over street-hail, booked and for-hire trip records.

All aggregations are built-in partial-then-final aggregates, so a pickup
zone or dispatching base that holds a large share of the rows is combined
map-side before the shuffle. Lookups against the zone table (a fixed,
size-checked table) are broadcast; trip rows are never shuffled to join it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeworks.functions.codes import PAYMENT_LABELS, RATECODE_LABELS, VENDOR_LABELS, base_code, label_of
from lakeworks.functions.time import duration_hours, in_day, truncate
from lakeworks.operators.relational import outer_join_metrics, rename_columns, union_common

# The 18 columns green and yellow trips share, in green's order.
TRIP_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "congestion_surcharge",
]

REVENUE_MEASURES = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def align_service(df: DataFrame) -> DataFrame:
    """Name a service's pickup and dropoff columns ``pickup_datetime`` and ``dropoff_datetime``."""
    mapping = {}
    for c in df.columns:
        for prefix in ("lpep_", "tpep_"):
            if c.startswith(prefix) and c[len(prefix):] in ("pickup_datetime", "dropoff_datetime"):
                mapping[c] = c[len(prefix):]
    return rename_columns(df, mapping)


def combine_services(green: DataFrame, yellow: DataFrame, tag: str = "service_type") -> DataFrame:
    """Green and yellow trips on their 18 shared columns, tagged with the service."""
    return union_common([(align_service(green), "green"), (align_service(yellow), "yellow")], tag)


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Sums of every charge and means of passengers and distance per zone, month and service."""
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        truncate("month", "pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(dst) for src, dst in REVENUE_MEASURES],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def hourly_zone_revenue(trips: DataFrame, ts: str = "pickup_datetime", since: str | None = "2020-01-01 00:00:00",
                        zone: str = "PULocationID") -> DataFrame:
    """``amount`` (sum of total_amount) and ``trips`` per pickup hour and zone.

    The lower bound is a bare comparison on the time column, so Parquet row
    groups outside it are skipped at the scan.
    """
    if since is not None:
        trips = trips.where(F.col(ts) >= F.lit(since).cast("timestamp_ntz"))
    return trips.groupBy(
        truncate("hour", ts).alias("hour"), F.col(zone).alias("zone")
    ).agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("trips"))


def zone_revenue_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Both services' hourly aggregates side by side, limited to zones with a lookup entry."""
    both = outer_join_metrics(green_hourly, yellow_hourly, ["hour", "zone"], ("green_", "yellow_"))
    lookup = zones.select(F.col("LocationID").try_cast("int").alias("zone_id"),
                          F.col("Zone").alias("zone_name"), F.col("Borough").alias("borough"))
    joined = both.join(lookup, both["zone"] == lookup["zone_id"], "inner")
    return joined.select(
        "hour", F.col("zone_id").cast("int").alias("zone_id"), "zone_name", "borough",
        "green_amount", "green_trips", "yellow_amount", "yellow_trips",
    )


def demand_profile(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per hour of day, ISO weekday (1 = Monday) and month."""
    return trips.groupBy(
        F.hour(ts).alias("hour"), (F.weekday(ts) + 1).alias("weekday"), F.month(ts).alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup zone, drop-off zone); the one shuffle the route reports need."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))


def popular_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones, drop-off zones and pairs, ranked from 1.

    Trip rows are aggregated once into route counts (at most zones squared
    rows), stored once, and the three rankings are computed from that small
    stored table, so the trips are scanned a single time.
    """
    routes = route_counts(trips).checkpoint(eager=True)
    pu = routes.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(F.sum("trips").alias("trips"))
    do = routes.where(F.col("DOLocationID").isNotNull()).groupBy("DOLocationID").agg(F.sum("trips").alias("trips"))
    pairs = routes.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())

    def ranked(df: DataFrame, kind: str, pu_col: Column, do_col: Column, order: list[Column]) -> DataFrame:
        w = Window.orderBy(*order)
        top = df.orderBy(*order).limit(k)
        return top.select(
            F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"),
            pu_col.cast("int").alias("pu_zone"), do_col.cast("int").alias("do_zone"), F.col("trips"),
        )

    null_int = F.lit(None).cast("int")
    return (
        ranked(pu, "pickup", F.col("PULocationID"), null_int, [F.desc("trips"), F.asc("PULocationID")])
        .unionByName(ranked(do, "dropoff", null_int, F.col("DOLocationID"), [F.desc("trips"), F.asc("DOLocationID")]))
        .unionByName(ranked(pairs, "pair", F.col("PULocationID"), F.col("DOLocationID"),
                            [F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID")]))
    )


def zone_imbalance(trips: DataFrame) -> DataFrame:
    """Pickups, drop-offs and drop-offs minus pickups per zone."""
    routes = route_counts(trips)
    ends = routes.select(
        F.inline(F.array(
            F.struct(F.col("PULocationID").alias("zone_id"), F.col("trips").alias("pickups"), F.lit(0).cast("long").alias("dropoffs")),
            F.struct(F.col("DOLocationID").alias("zone_id"), F.lit(0).cast("long").alias("pickups"), F.col("trips").alias("dropoffs")),
        ))
    ).where(F.col("zone_id").isNotNull())
    return ends.groupBy(F.col("zone_id").cast("int").alias("zone_id")).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    ).withColumn("net", F.col("dropoffs") - F.col("pickups"))


def daily_max_distance(trips: DataFrame, ts: str) -> DataFrame:
    """Longest distance per pickup date, largest first."""
    return trips.groupBy(F.to_date(ts).alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance")
    ).orderBy(F.desc_nulls_last("max_distance"), F.asc("pickup_date"))


def longest_trip_hours(trips: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime") -> DataFrame:
    """The largest elapsed time in hours over rows with both times."""
    return trips.where(F.col(start).isNotNull() & F.col(end).isNotNull()).agg(
        F.max(duration_hours(start, end)).alias("longest_hours")
    )


def trips_on_day(trips: DataFrame, ts: str, day: str) -> DataFrame:
    """Rows whose ``ts`` lies on ``day``."""
    return trips.where(in_day(ts, day)).agg(F.count(F.lit(1)).alias("trips")).select(
        F.lit(day).cast("date").alias("day"), "trips"
    )


def same_day_trips(trips: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """Rows that both start and end on ``day``; two half-open ranges, both pushed to the scan."""
    return trips.where(in_day(start, day) & in_day(end, day)).agg(F.count(F.lit(1)).alias("trips")).select(
        F.lit(day).cast("date").alias("day"), "trips"
    )


def busiest_zone(trips: DataFrame, zones: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """The zone where most trips start; ties go to the smallest zone id.

    Trips are counted per zone before the join, so only one row per zone
    meets the lookup.
    """
    counts = trips.where(F.col(zone).isNotNull()).groupBy(F.col(zone).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"))
    lookup = zones.select(F.col("LocationID").try_cast("bigint").alias("lid"), F.col("Zone").alias("zone_name"))
    joined = counts.join(lookup, counts["zone_id"] == lookup["lid"], "inner")
    return joined.orderBy(F.desc("trips"), F.asc("zone_id")).limit(1).select(
        F.col("zone_id").cast("bigint").alias("zone_id"), "zone_name", "trips")


def base_codes(hire: DataFrame) -> DataFrame:
    """Trips per dispatching base, with each base's short code."""
    counts = hire.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("dispatching_base_num", base_code("dispatching_base_num").alias("base_code"), "trips")


def conditional_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone under several conditions, in one aggregate."""
    return trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("payment_type") == 1).alias("card_trips"),
        F.count_if(F.col("payment_type") == 2).alias("cash_trips"),
        F.count_if(F.col("trip_distance") > 10).alias("long_trips"),
        F.count_if(F.col("total_amount") < 0).alias("refund_trips"),
    )


def rounded_mean_of_sum(df: DataFrame, keys: list[str], a: str, b: str, name: str) -> DataFrame:
    """``round(avg(a + b), 2)`` per group, half away from zero."""
    return df.groupBy(*keys).agg(F.round(F.avg(F.col(a) + F.col(b)), 2).alias(name))


def approx_distinct_routes_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimate of distinct (pickup, drop-off) pairs per month.

    HyperLogLog++ sketches merge map-side, so the state per month is a few
    kilobytes however many trips it holds.
    """
    return trips.groupBy(truncate("month", "pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias(
            "distinct_routes_estimate"),
    )


def distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of distance per pickup zone (mergeable sketches)."""
    q = F.percentile_approx("trip_distance", [0.5, 0.95], accuracy)
    return trips.groupBy(F.col("PULocationID").cast("int").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    ).select("zone_id", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def service_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Rows per service; a service with no rows still appears with 0."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("trips")).select(F.lit(name).alias("service_type"), "trips")

    return one(green, "green").unionByName(one(yellow, "yellow"))


def drop_zero_passengers(trips: DataFrame) -> DataFrame:
    """Remove trips with zero passengers; a null passenger count is kept."""
    return trips.where(~F.col("passenger_count").eqNullSafe(0))


DIMENSIONS = [
    ("payment", "payment_type", PAYMENT_LABELS),
    ("ratecode", "RatecodeID", RATECODE_LABELS),
    ("vendor", "VendorID", VENDOR_LABELS),
]


def decode_codes(df: DataFrame, code: str, label: str, mapping: dict) -> DataFrame:
    """One row per input row: the code (null becomes 0) and its label (unknown gives null)."""
    c = F.coalesce(F.col(code), F.lit(0)).cast("int")
    return df.select(c.alias(code), label_of(c, mapping).alias(label))


def dimension_rows(trips: DataFrame) -> DataFrame:
    """Distinct codes of the payment, rate-code and vendor dimensions with their labels.

    The three code columns are unpivoted in one scan and deduplicated in one
    aggregate; the label is attached to the few distinct codes afterwards.
    """
    pairs = trips.select(F.inline(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.coalesce(F.col(col), F.lit(0)).cast("int").alias("code"))
        for dim, col, _ in DIMENSIONS
    ]))).distinct()
    label = F.lit(None).cast("string")
    for dim, _, mapping in DIMENSIONS:
        label = F.when(F.col("dimension") == dim, label_of("code", mapping)).otherwise(label)
    return pairs.select("dimension", "code", label.alias("label"))


def zone_activity(trips: DataFrame, zones: DataFrame, ts: str = "pickup_datetime",
                  zone: str = "PULocationID") -> DataFrame:
    """Trips per pickup zone with the zone's busiest hour of day (ties to the earlier hour) and names.

    Counts per (zone, hour) and then per zone are partial aggregates; only
    one row per zone meets the size-checked zone lookup.
    """
    hourly = trips.where(F.col(zone).isNotNull()).groupBy(
        F.col(zone).alias("zone_id"), F.hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    per_zone = hourly.groupBy("zone_id").agg(
        F.sum("n").alias("trips"),
        F.max_by("hour", F.struct(F.col("n"), -F.coalesce(F.col("hour"), F.lit(99)))).alias("busiest_hour"))
    lookup = zones.select(F.col("LocationID").try_cast("bigint").alias("lid"), F.col("Zone").alias("zone_name"),
                          F.col("Borough").alias("borough"))
    joined = per_zone.join(lookup, per_zone["zone_id"] == lookup["lid"], "left")
    return joined.select(F.col("zone_id").cast("bigint").alias("zone_id"), "zone_name", "borough", "trips",
                         F.col("busiest_hour").cast("int").alias("busiest_hour"))
