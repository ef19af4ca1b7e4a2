"""Runnable jobs.

Each job takes a SparkSession and ``root``, the folder holding the input
tables as ``<root>/<table>.parquet`` (``trip_records``,
``landed_month_files``, ``zone_lookup``, ``zone_shapes``, ``zone_geojson``),
and returns its result as a DataFrame.  Analyses read the raw trip feed
lazily and normalise it inside the same plan, so each report is one scan
with the date range pushed to Parquet and only the needed columns read.  Given
``table``, the path of a stored curated table, they read that instead.
Jobs that store a table write it under a fresh folder of the session's
shared folder (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators import profile as profiling
from trip_analytics.operators import quality
from trip_analytics.operators.normalize import (
    CANONICAL_COLUMNS,
    DEFAULT_END,
    DEFAULT_START,
    LANDED_COLUMNS,
    curate_trips,
    normalize_trips,
    pickup_range,
)
from trip_analytics.operators.ranking import preview
from trip_analytics.plans import (
    borders,
    breaks,
    demand,
    deviations,
    duration,
    fields,
    fleet,
    forecast,
    holidays,
    ingest,
    payment,
    reconcile,
    revenue,
    routes,
    sketches,
    travel,
    vehicles,
    zones,
)
from trip_analytics.sources import clustering, tables
from trip_analytics.sources.files import table_detail as stored_table_detail
from trip_analytics.sources.geojson import zone_features
from trip_analytics.sources.landed import MONTH_FILE_PATTERN, month_file_schemas
from trip_analytics.sources.trips import read_table, read_trips, register
from trip_analytics.sources.zones import load_zone_lookup as lookup_dimension
from trip_analytics.sources.zones import load_zone_shapes as shapes_dimension
from trip_analytics.storage import new_location

TRIP_TABLE = "trip_records"


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIP_TABLE)


def curated(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Curated trips (2018-01-01 to 2019-12-31 exclusive): from the stored
    curated table at ``table`` if given, else cleaned from the raw feed."""
    return curated_between(spark, root, DEFAULT_START, DEFAULT_END, table)


def curated_between(spark: SparkSession, root: str, start: str, end: str, table: str | None = None) -> DataFrame:
    """Curated trips restricted to ``[start, end)`` as well: the tighter
    bounds are applied to the stored pickup, so they reach the Parquet scan and
    a one-month report reads about one month of row groups."""
    start, end = max(start, DEFAULT_START), min(end, DEFAULT_END)
    if table:
        return pickup_range(read_trips(spark, table), start, end)
    return curate_trips(raw_trips(spark, root), start, end)


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup_dimension(read_table(spark, root, "zone_lookup"))


def zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    return shapes_dimension(read_table(spark, root, "zone_shapes"))


# Raw feed and dimensions


def preview_raw_trips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return preview(raw_trips(spark, root), n)


def normalize_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return normalize_trips(raw_trips(spark, root))


def cast_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.cast_loss_report(raw_trips(spark, root))


def dedupe_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_rows(raw_trips(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(raw_trips(spark, root))


def load_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return zone_lookup(spark, root)


def load_zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    return zone_shapes(spark, root)


def zone_geometry_parse(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_geometry(read_table(spark, root, "zone_shapes"))


def read_zone_geojson(spark: SparkSession, root: str) -> DataFrame:
    return zone_features(read_table(spark, root, "zone_geojson"))


# Curated-trip analyses


def trip_row_count(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.trip_row_count(curated(spark, root, table))


def trip_time_fields(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return fields.trip_time_fields(curated(spark, root, table))


def trips_by_date(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.trips_by_date(curated(spark, root, table))


def trips_by_passengers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.trips_by_passengers(curated(spark, root, table))


def trips_by_weekday(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.trips_by_weekday(curated(spark, root, table))


def pickups_by_hour(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.pickups_by_hour(curated(spark, root, table))


def dropoffs_by_hour(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.dropoffs_by_hour(curated(spark, root, table))


def weekday_hour_trips(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.weekday_hour_trips(curated(spark, root, table))


def zone_hourly_pickups(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.zone_hourly_pickups(curated(spark, root, table))


def busiest_hour_per_zone(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.busiest_hour_per_zone(curated(spark, root, table))


def top_zones_per_day(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.top_zones_per_day(curated(spark, root, table))


def zone_net_flow(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.zone_net_flow(curated(spark, root, table))


def rate_code_mix(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.rate_code_mix(curated(spark, root, table))


def vendor_daily_share(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.vendor_daily_share(curated(spark, root, table))


def distance_histogram(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.distance_histogram(curated(spark, root, table))


def rolling_7day_trips(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.rolling_7day_trips(curated(spark, root, table))


def year_over_year_daily(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return demand.year_over_year_daily(curated(spark, root, table))


def daily_demand_forecast(
    spark: SparkSession, root: str, table: str | None = None, train_end: str = "2019-10-01"
) -> DataFrame:
    """Forecast of the last quarter of 2019 from all dates before it."""
    trips = curated_between(spark, root, DEFAULT_START, train_end, table)
    return forecast.forecast_daily_trips(trips, train_end=train_end)


def payment_mix(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return payment.payment_mix(curated(spark, root, table))


def payment_share(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return payment.payment_share(curated(spark, root, table))


def payment_share_by_month(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return payment.payment_share_by_month(curated(spark, root, table))


def tip_percentage_by_payment(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return payment.tip_percentage_by_payment(curated(spark, root, table))


def duration_by_pickup_hour(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.duration_by_pickup_hour(curated(spark, root, table))


def duration_by_dropoff_hour(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.duration_by_dropoff_hour(curated(spark, root, table))


def duration_by_weekday(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.duration_by_weekday(curated(spark, root, table))


def duration_by_passengers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.duration_by_passengers(curated(spark, root, table))


def duration_by_route(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.duration_by_route(curated(spark, root, table))


def speed_by_hour(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.speed_by_hour(curated(spark, root, table))


def approx_duration_quantiles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return duration.approx_duration_quantiles(curated(spark, root, table))


def daily_fare(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.daily_fare(curated(spark, root, table))


def daily_tip(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.daily_tip(curated(spark, root, table))


def daily_tip_percentage(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.daily_tip_percentage(curated(spark, root, table))


def daily_distance(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.daily_distance(curated(spark, root, table))


def daily_revenue(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.daily_revenue(curated(spark, root, table))


def monthly_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.monthly_summary(curated(spark, root, table))


def approx_fare_quantiles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.approx_fare_quantiles(curated(spark, root, table))


def holiday_demand(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return holidays.holiday_demand(curated(spark, root, table), holidays.holiday_table(spark))


def congestion_surcharge_monthly(spark: SparkSession, root: str) -> DataFrame:
    return revenue.congestion_surcharge_monthly(read_table(spark, root, "landed_month_files"))


def airport_trips_daily(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return revenue.airport_trips_daily(curated(spark, root, table), zone_lookup(spark, root))


def approx_distinct_routes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return routes.approx_distinct_routes(curated(spark, root, table))


def trip_quality_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return quality.trip_quality_report(curated(spark, root, table))


def profile_trips(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return profiling.profile(curated(spark, root, table), CANONICAL_COLUMNS)


def peak_active_trips(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return fleet.peak_active_trips(curated(spark, root, table))


def least_taxis_per_day(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return fleet.least_taxis_per_day(curated(spark, root, table))


def demand_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Steady periods of each zone's demand and prices, from the landed monthly files under ``root``."""
    return breaks.demand_breaks(ingest_monthly_files(spark, root))


def zone_importance(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return travel.zone_importance(curated(spark, root, table), zone_lookup(spark, root))


def zone_communities(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return travel.zone_communities(curated(spark, root, table))


def zone_profiles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return travel.zone_profiles(curated(spark, root, table))


def zone_pair_duration_outliers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return deviations.zone_pair_duration_outliers(curated(spark, root, table))


def route_detours(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return deviations.route_detours(curated(spark, root, table), read_table(spark, root, "zone_shapes"))


def fare_estimates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return deviations.fare_estimates(curated(spark, root, table))


def reconcile_feeds(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Trips of the raw feed against those of the monthly files, per month of
    publication in ``year``."""
    raw = raw_trips(spark, root).where(F.col("puYear") == year)
    feed = normalize_trips(raw, others=[F.col("puYear").cast("int").alias("pub_year"), F.col("puMonth").cast("int").alias("pub_month")])
    pub_year, pub_month = (
        F.regexp_extract("source_file", MONTH_FILE_PATTERN, k).try_cast("int").alias(name)
        for k, name in ((1, "pub_year"), (2, "pub_month"))
    )
    odd, even = (
        normalize_trips(read_table(spark, root, name), LANDED_COLUMNS, [pub_year, pub_month])
        for name in ("landed_odd_months", "landed_even_months")
    )
    return reconcile.reconcile_deliveries(feed, odd.unionByName(even).where(F.col("pub_year") == year))


# Zone and route analyses


def pickups_by_zone(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return zones.pickups_by_zone(curated(spark, root, table), zone_shapes(spark, root))


def dropoffs_by_zone(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return zones.dropoffs_by_zone(curated(spark, root, table), zone_shapes(spark, root))


def daily_pickups_by_zone(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    january = curated_between(spark, root, "2018-01-01", "2018-02-01", table)
    return zones.daily_pickups_by_zone(january, zone_shapes(spark, root), 2018, 1)


def pickup_zone_classes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return zones.pickup_zone_classes(curated(spark, root, table), zone_shapes(spark, root))


def dropoff_zone_classes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return zones.dropoff_zone_classes(curated(spark, root, table), zone_shapes(spark, root))


def borough_flows(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return zones.borough_flows(curated(spark, root, table), zone_lookup(spark, root))


def top_routes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return routes.top_routes(curated(spark, root, table), zone_lookup(spark, root), k=100)


def route_matrix_long(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return routes.route_matrix_long(top_routes(spark, root, table), threshold=1000)


def route_matrix(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return routes.route_matrix(top_routes(spark, root, table), threshold=1000)


def route_counts_all(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return routes.route_counts_all(curated(spark, root, table), zone_lookup(spark, root))


def zone_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return borders.zone_neighbours(read_table(spark, root, "zone_shapes"))


def zone_source_match(spark: SparkSession, root: str) -> DataFrame:
    return borders.zone_source_match(read_table(spark, root, "zone_shapes"), read_table(spark, root, "zone_geojson"))


# Older trips that name the vehicle


def locate_trips(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.locate_trips(read_table(spark, root, "vehicle_trips"), read_table(spark, root, "zone_shapes"))


def driver_shift_estimates(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.driver_shift_estimates(read_table(spark, root, "vehicle_trips"))


def next_fare_wait(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.next_fare_wait(read_table(spark, root, "vehicle_trips"), read_table(spark, root, "zone_shapes"))


# Jobs that store tables


def ingest_trips(
    spark: SparkSession, root: str, path: str | None = None, files: int | None = None, replace: bool = False
) -> DataFrame:
    """Write the curated table to ``path``, by default a fresh shared location,
    and log its detail and row count; the table read back.  With ``replace`` a
    rerun on one path replaces rows and schema."""
    path = path or new_location(spark, "curated")
    return ingest.ingest_trips(spark, raw_trips(spark, root), path, files=files, replace=replace).table


def ingest_monthly_files(
    spark: SparkSession, root: str, path: str | None = None, first: str = "2018-01", last: str = "2019-12", replace: bool = False
) -> DataFrame:
    """Write the landed monthly files under ``root`` published in ``first`` ..
    ``last`` to the curated table at ``path``, by default a fresh shared
    location; the table read back."""
    path = path or new_location(spark, "curated-monthly")
    return ingest.ingest_monthly_files(spark, root, path, first, last, replace=replace).table


def monthly_file_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Column types of each landed monthly file under ``root``, and the casts
    that normalisation applies to them."""
    return month_file_schemas(spark, root)


def partition_sizes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Rows per partition of the stored curated table as scanned; without
    ``table`` it is built first."""
    return profiling.partition_sizes(read_trips(spark, table) if table else ingest_trips(spark, root))


def quarantine_bad_trips(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_trips(spark, root)
    curated_path = new_location(spark, "curated")
    ingest.ingest_trips(spark, raw, curated_path)
    return ingest.quarantine_trips(spark, raw, curated_path)


def compact_trips(spark: SparkSession, root: str, files: int = 8, small_files: int = 64) -> DataFrame:
    """Store the curated table as ``small_files`` unordered files (as a plain
    write of a raw feed leaves it), then compact it into at most ``files`` files."""
    src = new_location(spark, "curated-small-files")
    tables.write_trips(curated(spark, root).repartition(small_files), src)
    return tables.compact(spark, src, new_location(spark, "curated-compacted"), files=files)


def two_key_clustering(spark: SparkSession, root: str, path: str | None = None, files: int = clustering.FILES) -> DataFrame:
    """Store the curated table by zone and time at ``path``, by default a fresh shared location; what each file spans."""
    path = path or new_location(spark, "curated-by-zone-and-time")
    clustering.write_by_zone_and_time(ingest_trips(spark, root), path, files)
    return clustering.file_ranges(spark, path)


def stored_daily_sketches(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store a summary of each day's trips, those of the last month again as when late trips have come in,
    and give monthly figures from the stored summaries alone."""
    path = path or new_location(spark, "daily-summaries")
    sketches.store_summaries(curated(spark, root), path, load=0)
    sketches.store_summaries(curated_between(spark, root, "2019-12-01", DEFAULT_END), path, load=1)
    return sketches.monthly_figures(sketches.read_summaries(spark, path))


def table_detail(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One row about the stored curated table; without ``table`` it is built first."""
    if table is None:
        table = new_location(spark, "curated")
        ingest_trips(spark, root, table)
    return stored_table_detail(spark, table)


def _yearly_tables(spark: SparkSession, root: str) -> str:
    """Write the curated trips as yearly tables under a fresh folder; returns the folder."""
    path = new_location(spark, "yearly")
    tables.write_years(curated(spark, root), path)
    return path


def write_yearly_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_years(spark, _yearly_tables(spark, root))


def replace_year_partition(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Rebuild one year's folder of the yearly tables from the raw feed,
    twice, to show the replacement is idempotent."""
    path = _yearly_tables(spark, root)
    end = min(f"{year + 1}-01-01", DEFAULT_END)
    rebuilt = curate_trips(raw_trips(spark, root), f"{year}-01-01", end)
    tables.replace_year(rebuilt, path, year)
    tables.replace_year(rebuilt, path, year)
    return tables.read_years(spark, path)


def read_year_trips(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    return tables.read_year(spark, _yearly_tables(spark, root), year)


# Reports published by ``publish_reports``: every analysis of the curated trips.
TRIP_REPORTS = (
    trip_row_count,
    profile_trips,
    trip_quality_report,
    trips_by_date,
    trips_by_passengers,
    trips_by_weekday,
    pickups_by_hour,
    dropoffs_by_hour,
    weekday_hour_trips,
    zone_hourly_pickups,
    busiest_hour_per_zone,
    top_zones_per_day,
    zone_net_flow,
    rate_code_mix,
    vendor_daily_share,
    distance_histogram,
    rolling_7day_trips,
    year_over_year_daily,
    daily_demand_forecast,
    holiday_demand,
    payment_mix,
    payment_share,
    payment_share_by_month,
    tip_percentage_by_payment,
    duration_by_pickup_hour,
    duration_by_dropoff_hour,
    duration_by_weekday,
    duration_by_passengers,
    duration_by_route,
    speed_by_hour,
    approx_duration_quantiles,
    daily_fare,
    daily_tip,
    daily_tip_percentage,
    daily_distance,
    daily_revenue,
    monthly_summary,
    approx_fare_quantiles,
    airport_trips_daily,
    approx_distinct_routes,
    pickups_by_zone,
    dropoffs_by_zone,
    daily_pickups_by_zone,
    pickup_zone_classes,
    dropoff_zone_classes,
    borough_flows,
    peak_active_trips,
    least_taxis_per_day,
    zone_importance,
    zone_communities,
    zone_profiles,
    zone_pair_duration_outliers,
    route_detours,
    fare_estimates,
    top_routes,
    route_matrix_long,
    route_matrix,
    route_counts_all,
)


def publish_reports(spark: SparkSession, root: str, parallel_reports: int = 4) -> DataFrame:
    """Build the curated table, run every trip analysis over it and write
    each result to its own folder.  Returns one row per report:
    ``report, path, rows``.

    Reports are independent jobs over the stored curated table (each reads
    only its columns); up to ``parallel_reports`` of them run at once so a
    large cluster is not left idle while small reports finish.
    """
    base = new_location(spark, "reports")
    table = f"{base}/trips"
    ingest_trips(spark, root, table)

    def write(report) -> tuple[str, str, int]:
        path = f"{base}/{report.__name__}"
        report(spark, root, table=table).write.parquet(path)
        return report.__name__, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        written = list(pool.map(write, TRIP_REPORTS))
    return spark.createDataFrame(written, "report string, path string, rows bigint")


# Reports with one key: the report, its key and its value.
KEYED_REPORTS = (
    (trips_by_date, "date", "trip_count"),
    (trips_by_passengers, "passenger_count", "trip_count"),
    (trips_by_weekday, "day_number", "trip_count"),
    (pickups_by_hour, "hour", "pickups"),
    (dropoffs_by_hour, "hour", "dropoffs"),
    (duration_by_pickup_hour, "pickup_hour", "trip_duration"),
    (duration_by_dropoff_hour, "dropoff_hour", "trip_duration"),
    (duration_by_weekday, "day_number", "trip_duration"),
    (duration_by_passengers, "passenger_count", "trip_duration"),
    (daily_fare, "date", "avg_total_amount"),
    (daily_tip, "date", "avg_tip_amount"),
    (daily_tip_percentage, "date", "tip_percentage_of_total_amount"),
    (daily_distance, "date", "avg_trip_distance"),
)


def reports_from_stored_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """``report, bucket, value``: the reports with one key in one long table, all
    computed from the stored curated table; without ``table`` it is built first."""
    if table is None:
        table = new_location(spark, "curated")
        ingest_trips(spark, root, table)
    rows = [
        report(spark, root, table=table).select(
            F.lit(report.__name__).alias("report"), F.col(key).cast("string").alias("bucket"), F.col(value).cast("double").alias("value")
        )
        for report, key, value in KEYED_REPORTS
    ]
    return functools.reduce(DataFrame.unionByName, rows)


def register_tables(spark: SparkSession, root: str, prefix: str = "", table: str | None = None) -> list[str]:
    """Register the curated trips and the zone dimensions as temporary views
    (``<prefix>trips``, ``<prefix>zone_lookup``, ``<prefix>zone_shapes``) for
    Spark SQL.  The trips view keeps the pushed pickup range and column
    pruning of the DataFrame it wraps; the small dimensions are cached.
    Returns the view names."""
    views = {
        f"{prefix}trips": (curated(spark, root, table), False),
        f"{prefix}zone_lookup": (zone_lookup(spark, root), True),
        f"{prefix}zone_shapes": (zone_shapes(spark, root), True),
    }
    for name, (df, cache) in views.items():
        register(df, name, cache)
    return list(views)
