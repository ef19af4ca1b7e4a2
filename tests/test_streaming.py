"""Streaming jobs over files landed by the test, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trip_analytics.operators.normalize import curate_trips
from trip_analytics.plans.demand import trips_by_date
from trip_analytics.sources.trips import read_table
from trip_analytics.streaming import jobs as streams
from trip_analytics.streaming import quiet
from tests.helpers import assert_same_rows
from tests.test_edge_trips import RAW_SCHEMA


def _feed(spark, month: int, n: int):
    rows = []
    for i in range(n):
        p = dt.datetime(2018, month, 1 + i % 27, i % 24, 0, i % 60)
        # A late row: published in this month's file, picked up two months before.
        if i == 0 and month > 2:
            p = dt.datetime(2018, month - 2, 15, 8, 30)
        rows.append(("1", p, p + dt.timedelta(minutes=9), 1, 1.0, str(1 + i % 3), "2", 1, "N", "1",
                     5.0, 0.0, 0.5, "0.3", 1.0, 0.0, 6.8, 2018, month))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _land(spark, source, months):
    for m in months:
        _feed(spark, m, 40).coalesce(1).write.parquet(f"{source}/pub-2018-{m:02d}")


def test_ingest_and_counts_survive_restart(spark, tmp_path):
    source = str(tmp_path / "feed")
    table, ck1 = str(tmp_path / "curated"), str(tmp_path / "ck1")
    counts, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck2")
    hourly, ck3 = str(tmp_path / "hourly"), str(tmp_path / "ck3")
    schema = _feed(spark, 1, 1).schema

    def run():
        streams.start_trip_ingest(spark, f"{source}/*", schema, table, ck1, files_per_batch=1).awaitTermination()
        streams.start_trips_by_date(spark, f"{source}/*", schema, counts, ck2).awaitTermination()
        streams.start_hourly_zone_pickups(spark, f"{source}/*", schema, hourly, ck3).awaitTermination()

    _land(spark, source, [1, 2, 3])
    run()
    _land(spark, source, [4, 5, 6])
    run()

    expected = curate_trips(spark.read.parquet(f"{source}/*"))
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == sorted(map(tuple, expected.collect()))
    got = sorted(map(tuple, streams.read_trips_by_date(spark, counts).collect()))
    assert got == sorted(map(tuple, trips_by_date(expected).collect()))
    batch_hourly = (
        expected.groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("window_start"),
                         "pickup_location_id")
        .count()
    )
    assert sorted(map(tuple, streams.read_hourly_zone_pickups(spark, hourly).collect())) == sorted(
        map(tuple, batch_hourly.collect())
    )


def test_a_trip_with_a_wrong_clock_costs_no_other_trip(spark, tmp_path):
    source, hourly, checkpoint = (str(tmp_path / n) for n in ("feed", "hourly", "ck"))
    one = _feed(spark, 1, 1)
    wrong = one.withColumn("tpepPickupDateTime", F.expr("TIMESTAMP_NTZ '2019-06-01 10:00:00'"))
    for k, trip in enumerate([one, wrong, one, one, one]):
        trip.coalesce(1).write.parquet(f"{source}/{k}")
        streams.start_hourly_zone_pickups(spark, f"{source}/*", one.schema, hourly, checkpoint).awaitTermination()
    rows = streams.read_hourly_zone_pickups(spark, hourly).collect()
    assert sorted(r.pickups for r in rows) == [1, 4]


def test_running_counts_are_read_without_sorting(spark, tmp_path):
    path = str(tmp_path / "counts")
    for batch, n in enumerate([3, 5]):
        spark.createDataFrame([(1, n)], "key int, n long").write.parquet(f"{path}/batch_id={batch}")
    latest = streams.latest_per_key(spark, path, ["key"], ["n"])
    assert [tuple(r) for r in latest.collect()] == [(1, 5)]
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_landed_files_with_drifting_types_stream_once(spark, tmp_path):
    from trip_analytics.sources.landed import read_months

    landing = tmp_path / "landing"
    cols = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
            "trip_distance double, fare_amount double, mta_tax double, tip_amount double, tolls_amount double, "
            "improvement_surcharge double, total_amount double, payment_type bigint")

    def land(month: int, count_type: str, value):
        row = (1, dt.datetime(2018, month, 5, 10), None, "N", 1.0, 3, 4, 1.0, 5.0, 0.5, 1.0, 0.0, 0.3, 6.8, 1)
        df = spark.createDataFrame([row + (value,)] * 3, cols + f", passenger_count {count_type}")
        df.coalesce(1).write.parquet(str(landing / f"yellow_tripdata_2018-{month:02d}.parquet"))

    table, checkpoint = str(tmp_path / "curated"), str(tmp_path / "ck")

    def run():
        streams.start_landed_file_ingest(spark, f"{landing}/*", table, checkpoint, files_per_batch=1).awaitTermination()

    land(1, "bigint", 2)
    land(2, "double", 3.0)
    run()
    land(3, "double", 4.5)
    run()
    got = sorted(map(tuple, streams.read_batched_table(spark, table).collect()))
    expected = sorted(map(tuple, read_months(spark, str(landing), "2018-01", "2019-12").collect()))
    assert got == expected and len(got) == 9


def test_table_detail_of_a_streaming_sink_counts_data_files_only(spark, tmp_path):
    import os

    from trip_analytics.sources.files import table_detail

    source = str(tmp_path / "feed")
    _land(spark, source, [1, 2])
    table, checkpoint = str(tmp_path / "curated"), str(tmp_path / "ck")
    schema = _feed(spark, 1, 1).schema
    streams.start_trip_ingest(spark, f"{source}/*", schema, table, checkpoint).awaitTermination()
    data_files = [f for f in os.listdir(table) if f.endswith(".parquet")]
    row = table_detail(spark, table).first()
    assert os.path.isdir(os.path.join(table, "_spark_metadata"))
    assert row.num_files == len(data_files) and row.partition_columns == []


def test_quiet_zones_with_late_trips(spark, small_dir, duck_small, tmp_path):
    raw = read_table(spark, small_dir, "trip_records")
    source, result = f"{tmp_path}/feed", f"{tmp_path}/quiet"
    reports = []
    for month in (6, 1, 12):  # months land out of order, so later ones correct earlier reports
        part = raw.where((F.col("puMonth") <= month) & (F.col("puMonth") > {6: 1, 1: 0, 12: 6}[month]))
        part.coalesce(2).write.mode("append").parquet(source)
        quiet.start_quiet_zones(spark, source, raw.schema, result, f"{tmp_path}/checkpoint").awaitTermination()
        reports.append(set(map(tuple, quiet.read_quiet_zones(spark, result).collect())))
    assert reports[0] - reports[2]
    assert_same_rows(quiet.read_quiet_zones(spark, result), duck_small, quiet.QUIET_ZONES_SQL)
