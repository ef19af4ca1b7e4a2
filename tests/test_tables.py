"""Writers and readers of stored trip tables, on data built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trip_analytics.operators.normalize import CANONICAL_COLUMNS
from trip_analytics.sources.files import TARGET_FILE_BYTES, table_detail
from trip_analytics.sources.landed import read_months
from trip_analytics.sources import tables
from trip_analytics.sources.tables import cluster_by_time, compact, read_year, read_years, replace_year, write_trips, write_years


def _trips(spark, n=200, seed=0):
    base = dt.datetime(2018, 6, 1)
    rows = [
        ("1", base + dt.timedelta(hours=(i * 7919 + seed) % 20000), None, "N", "1", float(i % 5), 1.0, 1, 1.0,
         5.0, 0.3, 0.5, 1.0, 0.0, 6.8, "1")
        for i in range(n)
    ]
    schema = (
        "vendor_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
        "rate_code_id string, pickup_location_id double, dropoff_location_id double, passenger_count int, "
        "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, total_amount double, payment_type string"
    )
    return spark.createDataFrame(rows, schema)


def _data_files(path):
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]


def test_overwrite_replaces_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    write_trips(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    with pytest.raises(Exception):
        write_trips(spark.createDataFrame([(2.0,)], "z double"), path)
    write_trips(spark.createDataFrame([(2.0,)], "z double"), path, replace=True)
    back = spark.read.parquet(path)
    assert back.columns == ["z"] and [r.z for r in back.collect()] == [2.0]


def test_compaction_keeps_rows_with_disjoint_time_ranges(spark, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "compact")
    trips = _trips(spark).repartition(10)
    write_trips(trips, src, max_records_per_file=15)
    assert len(_data_files(src)) > 8
    out = compact(spark, src, dst, files=4)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, trips.collect()))
    files = _data_files(dst)
    assert 1 <= len(files) <= 4
    ranges = sorted(
        (pq.read_table(f).column("pickup_datetime").to_pylist() for f in files), key=lambda v: min(v)
    )
    for a, b in zip(ranges, ranges[1:]):
        assert max(a) <= min(b)


def test_tasks_sort_more_slices_of_a_larger_table(spark, tmp_path, monkeypatch, capsys):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    trips = _trips(spark, n=2000)
    write_trips(trips, src)
    assert TARGET_FILE_BYTES <= 64 * 1024 * 1024
    monkeypatch.setattr(tables, "file_count_for", lambda *_: 11)  # as if the table had 11 times the target size
    assert cluster_by_time(spark.read.parquet(src)).rdd.getNumPartitions() == 11
    cluster_by_time(spark.read.parquet(src), files=4).explain()
    assert re.search(r"rangepartitioning\(.*, 12\)", capsys.readouterr().out)
    out = compact(spark, src, dst, files=4)
    assert out.columns == trips.columns and sorted(map(tuple, out.collect())) == sorted(map(tuple, trips.collect()))
    files = sorted((pq.read_table(f).column("pickup_datetime").to_pylist() for f in _data_files(dst)), key=min)
    assert len(files) == 4 and all(max(a) <= min(b) for a, b in zip(files, files[1:]))
    for times in files:  # three sorted slices each
        assert sum(a > b for a, b in zip(times, times[1:])) <= 2


def test_yearly_tables_and_idempotent_replace(spark, tmp_path):
    root = str(tmp_path / "years")
    trips = _trips(spark)
    write_years(trips, root)
    years = sorted(d for d in os.listdir(root) if d.startswith("year="))
    assert years == ["year=2018", "year=2019", "year=2020"]
    before = sorted(map(tuple, read_years(spark, root).collect()))
    y2019 = trips.where(F.year("pickup_datetime") == 2019)
    replace_year(y2019, root, 2019)
    replace_year(y2019, root, 2019)
    assert sorted(map(tuple, read_years(spark, root).collect())) == before
    one = read_year(spark, root, 2019)
    assert one.columns == CANONICAL_COLUMNS and one.count() == y2019.count()


def test_table_detail(spark, tmp_path):
    root = str(tmp_path / "years")
    write_years(_trips(spark), root, files=2)
    row = table_detail(spark, root).first()
    assert row.format == "parquet" and row.location == root
    assert row.num_files == len(_data_files(root))
    assert row.size_in_bytes == sum(os.path.getsize(f) for f in _data_files(root))
    assert row.partition_columns == ["year"]


def test_landed_files_with_drifting_types(spark, tmp_path):
    landing = tmp_path / "landing"
    cols = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
            "trip_distance double, fare_amount double, mta_tax double, tip_amount double, tolls_amount double, "
            "improvement_surcharge double, total_amount double, payment_type bigint")
    row = (1, dt.datetime(2018, 1, 5, 10), None, "N", 1.0, 3, 4, 1.0, 5.0, 0.5, 1.0, 0.0, 0.3, 6.8, 1)
    # Same month layout, passenger_count stored as BIGINT in one file and DOUBLE in the next.
    a = spark.createDataFrame([row + (2,)], cols + ", passenger_count bigint")
    b = spark.createDataFrame([row + (3.7,)], cols + ", passenger_count double")
    a.write.parquet(str(landing / "yellow_tripdata_2018-01.parquet"))
    b.write.parquet(str(landing / "yellow_tripdata_2018-02.parquet"))
    c = spark.createDataFrame([row + (1.0,)], cols + ", passenger_count double")
    c.write.parquet(str(landing / "yellow_tripdata_2021-02.parquet"))
    out = read_months(spark, str(landing), "2018-01", "2019-12")
    assert out.columns == CANONICAL_COLUMNS
    assert sorted(r.passenger_count for r in out.collect()) == [2, 3]
    assert out.schema["passenger_count"].dataType.simpleString() == "int"
    assert {r.rate_code_id for r in out.collect()} == {"1"}


def test_hot_pickup_time_spreads_over_files(spark, tmp_path):
    # One pickup time holds most rows: range clustering must still split them.
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    trips = _trips(spark, n=400).withColumn(
        "pickup_datetime",
        F.when(F.col("pickup_location_id") < 4, F.lit(dt.datetime(2018, 7, 1, 8, 0)).cast("timestamp_ntz")).otherwise(
            F.col("pickup_datetime")
        ),
    )
    write_trips(trips, src)
    out = compact(spark, src, dst, files=4)
    assert out.count() == 400
    files = _data_files(dst)
    ranges = sorted((min(v), max(v)) for v in (pq.read_table(f).column("pickup_datetime").to_pylist() for f in files))
    hot = dt.datetime(2018, 7, 1, 8, 0)
    assert sum(1 for lo, hi in ranges if lo <= hot <= hi) >= 2
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_landed_single_parquet_files(spark, tmp_path):
    import pyarrow as pa

    landing = tmp_path / "landed"
    landing.mkdir()
    base = {
        "VendorID": pa.array([2], pa.int64()),
        "tpep_pickup_datetime": pa.array([dt.datetime(2019, 3, 2, 9, 15, 7)], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([dt.datetime(2019, 3, 2, 9, 30)], pa.timestamp("us")),
        "store_and_fwd_flag": pa.array(["N"]),
        "RatecodeID": pa.array([1.0]),
        "PULocationID": pa.array([10], pa.int64()),
        "DOLocationID": pa.array([11], pa.int64()),
        "trip_distance": pa.array([2.5]),
        "fare_amount": pa.array([9.0]),
        "mta_tax": pa.array([0.5]),
        "tip_amount": pa.array([2.0]),
        "tolls_amount": pa.array([0.0]),
        "improvement_surcharge": pa.array([0.3]),
        "total_amount": pa.array([11.8]),
        "payment_type": pa.array([1], pa.int64()),
    }
    march = dict(base, passenger_count=pa.array([2], pa.int64()))
    april = dict(base, passenger_count=pa.array([1.9]))
    pq.write_table(pa.table(march), str(landing / "yellow_tripdata_2019-03.parquet"))
    pq.write_table(pa.table(april), str(landing / "yellow_tripdata_2019-04.parquet"))
    out = read_months(spark, str(landing), "2019-03", "2019-04")
    rows = sorted(out.collect(), key=lambda r: r.passenger_count)
    assert [r.passenger_count for r in rows] == [1, 2]
    assert {r.vendor_id for r in rows} == {"2"} and {r.payment_type for r in rows} == {"1"}


def test_each_run_gets_a_fresh_folder_under_the_shared_folder(spark):
    from trip_analytics.storage import new_location, shared_dir

    root = shared_dir(spark)
    a, b = new_location(spark, "curated"), new_location(spark, "curated")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a.replace("file:", ""))


def test_a_file_sent_again_replaces_its_own_rows(spark, tmp_path):
    from trip_analytics.plans import refresh

    table, report = str(tmp_path / "table"), str(tmp_path / "report")
    names = {c: c for c in CANONICAL_COLUMNS}

    def load(number: int, name: str, trips):
        refresh.load_month_file(spark, trips, name, number, table, report, names=names)

    june = _trips(spark, n=40).where("pickup_datetime < '2019-12-31'")
    load(0, "yellow_tripdata_2018-06.parquet", june)
    load(1, "yellow_tripdata_2018-07.parquet", june.limit(5))
    load(2, "yellow_tripdata_2018-06.parquet", june.limit(7))
    assert refresh.read_refreshed_trips(spark, table).count() == 12
    rows = refresh.read_daily_report(spark, report).collect()
    assert sum(r.trips for r in rows) == 12 and {r.avg_total_amount for r in rows} == {6.8}
    load(3, "yellow_tripdata_2018-06.parquet", june.limit(0))
    assert sum(r.trips for r in refresh.read_daily_report(spark, report).collect()) == 5
