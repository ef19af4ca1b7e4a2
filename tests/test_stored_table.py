"""Reports on the stored curated table, reruns of ingestion, and publishing."""

from __future__ import annotations

import inspect
import math

import pytest

from tests.helpers import normalized
from trip_analytics import jobs
from trip_analytics.__main__ import available_jobs, main


def _same(one, other):
    """Equal rows, whatever the order in which floating-point sums were taken."""
    return all(
        math.isclose(x, y, rel_tol=1e-8) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(one, other, strict=True)
    )


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "trips")
    jobs.ingest_trips(spark, small_dir, path)
    return path


@pytest.mark.parametrize("report", jobs.TRIP_REPORTS, ids=lambda r: r.__name__)
def test_same_rows_from_the_raw_feed_and_the_stored_table(spark, small_dir, stored, report):
    if report in (jobs.approx_duration_quantiles, jobs.approx_fare_quantiles):
        assert report(spark, small_dir, table=stored).count() == report(spark, small_dir).count()
    else:
        from_table, from_feed = (normalized(report(spark, small_dir, table=t).collect()) for t in (stored, None))
        assert len(from_table) == len(from_feed)
        assert all(map(_same, from_table, from_feed))


def test_every_analysis_is_published(spark, small_dir):
    takes_table = {n for n, f in available_jobs().items() if "table" in inspect.signature(f).parameters}
    other = {"curated", "partition_sizes", "table_detail", "trip_time_fields", "reports_from_stored_table"}  # tables, not reports
    assert {r.__name__ for r in jobs.TRIP_REPORTS} == takes_table - other
    published = jobs.publish_reports(spark, small_dir).collect()
    assert {r.report for r in published} == takes_table - other
    assert all(spark.read.parquet(r.path).count() == r.rows for r in published)


def test_rerun_replaces_rows_and_schema(spark, small_dir, tmp_path):
    path = str(tmp_path / "trips")
    spark.createDataFrame([(1, "old")], "other int, columns string").write.parquet(path)
    with pytest.raises(Exception):
        jobs.ingest_trips(spark, small_dir, path)
    for _ in range(2):
        table = jobs.ingest_trips(spark, small_dir, path, replace=True)
    assert table.columns == jobs.CANONICAL_COLUMNS
    assert table.count() == jobs.trip_row_count(spark, small_dir).first()[0]


def test_detail_and_partitions_of_an_existing_table(spark, small_dir, stored):
    assert jobs.table_detail(spark, small_dir, table=stored).first().location == stored
    sizes = jobs.partition_sizes(spark, small_dir, table=stored).collect()
    assert len({r.partition_id for r in sizes}) == len(sizes) and all(r.rows > 0 for r in sizes)
    assert sum(r.rows for r in sizes) == spark.read.parquet(stored).count()


def test_command_line_reads_the_stored_table(spark, small_dir, stored, tmp_path):
    out = str(tmp_path / "out")
    assert main(["trips_by_date", "/no/such/folder", "--table", stored, "--out", out]) == 0
    assert normalized(spark.read.parquet(out).collect()) == normalized(jobs.trips_by_date(spark, small_dir).collect())


def test_holidays(spark, small_dir):
    import datetime as dt

    from trip_analytics.plans import holidays

    dates = {dt.date.fromisoformat(d) for d, _ in holidays.US_HOLIDAYS_2018_2019}
    assert {dt.date(2018, 2, 19), dt.date(2019, 2, 18), dt.date(2018, 10, 8), dt.date(2019, 10, 14)} <= dates
    # trips on holidays only: no baseline may count any of them
    trips = jobs.curated(spark, small_dir)
    on_holidays = trips.where(trips.pickup_datetime.cast("date").isin(list(dates)))
    rows = holidays.holiday_demand(on_holidays, holidays.holiday_table(spark)).collect()
    assert len(rows) == len(dates) and {r.baseline_trips for r in rows} <= {0.0, None}
