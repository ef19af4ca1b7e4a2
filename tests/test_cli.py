"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from trip_analytics.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "trips_by_date" in names and "publish_reports" in names
    assert set(names) == set(available_jobs())


def test_job_result_is_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "weekday")
    assert main(["trips_by_weekday", small_dir, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.day_number for r in rows) == sorted({r.day_number for r in rows})


def test_sql_views(spark, small_dir):
    from trip_analytics import jobs
    from trip_analytics.plans import demand

    views = jobs.register_tables(spark, small_dir, prefix="t_")
    assert views == ["t_trips", "t_zone_lookup", "t_zone_shapes"]
    by_sql = spark.sql(
        "SELECT count(pickup_datetime) AS trip_count, to_date(pickup_datetime) AS date "
        "FROM t_trips GROUP BY to_date(pickup_datetime)"
    )
    by_frames = demand.trips_by_date(jobs.curated(spark, small_dir))
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_frames.collect()))
    named = spark.sql(
        "SELECT z.borough, count(*) AS n FROM t_trips t JOIN t_zone_lookup z "
        "ON t.pickup_location_id = z.location_id GROUP BY z.borough"
    ).collect()
    assert sum(r.n for r in named) > 0
