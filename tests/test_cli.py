import tempfile

from spokeflow.__main__ import main


def test_query_and_daily_commands(spark, sf001, capsys):
    assert main(["query", "top_stations_by_duration", "--sources", sf001], spark) == 0
    assert "station_name" in capsys.readouterr().out
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = ["daily", "--sources", sf001, "--lake", lake, "--raw", "cli_raw", "--dwh", "cli_dwh", "--dm", "cli_dm"]
    assert main(args, spark) == 0
    first = spark.table("cli_dwh.fact_trips_daily").count()
    assert main(args, spark) == 0
    assert spark.table("cli_dwh.fact_trips_daily").count() == first > 0


def test_log_counts_and_backfill_commands(spark, sf001, capsys):
    import os

    logs = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{logs}/2025-06-01")
    with open(f"{logs}/2025-06-01/access-00000.log", "w") as f:
        # made-up access-log lines for the test
        f.write('1.2.3.4 - - [01/Jun/2025:00:00:01 +0000] "GET /articles/a HTTP/1.1" 200 5 "-" "x"\n')
        f.write('1.2.3.4 - - [01/Jun/2025:00:00:02 +0000] "GET /home HTTP/1.1" 200 5 "/article/1" "x"\n')
        f.write("cut\n")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    assert main(["log-counts", "--logs", logs, "--output", out], spark) == 0
    assert "log-counts: 1 rows" in capsys.readouterr().out
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = ["backfill", "--sources", sf001, "--lake", lake, "--start", "2025-06-01", "--end", "2025-06-03",
            "--raw", "bf_raw", "--dwh", "bf_dwh", "--dm", "bf_dm"]
    assert main(args, spark) == 0
    days = {r.trip_date for r in spark.table("bf_dwh.fact_trips_daily").select("trip_date").distinct().collect()}
    assert {d.isoformat() for d in days} <= {"2025-06-01", "2025-06-02", "2025-06-03"} and days
