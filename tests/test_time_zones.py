"""Results must not depend on the session's time zone, not even in hours that it skips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.time import add_micros, floor_time, micros, ntz, seconds_between
from clicktrail.operators.components import connected_components
from clicktrail.operators.reports import daily_active_users_approx
from clicktrail.plans.refresh import active_users

TIMES = [dt.datetime(2026, 3, 8, 1, 50), dt.datetime(2026, 3, 8, 2, 15, 0, 250), dt.datetime(2026, 3, 8, 3, 5), dt.datetime(1969, 12, 31, 23, 59)]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_free_times(zoned):
    rows = zoned.createDataFrame([(i, t.isoformat(sep=" ")) for i, t in enumerate(TIMES)], "user_id int, t string")
    rows = rows.withColumn("t", F.col("t").cast("timestamp_ntz"))
    found = rows.select(micros("t").alias("us"), add_micros("t", 1_500_000_000).alias("later"), floor_time("t", 3600).alias("hour"),
                        seconds_between(ntz(TIMES[0]), "t").alias("gap"), "user_id").orderBy("user_id").collect()
    for row, t in zip(found, TIMES):
        assert row.us == (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert row.later == t + dt.timedelta(seconds=1500)
        assert row.hour == t.replace(minute=0, second=0, microsecond=0)
        assert row.gap == (t - TIMES[0]).total_seconds()
    assert {r.user_id for r in active_users(rows, TIMES[0], time_col="t").collect()} == {1, 2}


def test_no_sketch_per_event(spark):
    events = spark.createDataFrame([(1, 1, "web", TIMES[0])], "event_id long, user_id long, library string, time timestamp_ntz")
    plan = daily_active_users_approx(events)._jdf.queryExecution().executedPlan().toString()
    assert all("event_id" not in line.split("functions=")[0] for line in plan.splitlines() if "approx_count_distinct" in line)


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(1000)] + [(2000, 3000), (3000, 2500), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 2000: 2000, 2500: 2000, 3000: 2000}
