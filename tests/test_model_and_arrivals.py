import datetime as dt
import os
import time

from pyspark.sql import functions as F

from clicktrail.operators.arrivals import late_arrivals, with_arrival
from clicktrail.operators.model import conversion_model, held_out_auc
from clicktrail.plans.build import build_tables
from clicktrail.plans.report_jobs import MODEL_TRAIN_BEFORE
from clicktrail.config import DEFAULT_CONFIG
from clicktrail.sources.conform import load_sources
from tests.helpers import raw_frame


def test_conversion_model_held_out_accuracy(spark, data_dir):
    t = build_tables(load_sources(spark, os.path.join(data_dir, "sf0.01")), DEFAULT_CONFIG)
    scored = conversion_model(t.sessions_fct, t.events_fct, DEFAULT_CONFIG.funnel, MODEL_TRAIN_BEFORE)
    held_out = scored.where(~F.col("in_training"))
    assert scored.count() == t.sessions_fct.count()
    assert held_out.count() > 0
    assert held_out_auc(held_out) > 0.75
    p = scored.agg(F.min("conversion_probability"), F.max("conversion_probability")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_late_arrivals_against_running_maximum(spark, scratch):
    base = dt.datetime(2026, 3, 10)
    offsets = [0, 10, 5, 20, 20, 3, 30, None, 25, 40]
    rows = [{"event_id": i, "user_id": 1, "event_table_name": "x",
             "time": None if o is None else base + dt.timedelta(minutes=o)} for i, o in enumerate(offsets)]
    path = os.path.join(scratch, "events")
    raw_frame(spark, "all_events", rows).coalesce(1).write.parquet(path)
    got = {r.event_id: r.seconds_late for r in late_arrivals(spark.read.parquet(path), block_rows=3).collect()}
    expected, latest = {}, None
    for i, o in enumerate(offsets):
        if o is not None and latest is not None and o < latest:
            expected[i] = (latest - o) * 60.0
        if o is not None:
            latest = o if latest is None else max(latest, o)
    assert got == expected


def test_late_arrivals_across_files(spark, scratch):
    base = dt.datetime(2026, 3, 10)
    offsets = [None if i % 11 == 7 else (i * 37) % 53 for i in range(60)]
    rows = [{"event_id": i, "user_id": i % 4, "event_table_name": "x",
             "time": None if o is None else base + dt.timedelta(minutes=o)} for i, o in enumerate(offsets)]
    path = os.path.join(scratch, "events")
    raw_frame(spark, "all_events", rows[:35]).repartition(3).write.parquet(path)
    time.sleep(1.1)
    raw_frame(spark, "all_events", rows[35:]).repartition(2).write.mode("append").parquet(path)
    raw = spark.read.parquet(path)
    got = {r.event_id: (r.seconds_late, r.latest_time_before)
           for r in late_arrivals(raw, block_rows=4).collect()}

    delivered = sorted(with_arrival(raw).select("event_id", "time", "arrival_file_time",
                                                "arrival_file", "arrival_row").collect(),
                       key=lambda r: (r.arrival_file_time, r.arrival_file, r.arrival_row))
    assert len({r.arrival_file for r in delivered}) > 2
    expected, latest = {}, None
    for r in delivered:
        if r.time is not None and latest is not None and r.time < latest:
            expected[r.event_id] = ((latest - r.time).total_seconds(), latest)
        if r.time is not None:
            latest = r.time if latest is None else max(latest, r.time)
    assert expected
    assert got == expected
