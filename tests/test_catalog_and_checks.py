"""Catalog tables as sources and targets, and the report of all checks."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from clicktrail.config import ConfigError, DEFAULT_CONFIG
from clicktrail.plans import jobs
from clicktrail.plans.build import TABLE_NAMES, build_catalog_tables, build_tables
from clicktrail.sources.conform import load_sources


def test_catalog_tables_are_replaced_whole(spark, data_dir, scratch):
    folder, name = os.path.join(data_dir, "sf0.001"), uuid.uuid4().hex[:8]
    source, target = f"raw_{name}", f"out_{name}"
    for schema in (source, target):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{scratch}/{schema}'")
    tables = ["users", "user_migrations", "sessions", "pageviews", *DEFAULT_CONFIG.funnel.names]
    for t in tables:
        spark.catalog.createTable(f"{source}.{t}", path=f"{folder}/{t}.parquet", source="parquet")
    with pytest.raises(AnalysisException):
        build_catalog_tables(spark, source, target, DEFAULT_CONFIG)
    assert spark.catalog.listTables(target) == []
    spark.catalog.createTable(f"{source}.all_events", path=f"{folder}/all_events.parquet", source="parquet")
    expected = build_tables(load_sources(spark, folder), DEFAULT_CONFIG)
    for _ in range(2):
        build_catalog_tables(spark, source, target, DEFAULT_CONFIG)
        for t in TABLE_NAMES:
            assert sorted(map(str, spark.table(f"{target}.{t}").collect())) == sorted(map(str, getattr(expected, t).collect()))
    assert len(spark.catalog.listTables(source)) == len(tables) + 1


def test_all_checks_are_reported(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = {(r.check_type, r.table_name, r.column_name): r for r in jobs.run_all_checks(spark, folder, dt.datetime(2026, 3, 30, 12)).collect()}
    assert len(found) == 20
    assert found["unique", "events_fct", "event_id"].status == "pass"
    assert found["unique", "user_migrations", "to_user_id"].failures > 0
    assert found["freshness", "users", "last_modified"].failures is None
    late = jobs.check_source_freshness(spark, folder, dt.datetime(2027, 1, 1)).collect()
    assert {r.status for r in late} == {"warn"}


def test_invalid_configuration_reads_nothing(spark, scratch):
    path = f"{scratch}/config.json"
    with open(path, "w") as f:
        f.write('{"funnel": {"steps": []}}')
    with pytest.raises(ConfigError):
        jobs.build_from_config(spark, f"{scratch}/no-such-export", path)
