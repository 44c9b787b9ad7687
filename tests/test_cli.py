import json
import os

import pytest

from clicktrail.__main__ import main, parse_args
from clicktrail.config import ConfigError
from clicktrail.sources.schemas import RAW_SCHEMAS
from clicktrail.sources.store import TableStore
from tests import edge_fixture as E
from tests.helpers import raw_frame


def test_parse_args():
    a = parse_args(["refresh", "--source", "s", "--target", "t", "--lookback-minutes", "120"])
    assert (a.command, a.mode, a.lookback_minutes) == ("refresh", None, 120.0)


def test_build_then_refresh_then_check(spark, scratch, capsys):
    source = os.path.join(scratch, "raw")
    rows = {"pageviews": E.PAGEVIEWS, "all_events": E.EVENTS, "users": E.USERS}
    for t in RAW_SCHEMAS:
        raw_frame(spark, t, rows.get(t, [])).write.parquet(os.path.join(source, f"{t}.parquet"))
    target = os.path.join(scratch, "tables")
    main(["build", "--source", source, "--target", target])
    main(["refresh", "--source", source, "--target", target, "--lookback-minutes", "60"])
    main(["check", "--source", source, "--target", target])
    assert TableStore(spark, target).read("sessions_fct").count() == 7
    out = capsys.readouterr().out
    assert "fail" not in out.split("users_dim")[-1]
    assert "age_seconds" in out


def test_build_from_catalog_tables_with_a_funnel_from_a_file(spark, scratch):
    rows = {"pageviews": E.PAGEVIEWS, "all_events": E.EVENTS, "users": E.USERS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tracker_export LOCATION '{scratch}/catalog'")
    for t in RAW_SCHEMAS:
        raw_frame(spark, t, rows.get(t, [])).write.mode("overwrite").saveAsTable(f"tracker_export.{t}")
    config = os.path.join(scratch, "funnel.json")
    with open(config, "w") as f:
        json.dump({"funnel": {"steps": [{"name": s.name, "position": s.position, "is_conversion": s.is_conversion}
                                        for s in E.FUNNEL.steps]}}, f)
    target = os.path.join(scratch, "tables")
    main(["build", "--source-schema", "tracker_export", "--target", target, "--config", config])
    stored = {r.session_id: (r.step_0, r.step_1, r.step_2, r.step_3, r.session_conversion_cnt, r.session_conversion)
              for r in TableStore(spark, target).read("sessions_fct").collect()}
    assert stored == E.SESSION_COUNTS


@pytest.mark.parametrize("text", ["{", "[]", '{"funel": {}}', '{"funnel": {"steps": [{"name": "a"}]}}',
                                  '{"funnel": {"steps": [{"name": "a", "position": 2}]}}', '{"mode": "other"}'])
def test_invalid_file_is_refused_before_data_is_read(scratch, text):
    config = os.path.join(scratch, "bad.json")
    with open(config, "w") as f:
        f.write(text)
    with pytest.raises(ConfigError):
        main(["build", "--source", "/no/such/folder", "--target", scratch, "--config", config])
