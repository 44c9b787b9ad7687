import os

import pytest

from clicktrail.sources.conform import SourceError, conform, read_raw
from clicktrail.sources.schemas import RENAMES
from tests.helpers import raw_frame


def test_missing_declared_column_fails(spark, scratch):
    frame = raw_frame(spark, "all_events", [{"event_id": 1, "event_table_name": "x"}]).drop("library")
    frame.write.parquet(os.path.join(scratch, "all_events.parquet"))
    with pytest.raises(SourceError):
        read_raw(spark, scratch, "all_events")


def test_optional_column_is_null_when_absent(spark, scratch):
    raw_frame(spark, "users", [{"user_id": 1, "identity": "a"}]).drop("bets_approved") \
        .write.parquet(os.path.join(scratch, "users.parquet"))
    row = read_raw(spark, scratch, "users").first()
    assert row.user_id == 1 and row.bets_approved is None


def test_conform_renames_every_listed_column(spark):
    for table, renames in RENAMES.items():
        out = conform(raw_frame(spark, table, []), table)
        for old, new in renames.items():
            assert new in out.columns and (old == new or old not in out.columns)
    pv = conform(raw_frame(spark, "pageviews", []), "pageviews").columns
    assert {"pageview_id", "user_id", "session_id", "pageview_source", "session_utm_source",
            "pageview_view_controller", "session_platform"} <= set(pv)
