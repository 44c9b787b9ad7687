import pytest
from pyspark.sql import functions as F

from clicktrail.config import ConfigError, Funnel, Gaps, JobConfig, Step


def test_funnel_validation():
    with pytest.raises(ConfigError):
        Funnel(steps=())
    with pytest.raises(ConfigError):
        Funnel(steps=(Step("a", 1), Step("a", 2)))
    with pytest.raises(ConfigError):
        Funnel(steps=(Step("a", 2), Step("b", 3)))
    with pytest.raises(ConfigError):
        Funnel(steps=(Step("a", 1),), prefix="")
    shared = Funnel(steps=(Step("a", 1), Step("b", 1), Step("c", 2, True)))
    assert shared.n_steps == 2
    assert shared.conversion_names == ["c"]


def test_mode_and_bound_validation():
    f = Funnel(steps=(Step("a", 1),))
    with pytest.raises(ConfigError):
        JobConfig(funnel=f, mode="other")
    with pytest.raises(ConfigError):
        JobConfig(funnel=f, until="forever")


def test_position_and_conversion(spark):
    f = Funnel(steps=(Step("view", 1), Step("cart", 2), Step("signup", 3, True)))
    df = spark.createDataFrame([("view",), ("signup",), ("Signup",), ("error",), (None,)], "n string")
    rows = df.select(f.position(F.col("n")).alias("p"), f.is_conversion(F.col("n")).alias("c")).collect()
    assert [(r.p, r.c) for r in rows] == [(1, False), (3, True), (0, False), (0, False), (0, False)]


def test_gap_limits(spark):
    g = Gaps()
    df = spark.createDataFrame([("web",), ("ios",), (None,), ("Web",)], "s string")
    assert [r.l for r in df.select(g.limit_micros(F.col("s")).alias("l")).collect()] == [
        1_800_000_000, 300_000_000, 300_000_000, 300_000_000]
