"""Job configuration: the funnel, the inactivity limits and the run mode.

A funnel is a list of named steps.  Every event whose name matches a step gets that
step's position; other names get position 0.  Steps flagged as conversions make an
event a conversion event.  Several names may share a position.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


class ConfigError(ValueError):
    """Raised for an invalid configuration, before any data is read or written."""


@dataclass(frozen=True)
class Step:
    name: str
    position: int
    is_conversion: bool = False


@dataclass(frozen=True)
class Funnel:
    steps: tuple[Step, ...]
    prefix: str = "step_"

    def __post_init__(self) -> None:
        object.__setattr__(self, "steps", tuple(self.steps))
        self.validate()

    def validate(self) -> None:
        if not self.steps:
            raise ConfigError("a funnel needs at least one step")
        if not self.prefix:
            raise ConfigError("the step column prefix must not be empty")
        names = [s.name for s in self.steps]
        if any(not isinstance(n, str) or n == "" for n in names):
            raise ConfigError("every funnel step needs a non-empty name")
        if len(set(names)) != len(names):
            raise ConfigError(f"funnel step names repeat: {names}")
        positions = sorted({s.position for s in self.steps})
        if positions != list(range(1, len(positions) + 1)):
            raise ConfigError(f"funnel positions must run 1, 2, 3 ... without gaps, got {positions}")

    @property
    def n_steps(self) -> int:
        """Highest position, the number of step columns rolled up per user."""
        return max(s.position for s in self.steps)

    @property
    def names(self) -> list[str]:
        return [s.name for s in self.steps]

    @property
    def conversion_names(self) -> list[str]:
        return [s.name for s in self.steps if s.is_conversion]

    def step_column(self, k: int) -> str:
        return f"{self.prefix}{k}"

    def user_step_column(self, k: int) -> str:
        return f"user_{self.prefix}{k}"

    def position(self, name: Column) -> Column:
        """Funnel position of an event name: first matching step wins, else 0."""
        expr = None
        for s in self.steps:
            expr = (F.when(name == F.lit(s.name), F.lit(s.position)) if expr is None
                    else expr.when(name == F.lit(s.name), F.lit(s.position)))
        return expr.otherwise(F.lit(0)).cast("int")

    def is_conversion(self, name: Column) -> Column:
        """True for a conversion step's name, false for any other name."""
        names = self.conversion_names
        if not names:
            return F.lit(False)
        return F.coalesce(name.isin(names), F.lit(False))


@dataclass(frozen=True)
class Gaps:
    """Inactivity limit per tracker source; a source not listed (NULL too) gets the default."""

    by_source: dict[str, timedelta] = field(default_factory=lambda: {"web": timedelta(minutes=30)})
    default: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        for v in [*self.by_source.values(), self.default]:
            if v <= timedelta(0):
                raise ConfigError("inactivity limits must be positive")

    def limit_micros(self, source: Column) -> Column:
        """Limit in microseconds as a long column; exact source match, NULL gets the default."""
        expr = None
        for name, gap in self.by_source.items():
            us = F.lit(_micros(gap)).cast("long")
            expr = F.when(source == F.lit(name), us) if expr is None else expr.when(source == F.lit(name), us)
        default = F.lit(_micros(self.default)).cast("long")
        return default if expr is None else expr.otherwise(default)

    @property
    def smallest_micros(self) -> int:
        return min(_micros(g) for g in [*self.by_source.values(), self.default])


def _micros(td: timedelta) -> int:
    return (td.days * 86_400 + td.seconds) * 1_000_000 + td.microseconds


@dataclass(frozen=True)
class JobConfig:
    """Everything a build or refresh needs besides the data."""

    funnel: Funnel
    gaps: Gaps = field(default_factory=Gaps)
    mode: str = "derived"
    until: str = "end"

    def __post_init__(self) -> None:
        if self.mode not in ("derived", "native"):
            raise ConfigError("mode must be 'derived' or 'native'")
        if self.until not in ("end", "look_forward"):
            raise ConfigError("until must be 'end' or 'look_forward'")
        self.funnel.validate()


# The default signup funnel: the four per-event tables in order, the last two counting as
# conversions.
SIGNUP_FUNNEL = Funnel(steps=(
    Step("view_signup_page", 1),
    Step("start_signup", 2),
    Step("complete_signup", 3, is_conversion=True),
    Step("first_deposit", 4, is_conversion=True),
))

DEFAULT_CONFIG = JobConfig(funnel=SIGNUP_FUNNEL)


def load_config(path: str) -> JobConfig:
    """Read a configuration from a JSON file; what it leaves out keeps its default.

    ``{"funnel": {"prefix": "step_", "steps": [{"name": "view", "position": 1, "is_conversion": false}]},
    "inactivity_seconds": {"web": 1800}, "default_inactivity_seconds": 300, "mode": "derived", "until": "end"}``
    """
    try:
        with open(path, encoding="utf-8") as f:
            given = json.load(f)
        if not isinstance(given, dict):
            raise ConfigError(f"{path} must hold one JSON object")
        unknown = set(given) - {"funnel", "inactivity_seconds", "default_inactivity_seconds", "mode", "until"}
        if unknown:
            raise ConfigError(f"{path} has unknown settings {sorted(unknown)}")
        funnel, gaps = SIGNUP_FUNNEL, {}
        if "funnel" in given:
            funnel = Funnel(**{**given["funnel"], "steps": tuple(Step(**s) for s in given["funnel"]["steps"])})
        if "inactivity_seconds" in given:
            gaps["by_source"] = {k: timedelta(seconds=v) for k, v in given["inactivity_seconds"].items()}
        if "default_inactivity_seconds" in given:
            gaps["default"] = timedelta(seconds=given["default_inactivity_seconds"])
        return JobConfig(funnel, Gaps(**gaps), **{k: given[k] for k in ("mode", "until") if k in given})
    except (AttributeError, KeyError, TypeError, json.JSONDecodeError) as e:
        raise ConfigError(f"{path} is not a valid configuration: {e}") from e
