"""Column expressions shared by the jobs; all are built-in Spark functions."""

from clicktrail.functions.time import (
    epoch,
    add_micros,
    epoch_seconds,
    floor_time,
    micros,
    micros_between,
    seconds_between,
)
from clicktrail.functions.sessions import converted, derived_session_id, look_forward

__all__ = [
    "epoch", "add_micros", "epoch_seconds", "floor_time", "micros", "micros_between",
    "seconds_between", "converted", "derived_session_id", "look_forward",
]
