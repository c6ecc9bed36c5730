"""Column expressions shared by the operators (all JVM-side built-ins)."""

from runnel.functions.text import (
    STATES_PREFIX,
    decode_utf8,
    first_char,
    render_states,
    upper_text,
    valid_utf8,
)
from runnel.functions.time import epoch_window_start, stamp_ingestion_time, utc_day

__all__ = [
    "STATES_PREFIX",
    "decode_utf8",
    "epoch_window_start",
    "first_char",
    "render_states",
    "stamp_ingestion_time",
    "upper_text",
    "utc_day",
    "valid_utf8",
]
