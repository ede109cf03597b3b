"""Column expressions built only from ``pyspark.sql.functions`` (JVM side)."""

from talkpulse.functions.json_values import decode_object, encode_object, number_as_written
from talkpulse.functions.times import format_event_time, parse_event_time, seconds_between

__all__ = [
    "decode_object",
    "encode_object",
    "number_as_written",
    "format_event_time",
    "parse_event_time",
    "seconds_between",
]
