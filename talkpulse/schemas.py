"""Declared schemas.  Nothing in this library infers a schema from data."""

from pyspark.sql import types as T

# Columns of a captured message topic (the columns of Spark's Kafka source,
# with ``timestampType`` stored as ``timestamp_type``).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# A file captured whole: catalog CSV files and host log files.
TEXT_FILE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

CORRUPT = "_corrupt"


def _strings(*names: str) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


# Payload of the ``registrations`` topic.
REGISTRATION_VALUE = _strings("session_id", "reg_ts")
# Payload of the ``sessions`` topic (one catalog row).
SESSION_VALUE = _strings("id", "date", "speaker", "title")
# Payload of the ``session-rooms`` topic: a catalog row and the room the talk is planned in.
ROOM_VALUE = _strings("id", "date", "speaker", "title", "room")
# Key and value of the ``sessions-popularity`` upsert topic.  ``registrations``
# is read as text so that non-numeric values survive decoding.
POPULARITY_KEY = _strings("session_id")
POPULARITY_VALUE = _strings("session_id", "date", "title", "speaker", "registrations")

REGISTRATION_FIELDS = ("session_id", "reg_ts")
SESSION_FIELDS = ("id", "date", "speaker", "title")
POPULARITY_FIELDS = ("session_id", "date", "title", "speaker", "registrations")

# Result of the popularity count, in its published column order.
POPULARITY_COLUMNS = ("registrations", "session_id", "date", "title", "speaker")

TOPIC_SESSIONS = "sessions"
TOPIC_REGISTRATIONS = "registrations"
TOPIC_POPULARITY = "sessions-popularity"
