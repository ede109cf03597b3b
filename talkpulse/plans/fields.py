"""What producers really send: fields and types that the declared schemas pass over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse import schemas as S
from talkpulse.session import configure
from talkpulse.sources import tables, topics

DECLARED = {"session_messages": S.SESSION_FIELDS, "registration_messages": S.REGISTRATION_FIELDS, "popularity_changelog": S.POPULARITY_FIELDS}


def fields(messages: DataFrame) -> DataFrame:
    """``timestamp, field, type`` for each top-level field of each message that is a JSON object.

    ``type`` is the JSON type: string, number, boolean, null, object or array.
    No schema is involved; of a name that a message repeats, the last counts.
    """
    text = messages.select("partition", "offset", "timestamp", topics.value_text(messages).alias("text")).where("text is not null")
    valid = topics.parsed_once(text, j=(F.col("text"), T.StructType())).where("j_ok")
    values = F.map_entries(F.try_parse_json("text").try_cast("map<string,variant>"))
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    named = lambda k: F.when(k == "STRING", "string").when(k == "BOOLEAN", "boolean").when(k == "VOID", "null").when(k == "OBJECT", "object").when(k == "ARRAY", "array").otherwise("number")
    found = F.transform(values, lambda e: F.struct(e["key"].alias("field"), F.when(e["value"].isNull(), "null").otherwise(named(kind(e["value"]))).alias("type")))
    # Narrow rows before copies of a message are removed.
    once = topics.unique_messages(valid.select("partition", "offset", "timestamp", F.array_sort(found).alias("found")))
    return once.select("timestamp", F.inline("found"))


def message_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: every top-level field and type found, with its messages and the time it was seen."""
    configure(spark)

    def inventory(name: str) -> DataFrame:
        found = fields(tables.read_table(spark, folder, name)).groupBy("field", "type")
        counts = found.agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        return counts.select(F.lit(name).alias("source"), "*", F.col("field").isin(*DECLARED[name]).alias("declared"))

    return reduce(DataFrame.unionByName, map(inventory, DECLARED))


def _inventory_sql(name: str) -> str:
    declared = ", ".join(f"'{f}'" for f in DECLARED[name])
    return f"""
SELECT '{name}' AS source, field, type, count(*) AS messages, min(ts) AS first_seen, max(ts) AS last_seen, field IN ({declared}) AS declared
FROM (SELECT ts, k AS field, CASE json_type(json_extract(txt, '$."' || k || '"')) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
             WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
      FROM (SELECT ts, txt, unnest(json_keys(txt)) AS k
            FROM (SELECT timezone('UTC', "timestamp") AS ts, try(decode(value)) AS txt FROM {name}
                  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1)
            WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END))
GROUP BY ALL"""


# Names and JSON types of all top-level fields, topic by topic.
MESSAGE_FIELD_INVENTORY_SQL = "\nUNION ALL".join(map(_inventory_sql, DECLARED))
