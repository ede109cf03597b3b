"""Headerless catalog CSV files: comma separated, ``|`` as quote character.

Inside quotes a doubled pipe is one pipe and line breaks are part of the
field; records end in CRLF (the last may lack it).  Spark's CSV reader works
on files and lines, while these files arrive as whole texts in a table: their
records are cut with a pattern that knows the quotes, become rows, and only
then are read field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("id", "date", "speaker", "title")

#: What quotes hold, up to the closing one or the end of the file.
_QUOTED = r"\|([^|]*+(?:\|\|[^|]*+)*+)(?:\|([^,\r\n]*+)|\z)"
_FIELD = rf"(?:{_QUOTED}|[^,\r\n]*+)"
#: A record starts with anything but a line break, so that blank lines give none.
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def records(content: Column) -> Column:
    """The records of a file's text, as written."""
    return F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0))


def record_fields(record: Column) -> Column:
    """The fields of one record, without their quotes."""
    # A comma before each field, the first one too, keeps empty fields apart.
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    inside = lambda f: F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit("||"), F.lit("|"))
    return F.transform(written, lambda f: F.when(f.startswith("|"), F.concat(inside(f), F.regexp_extract(f, _QUOTED, 2))).otherwise(f))


def scan(files: DataFrame) -> DataFrame:
    """One row per record: ``file_path, modified_at, record_no, id, date, speaker, title``.

    Blank lines give no record; every other record gives a row, header-like
    ones included.  Missing or empty fields are empty strings; nothing is
    trimmed and a leading byte-order mark stays in the first field.
    """
    rows = files.select("file_path", "modified_at", F.posexplode(records(F.col("content"))).alias("pos", "record"))
    rows = rows.select("file_path", "modified_at", (F.col("pos") + 1).cast("bigint").alias("record_no"), record_fields(F.col("record")).alias("f"))
    return rows.select(
        "file_path", "modified_at", "record_no", *[F.coalesce(F.get("f", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(FIELDS)]
    )
