"""Decoding and encoding of JSON message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Field of the element that is put behind a text before it is parsed.
_END = "_end_of_message"


def parse_message(text: Column, schema: T.StructType) -> Column:
    """JSON text parsed once against a declared all-string schema; see :func:`whole_object`.

    The parser stops at the end of the first value, so the text is read as
    the first of two array elements: only behind a single whole object does
    the second one come out as it was put there.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(marked), _STRICT)


def whole_object(parsed: Column) -> tuple[Column, Column]:
    """``(struct, is_object)`` of what :func:`parse_message` returned."""
    ended = (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & F.get(parsed, 1)[_END].isNotNull()
    return F.when(ended, F.get(parsed, 0)), F.coalesce(ended, F.lit(False))


def decode_object(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Decode JSON text against a declared all-string schema.

    Returns ``(struct, is_object)``.  Unknown fields are ignored and missing
    ones are null; a field holding a JSON number keeps its decimal text.
    ``is_object`` is true only when the text is one JSON object: truncated
    text, text after the object, arrays, bare strings, numbers, single quotes,
    a bare ``NaN`` and empty text are false, and so is a null value (a
    tombstone), which callers tell apart with ``isNull``.
    """
    return whole_object(parse_message(text, schema))


def encode_object(fields: Sequence[tuple[str, Column]]) -> Column:
    """Encode named columns as one compact JSON object, keeping null fields."""
    return F.to_json(
        F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"}
    )


def number_as_written(text: Column, name: str, value: Column) -> Column:
    """``value``, a top-level field of JSON ``text``, with a number spelled as it is there.

    The parser rewrites fractions and exponents (``1.50`` becomes ``1.5``).
    """
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    # Casts of texts that are no number, such as dates, fail slowly: only whole numbers get there.
    number = value.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$") & value.rlike("[.eE]") & (written != "")
    return F.when(number & F.coalesce(same, F.lit(False)), written).otherwise(value)
