"""Records and fields of catalog files, against Python's own reader of the dialect."""

import csv
import io
import random

from pyspark.sql import functions as F

from talkpulse.schemas import TEXT_FILE
from talkpulse.sources import catalog_files
from tests.helpers import BASE

FIXED = ["", "\r\n\r\n", "1,3.3.25,A,T,", ",\r\n,,", "﻿1,a\r\n", "1,|a,b\r\nc||d|,x\r\n\r\n2,||,|||||x", "1,|open\r\nto the end", "a|b,|c|d|e|,f\n", None, "1,|" + "x||" * 3000 + "|,y"]


def by_hand(text):
    rows = [r for r in csv.reader(io.StringIO(text or "", newline=""), delimiter=",", quotechar="|") if r]
    return [tuple((r + [""] * 4)[:4]) for r in rows]


def test_same_records_as_the_csv_module(spark):
    rng = random.Random(4)
    texts = FIXED + ["".join(rng.choices(["a", "é", ",", "|", "||", "\r\n", " ", '"', "7"], k=rng.randrange(30))) for _ in range(3000)]
    rows = catalog_files.scan(spark.createDataFrame([(str(i), t, BASE) for i, t in enumerate(texts)], TEXT_FILE))
    found = {}
    for r in rows.orderBy(F.col("file_path"), "record_no").collect():
        found.setdefault(int(r["file_path"]), []).append(tuple(r[f] for f in catalog_files.FIELDS))
    for i, text in enumerate(texts):
        assert found.get(i, []) == by_hand(text), repr(text)
