"""Message values that look like JSON objects but are not, and half-written batches; all made up for the tests."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.functions.json_values import decode_object, number_as_written
from talkpulse.operators.components import connected_components
from talkpulse.streaming.runner import BatchTableSink

GOOD = ['{"a":"7"}', ' {"a": 7, "x": {"y": [1]}}\n', "{}"]
BAD = ['{"a":1} junk', '{"a":1},{}] junk', '{"a":1}{"a":2}', "{'a':1}", '{"a":NaN}', '{"a":1}]junk', '{"a":1},{"a":2}', '{"a":1}],[{}', "null", "[1]", "5", "", '{"a":1', '[{"a":1}]', None]


def test_only_one_whole_object_is_valid(spark):
    schema = T.StructType([T.StructField("a", T.StringType())])
    df = spark.createDataFrame([(t,) for t in GOOD + BAD], "t string")
    parsed, ok = decode_object(F.col("t"), schema)
    got = df.select(parsed["a"].alias("a"), ok.alias("ok")).collect()
    assert [r["ok"] for r in got] == [True] * len(GOOD) + [False] * len(BAD)
    assert [r["a"] for r in got[:3]] == ["7", "7", None]


def test_a_half_written_batch_is_unseen_and_then_replaced(spark, tmp_path):
    sink, rows = BatchTableSink(f"file://{tmp_path}/table"), spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sink(rows, 0)
    sink(rows, 1)
    os.remove(tmp_path / "table" / "batch_id=1" / "_SUCCESS")  # as an interrupted write leaves it
    assert sorted(map(tuple, sink.read(spark).collect())) == [(1, "a", 0), (2, "b", 0)]
    sink(rows, 1)
    assert sink.read(spark).where("batch_id = 1").count() == 2


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 260).selectExpr("id", "explode(array(id, id + 1)) as link")
    assert connected_components(spark.range(1, 260), links, "id", "link").select("component").distinct().count() == 1


def test_labels_keep_numbers_as_written(spark):
    lines = ['{"n": 1.50, "m": {"n": 7}}', '{"n": 1e3}', '{"n": 12}', '{"n": "1.50"}', '{"n": "a.b"}']
    schema = T.StructType([T.StructField("n", T.StringType())])
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    found = df.select(number_as_written(F.col("t"), "n", decode_object(F.col("t"), schema)[0]["n"])).collect()
    assert [r[0] for r in found] == ["1.50", "1e3", "12", "1.50", "a.b"]
