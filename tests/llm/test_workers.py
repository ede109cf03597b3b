import pytest

from talkpulse.llm import workers

NAME = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("own, expected", [(None, str(workers.BATCH_BYTES)), ("1000000", "1000000")])
def test_batches_end_by_size_unless_the_session_says_otherwise(spark, own, expected):
    session = spark.newSession()
    if own:
        session.conf.set(NAME, own)
    workers.bound_batches(session)
    assert session.conf.get(NAME) == expected
