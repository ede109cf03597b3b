"""Kafka adapter options (no broker is contacted)."""

from talkpulse.sources import kafka


def test_source_options_read_from_earliest():
    opts = kafka.source_options("broker:9092", "registrations")
    assert opts["subscribe"] == "registrations"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
