"""Options of the queue and database connectors, checked with stand-in readers and writers: no service is reached."""

from __future__ import annotations

import pytest

from roadtrace.sources import connectors


class Recorder:
    """Takes any chain of calls and notes the options and calls made."""

    def __init__(self, fail: int = 0):
        self.options, self.calls, self.fail = {}, [], fail

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            if name == "option":
                self.options[args[0]] = args[1]
            if name == "jdbc" and self.fail:
                self.fail -= 1
                raise ConnectionError("refused")
            return self
        return call


class Session:
    def __init__(self, reader):
        self.readStream = reader


class Rows:
    def __init__(self, writer):
        self.write = writer


def test_queue_source_starts_at_the_earliest_and_never_skips():
    reader = Recorder()
    connectors.read_kafka(Session(reader), "broker:9092", "points", "fleet")
    assert reader.options["subscribe"] == "points"
    assert reader.options["startingOffsets"] == "earliest"
    assert reader.options.get("failOnDataLoss", "true") == "true"


def test_queue_sink_sends_key_and_value_as_bytes(spark, monkeypatch):
    writer, seen = Recorder(), []
    messages = spark.createDataFrame([("7", "{}")], "key string, value string")

    def write(frame):
        seen.append(frame.dtypes)
        return writer

    monkeypatch.setattr(type(messages), "write", property(write))
    connectors.write_kafka(messages, "broker:9092", "points")
    assert seen == [[("key", "binary"), ("value", "binary")]] and writer.options["topic"] == "points"


@pytest.mark.parametrize("failures", [0, 5])
def test_database_writes_in_batches_and_retries_five_times(failures):
    writer = Recorder(fail=failures)
    connectors.write_jdbc(Rows(writer), "jdbc:any", "trips", pause_s=0)
    writes = [kwargs for name, _, kwargs in writer.calls if name == "jdbc"]
    assert len(writes) == failures + 1 and writes[0]["properties"]["batchsize"] == "100"


def test_database_write_gives_up_after_the_fifth_retry():
    writer = Recorder(fail=6)
    with pytest.raises(ConnectionError):
        connectors.write_jdbc(Rows(writer), "jdbc:any", "trips", pause_s=0)
    assert sum(name == "jdbc" for name, *_ in writer.calls) == 6
