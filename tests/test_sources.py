"""Readers: delimited logs, record schemas, JSON lines, collections."""

import dataclasses
import os
import tempfile
from typing import Optional

import pytest

from logweave.sources.files import parse_delimited, read_delimited, read_json_lines
from logweave.sources.records import as_record, schema_of
from logweave.sources.tables import from_rows


@dataclasses.dataclass
class Visit:
    username: str
    time: Optional[str]
    hits: int


def test_record_schema_follows_declaration_order(spark):
    schema = schema_of(Visit)
    assert schema.fieldNames() == ["username", "time", "hits"]
    assert [f.nullable for f in schema.fields] == [False, True, False]
    df = from_rows(spark, [("a", None, 3)], schema)
    assert as_record(df, Visit).first().record.hits == 3


def test_delimited_logs_strict_and_lenient(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "log.txt")
    with open(path, "w") as f:
        f.write('1\x01"a\x01null\n2\x01b\x017\n')
    schema = "id int, name string, n int"
    rows = read_delimited(spark, path, schema, "\x01").collect()
    assert [(r.id, r.name, r.n) for r in rows] == [(1, '"a', None), (2, "b", 7)]
    with open(os.path.join(folder, "bad.txt"), "w") as f:
        f.write("x\x01c\x011\n")
    with pytest.raises(Exception):
        read_delimited(spark, os.path.join(folder, "bad.txt"), schema, "\x01").collect()
    lenient = read_delimited(spark, os.path.join(folder, "bad.txt"), schema, "\x01", strict=False).first()
    assert lenient.id is None and lenient.name == "c"
    lines = from_rows(spark, [("5 e null",)], "line string")
    assert parse_delimited(lines, "line", schema, " ").first().asDict() == {"id": 5, "name": "e", "n": None}


def test_json_lines_missing_members_are_null(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "p.json"), "w") as f:
        f.write('{"name":"a","age":3}\n{"name":"b"}\n')
    rows = read_json_lines(spark, folder, "name string, age bigint").orderBy("name").collect()
    assert [(r.name, r.age) for r in rows] == [("a", 3), ("b", None)]


def test_socket_reader_is_built_without_connecting(spark):
    from logweave.streaming.sources import stream_socket

    lines = stream_socket(spark, "localhost", 9)  # never started here: only the reader is built
    assert lines.isStreaming and lines.columns == ["line", "timestamp"]


def test_bus_reader_needs_the_connector(spark):
    from logweave.streaming.sources import stream_bus

    try:
        records = stream_bus(spark, "localhost:9092", ["site-hits"])
    except Exception as error:  # the Kafka connector is not installed in this environment
        assert "kafka" in str(error).lower()
    else:
        assert records.isStreaming and "value" in records.columns
