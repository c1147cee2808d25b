"""Schemas from record classes, and records back from rows.

A dataclass describes one log record; its fields, in declaration order, give
the ``StructType`` used to parse the log, so columns are addressed by name
rather than by position.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[type, DataType] = {
    str: StringType(), int: LongType(), float: DoubleType(), bool: BooleanType(), bytes: BinaryType(),
    dt.date: DateType(), dt.datetime: TimestampType(),
}


def schema_of(record: type) -> StructType:
    """``StructType`` of a dataclass; ``Optional[...]`` fields are nullable, others are not."""
    hints = typing.get_type_hints(record)
    fields = []
    for f in dataclasses.fields(record):
        hint = hints[f.name]
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        nullable = type(None) in typing.get_args(hint)
        base = args[0] if nullable and args else hint
        fields.append(StructField(f.name, _TYPES[base], nullable))
    return StructType(fields)


def as_record(df: DataFrame, record: type, alias: str = "record") -> DataFrame:
    """Pack the record's columns into one struct column."""
    names = [f.name for f in dataclasses.fields(record)]
    return df.select(F.struct(*[F.col(n) for n in names]).alias(alias))


def record_columns(record: type) -> list[Column]:
    """The record's fields as columns, in declaration order."""
    return [F.col(f.name) for f in dataclasses.fields(record)]
