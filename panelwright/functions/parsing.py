"""Parse raw strings into typed columns. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampType,
)

from panelwright.functions.columns import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSS]'Z'"

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    return F.try_to_timestamp(as_column(text), F.lit(pattern))


def parse_iso_time(text: ColumnOrName) -> Column:
    """A UTC time such as ``2021-03-05T14:07:09Z``, with or without milliseconds."""
    return parse_time(text, ISO_TIME)


def parse_date(text: ColumnOrName, pattern: str = ISO_DATE) -> Column:
    return parse_time(text, pattern).cast("date")


def parse_int(text: ColumnOrName) -> Column:
    return as_column(text).try_cast("int")


def parse_long(text: ColumnOrName) -> Column:
    return as_column(text).try_cast("bigint")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, expecting ISO 8601 for dates and timestamps, and JSON for arrays."""
    match data_type:
        case StringType():
            return as_column(text)
        case DateType():
            return parse_date(text)
        case TimestampType():
            return parse_iso_time(text)
        case DoubleType():
            return parse_double(text)
        case ArrayType():
            return F.from_json(as_column(text), data_type)
        case _:
            return as_column(text).try_cast(data_type)
