"""Strict parsing of strings into dates and numbers. Invalid values become null.

Spark's casts alone are too lenient for external data: they accept ``7d`` and ``NaN`` as doubles
and ``2023-4-7`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, LongType

from channelscope.functions.quoting import identifier, literal

ISO_DATE = "yyyy-MM-dd"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# CSV values treated as null when they match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_date(name: str, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date that exactly matches ``date_format``, a Spark datetime pattern."""
    col_sql = identifier(name)
    if date_format == ISO_DATE:
        return F.expr(
            f"IF({col_sql} RLIKE {literal(DATE_PATTERN)}, try_cast({col_sql} AS DATE), NULL)"
        )
    parsed = f"date(try_to_timestamp({col_sql}, {literal(date_format)}))"
    return F.expr(
        f"IF(date_format({parsed}, {literal(date_format)}) = {col_sql} AND year({parsed}) > 0, {parsed}, NULL)"
    )


def parse_integer(name: str) -> Column:
    """Parse a 64-bit integer from digits, allowing a sign and surrounding spaces."""
    col_sql = identifier(name)
    return F.expr(
        f"IF({col_sql} RLIKE {literal(INTEGER_PATTERN)}, try_cast({col_sql} AS BIGINT), NULL)"
    )


def parse_number_sql(value_sql: str) -> str:
    """Return the SQL expression for ``parse_number``, for use inside a SQL lambda."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    finite_sql = f"nanvl(try_cast({value_sql} AS DOUBLE) % double('inf'), NULL)"
    return f"IF({value_sql} RLIKE {literal(NUMBER_PATTERN)}, {finite_sql}, NULL)"


def parse_number(name: str) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding spaces."""
    return F.expr(parse_number_sql(identifier(name)))


def parse_decimal(name: str, data_type: DecimalType) -> Column:
    """Parse a string directly to the decimal type, rounding half up. Return null on overflow."""
    col_sql = identifier(name)
    sql_type = data_type.simpleString()
    # Short-circuit tiny values to zero: rounding 1e-999999999 digit by digit would stall the task.
    underflows = f"abs(try_cast({col_sql} AS DOUBLE)) < 1e-{data_type.scale + 1}"
    return F.expr(
        f"IF({col_sql} RLIKE {literal(NUMBER_PATTERN)}, try_cast(IF({underflows}, '0', {col_sql}) AS {sql_type}), NULL)"
    )


def parse_as(name: str, data_type: DataType) -> Column:
    """Parse a string column with the strict parser for ``data_type``, falling back to ``try_cast``."""
    if isinstance(data_type, DecimalType):
        return parse_decimal(name, data_type)
    if isinstance(data_type, DateType):
        return parse_date(name)
    if isinstance(data_type, LongType):
        return parse_integer(name)
    if isinstance(data_type, DoubleType):
        return parse_number(name)
    return F.expr(f"try_cast({identifier(name)} AS {data_type.simpleString()})")


def is_null_marker_sql(value_sql: str) -> str:
    """Return a SQL predicate that checks whether a string is a null marker."""
    return f"{value_sql} IN ({', '.join(map(literal, NULL_MARKERS))})"


def marker_to_null(name: str) -> Column:
    """Replace null markers with null, leaving other strings unchanged."""
    return F.expr(
        f"IF({is_null_marker_sql(identifier(name))}, NULL, {identifier(name)})"
    )


def nan_to_null(name: str) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.expr(f"nanvl(double({identifier(name)}), NULL)")
