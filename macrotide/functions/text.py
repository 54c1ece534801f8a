"""Strict parsers for provider string fields. Invalid input yields null instead of raising.

Spark's casts do the parsing but are too lenient, so unwanted formats are rejected by checking
individual bytes. These checks run on every field of every archived record, where a regular
expression would cost several times as much as the cast itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, as_column

MISSING_MARKER = "."

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def read_date(field: str) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``.

    A plain cast would also accept ``2024-1-5``, ``2024-01-05 junk``, signs, padding and the year 0.
    """
    return F.expr(parse_date_sql(field))


def parse_date_sql(field: str) -> str:
    """Return ``read_date`` as a SQL string, for use inside higher-order array functions."""
    return f"""
        case when octet_length({field}) = 10 and {field} >= '0001'
              and {_byte_at_sql(field, 5)} = binary('-') and {_byte_at_sql(field, 8)} = binary('-')
              and contains(binary('0123456789'), {_byte_at_sql(field, 10)})
             then try_cast({field} as date) end"""


def read_number(field: str) -> Column:
    """Parse a finite decimal number, ignoring leading and trailing spaces.

    A plain cast would also accept ``NaN``, ``1d``, ``0x1p3`` and control characters as padding.
    """
    trimmed = f"trim({field})"
    return F.expr(f"""
        case when {field} <> '{MISSING_MARKER}' and {trimmed} > ' '
              and contains(binary('0123456789.'), {_byte_at_sql(trimmed, -1)})
              and not contains({field}, 'x') and not contains({field}, 'X')
              and abs(try_cast({field} as double)) < double('infinity')
             then try_cast({field} as double) end""")


def read_integer(field: str, data_type: str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``. Also accepts forms like ``47.0``, which some JSON writers emit."""
    number = read_number(field)
    return F.when(number % 1 == 0, number.try_cast(data_type))


def parse_utc_timestamp(field: str) -> Column:
    """Parse an ISO 8601 string into a ``timestamp_ntz`` in UTC. Values without an offset are assumed to be UTC."""
    return F.expr(f"""
        timestampadd(microsecond, unix_micros(try_cast(
            case when {field} rlike r'^{_ISO_DATE}\\z' then {field} || 'T00:00:00Z'
                 when {field} rlike r'^{_ISO_DATE}{_ISO_TIME}\\z' then {field} || 'Z'
                 when {field} rlike r'^{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\\z' then {field} end
            as timestamp_ltz)), timestamp_ntz '1970-01-01')""")


def blank_to_null(text: Expression) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return F.nullif(as_column(text), F.lit(""))


def mask_secret(text: Expression, secret: Expression, mask: str = "***") -> Column:
    """Replace each literal occurrence of ``secret``. A null or empty secret masks nothing."""
    return F.replace(
        as_column(text), F.coalesce(as_column(secret), F.lit("")), F.lit(mask)
    )


def _byte_at_sql(text: str, position: int) -> str:
    return f"substr(binary({text}), {position}, 1)"
