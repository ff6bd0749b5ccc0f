"""Expressions for parsing the date strings that courts send. Malformed input never raises an error.

Dates are parsed as written: a time zone offset in the string never shifts the date.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE_PATTERN = "^(?!0000)[0-9]{8}"
_COMPACT_DATETIME_PATTERN = "^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(column: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date from ``column``; null if it is missing or invalid."""
    return F.expr(
        f"CASE WHEN {column} RLIKE '{_ISO_DATE_PATTERN}' THEN try_cast(left({column}, 10) AS date) END"
    )


def parse_compact_date(column: str) -> Column:
    """Parse a leading ``yyyyMMdd`` date from ``column``; null if it is missing or invalid."""
    iso_sql = f"concat_ws('-', left({column}, 4), substr({column}, 5, 2), substr({column}, 7, 2))"
    return F.expr(
        f"CASE WHEN {column} RLIKE '{_COMPACT_DATE_PATTERN}' THEN try_cast({iso_sql} AS date) END"
    )


def parse_filing_date(column: str) -> Column:
    """Parse a filing date in any supported format; null if it is missing or invalid."""
    return F.coalesce(parse_iso_date(column), parse_compact_date(column))


def filing_date_format(column: str) -> Column:
    """Return the format that :func:`parse_filing_date` matched, or the reason it returned null."""
    compact_format = F.expr(
        f"if({column} RLIKE '{_COMPACT_DATETIME_PATTERN}', 'digits14', 'digits8')"
    )
    return (
        F.when(F.isnull(column), "missing")
        .when(F.isnotnull(parse_iso_date(column)), "iso")
        .when(F.isnotnull(parse_compact_date(column)), compact_format)
        .otherwise("failed")
    )


def date_precision(column: str) -> Column:
    """Infer the precision of a movement date from the length of its string."""
    return F.expr(f"""CASE WHEN length({column}) > 10 THEN 'dia_hora'
                 WHEN length({column}) = 10 THEN 'dia'
                 WHEN length({column}) = 7 THEN 'mes'
                 WHEN length({column}) = 4 THEN 'ano'
                 ELSE 'invalida' END""")


def date_key(date_col: str) -> Column:
    """Convert a date to an integer ``yyyymmdd`` key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    epoch_days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({epoch_days} AS int))")


def in_utc_date_range(
    timestamp_col: str, start: date | None, end: date | None
) -> Column:
    """Check whether a timestamp is in the UTC date range ``[start, end)``; None leaves that side unbounded."""
    bounds = [(">=", start), ("<", end)]
    predicates = [
        f"{timestamp_col} {op} TIMESTAMP'{bound}T00:00:00Z'"
        for op, bound in bounds
        if bound
    ]
    return F.expr(" AND ".join(predicates) or "true")
