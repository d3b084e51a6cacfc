"""Strict, non-throwing typing of text fields.

Each parser first checks the text against the accepted layout with a regular
expression and only then casts, so bad input becomes NULL instead of failing
the job (ANSI mode is on) and lenient casts cannot accept more than intended.

Builders take a column name or a Spark SQL expression and return a Column
made from one SQL expression, which keeps plan construction to one call per
column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import ISO_MILLIS_PATTERN, SQL_SECONDS_PATTERN, US_12H_PATTERN

# \A and \z anchor the whole text; Java's $ would also match before a final newline.
_BIGINT_TEXT = r"\A[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DIGITS_TEXT = r"\A[0-9]+\z"
_ISO_MILLIS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
_US_12H_TEXT = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)\z"
_SQL_SECONDS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _expr(c) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("pass a column name or a Spark SQL expression")


def strict_bigint_sql(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN {t} RLIKE {sql_literal(_BIGINT_TEXT)} THEN try_cast({t} AS BIGINT) END"


def strict_double_sql(c: str) -> str:
    # An exponent too large for a double casts to infinity, which is not a value.
    t = f"trim({c})"
    v = f"try_cast({t} AS DOUBLE)"
    return (f"CASE WHEN {t} RLIKE {sql_literal(_DOUBLE_TEXT)} "
            f"AND abs({v}) < CAST('Infinity' AS DOUBLE) THEN {v} END")


def zone_number_sql(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN {t} RLIKE {sql_literal(_DIGITS_TEXT)} THEN try_cast({t} AS BIGINT) END"


def _guarded_timestamp_sql(t: str, regex: str, pattern: str) -> str:
    return (f"CASE WHEN {t} RLIKE {sql_literal(regex)} "
            f"THEN try_to_timestamp({t}, {sql_literal(pattern)}) END")


def iso_timestamp_sql(c: str) -> str:
    return _guarded_timestamp_sql(f"trim({c})", _ISO_MILLIS_TEXT, ISO_MILLIS_PATTERN)


def any_timestamp_sql(c: str) -> str:
    t = f"trim({c})"
    return ("coalesce(" + ", ".join([
        _guarded_timestamp_sql(t, _ISO_MILLIS_TEXT, ISO_MILLIS_PATTERN),
        _guarded_timestamp_sql(t, _US_12H_TEXT, US_12H_PATTERN),
        _guarded_timestamp_sql(t, _SQL_SECONDS_TEXT, SQL_SECONDS_PATTERN)]) + ")")


def blank_to_null(c) -> Column:
    """Trim blanks; an empty result is NULL."""
    return F.expr(f"CASE WHEN trim({_expr(c)}) <> '' THEN trim({_expr(c)}) END")


def strict_bigint(c) -> Column:
    """Optional sign and ASCII digits, blanks trimmed; anything else is NULL."""
    return F.expr(strict_bigint_sql(_expr(c)))


def strict_double(c) -> Column:
    """Plain or exponent decimal number, blanks trimmed; NaN, infinity and
    thousands separators are NULL."""
    return F.expr(strict_double_sql(_expr(c)))


def zone_number(c) -> Column:
    """The integer id of a zone text id: ASCII digits after trimming, else NULL."""
    return F.expr(zone_number_sql(_expr(c)))


def iso_timestamp(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` exactly (blanks trimmed), read in the
    session time zone (UTC for every job); impossible dates are NULL."""
    return F.expr(iso_timestamp_sql(_expr(c)))


def any_timestamp(c) -> Column:
    """Any of the three layouts found in landed CSV pages."""
    return F.expr(any_timestamp_sql(_expr(c)))


def typed_field_sql(c: str, type_name: str, timestamp_sql=iso_timestamp_sql) -> str:
    """SQL typing one text field to a trip column type; strings stay as written."""
    if type_name == "string":
        return c
    if type_name == "bigint":
        return strict_bigint_sql(c)
    if type_name == "double":
        return strict_double_sql(c)
    if type_name == "timestamp":
        return timestamp_sql(c)
    raise ValueError(f"unsupported trip column type {type_name}")


def typed_field(c, type_name: str, timestamp_parser=None) -> Column:
    """Type one text field to a trip column type; strings stay as written."""
    ts = any_timestamp_sql if timestamp_parser is any_timestamp else iso_timestamp_sql
    return F.expr(typed_field_sql(_expr(c), type_name, ts))
