"""Derived trip measures, carrier decoding, route keys and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import LICENCE_CARRIERS
from ..schemas import REVENUE_PARTS


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def carrier_sql(licence: str = "hvfhs_license_num") -> str:
    """SQL decoding an exact licence code to its brand; other codes stay."""
    whens = " ".join(f"WHEN {licence} = '{code}' THEN '{name}'" for code, name in LICENCE_CARRIERS)
    return f"CASE {whens} ELSE {licence} END"


def known_carrier_sql(licence: str = "hvfhs_license_num") -> str:
    """SQL decoding an exact licence code to its brand; NULL for others."""
    whens = " ".join(f"WHEN {licence} = '{code}' THEN '{name}'" for code, name in LICENCE_CARRIERS)
    return f"CASE {whens} END"


def carrier_of(licence="hvfhs_license_num") -> Column:
    """Brand name of an exact licence code; other codes stay as written."""
    return F.expr(carrier_sql(licence))


def known_carrier(licence="hvfhs_license_num") -> Column:
    """Brand name of an exact licence code, NULL for any other code."""
    return F.expr(known_carrier_sql(licence))


# Amounts from here on are no prices; as cents, sums of a trip's parts stay far from 64 bits.
AMOUNT_LIMIT = "1.0e13D"


def cents_sql(c: str) -> str:
    """SQL for a dollar amount as whole cents (see ``cents``)."""
    return f"CASE WHEN abs({c}) < {AMOUNT_LIMIT} THEN floor({c} * 100.0 + 0.5) END"


def cents(c) -> Column:
    """A dollar amount as whole cents (bigint).

    Amounts carry at most two decimals, so ``x * 100`` lies within rounding
    error of an integer and ``floor(x * 100 + 0.5)`` recovers it exactly.  Sums
    of cents are exact and stay in fast 64-bit arithmetic.  Infinite, NaN and
    absurdly large amounts give NULL.
    """
    if isinstance(c, str):
        return F.expr(cents_sql(c))
    return F.when(F.abs(c) < F.expr(AMOUNT_LIMIT), F.floor(c * F.lit(100.0) + F.lit(0.5)))


def dollars(cents_col) -> Column:
    """Whole cents back to a dollar double (the nearest double to the exact value)."""
    c = F.col(cents_col) if isinstance(cents_col, str) else cents_col
    return c / F.lit(100.0)


def revenue_cents_sql(null_as_zero: bool = False) -> str:
    parts = [cents_sql(p) for p in REVENUE_PARTS]
    if null_as_zero:
        parts = [f"coalesce({p}, 0)" for p in parts]
    return " + ".join(parts)


def revenue_cents(null_as_zero: bool = False) -> Column:
    """The trip price in cents: fare, tolls, bcf, sales tax, congestion
    surcharge, airport fee and tips.  Driver pay is not revenue.  NULL when any
    part is NULL unless ``null_as_zero``."""
    return F.expr(revenue_cents_sql(null_as_zero))


WAIT_SECONDS_SQL = "unix_seconds(pickup_datetime) - unix_seconds(request_datetime)"
PICKUP_HOUR_SQL = "CAST(hour(pickup_datetime) AS BIGINT)"


def wait_seconds() -> Column:
    """Pickup minus request in whole seconds; negative waits are kept."""
    return F.expr(WAIT_SECONDS_SQL)


def pickup_hour() -> Column:
    """Hour of day of pickup in the session time zone (UTC), as bigint."""
    return F.expr(PICKUP_HOUR_SQL)


def route_key(*parts) -> Column:
    """Carrier, pickup zone, dropoff zone and unpadded hour joined by '|'.

    The separator is not escaped, so the four key columns stay beside this
    string key and remain the real key.
    """
    return F.concat_ws("|", *[_col(p).cast("string") for p in parts])


def round_ratio_2dp(numerator, denominator) -> Column:
    """``numerator / denominator / 100`` rounded half away from zero to two
    decimals, in exact integer arithmetic.

    With the numerator in hundredths of the unit (cents for money), the
    rounded number of hundredths is ``sign(n) * ((2|n| + d) div 2d)``; the
    integer division is taken as ``(a - pmod(a, b)) / b``, which is exact
    below 2**53.  NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator)
    d = _col(denominator)
    a = F.abs(n) * 2 + d
    b = d * 2
    hundredths = (a - F.pmod(a, b)) / b
    return F.when(d > 0, F.signum(n) * hundredths / F.lit(100.0))


def long_to_be_bytes(c) -> Column:
    """A bigint as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(_col(c)), 16, "0"))


def be_bytes_to_long(c) -> Column:
    """8 big-endian two's-complement bytes as a bigint; other lengths are NULL."""
    b = _col(c)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))
