"""Column helpers built only from Spark's built-in expressions (no Python UDFs).

Every helper returns a ``Column`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the raw feeds use to mean "no value".
MISSING_PLACEHOLDERS = ("", "null")

# Suffix that marks a cancelled delivery in the free-text outcome note.
CANCELLATION_SUFFIX = "Cancellation"

# Microseconds in a second.
_MICRO = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimals of a measurement that are kept exactly.
MEASURED_DECIMALS = 18


def nullify(c: str | Column, placeholders=MISSING_PLACEHOLDERS) -> Column:
    """NULL when the text equals one of ``placeholders`` exactly (case-sensitive, untrimmed)."""
    c = col(c)
    return F.when(~c.isin(*placeholders), c)


def strip_first_lowercase_run(c: str | Column) -> Column:
    """Remove only the first run of lower-case letters a-z, keeping everything else."""
    return F.regexp_replace(col(c), r"^([^a-z]*)[a-z]+", "$1")


def parse_or_fail(text: str | Column, dtype: str, what: str) -> Column:
    """Cast text to ``dtype`` (surrounding spaces ignored); a non-NULL value that does not
    parse fails the job with a message naming it, whatever the session's ANSI setting."""
    text = col(text)
    parsed = text.try_cast(dtype)
    message = F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def _measured_number(c: str | Column) -> Column:
    """The number in a measurement: without its first run of lower-case letters; ``'null'`` is NULL."""
    return strip_first_lowercase_run(nullify(c, ("null",)))


def measurement(c: str | Column, what: str = "measurement") -> Column:
    """Parse a measurement such as ``'6.2 km'`` or ``'25mins'`` into a double.

    ``'null'`` becomes NULL. The first run of lower-case letters is dropped and the rest
    is read as a number; a value that still does not parse fails the job.
    """
    number = _measured_number(c)
    # A cast would read the type suffixes of '25D' and '25F' as part of the number.
    suffixed = F.concat(F.lit(f"unparsable {what}: '"), number, F.lit("'"))
    return F.when(number.rlike("[dDfF]\\s*$"), F.raise_error(suffixed)).otherwise(parse_or_fail(number, "double", what))


def measurement_units(c: str | Column) -> Column:
    """The same measurement as a whole number of its ``10**-MEASURED_DECIMALS`` parts.

    The digits are read as written, never through a double, so sums and ratios of these numbers
    are exact. Text that :func:`measurement` rejects, and numbers of a trillion or more, give NULL.
    """
    value = _measured_number(c).try_cast(f"decimal(30,{MEASURED_DECIMALS})")
    return (value * F.lit(10**MEASURED_DECIMALS)).cast("decimal(38,0)")


def measured(x: int) -> Column:
    """A plain number in the units of :func:`measurement_units`."""
    return F.lit(x).cast("decimal(38,0)") * F.lit(10**MEASURED_DECIMALS)


def id_list(c: str | Column) -> Column:
    """Split a comma-separated id list into ``array<int>``, trimming each piece.

    NULL stays NULL. An empty or non-integer piece fails the job.
    """
    return F.transform(F.split(col(c), ","), lambda piece: parse_or_fail(piece, "int", "topping id"))


def token_list(c: str | Column) -> Column:
    """Split a comma-separated list into its raw text pieces, spaces kept."""
    return F.split(col(c), ",")


def is_not_cancelled(cancellation: str | Column) -> Column:
    """The suffix test: no note, or a note that does not end in ``Cancellation``."""
    c = col(cancellation)
    return c.isNull() | ~c.endswith(CANCELLATION_SUFFIX)


def is_cancelled(cancellation: str | Column) -> Column:
    """A note that ends in ``Cancellation`` (case-sensitive, untrimmed)."""
    return F.coalesce(col(cancellation).endswith(CANCELLATION_SUFFIX), F.lit(False))


def is_completed(cancellation: str | Column) -> Column:
    """The strict test: a delivery is completed only when it carries no note at all."""
    return col(cancellation).isNull()


def money_text(amount: str | Column) -> Column:
    """``'$'`` followed by the amount as text; NULL stays NULL."""
    return F.concat(F.lit("$"), col(amount).cast("string"))


def money_text_2dp(amount: str | Column) -> Column:
    """``'$'`` and a decimal amount with exactly two places, rounded half away from zero."""
    return F.concat(F.lit("$"), F.round(col(amount), 2).cast("decimal(38,2)").cast("string"))


def wait_micros(pickup_text: str | Column, order_time: str | Column) -> Column:
    """Microseconds from ``order_time`` to the pickup time written as text.

    Both are zoneless and subtracted as they stand, whatever the session's time zone.
    """
    waited = col(pickup_text).cast("timestamp_ntz") - col(order_time).cast("timestamp_ntz")
    return (waited.cast("interval second").cast("decimal(18,6)") * F.lit(_MICRO)).cast("long")


def wait_minutes(pickup_text: str | Column, order_time: str | Column) -> Column:
    """Fractional minutes from ``order_time`` to the pickup time written as text."""
    return wait_micros(pickup_text, order_time) / F.lit(60.0 * _MICRO)


def rounded_units(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` in units of ``10**-places``, rounded half away from zero, exactly.

    Both are whole numbers, as longs or as decimals without places, and either may be negative.
    They are divided as such, so no double is ever rounded and 1.005 gives 1.01. The rounded
    result must fit a long. A zero ``den`` (such as a zero delivery duration) fails the job
    whatever the ANSI setting.
    """
    n, d = (F.abs(col(c)).cast("decimal(38,0)") for c in (num, den))
    size = F.call_function("div", n * F.lit(2 * 10**places) + d, d * F.lit(2))
    signed = F.when((col(num) < 0) != (col(den) < 0), -size).otherwise(size)
    return F.when(d == 0, F.raise_error(F.lit("division by zero in a rounded ratio"))).otherwise(signed)


def rounded_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    return rounded_units(num, den, places).cast("double") / F.lit(float(10**places))


def rounded_ratio_half_even(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded to a whole number with ties to even, exactly, as a double."""
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    rem = F.pmod(n, d)
    floor_q = ((n - rem) / d).cast("decimal(38,0)")
    twice = rem * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(floor_q, F.lit(2)) == 1))
    return (floor_q + F.when(up, 1).otherwise(0)).cast("double")


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, exactly, as a double."""
    return rounded_ratio(col(part).cast("decimal(38,0)") * F.lit(100), whole, places)


def padded_weekday(ts: str | Column, width: int = 9) -> Column:
    """English weekday name, capitalised and right-padded with spaces ('Monday   ')."""
    return F.rpad(F.date_format(col(ts), "EEEE"), width, " ")


def day_offset_in_month(d: str | Column, anchor: _dt.date) -> Column:
    """Days part of the calendar difference from a first-of-month ``anchor`` to ``d``.

    Whole months are discarded: on or after the anchor it is the day of month minus one;
    before it, 0 on a first of a month and otherwise minus the days to the next first.
    """
    if anchor.day != 1:
        raise ValueError("anchor must be the first day of a month")
    d = col(d)
    next_first = F.add_months(F.trunc(d, "MM"), 1)
    before = F.when(F.dayofmonth(d) == 1, F.lit(0)).otherwise(-F.datediff(next_first, d))
    return F.when(d >= F.lit(anchor), F.dayofmonth(d) - 1).otherwise(before)


def decimal_lit(value: str | float | Decimal) -> Column:
    """A decimal literal with exactly the digits written."""
    dec = Decimal(str(value))
    scale = max(0, -dec.as_tuple().exponent)
    return F.lit(dec).cast(f"decimal({max(scale + 1, 18)},{scale})")
