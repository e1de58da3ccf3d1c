"""Column expressions that clean and convert flight values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  None of them can raise under ANSI
mode: text is checked against a pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import MISSING_TOKENS

# Optional sign, digits, optional fraction: what counts as a decimal number.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamped_whole(c) -> Column:
    """Delay in whole minutes, early or missing counted as zero.

    The fractional part is dropped toward zero and a negative or NULL value
    becomes 0, so early flights cannot offset late ones.  For a positive value
    truncation equals ``floor``, which avoids casting a fractional double.
    The result is a ``bigint``, so no stored value can overflow it.
    """
    c = _col(c)
    return F.when(c >= 1, F.floor(c)).otherwise(F.lit(0).cast("bigint"))


def clamped_whole_or_null(c) -> Column:
    """As :func:`clamped_whole`, but a NULL delay stays NULL (it is skipped by means)."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(c >= 1, F.floor(c))
            .otherwise(F.lit(0).cast("bigint")))


def clamp_non_negative(c) -> Column:
    """Negative values become 0; NULL stays NULL; decimals are kept."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True when a text value is NULL, empty or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def missing_to_null(c, tokens=MISSING_TOKENS) -> Column:
    """Text value with NULL, empty and missing tokens turned into NULL."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def strip_decimals(c) -> Column:
    """Keep the text before the first dot: ``'12.9'`` -> ``'12'``, ``'-0.5'`` -> ``'-0'``."""
    return F.substring_index(_col(c), ".", 1)


def text_to_int(c) -> Column:
    """Integer from text with surrounding spaces ignored; NULL unless it is a whole number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def stripped_int(c) -> Column:
    """Integer from the text before the first dot (``'-3.7'`` -> -3), else NULL."""
    return text_to_int(strip_decimals(c))


def whole_number(c) -> Column:
    """Integer value of a number written as text when it is whole (``'1.0'`` -> 1), else NULL."""
    t = F.trim(_col(c))
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def is_decimal(c) -> Column:
    """True when text is a decimal number: optional sign, digits, optional fraction."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer(c) -> Column:
    """True when text is an integer: optional sign and digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def decimal_to_double(c) -> Column:
    """Double value of decimal-number text, NULL for anything else."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def iso_date(c) -> Column:
    """Date from ``YYYY-MM-DD`` text (surrounding spaces ignored), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def empty_to_null(c) -> Column:
    """Text with the empty string turned into NULL."""
    c = _col(c)
    return F.when(c != "", c)


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, halves to even, without negative zero.

    ``bround`` rounds the shortest decimal form of the double, so ``2.675``
    rounds as written.  Adding 0.0 turns a negative zero into zero.
    """
    return F.bround(_col(c), places) + F.lit(0.0)


def safe_ratio(numerator, denominator) -> Column:
    """Division that gives NULL instead of raising when the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))
