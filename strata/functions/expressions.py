"""Column-level helpers: lenient casts, day/month/year parsing, safe ratios.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage codegen and can be pushed, pruned and constant-folded by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading optionally signed integer after leading white space: '123.0' -> '123'.
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"
# Leading decimal number with optional fraction and exponent: ' -1.5e3x' -> '-1.5e3'.
LEADING_DECIMAL = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# Day/month/year text, with one- or two-digit day and month and a four-digit year.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c: Column | str) -> Column:
    """Integer value of text the way a lenient SQL cast reads it.

    The leading signed digits count ('123.0' gives 123, ' 7x' gives 7); text with
    no leading digits, including '', gives 0; NULL stays NULL.
    """
    s = _col(c)
    digits = F.regexp_extract(s, LEADING_INTEGER, 1)
    return (
        F.when(s.isNull(), F.lit(None).cast("bigint"))
        .when(digits == "", F.lit(0).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def leading_integer_or_null(c: Column | str) -> Column:
    """Leading signed digits of text as a bigint; NULL for '', NULL or no digits."""
    s = _col(c)
    digits = F.regexp_extract(s, LEADING_INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def lenient_double(c: Column | str) -> Column:
    """Numeric value of text used in arithmetic: its leading decimal number.

    '123.0' gives 123.0, '' and text without a leading number give 0.0, NULL stays NULL.
    """
    s = _col(c)
    number = F.regexp_extract(s, LEADING_DECIMAL, 1)
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(number == "", F.lit(0.0))
        .otherwise(number.try_cast("double"))
    )


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; every other value, NULL included, is kept."""
    s = _col(c)
    return F.nullif(s, F.lit(""))


def parse_dmy(c: Column | str) -> Column:
    """Parse day/month/year text ('5/3/2021' or '05/03/2021') to a DATE.

    Day and month may have one or two digits and the year four. Impossible dates
    such as '31/02/2021' or '00/00/0000', and any other text, give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(DMY_SHAPE), F.try_to_date(s, "d/M/yyyy"))


def ratio_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100 as a double; NULL when the divisor is 0 or NULL."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.try_divide(num, F.nullif(den, F.lit(0.0))) * F.lit(100.0)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old x 100; NULL when old is 0 or NULL."""
    n = _col(new).cast("double")
    o = _col(old).cast("double")
    return F.try_divide(n - o, F.nullif(o, F.lit(0.0))) * F.lit(100.0)


def not_like_ci(c: Column | str, pattern: str) -> Column:
    """Negated case-insensitive LIKE; NULL input is treated as no match and dropped."""
    return ~_col(c).ilike(pattern)


def not_in_ci(c: Column | str, values: list[str]) -> Column:
    """Whole-text exclusion ignoring case only; NULL input is dropped by a filter."""
    return ~F.lower(_col(c)).isin([v.lower() for v in values])


def threshold_bucket(c: Column | str, threshold: float, below: str, at_or_above: str) -> Column:
    """One of two labels by a threshold; a NULL value stays NULL."""
    x = _col(c)
    return F.when(x < threshold, F.lit(below)).when(x >= threshold, F.lit(at_or_above))


def strip_prefix_number(c: Column | str, prefix: str) -> Column:
    """Text such as 'p12' with the prefix removed, as a double ('p12' -> 12.0)."""
    return F.regexp_replace(_col(c), prefix, "").try_cast("double")
