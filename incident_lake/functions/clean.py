"""Column-level cleaning rules for fixed-width fields.

Each rule is a native Spark ``Column`` expression, so cleaning stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the code rule deletes anywhere in a value: space, tab, CR, LF and form feed.
CODE_WHITESPACE = " \t\r\n\f"


def clean_trim(c: Column) -> Column:
    """Strip outer spaces only; inner spaces stay and a blank value becomes ''."""
    return F.trim(c)


def clean_code(c: Column, junk: str = "") -> Column:
    """Delete all whitespace (and any ``junk`` characters), then turn '' into NULL.

    ``translate`` with an empty replacement deletes every listed character; it is a
    plain character-set scan, much cheaper than a regular expression per column.
    """
    return F.nullif(F.translate(c, CODE_WHITESPACE + junk, ""), F.lit(""))


def clean_date(c: Column, min_year: int = 1991, max_year: int = 2039) -> Column:
    """Code rule, then exactly 8 digits yyyyMMdd of a real day within the year range, else NULL."""
    v = clean_code(c)
    year = F.substring(v, 1, 4)
    shaped = v.rlike(r"\A[0-9]{8}\z") & year.between(F.lit(f"{min_year:04d}"), F.lit(f"{max_year:04d}"))
    return F.when(shaped, F.try_to_date(v, "yyyyMMdd"))


def clean_integer(c: Column, type_name: str = "smallint", junk: str = "") -> Column:
    """Code rule, then a strict cast: NULL stays NULL and any other junk fails the job."""
    return clean_code(c, junk).cast(type_name)


def clean_text(c: Column, upper: bool = False) -> Column:
    """Trim outer spaces and turn '' into NULL; optionally upper-case."""
    v = F.nullif(F.trim(c), F.lit(""))
    return F.upper(v) if upper else v


def clean_population(c: Column) -> Column:
    """Integer in which 0 means missing; so does a blank, as agencies leave unused population fields empty."""
    return F.nullif(clean_integer(c, "int"), F.lit(0))


def clean_default_zero(c: Column) -> Column:
    """Prefix a '0' before casting, so a blank value is 0 and '12' is 12."""
    return F.concat(F.lit("0"), F.trim(c)).cast("smallint")


def clean_yes_no(c: Column) -> Column:
    """'Y' or 'N' to Boolean; a blank value is NULL, as for an agency that does not say, and any other text fails."""
    return F.nullif(F.trim(c), F.lit("")).cast("boolean")


def clean_month_flag(c: Column) -> Column:
    """Like ``clean_yes_no`` but a blank or newline reads as false; NULL stays NULL."""
    t = F.trim(c)
    return F.when(t.isin("", "\n"), F.lit(False)).otherwise(t.cast("boolean"))


def clean_marker_flag(c: Column) -> Column:
    """True exactly when the character is 'A'; anything else, blank included, is false."""
    return F.coalesce(c == F.lit("A"), F.lit(False))


def load_timestamp(at=None) -> Column:
    """One UTC instant for a whole batch, floored to the second.

    ``at`` may be a ``datetime`` (for repeatable runs); by default the query's start time.
    """
    base = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return F.date_trunc("second", base)
