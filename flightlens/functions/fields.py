"""Column expressions that parse and format flight fields.

Every function here returns a built-in Spark ``Column`` so that parsing stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ also matches before a final line break.
# A delay is numeric when its trimmed text is an optional minus, digits and an
# optional fraction such as "-5.00".
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Scheduled and actual clock times arrive as 1 to 4 digits, "HHmm" once padded.
CLOCK_DIGITS_PATTERN = r"^[0-9]{1,4}\z"
# First-leg dates of trip requests are written day first.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AIRPORT_LETTERS_PATTERN = r"^[A-Z]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain signed decimal, else null.

    ``NaN``, ``NA``, empty text and null all become null, so they never leak
    into means as NaN.
    """
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_number_text(c: Column | str) -> Column:
    """True when the text parses with :func:`parse_number`; null for null."""
    return strip_space(c).rlike(NUMBER_PATTERN)


def pad_clock(c: Column | str) -> Column:
    """Pad a scheduled ``HHmm`` time to four digits and validate it.

    Valid results are ``0000``-``2359`` and ``2400``; anything else is null.
    """
    raw = _col(c)
    padded = F.lpad(raw, 4, "0")
    hours = F.substring(padded, 1, 2)
    minutes = F.substring(padded, 3, 2)
    valid = raw.rlike(CLOCK_DIGITS_PATTERN) & (
        (padded == F.lit("2400")) | ((hours <= F.lit("23")) & (minutes <= F.lit("59")))
    )
    return F.when(valid, padded)


def half_day(hhmm: Column | str) -> Column:
    """``AM`` before noon, ``PM`` from noon through ``2400``; null stays null."""
    t = _col(hhmm)
    return F.when(t < F.lit("1200"), F.lit("AM")).when(t >= F.lit("1200"), F.lit("PM"))


def format_clock(hhmm: Column | str) -> Column:
    """``0710`` becomes ``07:10``; null stays null."""
    t = _col(hhmm)
    return F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2))


def minute_of_day(hhmm: Column | str) -> Column:
    """Minutes since midnight of a padded time; ``2400`` gives 1440."""
    t = _col(hhmm)
    return (
        F.substring(t, 1, 2).try_cast("int") * F.lit(60) + F.substring(t, 3, 2).try_cast("int")
    ).cast("int")


def clock_hour(hhmm: Column | str) -> Column:
    """Hour of a padded time, 0 to 24."""
    return F.substring(_col(hhmm), 1, 2).try_cast("int")


def is_airport_code(c: Column | str) -> Column:
    """Airport codes used for rankings are exactly three characters long."""
    return F.length(_col(c)) == F.lit(3)


def normalize_code(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case a typed airport code."""
    return F.upper(strip_space(c))


def day_first_date(c: Column | str) -> Column:
    """Read ``dd/MM/yyyy`` strictly; impossible dates and other layouts are null."""
    t = _col(c)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))


def iso_date(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` strictly; anything else is null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def compound_key(*cols: Column | str) -> Column:
    """Fields joined by single spaces, the key layout of result text files."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def describe_leg(origin, dest, carrier, flight_num, departure_time, arr_delay) -> Column:
    """One sentence per leg: ``AAA - BBB : C1 10 at 07:00, delay: -5.00``."""
    return F.format_string(
        "%s - %s : %s %s at %s, delay: %s",
        _col(origin),
        _col(dest),
        _col(carrier),
        _col(flight_num),
        _col(departure_time),
        F.format_string("%.2f", _col(arr_delay)),
    )
