"""Lenient typing of the text columns of landed invoice lines.

Landed values are text exactly as exported. Typing never fails a job under ANSI mode:
anything that does not parse becomes NULL, so the cleaning rules can drop it and the
quarantine can say why. All expressions are built-in Catalyst functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice time layouts: M/d/yyyy H:mm (month, day and hour with one or two
# digits, a four-digit year, two-digit minutes) and yyyy-MM-dd HH:mm:ss. Each is checked
# for the whole text with a regular expression, as the parsers behind it accept more;
# these reject times that do not exist (30 February, month 13 or hour 24 give NULL).
_US_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
_ISO_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A plain decimal number with an optional exponent and surrounding white space. It keeps
# out what Java's parser would also accept, such as a trailing 'd' or hexadecimal text.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_time(c: Column | str) -> Column:
    """Invoice time text -> UTC timestamp, NULL unless the whole text is a real time.

    The zone is added to the text, so the result does not depend on the session time
    zone. The expression stays short because Spark copies it into the cleaning filter.
    """
    c = _as_column(c)
    utc = F.concat(c, F.lit("Z"))
    return F.when(c.rlike(_US_TIME), F.try_to_timestamp(utc, F.lit("M/d/yyyy H:mmX"))).when(
        c.rlike(_ISO_TIME), utc.try_cast("timestamp")
    )


def parse_number(c: Column | str) -> Column:
    """Text -> double when it is a plain decimal number, else NULL; too large ones are infinite."""
    c = _as_column(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def finite(number: Column) -> Column:
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def parse_quantity(c: Column | str) -> Column:
    """Quantity text -> int: read as a number, truncated toward zero.

    NULL when unreadable, not finite or outside the int range (``try_cast`` from
    double to int truncates and returns NULL on overflow and NaN).
    """
    return parse_number(c).try_cast("int")


def parse_price(c: Column | str) -> Column:
    """Unit price text -> double; unreadable, NaN or infinite values are NULL."""
    return finite(parse_number(c))
