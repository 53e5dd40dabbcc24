"""Typing rules for the raw ticket fields.

The ticket API returns every field as text.  Cleaning follows three rules:

* a value that is empty or made only of U+0020 spaces means "no value";
  any other value keeps its padding (a lone tab survives),
* a numeric code is an optionally signed integer or decimal once the spaces
  around it are trimmed, and its value is the integer part (``'1.5'`` is 1),
* a time is text of exactly ``yyyy-MM-dd HH:mm:ss`` that names a real
  calendar instant, read as UTC.

Everything else becomes null.  The expressions use ``try_`` forms so that they
behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven fields requested from the ticket API, in request order.
RAW_FIELDS = (
    "sys_id",
    "number",
    "short_description",
    "state",
    "priority",
    "urgency",
    "impact",
    "category",
    "subcategory",
    "sys_created_on",
    "sys_updated_on",
)
CODE_FIELDS = ("state", "priority", "urgency", "impact")
TIME_FIELDS = ("sys_created_on", "sys_updated_on")
TEXT_FIELDS = tuple(f for f in RAW_FIELDS if f not in CODE_FIELDS + TIME_FIELDS)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for a non-null value that is empty or only U+0020 spaces."""
    # Spark's trim removes U+0020 only, which is exactly the blank rule.
    return F.trim(_col(c)) == ""


def blank_to_null(c: str | Column) -> Column:
    """Null for blank values; every other value is returned untouched."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def code_is_valid(c: str | Column) -> Column:
    """Whether the text, trimmed of spaces, is a signed integer or decimal."""
    return F.trim(_col(c)).rlike(_NUMBER_SHAPE)


def parse_code(c: str | Column) -> Column:
    """Integer part of a numeric code, null for anything that is not a number.

    ``' 3 '`` gives 3, ``'1.5'`` gives 1, ``'-2.7'`` gives -2, ``'n/a'`` and
    values outside the 32-bit range give null.
    """
    t = F.trim(_col(c))
    whole = F.substring_index(t, ".", 1)  # sign and integer digits, possibly empty
    no_digits = ~whole.rlike("[0-9]")  # '.5', '+.5': integer part 0
    return F.when(t.rlike(_NUMBER_SHAPE), F.coalesce(whole.try_cast("int"), F.when(no_digits, F.lit(0))))


def time_is_valid(c: str | Column) -> Column:
    """Whether the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real instant."""
    return parse_time(c).isNotNull()


def parse_time(c: str | Column) -> Column:
    """UTC timestamp for strict ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The shape check rejects ISO ``T``/``Z`` forms, fractions and padding; the
    cast (Spark's own timestamp reader, much cheaper than a pattern formatter)
    rejects impossible instants such as 2024-02-30 or 24:00:00.  The session
    time zone must be UTC (see ``ticketlake.session.use_utc``).
    """
    c = _col(c)
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast("timestamp"))
