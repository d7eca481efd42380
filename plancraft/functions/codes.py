"""Business-code expressions: entities, effective dating and import text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from plancraft.functions.money import col_

# Patterns the import accepts as plain numbers: an optional sign and digits for
# years and months; an optional minus, digits and up to four decimals for amounts.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,4})?\z"


def entity_code(code="cost_center_code") -> Column:
    """Legal entity of a cost center: its code up to, not including, the first '-'."""
    return F.substring_index(col_(code), "-", 1)


def effective_on(on_date, start="effective_from_date", end="effective_to_date") -> Column:
    """Business-time validity, both ends inclusive; a NULL end is open."""
    d = F.lit(on_date) if isinstance(on_date, (str, dt.date)) else on_date
    d = d.cast("date")
    return (col_(start) <= d) & (col_(end).isNull() | (col_(end) >= d))


def clean_text(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = F.trim(col_(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def parse_int_text(c) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_amount_text(c) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(19,4)"))
