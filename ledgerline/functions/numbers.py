"""Reading the decimal-comma numbers of billing and price exports.

Export numbers are text such as ``1234,56`` or ``12``.  Every comma becomes a decimal point and
the result must be a plain finite decimal (optional sign, digits with an optional fraction, an
optional exponent).  Anything else -- ``1.234,56`` (which becomes ``1.234.56``), ``R$ 5,00``,
``NaN``, empty or null -- reads as 0, the way the billing service's numbers have always been
read.  Everything is a JVM expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws

# A plain finite decimal after commas became points.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

AMOUNT_TYPE = "decimal(18,4)"


def number_text(col: Column | str) -> Column:
    """Trimmed text with every comma turned into a decimal point."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(strip_ws(c), F.lit(","), F.lit("."))


def read_number(col: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """The number, or null when the text is missing or unreadable."""
    t = number_text(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_number(col: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """The number, with unreadable, empty or null text counting as 0."""
    return F.coalesce(read_number(col, dtype), F.lit(0).cast(dtype))


def is_readable_number(col: Column | str) -> Column:
    """True when the text is a finite decimal, of any size; false for null."""
    return F.coalesce(number_text(col).rlike(NUMBER_PATTERN), F.lit(False))


def is_missing_text(col: Column | str) -> Column:
    """True when the text is null or empty after trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def cost_per_life(amount: Column | str = "amount", lives: Column | str = "lives") -> Column:
    """amount / lives as a double when lives > 0, else 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    n = F.col(lives) if isinstance(lives, str) else lives
    return F.when(n > 0, a.cast("double") / n.cast("double")).otherwise(F.lit(0.0))
