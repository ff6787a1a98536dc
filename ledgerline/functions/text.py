"""Text helpers shared by every job: Unicode-aware trimming and charge-name tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming codes, numbers and bodies: the same set
# Python's str.strip() removes (ASCII controls 09-0D and 1C-1F, space, NEL, NBSP and the
# Unicode space separators).  Spark's trim() removes only the ASCII space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Product-name prefixes that make a charge recurring, tested on the upper-cased, untrimmed name.
RECURRING_NAME_PREFIXES = ("MENSALIDADE", "MENSAGERIA", "ENVIO DIRETO")
# Product-name prefix of exams.
EXAM_NAME_PREFIX = "EXAME"
# Word that marks a discount line anywhere in the upper-cased product name.
DISCOUNT_WORD = "DESCONTO"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def upper_name(col: Column | str = "product_name") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def recurring_by_name(col: Column | str = "product_name",
                      prefixes: tuple[str, ...] = RECURRING_NAME_PREFIXES) -> Column:
    """True when the untrimmed upper-cased name starts with a recurring prefix; never null."""
    up = upper_name(col)
    test = F.lit(False)
    for p in prefixes:
        test = test | up.startswith(p)
    return F.coalesce(test, F.lit(False))


def is_exam_name(col: Column | str = "product_name", prefix: str = EXAM_NAME_PREFIX) -> Column:
    return F.coalesce(upper_name(col).startswith(prefix), F.lit(False))


def is_discount_name(col: Column | str = "product_name", word: str = DISCOUNT_WORD) -> Column:
    """True for discount lines; a null name is not a discount."""
    return F.coalesce(upper_name(col).contains(word), F.lit(False))
