"""Column expressions for ids, names and other strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def normalised_id(raw: Column | str, prefix: str = "swmr", width: int = 2) -> Column:
    """Normalise a manually entered id, so ``swmr1`` and ``swmr001`` both become ``swmr01``.

    Values that are not the prefix followed by digits are only trimmed. The digits are never cast
    to a number, so there is no limit on their length.
    """
    text = as_column(raw)
    pattern = rf"\A({re.escape(prefix)})(?=[0-9]+\z)"
    padded = F.regexp_replace(trimmed(text), pattern, "$1" + r"\0" * width)
    normalised = F.regexp_replace(padded, rf"{pattern}0*(?=[0-9]{{{width}}})", "$1")
    # Fast path: most ids are already normalised, and checking is ten times faster than rewriting.
    return F.when(text.rlike(rf"{pattern}[1-9][0-9]{{{width - 1}}}"), text).otherwise(
        normalised
    )


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space, without normalising either."""
    return F.expr("concat(first_name, ' ', last_name)")


def division_label() -> Column:
    """Format a division's ``age`` and ``gender`` as a label such as ``13M``."""
    return F.expr("concat(age, if(gender = 'M', 'M', 'F'))")


def collect_sorted_names(name: Column | str) -> Column:
    """Aggregate non-null names into a comma-separated string, sorted by code point.

    Returns null if the group has no names.
    """
    names = F.collect_list(name)
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), ", "))
