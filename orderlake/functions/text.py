"""Text clean-up expressions.

Spark's ``trim`` removes only the space character, while the source data pads
values with tabs, newlines and no-break spaces. Trimming therefore strips an
explicit set: every character Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, LF, VT, FF, CR, the four information separators,
# space, NEL, no-break space, Ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.btrim(col, F.lit(WHITESPACE))


def trim_upper(col: Column) -> Column:
    """Trim, then apply full Unicode upper-casing."""
    return F.upper(trim_ws(col))


def is_blank(col: Column) -> Column:
    """True for a non-null value that is empty after trimming."""
    return trim_ws(col) == F.lit("")
