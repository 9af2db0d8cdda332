"""String expressions used when cleaning statement text.

Everything here is a ``Column`` expression, so it runs inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, line tabulation, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space.  Plain ``trim`` strips only the ASCII space, which is not enough for
# bank exports.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping nulls.

    ``trim`` with an explicit character set only inspects the two ends of the
    string, which is much cheaper than a Unicode-aware regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def norm_token(col: Column | str) -> Column:
    """Trim Unicode white space and lower-case: how types and headers compare."""
    return F.lower(unicode_trim(col))


def empty_to_null(col: Column | str) -> Column:
    """Treat the empty string as a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)
