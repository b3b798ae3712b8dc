"""Text helpers: Unicode trimming and LIKE patterns typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the four ASCII
# separator controls that Python's str.strip() also removes.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines,
    no-break and ideographic spaces included); ``trim`` only removes blanks."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def contains_pattern(term: Column) -> Column:
    """The LIKE pattern ``%term%`` for a search term as typed.

    ``%`` and ``_`` in the term stay wildcards.  A backslash makes the next
    character literal; before an ordinary character it is dropped, so
    ``\\r`` means ``r``.  A term ending in an unpaired backslash escapes
    the closing ``%``, which then must appear literally at the end.
    """
    normalized = F.regexp_replace(term, r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    return F.concat(F.lit("%"), normalized, F.lit("%"))
