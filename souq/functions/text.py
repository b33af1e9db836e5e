"""Text cleaning expressions shared by every job.

The shop's data mixes Arabic and English text typed by hand, so the same
value arrives padded, tab-ended or with no-break spaces.  Two trimming rules
exist in the source application and both are needed:

* ``js_trim`` removes every kind of surrounding whitespace, as a browser's
  ``String.prototype.trim`` does (ASCII whitespace, Unicode space separators,
  line and paragraph separators and the byte-order mark).
* ``space_trim`` removes only the space character, as SQL ``btrim`` does;
  tabs and newlines survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a browser's trim() treats as whitespace: Java's \s (ASCII
# whitespace), every Unicode separator (\p{Z}) and the byte-order mark.
JS_WHITESPACE = r"[\s\p{Z}\x{FEFF}]"

# The same set listed out (ECMAScript WhiteSpace and LineTerminator): tab,
# line feed, vertical tab, form feed, carriage return, space, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space, byte-order mark.
JS_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c: Column | str) -> Column:
    """Trim all surrounding whitespace; NULL stays NULL."""
    return F.btrim(col(c), F.lit(JS_WHITESPACE_CHARS))


def space_trim(c: Column | str) -> Column:
    """Trim surrounding space characters only (tabs and newlines stay)."""
    return F.trim(col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every whitespace character, inside the text too."""
    return F.regexp_replace(col(c), rf"{JS_WHITESPACE}+", "")


def digits(c: Column | str) -> Column:
    """ASCII digits 0-9 of a value, in order; NULL gives ''.

    Arabic-Indic digits are dropped, not converted, exactly as the stored
    phone-normalising function does.
    """
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), "[^0-9]", "")


def truthy_text(c: Column | str) -> Column:
    """A text value a browser treats as true: not NULL and not ''."""
    c = col(c)
    return c.isNotNull() & (c != "")


def nonempty_or_null(c: Column | str) -> Column:
    """NULL for '' so that coalesce skips it."""
    c = col(c)
    return F.when(c != "", c)


def first_truthy(*cols: Column | str) -> Column:
    """First value that is neither NULL nor '' (a JavaScript ``a || b`` chain)."""
    return F.coalesce(*[nonempty_or_null(c) for c in cols])


def try_cast(c: Column | str, target: str) -> Column:
    """Cast that gives NULL instead of failing on unreadable input."""
    return col(c).try_cast(target)
