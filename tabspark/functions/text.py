"""Column functions for cleaning text and parsing delimited lists."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, transform, translate, when

# Delimiters for multi-valued fields: comma, pipe and semicolon.
LIST_DELIMITERS = ",|;"

# The code points with Unicode's White_Space property. SQL's trim() removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: Column) -> Column:
    """Split a delimited list into trimmed tokens, preserving empty and duplicate tokens."""
    return transform(split(text, f"[{LIST_DELIMITERS}]"), strip_space)


def first_token(text: Column) -> Column:
    """Return the trimmed first token of a delimited list, or null for null or empty input."""
    return strip_space(split(empty_to_null(text), f"[{LIST_DELIMITERS}]", 2)[0])


def holds_list(text: Column) -> Column:
    """Return whether the text contains a list delimiter."""
    return text.rlike(f"[{LIST_DELIMITERS}]")
