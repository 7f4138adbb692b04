"""Text expressions: white-space normalisation, word cuts and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: the five ASCII
# controls, the separators U+001C to U+001F, NEXT LINE U+0085 and every
# Unicode space, line and paragraph separator (\p{Z}).
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+"

# A word for the lexicon scorer: a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def as_text(c) -> Column:
    """A missing value counts as the empty string."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def normalize_whitespace(c) -> Column:
    """Collapse each run of Unicode white space to one space, then trim."""
    return F.trim(F.regexp_replace(as_text(c), WHITESPACE_RUN, " "))


def first_words(c, n: int) -> Column:
    """The first ``n`` space-separated words of an already normalised text."""
    return F.substring_index(c if not isinstance(c, str) else F.col(c), " ", n)


def letter_words(c) -> Column:
    """Lower-cased words (maximal letter runs) of a text, as an array."""
    col = c if not isinstance(c, str) else F.col(c)
    return F.regexp_extract_all(F.lower(col), F.lit(LETTER_RUN), 0)
