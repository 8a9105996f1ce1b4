"""Column functions that clean and split post text.

Every function maps a Column to a Column and runs inside the JVM
(regular expressions, ``lower``, ``split``), so the whole cleaning chain
fuses into one whole-stage-codegen projection with no Python in the path.

The cleaning order matters and is fixed: web addresses go first, then
@mentions, then every character outside ``[a-zA-Z0-9']``; lower-casing
comes last, so ``HTTP://x`` is not treated as an address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode-aware text tools define it: every space separator
# (Zs, Zl, Zp), tab through carriage return, the four information
# separators U+001C..U+001F and NEXT LINE U+0085.
WHITE_SPACE_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"

# A web address starts with http://, https:// or www. (case-sensitive, no
# word boundary) and runs up to the next white-space character.
URL_PATTERN = (
    rf"https?://[^{WHITE_SPACE_CLASS}]+|www\.[^{WHITE_SPACE_CLASS}]+"
)

# An @mention is '@' followed by a run of Unicode letters, numbers or '_'.
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"

# One character that is not an ASCII letter or digit, white space or '.
SYMBOL_PATTERN = rf"[^a-zA-Z0-9'{WHITE_SPACE_CLASS}]"

# A run of characters that may not appear in cleaned text.
NOT_TOKEN_PATTERN = r"[^a-zA-Z0-9']+"

WHITE_SPACE_RUN = rf"[{WHITE_SPACE_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Replace every web address by one space; null stays null."""
    return F.regexp_replace(_col(text), URL_PATTERN, " ")


def strip_mentions(text: Column | str) -> Column:
    """Replace every @mention, '@' and the whole name run, by one space."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, " ")


def strip_hash_marks(text: Column | str) -> Column:
    """Replace each '#' by a space and keep the tag word; length is kept."""
    return F.translate(_col(text), "#", " ")


def strip_symbols(text: Column | str) -> Column:
    """Replace each character outside ASCII letters, digits, white space and
    the apostrophe by one space, one space per code point."""
    return F.regexp_replace(_col(text), SYMBOL_PATTERN, " ")


def normalize_space_case(text: Column | str) -> Column:
    """Collapse white-space runs to one space, trim, lower-case (Unicode)."""
    collapsed = F.regexp_replace(_col(text), WHITE_SPACE_RUN, " ")
    return F.lower(F.trim(collapsed))


def clean_text(text: Column | str) -> Column:
    """Clean text for scoring; null gives the empty string, never null.

    The result holds only ``a-z``, ``0-9``, apostrophes and single inner
    spaces, so cleaning it again changes nothing.  Hash marks and white
    space are covered by the symbol pass, which turns every run of
    disallowed characters into one space.
    """
    t = F.coalesce(_col(text), F.lit(""))
    t = strip_mentions(strip_urls(t))
    t = F.regexp_replace(t, NOT_TOKEN_PATTERN, " ")
    return F.lower(F.trim(t))


def tokenize(clean: Column | str) -> Column:
    """Split cleaned text at spaces, keeping order and repeats.

    Empty pieces are dropped, so the empty text gives an empty array and the
    tokens joined by single spaces give the cleaned text back.
    """
    c = F.coalesce(_col(clean), F.lit(""))
    return F.array_remove(F.split(c, " "), "")


def is_negator(token: Column) -> Column:
    """True for the negation words no, not, never and any word ending n't."""
    return token.isin("no", "not", "never") | token.endswith("n't")
