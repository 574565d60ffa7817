"""String normalisation, collation and request-field syntax rules.

The library compares names and keys the way its source database's collation does: ignoring case,
accents and trailing spaces. Spark's ICU collation ``UNICODE_CI_AI_RTRIM`` implements exactly that, so
comparisons, grouping, joins and sorts on such keys go through ``ci``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation ignoring case, accents and trailing spaces.
CI_AI_RTRIM = "UNICODE_CI_AI_RTRIM"
# Collation ignoring case and accents (trailing spaces significant).
CI_AI = "UNICODE_CI_AI"

# Leading / trailing white space as Python's str.strip sees it for ASCII text.
_EDGE_SPACE = r"^\s+|\s+$"

# An e-mail address: one @, no white space, a domain of two or more non-empty dot-separated labels.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"

# Accented Latin letters (U+00C0-U+024F, U+1E00-U+1EFF) and the base letters they fold to, for wildcard matching.
_LETTERS = [(x, unicodedata.normalize("NFD", x)[0]) for x in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
            if x == x.lower()]
ACCENTED, UNACCENTED = map("".join, zip(*[p for p in _LETTERS if p[0] != p[1]], ("ł", "l")))


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm_enum(c: Column) -> Column:
    """Enumeration value as compared everywhere: trimmed and lower-cased."""
    return F.lower(strip(c))


def ci(c: Column) -> Column:
    """The column under the case-, accent- and trailing-space-blind collation."""
    return F.collate(c, CI_AI_RTRIM)


def ci_contains(c: Column, needle: str) -> Column:
    """Substring test ignoring case and accents."""
    return F.collate(c, CI_AI).contains(F.lit(needle))


def fold(c: Column) -> Column:
    """Lower-case and strip Latin accents, for wildcard matching where collations do not apply."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


def keyword_match(c: Column, q: str) -> Column:
    """Keyword search: plain keywords match as substrings; % and _ act as wildcards."""
    if "%" in q or "_" in q:
        folded = "".join(x for x in q.lower().translate(str.maketrans(ACCENTED, UNACCENTED)) if not unicodedata.combining(x))
        return fold(c).like(f"%{folded}%")
    return ci_contains(c, q)


def email_ok(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)


def length_between(c: Column, lo: int, hi: int) -> Column:
    """True when the string's length (characters) lies in [lo, hi]; NULL strings fail."""
    return F.coalesce(F.length(c).between(lo, hi), F.lit(False))
