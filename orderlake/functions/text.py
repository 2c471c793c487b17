"""Text expressions used by validation and reporting.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word starts after white space or after ASCII punctuation other than the
# apostrophe, the backtick and '='.  The split keeps each separator at the end of
# the piece before it, so every piece begins at a word start.
_WORD_START = r"""(?<=[\s!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~])"""
_WORD_START_U = "(?U)" + _WORD_START

# Email: something without '@' or white space, '@', the same, '.', the same.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
# US ZIP: five ASCII digits, optionally '-' and four more.
ZIP_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"


def utrim(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (Spark's one-argument ``trim`` only removes spaces).

    Uses ``trim`` with an explicit character set, a code-point scan with no regular expression.
    """
    return F.trim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case each word's first character and lower-case the rest.

    Words start after white space or ASCII punctuation other than ``'``, backtick and
    ``=``, so ``usb-c cable`` becomes ``Usb-C Cable`` and ``o'neil`` ``O'neil``.
    """
    pieces = F.split(_col(c), _WORD_START_U)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def base_name(c: Column | str) -> Column:
    """Text after the last '/' of an object path."""
    return F.substring_index(_col(c), "/", -1)


def whitespace_key(c: Column | str) -> Column:
    """Trimmed, lower-cased, inner white-space runs made one space: the spelling-insensitive key."""
    return F.regexp_replace(F.lower(utrim(c)), r"(?U)\s+", " ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
