"""Text normalisation shared by the corpus operators.

Only A-Z is lower-cased, so normalisation never depends on Unicode tables or on
the reader's locale.  The byte versions serve Python workers: UTF-8 keeps every
non-ASCII character out of the ASCII range, so bytes split at the same places
as characters do.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

_KEPT = set((string.ascii_lowercase + string.digits).encode()) | set(range(0x80, 0x100))
_WORD_BYTES = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased; null stays null."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes for Python workers; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
