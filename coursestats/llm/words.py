"""What counts as a word, in columns and in Python tasks alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return; bytes.split() in Python cuts at the same six.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def ascii_words(text: str) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()
