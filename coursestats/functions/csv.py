"""Splitting CSV text held in a string column.

The dialect is the one of the portal exports: fields are separated by commas
outside double quotes, a quoted section may contain commas, and a doubled
quote inside quotes stands for one quote character.  A bare empty field is
NULL and a quoted empty field is the empty string.

Quotes pair up from the left, so a line leaves a quote open exactly when it
holds an odd number of quote characters; every line with an even number
splits without error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: unquoted characters other than comma and quote, or quoted sections.
# The repeats are possessive: they never give characters back, so the match needs no
# stack and a field may be of any length.  Runs of plain characters match in one step.
_FIELD = r'(?:[^,"]++|"(?:[^"]++|"")*+")*+'
# Each match is a comma and the field after it.  The line is read with a comma
# in front, so that every match is non-empty: an empty match would make the
# scan skip a character and lose the field after a leading empty field.
FIELDS_PATTERN = r",(" + _FIELD + ")"
# A quoted section, capturing its inside.
QUOTED_SECTION_PATTERN = r'"((?:[^"]++|"")*+)"'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_open_quote(line: str | Column) -> Column:
    """True when the line leaves a double quote open (an odd number of quotes)."""
    line = _col(line)
    n_quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.pmod(n_quotes, F.lit(2)) == 1


def csv_fields(line: str | Column) -> Column:
    """The raw fields of a line, quotes still in place, as an array of strings.

    Only meaningful when the line has no open quote.
    """
    line = _col(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELDS_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def csv_field_value(field: str | Column) -> Column:
    """The value of a raw field: NULL when bare empty, else quotes removed and '""' as '"'.

    Without two quotes in a row, every quote only opens or closes a section.
    """
    field = _col(field)
    quote, two_quotes = F.lit('"'), F.lit('""')
    unquoted = F.replace(F.regexp_replace(field, QUOTED_SECTION_PATTERN, "$1"), two_quotes, quote)
    return F.when(field != F.lit(""), F.when(field.contains('""'), unquoted).otherwise(
        F.replace(field, quote, F.lit(""))))
