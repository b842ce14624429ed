"""Parsing the assessment date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of a date, with ASCII digits only.
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_assessment_date(c: str | Column) -> Column:
    """'DD.MM.YYYY' or 'YYYY-MM-DD' read as a date; NULL for any other text.

    A date that names no calendar day (31.02.2026) does not parse: the
    parsed date must format back to the same text.
    """
    c = _col(c)
    dotted = F.when(c.rlike(DOTTED_DATE_PATTERN), F.try_to_timestamp(c, F.lit("dd.MM.yyyy")).cast("date"))
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))
    dotted_ok = F.when(F.date_format(dotted, "dd.MM.yyyy") == c, dotted)
    iso_ok = F.when(F.date_format(iso, "yyyy-MM-dd") == c, iso)
    return F.coalesce(dotted_ok, iso_ok)
