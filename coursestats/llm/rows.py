"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct; ``select("row.*")`` turns it back into the columns."""
    return F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in df.columns]).alias("row")
