"""Column expressions for null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to file scans."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def empty_to_null(column: str) -> Column:
    """Replace empty strings in a column with nulls."""
    return F.nullif(F.col(column), F.lit(""))
