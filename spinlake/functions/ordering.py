"""Deterministic ordering, so that results do not depend on input row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for the given columns."""
    return [F.col(name).asc_nulls_last() for name in columns]


def first_row(
    *columns: str, greatest: Column | None = None, where: Column | None = None
) -> Column:
    """Aggregate each group to a struct of ``columns`` from its first row that matches ``where``.

    Rows are ordered by the numeric column ``greatest`` descending, if given, then by ``columns``
    ascending, always with nulls last. Unlike a ``row_number`` window, this is partially aggregated
    before the shuffle, so large groups do not cause skew.
    """
    fields = []
    if greatest is not None:
        fields += [greatest.isNull().alias("_unranked"), (-greatest).alias("_rank")]
    for name in columns:
        fields += [F.col(name).isNull().alias(f"_{name}_is_null"), F.col(name)]
    sort_key = F.struct(*fields)
    return F.min(sort_key if where is None else F.when(where, sort_key))
