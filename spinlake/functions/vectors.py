"""Vector operations on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm and return it as a float array."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        return F.transform(vector, lambda x: (x / F.sqrt(sum_of_squares)).cast("float"))

    # As a separate column, the norm would be inlined and recomputed for every element.
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)
