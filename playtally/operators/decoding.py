"""Add an expensive column so that it is evaluated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_decoded(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression, such as JSON parsing, only once.

    Predicate pushdown inlines a regular column's expression into every filter that references it. Spark does
    not inline generator output, and exploding a single-element array yields exactly one row per input row.
    """
    return df.withColumn(col_name, explode(array(expr)))
