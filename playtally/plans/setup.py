"""Warehouse initialisation from existing data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from playtally.operators.constraints import exceeds_max_length
from playtally.operators.sets import union_batches
from playtally.session import run_concurrently
from playtally.sources.catalog import (
    LENGTH_LIMITED_COLUMNS,
    get_core_tables,
    qualified_name,
    register_tables,
)
from playtally.sources.warehouse import Warehouse


def create_tables(
    sources: Mapping[str, DataFrame], warehouse: Warehouse, database: str
) -> DataFrame:
    """Create the core tables, seed the empty ones from `sources` and return row and null counts per column.

    Rows whose email or template name exceeds the length limit are quarantined, never truncated. All other
    rows are stored unchanged. Tables that already contain data are skipped, so the job is idempotent.
    """
    tables = get_core_tables(warehouse)
    quarantine_tables = {
        "users": warehouse.rejected_users,
        "templates": warehouse.rejected_templates,
    }

    def seed_table(name: str, df: DataFrame) -> None:
        if column := LENGTH_LIMITED_COLUMNS.get(name):
            quarantine_tables[name].fill(
                df.filter(exceeds_max_length(column)).withColumn(
                    "reason", lit(f"{column}_too_long")
                )
            )
            df = df.filter(~exceeds_max_length(column))
        tables[name].fill(df)

    run_concurrently(
        warehouse.spark,
        *(partial(seed_table, name, df) for name, df in sources.items()),
    )
    register_tables(warehouse, database)
    return union_batches(
        *(
            _profile_table(warehouse.spark, database, name, table.schema.fieldNames())
            for name, table in tables.items()
        )
    )


def _profile_table(
    spark: SparkSession, database: str, table_name: str, columns: list[str]
) -> DataFrame:
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            count("*").alias("n_rows"),
            count_if(col(column).isNull()).alias("n_nulls"),
        )
        for position, column in enumerate(columns, start=1)
    )
    return (
        spark.table(qualified_name(database, table_name))
        .agg(array(*column_stats).alias("lines"))
        .select(inline("lines"))
    )
