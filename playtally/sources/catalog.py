"""Register the core tables in the Spark catalog so that SQL can query them by name."""

import hashlib

from playtally.schemas import MAX_LABEL_LENGTH
from playtally.sources.folders import Folder
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse

# Maps a table name to its length-limited (VARCHAR) column.
LENGTH_LIMITED_COLUMNS = {"users": "email", "templates": "name"}


def get_core_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the four core tables, keyed by SQL table name."""
    return {
        "play_history": warehouse.history,
        "users": warehouse.users,
        "stored_reports": warehouse.reports,
        "templates": warehouse.templates,
    }


def get_database_name(warehouse: Warehouse) -> str:
    """Return a database name unique to this warehouse, derived from its root path."""
    return f"playtally_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:16]}"


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Create the core tables in `database` if they do not exist, and refresh their partition metadata."""
    spark = warehouse.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_location(warehouse, warehouse.root)}"
    )
    for name, table in get_core_tables(warehouse).items():
        column_types = {
            field.name: field.dataType.simpleString() for field in table.schema
        }
        if name in LENGTH_LIMITED_COLUMNS:
            column_types[LENGTH_LIMITED_COLUMNS[name]] = f"VARCHAR({MAX_LABEL_LENGTH})"
        if table.partition:
            column_types[table.partition] = "DATE"
        full_name = qualified_name(database, name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name}"
            f" ({', '.join(f'{column} {data_type}' for column, data_type in column_types.items())}) USING parquet"
            + (f" PARTITIONED BY ({table.partition})" if table.partition else "")
            + f" LOCATION {_quote_location(warehouse, table.prepare().path)}"
        )
        if table.partition:
            spark.catalog.recoverPartitions(full_name)
        spark.catalog.refreshTable(full_name)


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, fully qualified table name for use in SQL and `spark.table`."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_location(warehouse: Warehouse, path: str) -> str:
    return (
        "'"
        + Folder(warehouse.spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
