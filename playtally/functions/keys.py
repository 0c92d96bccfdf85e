"""Row hashes and normalised keys for matching rows, names and email addresses."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lower, pandas_udf, regexp_replace, trim, xxhash64


def spelling_key(name: Column) -> Column:
    """Normalise `name` to lowercase Unicode NFC, with whitespace collapsed and trimmed.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct names
    rather than to every play.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))


def address_key(email: Column) -> Column:
    """Lowercase `email` and trim leading and trailing spaces."""
    return lower(trim(email))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of `columns`. Spark's hash functions skip nulls, so null flags are hashed too."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))
