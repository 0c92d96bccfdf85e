"""Read a corpus directory containing one Parquet file or directory, NAME.parquet, per table."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.folders import Folder

SURROGATE_KEY_SETTING = "spark.playtally.surrogates.secret"

_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small to split across all cores, as text processing is still costly."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = Folder(spark, path).size() // _BYTES_PER_TASK
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks < 2 * num_cores
        else df
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key for surrogates from the session config. The default is public and only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "for trials only").encode()
