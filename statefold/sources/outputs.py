"""Retry-safe Parquet outputs: failed or rerun jobs neither corrupt nor duplicate data."""

from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statefold.staging import ScratchFolder
from statefold.storage import exists, qualify_path, rename


def write_once(df: DataFrame, folder: str, *partition_by: str) -> bool:
    """Write ``df`` unless ``folder`` exists, and return whether it was written.

    The data goes to a temporary folder, which is renamed once the write is complete.
    """
    spark = df.sparkSession
    if exists(spark, folder):
        return False
    with ScratchFolder(
        spark, "_draft", parent=dirname(qualify_path(spark, folder))
    ) as temp_path:
        df.write.partitionBy(*partition_by).parquet(f"{temp_path}/rows")
        rename(spark, f"{temp_path}/rows", folder)
    return True


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Export ``df`` to ``folder``, which must not exist, and read the result back."""
    if not write_once(df, folder):
        raise FileExistsError(
            f"{folder} exists. Each export needs a folder of its own."
        )
    return read_folder(df.sparkSession, folder, df.schema)


def append_missing_rows(df: DataFrame, folder: str) -> DataFrame:
    """Append the rows missing from ``folder``, counting duplicates, and return all its rows."""
    spark = df.sparkSession
    if exists(spark, folder):
        df = df.exceptAll(read_folder(spark, folder, df.schema))
    df.write.mode("append").parquet(folder)
    return read_folder(spark, folder, df.schema)


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    paths = [folder] if exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*paths).select(schema.names)
