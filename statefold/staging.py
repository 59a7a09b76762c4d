"""Stage intermediate results in the cluster's shared folder so they survive executor loss."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from statefold.storage import resolve_hadoop_path

LOCAL_FOLDER_VARIABLE = "STATEFOLD_LOCAL_FOLDER"
_WORD_BYTES = 8
_temporary_stage_stack: ContextVar[ExitStack | None] = ContextVar(
    "temporary_stages", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may lack it, if ``STATEFOLD_LOCAL_FOLDER`` names a stand-in.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder at a :func:`new_folder_path`, deleted on context or application exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.path = new_folder_path(spark, prefix, parent)
        self._file_system, self._own_path = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder now."""
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)


@dataclass(frozen=True)
class StagedResult:
    """A materialised intermediate result, with size metrics collected during the write."""

    frame: DataFrame
    row_count: int
    byte_count: int
    folder: ScratchFolder

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is within the session's broadcast threshold."""
        return self.byte_count <= _get_broadcast_threshold(self.frame.sparkSession)

    def renamed(self, *columns: str) -> Self:
        """Return a copy with the leading columns renamed by position and the rest dropped."""
        return self.narrowed(
            self.frame.select(self.frame.columns[: len(columns)]).toDF(*columns)
        )

    def narrowed(self, subset_df: DataFrame) -> Self:
        """Wrap a subset of the rows or columns, keeping the size metrics as upper bounds."""
        return replace(self, frame=subset_df)

    def release(self) -> None:
        """Delete the staged files. Queries that read them must not run afterwards."""
        self.folder.remove()


def stage(frame: DataFrame, *partition_by: str) -> StagedResult:
    """Materialise ``frame`` and truncate its lineage. Files last until release or application exit.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = frame.sparkSession
    folder = ScratchFolder(spark, "stage")
    if stack := _temporary_stage_stack.get():
        stack.callback(folder.remove)
    row_bytes = sum(
        _bytes_of(_quoted_column(field.name), field.dataType) for field in frame.schema
    )
    observation = Observation()
    observed_df = frame.observe(
        observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    observed_df.write.parquet(
        folder.path, mode="append", partitionBy=partition_by or None
    )
    metrics = observation.get
    staged_df = spark.read.schema(frame.schema).parquet(folder.path)
    return StagedResult(staged_df, metrics["rows"], metrics["bytes"] or 0, folder)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, release all results that this thread staged inside the block."""
    with ExitStack() as stack:
        stack.callback(_temporary_stage_stack.reset, _temporary_stage_stack.set(stack))
        yield


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def _bytes_of(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    word_size = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_bytes_of(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total = aggregate(
            value, word_size, lambda acc, x: acc + _bytes_of(x, element_type)
        )
        return coalesce(total, word_size)
    return word_size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
