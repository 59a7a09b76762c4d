"""Helpers for running Python UDFs on executors when no built-in function applies."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from statefold.staging import ScratchFolder
from statefold.storage import write_file

# Maximum number of rows from an Arrow batch materialised as Python objects at once.
SLICE_ROWS = 128
_SLICE_BYTES = 16 * 1024**2
_PACKAGE = Path(__file__).parents[1]


def batched_udf(func: Callable, result_type: DataType | str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    distribute_library()
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(batches):
            arguments = [column.to_pylist() for column in chunk.flatten()]
            yield pa.array(list(map(func, *arguments)), arrow_type)

    return lambda *columns: apply(
        struct(*[column.alias(f"argument_{n}") for n, column in enumerate(columns)])
    )


def binary_array_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to the :func:`byte_slices` of a binary column."""
    distribute_library()

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, byte_slices(batch))

    return apply


def byte_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a binary array into slices of about ``_SLICE_BYTES``. Values must be non-null."""
    lengths = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths[:1]) // _SLICE_BYTES
    _, offsets, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(values.slice, offsets, sizes)


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch],
) -> Iterator[Batch]:
    """Split Arrow batches into slices of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(offset, SLICE_ROWS)


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes (which Spark strings may contain) with U+FFFD."""
    return data.decode(errors="replace")


def distribute_library() -> None:
    """Ship this library to the executors so they can import it without installing it."""
    _distribute_once(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _distribute_once(context: SparkContext) -> None:
    if not _PACKAGE.is_dir():
        # The library was imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    spark = SparkSession.active()
    scratch_dir = ScratchFolder(spark, _PACKAGE.name).path
    zip_path = f"{scratch_dir}/{basename(scratch_dir)}.zip"
    write_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
