"""Incrementally maintained token totals by source, language and tokenizer version.

Counts are additive, so each change is a signed delta row: +1 for an insert, -1 for a delete, and
one of each for an update. The cost of a batch depends on its deltas, not on the corpus size.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    raise_error,
    struct,
    when,
)

from statefold.llm.columns import encode_utf8
from statefold.llm.vocabulary import Ranks, token_counts
from statefold.storage import SUCCESS_MARKER_OPTION, list_matching

DIMENSIONS = ("source", "lang", "tokenizer_version")
_TOTALS = ("documents", "tokens", "bytes")
_SCHEMA = ", ".join(
    [*map("{} string".format, DIMENSIONS), *map("{} long".format, _TOTALS)]
)


def count_tokens(
    documents: DataFrame, vocabularies: Mapping[str, Ranks], text_column: str = "text"
) -> DataFrame:
    """Return one row per input row and ``tokenizer_version``, with ``tokens`` and ``bytes`` counts.

    Null text is treated as empty, and existing columns with these three names are replaced. Store
    the result to retract a document later without rereading its text.
    """
    counted = documents.select(
        struct("*").alias("row"),
        token_counts(text_column, list(vocabularies.values())).alias("counts"),
        length(encode_utf8(text_column)).cast("long").alias("bytes"),
    )
    by_version = explode(map_from_arrays(lit(list(vocabularies)), "counts"))
    new_columns = ("tokenizer_version", "tokens", "bytes")
    passthrough = [
        col("row")[name].alias(name)
        for name in documents.drop(text_column, *new_columns).columns
    ]
    return counted.select(
        *passthrough, by_version.alias("tokenizer_version", "tokens"), "bytes"
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that add these :func:`count_tokens` rows to the totals."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that retract these rows, which must match the rows originally inserted."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace ``before`` with ``after``. Documents may change groups."""
    return delete_deltas(before).union(insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under ``location`` as one snapshot per batch.

    Each batch attempt writes to its own folder and is committed once Spark's success marker exists.
    Crashes, retries and concurrent jobs therefore cannot apply a batch twice or partially.
    """

    spark: SparkSession
    location: str

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply ``changes`` to the totals. Return False if the batch was already committed.

        Batch ids are consecutive from 0, so this can be used as a ``foreachBatch`` callback. A null
        source or language is a regular grouping value, null counts are treated as zero, and
        duplicate rows are all counted. An empty batch leaves the totals unchanged, and groups with
        no documents are dropped. A batch that retracts more than a group's totals fails and is not
        committed.
        """
        if self._folder(batch_id):
            return False
        measures = (lit(1), col("tokens"), col("bytes"))
        deltas = changes.select(
            *[col(name).cast("string") for name in DIMENSIONS],
            *[
                coalesce(col("sign") * measure, lit(0)).cast("long")
                for measure in measures
            ],
        )
        updated_totals = (
            self.totals(batch_id - 1)
            .union(deltas)
            .groupBy(*DIMENSIONS)
            .agg(*[F.sum(name).alias(name) for name in _TOTALS])
        )
        has_documents = col("documents") > 0
        is_valid = (least(*_TOTALS) >= 0) & (has_documents | (greatest(*_TOTALS) == 0))
        retraction_error = raise_error(
            f"Batch {batch_id} retracts counts that were never inserted."
        )
        validated = updated_totals.where(
            when(is_valid, has_documents).otherwise(retraction_error)
        )
        attempt_path = f"{self.location}/batch={batch_id}/attempt-{uuid.uuid4().hex}"
        validated.write.option(SUCCESS_MARKER_OPTION, "true").parquet(attempt_path)
        return True

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        batch_folders = list_matching(self.spark, f"{self.location}/batch=*")
        batch_ids = sorted(
            (int(folder.rpartition("=")[2]) for folder in batch_folders), reverse=True
        )
        return next(filter(self._folder, batch_ids), -1)

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Read per-group ``documents``, ``tokens`` and ``bytes`` as of a batch (default: latest)."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        folders = [] if batch_id == -1 else [self._folder(batch_id)]
        if not all(folders):
            raise ValueError(f"Batch {batch_id} has not been committed.")
        return self.spark.read.schema(_SCHEMA).parquet(*folders)

    def _folder(self, batch_id: int) -> str | None:
        markers = list_matching(
            self.spark, f"{self.location}/batch={batch_id}/attempt-*/_SUCCESS"
        )
        return dirname(markers[0]) if markers else None


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(*DIMENSIONS, "tokens", "bytes", lit(sign).alias("sign"))
