"""Helpers for building small test corpora."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import frame

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "x",
    "Two Words",
    "It's  I'LL\n\n  we've\xa0 \u3000end ",
    "Ünï İK 😀😀 中文字 \u0558\u088f a\u0301",
    "\ufeffmark\x00nul\x1c!\x1f?\x85",
    "<|endoftext|> is plain text 12345",
]

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = [
    *"id key row count node data score predicted kept keep_id fingerprint component_id".split(),
    *"secrets after payload content size turn piece rank tokens _salt _slice a b".split(),
    "dotted.name",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *[lit("extra").alias(name) for name in extra_cols])


def generate_prose(rng: Random, num_words: int) -> str:
    syllables = "an be con de en fa ge hi in jo ka le mi no or pe qu re st tu".split()
    separators = [" "] * 8 + [", ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while (
        labels != (neighbor_min := np.where(adjacency, labels, labels[:, None]).min(1))
    ).any():
        labels = np.minimum(labels, neighbor_min)
    return labels.tolist()


def store(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()
