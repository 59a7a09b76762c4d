"""Clean raw documents and pack them into training sequences.

    spark-submit --conf spark.checkpoint.dir=FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes Parquet to the shared folder and the next stage reads it back, so losing an
executor only reruns that executor's tasks in the current stage.

All stages process texts without truncation and treat null text as empty: it is non-toxic, counts
as a duplicate of the empty string and, if retained, is packed as a single end token. Duplicate rows
are reduced to one, and a row with a null id is retained only if none of its duplicates has an id.
Other columns pass through all but the last stage unchanged, regardless of their names or nulls.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from statefold.llm.exact_dedup import drop_exact_duplicates
from statefold.llm.queries import (
    SIMHASH_SETTINGS,
    build_packing_manifest,
    read_table,
    train_toxicity_model,
)
from statefold.llm.secret_scan import redact_secrets
from statefold.llm.simhash import drop_near_duplicates
from statefold.llm.toxicity import drop_toxic
from statefold.session import build_session, enable_local_folder_fallback
from statefold.staging import ScratchFolder, temporary_stages

enable_local_folder_fallback()


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled texts in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, **SIMHASH_SETTINGS)


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences and return a manifest of segment positions."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for stage_name, transform in STAGES:
        folder = ScratchFolder(spark, stage_name)
        with temporary_stages():
            transform(spark, docs, sf_dir).write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data", help="the folder of the tables documents and labels")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
