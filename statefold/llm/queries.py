"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    regexp_extract,
    sha1,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from statefold.functions.values import alias_columns, build_struct
from statefold.llm import packing, warc
from statefold.llm.bpe import ByteBpe
from statefold.llm.columns import encode_utf8
from statefold.llm.embedding_dedup import embedding_groups
from statefold.llm.exact_dedup import find_exact_duplicates
from statefold.llm.quality import pool_by_site, extract_site, train_quality
from statefold.llm.secret_scan import ENTROPY, RULES, with_secrets
from statefold.llm.simhash import simhash_groups
from statefold.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from statefold.llm.training import is_held_out, labelled_texts
from statefold.llm.vocabulary import ID_BYTES, read_ranks
from statefold.staging import ScratchFolder, StagedResult, temporary_stages

MIN_COSINE = 0.93
SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 2}
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to seekable WARC archives, read them back and return each record's metadata.

    Identical payloads of 1000 bytes or more are deduplicated: the largest ``page_id`` is the
    response record and the others refer to it. Size and SHA-1 describe the full payload, even for
    revisit records.
    """
    archive_dir = ScratchFolder(spark, "archives").path
    with ScratchFolder(spark, "crawl") as crawl_dir:
        pages = read_table(spark, data_dir, "pages")
        warc.write_pages(pages, f"{crawl_dir}/streams", captured_at=datetime.now(UTC))
        warc.normalise_archives(spark, f"{crawl_dir}/streams", archive_dir)

    def resolve_payload_field(computed: Column, declared: Column) -> Column:
        return when(col("record_type") == "revisit", declared).otherwise(computed)

    declared_digest = substring_index("stated_digest", ":", -1)
    return warc.read_records(warc.read_index(spark, archive_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        resolve_payload_field(length("payload"), col("stated_bytes")).alias(
            "payload_bytes"
        ),
        resolve_payload_field(sha1("payload"), declared_digest).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
planned AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM planned
"""


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors by cosine similarity >= 0.93, keeping the smallest ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_groups(vectors, label_column="label", threshold=MIN_COSINE)


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its text, and include the text's SHA-256."""
    digest = sha2(encode_utf8("text"), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    )


GROUP_EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the 20% holdout set."""
    return _train_model(train_toxicity, spark, data_dir, "toxic")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scored = with_toxicity(documents, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list their ``spans`` as ``kind:start:end``.

    A pattern's span covers the full match, so an assignment's span starts at the name.
    ``base_sha256`` is the digest of the list excluding entropy spans.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return with_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(ENTROPY)).cast("long").alias("n_entropy"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; see :func:`build_packing_manifest`."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document chunk, with the CRC-32 of its token ids."""
    ranks = read_ranks(PACKING_VOCABULARY)
    chunks = packing.chunk_documents(
        documents, ranks, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_chunks(chunk_metadata, SEQUENCE_TOKENS)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with the multilingual vocabulary, and hash both results."""
    tokenizer = ByteBpe(spark, read_ranks(MULTILINGUAL_VOCABULARY))
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        expr(f"length(coded.ids) DIV {ID_BYTES}").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text, host and path, and flag whether it is kept.

    A document's site comes from the first page whose URL ends in the document's id. Documents with
    no matching page fall back to their source as the host and their language as the path.
    """
    model = _train_model(train_quality, spark, data_dir, "quality")
    url_doc_id = regexp_extract("url", r"^[^?#]*[^/]/(\d+)(?:\.html|/)?(?:[?#]|$)", 1)
    sites = (
        read_table(spark, data_dir, "pages")
        .select(
            "page_id",
            url_doc_id.try_cast("long").alias("doc_id"),
            *alias_columns(extract_site("url")),
        )
        .where("doc_id IS NOT NULL AND host IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(struct("page_id", "host", "path")).dropFields("page_id").alias("site")
        )
    )
    predictions = read_table(spark, data_dir, "documents").select(
        "doc_id",
        build_struct(host=col("source"), path=col("lang")).alias("origin"),
        model.log_odds("text").alias("log_odds"),
    )
    joined = predictions.join(sites, "doc_id", "left").withColumn(
        "site", coalesce("site", "origin")
    )
    scored = pool_by_site(joined.select("doc_id", "site.*", "log_odds"))
    return scored.withColumn("held_out", is_held_out())


def _train_model[Model](
    train_fn: Callable[[StagedResult], Model],
    spark: SparkSession,
    data_dir: str,
    label_column: str,
) -> Model:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    with temporary_stages():
        return train_fn(
            labelled_texts(
                read_table(spark, data_dir, "documents"), labels, label_column
            )
        )
