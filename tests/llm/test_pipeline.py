"""End-to-end pipeline tests on a synthetic corpus: each stage drops only the rows it targets."""

from random import Random

import pytest

from corpus_pipeline import STAGES, run
from statefold.llm.secret_scan import REDACTED
from statefold.staging import stage
from tests.compare import index_by_key, to_tuples
from tests.llm.corpus import generate_prose, store, with_clashing_columns
from tests.samples import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"
# The insult and the password are synthetic test values.
INSULT = " you zorgwump" * 3
PASSWORD = "hunter2hunter2"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = Random(15)
    texts = {n: generate_prose(rng, 80) + INSULT * (n >= 60) for n in range(81)}
    texts |= {
        100: texts[1],
        101: texts[2].upper(),
        102: f"{generate_prose(rng, 50)} password={PASSWORD}",
    }
    texts |= {
        103: None,
        104: "",
        105: generate_prose(rng, 200_000),
        None: generate_prose(rng, 30),
    }
    rows = [
        (n, text, None, "web", text and len(text) or 0) for n, text in texts.items()
    ]
    return store(
        tmp_path_factory.mktemp("planted"),
        documents=with_clashing_columns(
            frame(spark, [*rows, rows[3]], DOCUMENT_SCHEMA)
        ),
        labels=frame(spark, [(n, int(n >= 60)) for n in range(80)], LABEL_SCHEMA),
    )


def test_each_stage_affects_only_targeted_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    dropped_ids_by_stage = {
        "toxicity": set(range(60, 81)),
        "exact_dedup": {1, 103},
        "simhash_near_dedup": {101},
    }
    for name, transform in STAGES:
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, planted)).frame
        input_ids, output_ids = (
            {n for (n,) in to_tuples(df.select("doc_id"))} for df in (input_df, docs_df)
        )
        assert output_ids == input_ids - dropped_ids_by_stage.get(name, set())
        assert name == "packing" or docs_df.schema == input_df.schema

    redacted = index_by_key(input_df, "doc_id")[102]
    assert redacted["text"].endswith(f"password={REDACTED}")
    assert redacted["n_chars"] == len(redacted["text"])
    assert to_tuples(run(spark, planted)) == to_tuples(docs_df)


def test_empty_input_returns_no_chunks(spark, tmp_path):
    data_dir = store(
        tmp_path,
        documents=frame(spark, [], DOCUMENT_SCHEMA),
        labels=frame(spark, [], LABEL_SCHEMA),
    )
    assert run(spark, data_dir).collect() == []
