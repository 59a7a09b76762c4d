"""Test the toxicity and quality classifiers: held-out accuracy and partial pooling by site."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from statefold.functions.values import alias_columns
from statefold.llm.quality import pool_by_site, extract_site, train_quality
from statefold.llm.queries import score_quality, score_toxicity
from statefold.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from statefold.llm.training import labelled_texts
from tests.compare import assert_same, index_by_key, to_records, to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    store,
    with_clashing_columns,
)
from tests.samples import frame

LABEL_SCHEMA = "doc_id long, toxic int"
EVIDENCE_SCHEMA = "doc_id long, host string, path string, log_odds double"
# A made-up insult that marks a test document as toxic.
TOXIC_MARKER = " you zorgwump "


def make_labelled_documents(spark, count: int = 100):
    rng = Random(12)
    texts = [
        generate_prose(rng, 60) + TOXIC_MARKER * 3 * (n % 4 == 0) for n in range(count)
    ]
    return documents(spark, texts), [(n, int(n % 4 == 0)) for n in range(count)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def compute_held_out_recalls(
    scored_df, prediction_col: str, data_dir: str, label_col: str
) -> list[float]:
    """Return the recall on held-out documents for classes 0 and 1."""
    rows_by_id = index_by_key(scored_df, "doc_id")
    hits = ([], [])
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        if is_held_out(row["doc_id"]):
            hits[row[label_col]].append(
                rows_by_id[row["doc_id"]][prediction_col] == row[label_col]
            )
    return list(map(np.mean, hits))


def test_toxicity_recall_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    clean_recall, toxic_recall = compute_held_out_recalls(
        score_toxicity(spark, data_dir), "predicted", data_dir, "toxic"
    )
    assert clean_recall > 0.99 and toxic_recall > 0.93


def test_quality_recall_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    poor_recall, good_recall = compute_held_out_recalls(
        score_quality(spark, data_dir), "kept", data_dir, "quality"
    )
    assert good_recall > 0.99 and poor_recall > 0.93


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs_df, labels = make_labelled_documents(spark)
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    data_dirs = [
        store(
            tmp_path_factory.mktemp("set"),
            documents=docs_df,
            labels=frame(spark, label_rows, LABEL_SCHEMA),
        )
        for label_rows in (labels, flipped_labels)
    ]
    assert_same(*[score_toxicity(spark, data_dir) for data_dir in data_dirs])


def test_scores_edge_case_and_long_texts_without_truncation(large_scale_spark):
    docs_df, labels = make_labelled_documents(large_scale_spark)
    examples = labelled_texts(
        docs_df, frame(large_scale_spark, labels, LABEL_SCHEMA), "toxic"
    )
    model = train_toxicity(examples)
    long_text = " " * 2_500_000
    edge_case_df = with_clashing_columns(
        documents(large_scale_spark, [*EDGE_CASE_TEXTS, long_text] * 2)
    )
    toxic_df = with_clashing_columns(
        documents(large_scale_spark, [TOXIC_MARKER.upper(), long_text + TOXIC_MARKER])
    )

    scores = dict(
        to_tuples(
            with_toxicity(edge_case_df.union(toxic_df), model).select("text", "score")
        )
    )
    assert 0 < scores[None] == scores[""] < 0.5 < scores[TOXIC_MARKER.upper()] <= 1
    assert scores[long_text] < scores[long_text + TOXIC_MARKER]
    assert_same(
        drop_toxic(edge_case_df.union(toxic_df.where("doc_id = 0")), model),
        edge_case_df,
    )
    log_odds = dict(
        to_tuples(edge_case_df.select("text", train_quality(examples).log_odds("text")))
    )
    assert log_odds[None] == log_odds[""] and all(map(math.isfinite, log_odds.values()))


def test_examples_are_capped_and_exclude_invalid_or_conflicting_labels(spark):
    docs_df = frame(
        spark,
        [*enumerate(["a", None, "c", "d", "e"]), (0, "b"), (None, "f")],
        DOCUMENT_SCHEMA,
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    tables = with_clashing_columns(docs_df), with_clashing_columns(
        frame(spark, labels, LABEL_SCHEMA)
    )
    assert sorted(to_tuples(labelled_texts(*tables, "toxic").frame)) == [
        (0.0, b""),
        (1.0, b"b"),
    ]
    assert labelled_texts(*tables, "toxic", max_examples=1).row_count == 1


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]], ids=["none", "one class"])
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    examples = labelled_texts(docs_df, frame(spark, labels, LABEL_SCHEMA), "toxic")
    model = train_toxicity(examples)
    [(score,)] = to_tuples(with_toxicity(docs_df, model).select("score").distinct())
    assert score == pytest.approx(0.1 / (len(labels) + 1))
    assert train_quality(examples).intercept == pytest.approx(
        math.log(0.9 / (len(labels) + 0.1))
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_site_prior_ranks_ambiguous_texts_and_downweights_sparse_sites(any_spark):
    rng, rows = Random(13), []
    for host in range(40):
        for path in "abc":
            rate = (0.2, 0.75)[host % 2] + 0.2 * (path == "a")
            rows += [
                (f"h{host}", path, 6.0 if rng.random() < rate else -6.0)
                for _ in range(40)
            ]
    rows += [("sparse", "a", 6.0)]
    ambiguous_doc_sites = [
        ("h1", "a"),
        ("sparse", "a"),
        ("new", "a"),
        ("h0", "a"),
        ("h0", "b"),
        (None, "a"),
    ]
    rows = [(*site, 0.0) for site in ambiguous_doc_sites] + [("h0", "b", 6.0)] + rows
    evidence_df = frame(
        any_spark, [(n, *row) for n, row in enumerate(rows)], EVIDENCE_SCHEMA
    )

    rows_by_id = index_by_key(
        pool_by_site(with_clashing_columns(evidence_df)), "doc_id"
    )
    good, sparse, unseen, better_path, poor, no_host, confident = (
        rows_by_id[n]["score"] for n in range(7)
    )
    assert good > sparse > unseen > better_path > poor
    assert unseen == pytest.approx(0.5) and no_host == pytest.approx(0.5)
    assert confident > 0.95


def test_shrinkage_matches_manual_anova(spark):
    rng = np.random.default_rng(14)
    shape = num_hosts, num_paths, docs_per_path = 6, 4, 5
    effects = [
        rng.uniform(0.01, 0.3, dims)
        for dims in ((num_hosts, 1, 1), (num_hosts, num_paths, 1), shape)
    ]
    scores = sum(effects)
    rows = [
        (n, f"h{index[0]}", f"p{index[1]}", math.log(score / (1 - score)))
        for n, (index, score) in enumerate(np.ndenumerate(scores))
    ]

    within_var = scores.var(2, ddof=1).mean()
    path_mean_var = scores.mean(2).var(1, ddof=1).mean()
    path_strength = within_var / (path_mean_var - within_var / docs_per_path)
    host_strength = within_var / (
        scores.mean((1, 2)).var(ddof=1) - path_mean_var / num_paths
    )
    rate = scores.mean()
    for strength, axes, count in (
        (host_strength, (1, 2), num_paths * docs_per_path),
        (path_strength, 2, docs_per_path),
    ):
        weight = max(strength, 1)
        leave_one_out_sum = scores.sum(axes, keepdims=True) - scores
        rate = (weight * rate + leave_one_out_sum) / (weight + count - 1)

    actual = sorted(
        to_tuples(
            pool_by_site(frame(spark, rows, EVIDENCE_SCHEMA)).select(
                "doc_id", "path_rate"
            )
        )
    )
    assert [path_rate for _, path_rate in actual] == pytest.approx(rate.ravel())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None,) * 4] * 2,
        [(1, "h", None, 1e9), (1, "h", "", 1e9), (2, "i", "", -1e9)],
    ],
    ids=["empty", "null", "certain"],
)
def test_pooling_returns_one_probability_per_row_for_edge_cases(spark, rows):
    scores = [
        row["score"]
        for row in to_records(pool_by_site(frame(spark, rows, EVIDENCE_SCHEMA)))
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_nan_log_odds_are_treated_as_zero(spark):
    def pool_with(log_odds: float):
        rows = [
            (1, "h", "a", log_odds),
            (2, "h", "a", 3.0),
            (3, "i", "a", -3.0),
            (4, "i", "b", 1.0),
        ]
        return pool_by_site(frame(spark, rows, EVIDENCE_SCHEMA))

    assert_same(pool_with(math.nan), pool_with(0.0))


def test_extract_site_parses_host_and_path(spark):
    expected_sites = {
        "https://user@WWW.Example.com:8080/de/a/1.html?x=/y/": ("example.com", "/de/"),
        "http://blog.example.org/page#/top/": ("blog.example.org", ""),
        "no url": (None, None),
        None: (None, None),
    }
    actual_df = frame(spark, zip(expected_sites), "url string").select(
        "url", *alias_columns(extract_site("url"))
    )
    assert {
        url: (host, path) for url, host, path in to_tuples(actual_df)
    } == expected_sites
