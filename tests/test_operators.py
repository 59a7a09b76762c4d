"""Tests that compare the skew-safe operators with naive reference implementations."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    last,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from statefold.operators.components import with_component
from statefold.operators.joins import interval_join, lookup_join, with_intervals
from statefold.operators.ordered import as_of_join, exact_median, trailing_count
from statefold.operators.pairs import expand_member_pairs, find_single_edit_pairs
from statefold.operators.timeline import (
    Timeline,
    lead_scan,
    last_non_null,
    aggregate_over_key,
    row_number_scan,
    lag_scan,
    running_sum,
)
from statefold.staging import stage
from tests.compare import assert_same, physical_plan, to_tuples
from tests.samples import FEBRUARY, frame

HOUR = timedelta(hours=1)
ROWS = "key string, turn int, value int, time timestamp"


def make_skewed_rows(count: int = 1500) -> list[tuple]:
    """Generate skewed rows (about 50% hot key, 25% null key) with many ties and null values."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"key{rng.randrange(60)}"]),
            seq,
            rng.choice([None, None, rng.randrange(5)]) if seq % 500 > 200 else None,
            FEBRUARY + HOUR * rng.choice([0, rng.randrange(2000)]),
        )
        for seq in rng.sample(range(count), count)
    ]


def get_largest_partition_fraction(df) -> float:
    sizes = [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def uncoalesced_spark(spark):
    """Return a session with auto-broadcast and AQE coalescing disabled to expose partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_native_window_functions(any_spark, keys):
    df = frame(any_spark, make_skewed_rows(), ROWS)
    value = col("value")
    value_changed = ~value.eqNullSafe(col("before"))
    timeline = (
        Timeline.of(df, keys, ["turn"])
        .annotate(
            before=lag_scan("value"),
            known=last_non_null("value"),
            least=aggregate_over_key(F.min, value),
        )
        .where(value_changed)
        .annotate(
            after=lead_scan("value"), number=row_number_scan(), total=running_sum(value)
        )
    )

    window = Window.partitionBy(*keys).orderBy("turn")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        df.withColumn("before", lag(value).over(window))
        .withColumn("known", last(value, ignorenulls=True).over(preceding_window))
        .withColumn("least", F.min(value).over(Window.partitionBy(*keys)))
        .where(value_changed)
        .withColumn("after", lead(value).over(window))
        .withColumn("number", F.count("*").over(window))
        .withColumn("total", zeroifnull(F.sum(value).over(window)))
    )
    assert_same(timeline.rows(), expected_df)


def test_timeline_distributes_hot_key_across_partitions(uncoalesced_spark):
    df = frame(uncoalesced_spark, make_skewed_rows(), ROWS)
    numbered_df = (
        Timeline.of(df, ["key"], ["turn"]).annotate(number=row_number_scan()).rows()
    )
    assert get_largest_partition_fraction(numbered_df.where("number > 0")) < 0.3


def test_timeline_respects_broadcast_size_limit(large_scale_spark, monkeypatch):
    monkeypatch.setattr("statefold.operators.timeline.MAX_BROADCAST_BYTES", 150)
    df = frame(large_scale_spark, make_skewed_rows(), ROWS)
    timeline = Timeline.of(df, ["key"], ["turn"]).annotate(before=lag_scan("value"))
    native_lag = lag("value").over(Window.partitionBy("key").orderBy("turn"))
    assert timeline.has_cuts and "SortMergeJoin" in physical_plan(timeline.rows())
    assert_same(timeline.rows(), df.withColumn("before", native_lag))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(any_spark, how):
    facts_df = frame(any_spark, make_skewed_rows(), ROWS)
    labels = [("hot", 1), ("hot", 2), ("key1", 3), (None, 4), ("unused", 5)]
    lookup_df = frame(any_spark, labels, "key string, label int")
    assert_same(
        lookup_join(facts_df, stage(lookup_df), ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_hot_key_across_partitions(uncoalesced_spark):
    facts_df = frame(uncoalesced_spark, make_skewed_rows(), ROWS)
    lookup_df = stage(frame(uncoalesced_spark, [("hot", 1)], "key string, label int"))
    assert (
        get_largest_partition_fraction(lookup_join(facts_df, lookup_df, ["key"])) < 0.3
    )
    assert (
        get_largest_partition_fraction(
            lookup_join(facts_df, lookup_df, ["key"], salt_by=["turn"])
        )
        < 0.3
    )


def test_interval_join_matches_all_containing_intervals(any_spark):
    large_offset = 5_000_000
    outliers = [
        (None, -large_offset - n, None, FEBRUARY + n * large_offset * HOUR)
        for n in (-2, -1, 1, 2, 3)
    ]
    rows = make_skewed_rows(300) + outliers
    hour_ranges = [
        (0, 0),
        (0, 900),
        (850, 1999),
        (70, 60),
        (-9000, -1),
        (-large_offset, 2 * large_offset),
        (large_offset, large_offset),
    ]
    intervals = [
        (n, FEBRUARY + a * HOUR, FEBRUARY + b * HOUR)
        for n, (a, b) in enumerate(hour_ranges)
    ]
    intervals_df = frame(
        any_spark,
        [*intervals, (9, None, None)],
        "n int, start timestamp, end timestamp",
    )
    joined_df = interval_join(
        frame(any_spark, rows, ROWS), "time", intervals_df, "start", "end"
    )
    assert sorted(to_tuples(joined_df.select("turn", "n"))) == sorted(
        (seq, n)
        for _, seq, _, ts in rows
        for n, start, end in intervals
        if start <= ts <= end
    )
    nested_df = with_intervals(
        frame(any_spark, rows, ROWS), "time", intervals_df, "start", "end"
    )
    assert sorted(to_tuples(nested_df.select("turn", "intervals.n"))) == sorted(
        (seq, [n for n, start, end in intervals if start <= ts <= end])
        for _, seq, _, ts in rows
    )


def test_as_of_join_selects_latest_version_at_or_before_timestamp(any_spark):
    rows = make_skewed_rows()
    versions = {(key, ts) for key, seq, _, ts in rows if seq % 20 == 0}
    versions_df = frame(any_spark, versions, "key string, since timestamp")
    joined_df = as_of_join(
        frame(any_spark, rows, ROWS), "time", versions_df, "since", ["key"]
    )
    assert dict(to_tuples(joined_df.select("turn", "since"))) == {
        seq: max(
            (valid_from for k, valid_from in versions if k == key and valid_from <= ts),
            default=None,
        )
        for key, seq, _, ts in rows
    }


def test_trailing_count_excludes_window_start(any_spark):
    rows = make_skewed_rows()
    timestamps_by_key = defaultdict(list)
    for key, _, _, ts in rows:
        timestamps_by_key[key].append(ts)
    counts_df = trailing_count(
        frame(any_spark, rows, ROWS), ["key"], "time", 24 * HOUR, "recent"
    )
    assert set(to_tuples(counts_df)) == {
        (key, ts, sum(ts - 24 * HOUR < other_ts <= ts for other_ts in timestamps))
        for key, timestamps in timestamps_by_key.items()
        for ts in set(timestamps)
    }


def test_exact_median(any_spark):
    rows = [(key, seq % 37, value, ts) for key, seq, value, ts in make_skewed_rows()]
    medians_df = exact_median(frame(any_spark, rows, ROWS), ["key"], "turn", "median")
    assert dict(to_tuples(medians_df)) == {
        key: median(row[1] for row in rows if row[0] == key)
        for key in {row[0] for row in rows}
    }


def test_connected_components_of_chains_stars_and_cycles(any_spark):
    components = [
        range(0, 150),
        range(150, 250),
        range(250, 260),
        range(260, 261),
        range(261, 262),
    ]
    edges = [(n, n + 1) for n in range(149)] + [(200, n) for n in components[1]]
    edges += [(n, 250 + (n + 1) % 10) for n in components[2]] + [
        (260, 260),
        (261, None),
        (1, 0),
    ]
    nodes_df = any_spark.range(262).withColumn("label", col("id"))
    labelled_df = with_component(
        nodes_df, "label", frame(any_spark, edges, "a long, b long")
    )
    members_df = labelled_df.groupBy("label").agg(sort_array(collect_list("id")))
    assert sorted(ids for _, ids in to_tuples(members_df)) == list(
        map(list, components)
    )


def test_find_single_edit_pairs_matches_brute_force(spark):
    alphabet = "aé😀"
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]

    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), ["", *alphabet], (0, 1))
        return {
            text[:i] + char + text[i + num_deleted :] for i, char, num_deleted in edits
        }

    rows = [
        (label, *row) for label, row in enumerate([(0, t) for t in texts] + [(1, "aa")])
    ]
    df = frame(spark, rows, "label int, block int, text string")
    pairs_df = find_single_edit_pairs(df, "label", "text", within=["block"])
    assert sorted(to_tuples(pairs_df.select("text_a", "text_b"))) == sorted(
        (a, b) for a, b in combinations(texts, 2) if b in generate_single_edits(a)
    )


def test_expand_member_pairs_emits_each_pair_once(spark):
    sizes = {"large": 150, "small": 3, "unlinked": 2}
    labels = {
        group: [f"{group}{n}" for n in range(size)] for group, size in sizes.items()
    }
    members = [
        (group, sizes[group], label) for group in sizes for label in labels[group]
    ]
    group_pairs = [("large", 150, "large", 150), ("small", 3, "large", 150)]
    pairs_df = expand_member_pairs(
        frame(
            spark,
            group_pairs,
            "group_a string, size_a long, group_b string, size_b long",
        ),
        frame(spark, members, "group string, size long, label string"),
        "label",
    )
    expected = [
        *combinations(labels["large"], 2),
        *product(labels["small"], labels["large"]),
    ]
    actual = to_tuples(pairs_df.select("label_a", "label_b"))
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_expand_member_pairs_distributes_large_group_across_partitions(spark):
    size = 2000
    group_pairs_df = frame(
        spark, [(0, size) * 2], "group_a int, size_a int, group_b int, size_b int"
    )
    members_df = spark.range(size).withColumns({"group": lit(0), "size": lit(size)})
    partition_counts_df = (
        expand_member_pairs(group_pairs_df, members_df, "id")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == size * (size - 1) // 2
    assert max(counts) < sum(counts) / 2
