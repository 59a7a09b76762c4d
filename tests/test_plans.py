"""Tests for physical plan properties that determine job performance at scale."""

import re
from datetime import datetime

import pytest

from statefold.operators.merge import upsert
from statefold.plans import backlog
from statefold.plans.events import get_latest_changes
from statefold.plans.load import load_with_quarantine
from statefold.plans.state import LAST_LOAD_WINS
from statefold.queries.catalog import JOBS
from statefold.queries.dates import CATCH_UP_INTERVAL
from statefold.queries.workspace import create_event_archive, create_populated_table
from statefold.schema import LOAD_RUNS_SCHEMA
from statefold.sources.dataset import read_consumers, read_event_log
from statefold.staging import stage
from statefold.streaming.ingest import StateUpsert
from tests.compare import optimized_plan, physical_plan, measure_shuffle_bytes
from tests.samples import FEBRUARY, MARCH, frame

PAYLOAD_PARSE = "from_json(StructField(seal"


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    return lambda job: physical_plan(JOBS[job](spark, data_dir))


@pytest.mark.parametrize(
    "job", ["transform_events", "rejected_events", "quality_report", "load_change_feed"]
)
def test_scans_event_log_and_parses_payload_once(spark, data_dir, job):
    result_df = JOBS[job](spark, data_dir)
    assert physical_plan(result_df).count("consumer_events.parquet") == 1
    assert optimized_plan(result_df).count(PAYLOAD_PARSE) == 1


@pytest.mark.parametrize(
    "job", ["merge_action_counts", "masked_status_changes", "daily_volume_alerts"]
)
def test_envelope_only_jobs_prune_payload_column(plan_of, job):
    assert "event:string" not in plan_of(job)


def test_interval_filter_is_pushed_down(plan_of):
    pushed_filters = "GreaterThanOrEqual(timestamp,2023-10-31), LessThanOrEqual(timestamp,2024-08-02~)"
    assert pushed_filters in plan_of("filter_event_interval")


def test_latest_per_key_preaggregates_before_shuffle_and_parses_after(plan_of):
    after_shuffle, before_shuffle = plan_of("latest_per_key").split("Exchange")
    assert "partial_max" in before_shuffle
    assert "from_json" in after_shuffle and "from_json" not in before_shuffle


def test_merge_does_not_shuffle_target_table(spark, data_dir):
    table = create_populated_table(spark, data_dir)
    changes_df = table.align(get_latest_changes(read_event_log(spark, data_dir)))
    plan = physical_plan(upsert(table.read(), changes_df, LAST_LOAD_WINS))
    assert plan.count("Join") == 1
    assert plan.index("Bucketed: true") < plan.index("Exchange")


def test_archive_read_prunes_month_partitions(spark, data_dir):
    plan = physical_plan(
        create_event_archive(spark, data_dir).events(CATCH_UP_INTERVAL)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*event_month", plan)


def test_changes_are_shuffled_once_regardless_of_bucket_count(
    spark, new_table, data_dir
):
    with new_table(buckets=5).holding(
        get_latest_changes(read_event_log(spark, data_dir))
    ) as changes_df:
        changes_df.count()
        executed_plan = physical_plan(changes_df.select("*")).partition("Initial Plan")[
            0
        ]
    assert re.findall(r"Exchange hashpartitioning\(id#\d+, (\d+)\)", executed_plan) == [
        "5"
    ]
    assert "partial_max" in executed_plan


def test_quarantine_load_and_streaming_upsert_parse_payload_once(
    spark, new_table, data_dir, tmp_path
):
    table = new_table()
    events_df = read_event_log(spark, data_dir)
    plans = []

    def record_plan(changes, policy) -> int:
        plans.append(changes._jdf.queryExecution().analyzed().toString())
        assert physical_plan(changes.select("*")).count("InMemoryRelation") >= 2
        return 0

    table.merge = record_plan
    load_with_quarantine(table, events_df, CATCH_UP_INTERVAL, str(tmp_path / "aside"))
    StateUpsert(table, str(tmp_path / "job")).process(events_df, 0)
    assert [plan.count(PAYLOAD_PARSE) for plan in plans] == [1, 1]


def test_backlog_time_filters_are_pushed_down(spark, data_dir, monkeypatch):
    plans = []

    def stage_spy(df):
        plans.append(physical_plan(df))
        return stage(df)

    monkeypatch.setattr(backlog, "stage", stage_spy)
    runs = [(1, MARCH, [str(FEBRUARY), "2024-02-10 00:00:00"]), (2, FEBRUARY, ["bad"])]
    backlog.Backlog.check(
        read_event_log(spark, data_dir), frame(spark, runs, LOAD_RUNS_SCHEMA)
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: \[([^\]]*received_at[^\]]*)", "".join(plans)
    )
    assert "GreaterThanOrEqual(timestamp,2024-01-31)" in pushed_filters
    assert "LessThanOrEqual(timestamp,2024-02-11~)" in pushed_filters
    assert "LessThanOrEqual(received_at," in pushed_filters


def test_overlapping_runs_do_not_multiply_shuffle_size(spark, test_data):
    events_df = read_event_log(spark, str(test_data / "sf0.01"))
    runs_df = frame(
        spark,
        [(day, datetime(2025, 1, day), []) for day in range(1, 11)],
        LOAD_RUNS_SCHEMA,
    )
    changes_df = backlog.changes_by_run(events_df, backlog.run_intervals(runs_df))
    assert (
        0
        < measure_shuffle_bytes(changes_df)
        < 1.5 * measure_shuffle_bytes(events_df.repartition("id"))
    )


@pytest.mark.parametrize("job", ["fold_partial_events", "dropped_attribute_audit"])
def test_payload_tiebreaker_does_not_increase_shuffle_size(
    spark, test_data, tmp_path, job
):
    readers = {"consumer_events": read_event_log, "consumers": read_consumers}
    input_bytes = 0
    for name, read in readers.items():
        # Spread each consumer's events across many files to simulate a large event log.
        repartitioned_df = read(spark, str(test_data / "sf0.01")).repartition(12)
        repartitioned_df.write.parquet(str(tmp_path / f"{name}.parquet"))
        input_bytes += measure_shuffle_bytes(
            read(spark, str(tmp_path)).repartition("id")
        )
    assert 0 < measure_shuffle_bytes(JOBS[job](spark, str(tmp_path))) <= input_bytes
