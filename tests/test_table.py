"""Tests for consumer table and event archive storage."""

import os
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from statefold.interval import Interval
from statefold.operators.merge import UpdateRule
from statefold.plans.archive import EventArchive
from statefold.plans.events import get_latest_changes
from statefold.plans.state import LAST_LOAD_WINS, LATEST_EVENT_WINS
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources import versions
from statefold.sources.json_lines import read_json_events
from statefold.sources.outputs import publish
from statefold.sources.table import SHARD_COLUMN, StateTable, choose_bucket_count
from tests.compare import to_records, to_tuples
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_consumer,
    make_consumer_df,
    make_event,
    make_event_df,
    to_json_line,
)

ROWS = [
    make_consumer("c1", created_at_year=2021, name1="", name2=None, phone=" 5 "),
    make_consumer("c2", created_at_year=2022, updated_at=JUNE.replace(microsecond=1)),
]


@pytest.fixture
def table(spark, new_table) -> StateTable:
    populated_table = new_table()
    populated_table.overwrite(make_consumer_df(spark, *ROWS))
    return populated_table


def disable_consumers(table: StateTable, *ids: str, policy=LAST_LOAD_WINS) -> int:
    events_df = make_event_df(table.spark, *[make_event(id, "Disabled") for id in ids])
    return table.merge(table.align(get_latest_changes(events_df)), policy)


def get_statuses(table: StateTable) -> list[tuple]:
    return to_tuples(
        table.spark.table(table.name).select("id", "status", "created_at_year")
    )


def reopen_table(table: StateTable, **options) -> StateTable:
    return StateTable.open(table.spark, table.name, table.location, **options)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_rows_round_trip_through_write_and_reopen(spark, new_table, file_format):
    table = new_table(file_format=file_format)
    assert table.read().schema == CONSUMER_SCHEMA.toNullable()
    assert table.read().isEmpty()

    table.overwrite(make_consumer_df(spark, *ROWS))
    reopened = reopen_table(table, buckets=5)
    assert to_records(reopened.read()) == ROWS
    assert reopened.buckets == table.buckets
    assert all(file.endswith(file_format) for file in reopened.read().inputFiles())


@pytest.mark.parametrize(
    "lossy",
    [
        {"closed_at": datetime(1969, 12, 31, 23, 59, 59, 500_000)},
        {"date_of_birth": date(1582, 10, 10)},
    ],
)
def test_orc_write_rejects_dates_and_timestamps_that_do_not_round_trip(
    spark, new_table, lossy
):
    table = new_table(file_format="orc")
    with pytest.raises(PySparkException, match="ORC cannot store"):
        table.overwrite(make_consumer_df(spark, make_consumer("c1", **lossy)))
    assert table.read().isEmpty()


def test_merge_rewrites_only_affected_partitions(table):
    unaffected_files = [file for file in table.read().inputFiles() if "=2021/" in file]
    assert disable_consumers(table, "c2", "c3") == 1
    assert (
        [file for file in table.read().inputFiles() if "=2021/" in file]
        == unaffected_files
        != []
    )
    assert get_statuses(table) == [
        ("c1", "enabled", 2021),
        ("c2", "disabled", 2022),
        ("c3", "disabled", 2024),
    ]


def test_merge_rewrites_only_affected_shards(spark, new_table):
    table = new_table(buckets=16)
    ids = [f"c{i}" for i in range(200)]
    table.overwrite(make_consumer_df(spark, *map(make_consumer, ids)))
    files_before = set(table.read().inputFiles())
    disable_consumers(table, *ids[:5])

    updated_df = spark.table(table.name).where("status = 'disabled'")
    assert (updated_df.count(), table.read().count(), len(files_before)) == (5, 200, 16)
    assert (
        len(files_before - set(table.read().inputFiles()))
        == updated_df.select(SHARD_COLUMN).distinct().count()
    )


def test_noop_merge_does_not_create_new_version(spark, table):
    disable_consumers(table, "c1")
    version = table.files.current()
    disable_consumers(table, "c1")
    stale_changes_df = get_latest_changes(
        make_event_df(spark, make_event("c1", "Updated", JUNE))
    )
    table.merge(stale_changes_df, LATEST_EVENT_WINS)
    assert table.files.current() == version

    assert disable_consumers(table, "c1", "c2") == 0
    assert get_statuses(table) == [("c1", "disabled", 2021), ("c2", "disabled", 2022)]


def test_merges_through_two_handles_do_not_lose_updates(spark, table):
    other_handle = StateTable.open(spark, f"{table.name}_other", table.location)
    disable_consumers(table, "c1")
    disable_consumers(other_handle, "c2")
    for handle in (table, other_handle):
        assert to_tuples(handle.read().select("status")) == [("disabled",)] * 2


def test_merge_raises_on_concurrent_write(spark, table, monkeypatch):
    other_handle = StateTable.open(spark, f"{table.name}_other", table.location)

    def write_with_concurrent_merge(df, folder: str) -> None:
        StateTable.write_files(table, df, folder)
        disable_consumers(other_handle, "c2")

    monkeypatch.setattr(table, "write_files", write_with_concurrent_merge)
    with pytest.raises(versions.ConcurrentWriteError):
        disable_consumers(table, "c1")
    assert to_tuples(table.read().select("id", "status")) == [
        ("c1", "enabled"),
        ("c2", "disabled"),
    ]


def test_truncated_rows_do_not_reappear_after_merge(table):
    table.truncate()
    assert get_statuses(table) == []
    disable_consumers(table, "c2")
    assert get_statuses(reopen_table(table)) == [("c2", "disabled", 2024)]


def test_superseded_files_and_version_folders_are_cleaned_up(spark, table, tmp_path):
    for reason in ("Disabled", "Enabled", "Updated"):
        table.merge(
            get_latest_changes(make_event_df(spark, make_event("c2", reason))),
            LAST_LOAD_WINS,
        )
        assert (
            len(list(tmp_path.rglob("*.parquet")))
            == len(list(tmp_path.rglob("version-*")))
            == 2
        )
    table.truncate()
    assert not list(tmp_path.rglob("*.parquet"))


def test_task_failure_leaves_table_unchanged(table):
    failing_policy = replace(
        LAST_LOAD_WINS, guard="assert_true(change.id <> 'c2', 'lost task') IS NULL"
    )
    with pytest.raises(PySparkException, match="lost task"):
        disable_consumers(table, "c1", "c2", policy=failing_policy)
    assert to_records(reopen_table(table).read()) == ROWS


def test_uncommitted_files_from_interrupted_write_are_not_visible(
    table, tmp_path, monkeypatch
):
    def write_then_fail(df, folder: str) -> None:
        StateTable.write_files(table, df, folder)
        raise InterruptedError

    ids = [f"c{i}" for i in range(1, 10)]
    other_handle = reopen_table(table)
    monkeypatch.setattr(table, "write_files", write_then_fail)
    with pytest.raises(InterruptedError):
        disable_consumers(table, *ids, *[f"never-{id}" for id in ids])
    assert list(tmp_path.rglob("version-00000002-*/*/*/*.parquet"))
    assert to_records(other_handle.read()) == ROWS

    disable_consumers(other_handle, *ids)
    assert [row[:2] for row in get_statuses(table)] == [(id, "disabled") for id in ids]


def test_open_syncs_catalog_with_current_version(table):
    table.files.switch(table.files.current(), lambda folder: None, keep_others=False)
    assert len(get_statuses(table)) == 2
    assert get_statuses(reopen_table(table)) == []


def test_open_does_not_alter_up_to_date_catalog(table, monkeypatch):
    alter_clauses = []
    monkeypatch.setattr(
        StateTable, "_alter", lambda _, clause: alter_clauses.append(clause)
    )
    assert to_records(reopen_table(table).read()) == ROWS
    assert alter_clauses == []


def test_open_repairs_partially_updated_catalog(table, monkeypatch):
    def alter_or_fail(clause: str) -> None:
        if "=2022" in clause:
            raise InterruptedError
        StateTable._alter(table, clause)

    monkeypatch.setattr(table, "_alter", alter_or_fail)
    with pytest.raises(InterruptedError):
        disable_consumers(table, "c1", "c2")
    assert get_statuses(reopen_table(table)) == [
        ("c1", "disabled", 2021),
        ("c2", "disabled", 2022),
    ]


def test_superseded_files_from_previous_runs_are_listed_but_not_deleted(
    spark, table, tmp_path, monkeypatch
):
    for reason in ("Disabled", "Enabled"):
        monkeypatch.setattr(versions, "_own_folders", set())
        table.merge(
            get_latest_changes(make_event_df(spark, make_event("c2", reason))),
            LAST_LOAD_WINS,
        )
    superseded = [
        Path(folder.removeprefix("file:")) for folder in table.files.superseded()
    ]
    assert [len(list(folder.rglob("*.parquet"))) for folder in superseded] == [1, 1]

    def ignore_superseded(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(folder, name) in superseded]

    shutil.copytree(tmp_path / table.name, tmp_path / "copy", ignore=ignore_superseded)
    table_copy = StateTable.open(spark, f"{table.name}_copy", str(tmp_path / "copy"))
    assert to_records(table_copy.read()) == to_records(table.read())


def test_publish_rejects_folder_with_existing_export(spark, tmp_path):
    output_dir = str(tmp_path / "list")
    publish(spark.range(2), output_dir)
    with pytest.raises(FileExistsError, match="folder of its own"):
        publish(spark.range(1), output_dir)
    assert to_tuples(spark.read.parquet(output_dir)) == [(0,), (1,)]


def test_location_supports_relative_paths_and_special_characters(spark, tmp_path):
    table_dir = tmp_path / "the shop's table"
    table = StateTable.open(
        spark, "relative_consumers", os.path.relpath(table_dir), buckets=1
    )
    table.overwrite(make_consumer_df(spark, *ROWS))
    assert to_records(table.read()) == ROWS
    assert (
        to_records(StateTable.open(spark, table.name, f"{table_dir}/").read()) == ROWS
    )


def test_rejects_invalid_policy_location_and_format(spark, new_table, tmp_path):
    table = new_table()
    partition_update_policy = replace(
        LAST_LOAD_WINS, rules=(UpdateRule("move", "true", ("created_at_year",)),)
    )
    with pytest.raises(ValueError, match="keep created_at_year"):
        disable_consumers(table, "c1", policy=partition_update_policy)
    with pytest.raises(ValueError, match="already has a table"):
        StateTable.open(spark, table.name, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="format"):
        new_table(file_format="csv")


def test_bucket_count_scales_with_table_size(spark):
    assert choose_bucket_count(spark) == spark.sparkContext.defaultParallelism
    assert choose_bucket_count(spark, 10 * 1024**4) == 20_480
    assert choose_bucket_count(spark, 100 * 1024**4) == 100_000


def test_archive_is_idempotent_per_delivery_and_quarantines_corrupt_lines(
    spark, tmp_path
):
    events = [
        make_event("c1", "Enabled", time) for time in (JUNE, FEBRUARY, FEBRUARY, MARCH)
    ]
    # The last line is intentionally corrupt.
    (tmp_path / "day.json").write_text(
        "\n".join([*map(to_json_line, events), "{}", '{"cut'])
    )
    archive = EventArchive(spark, str(tmp_path / "archive"))
    for delivery in ("monday", "monday", "tuesday"):
        archive.add(read_json_events(spark, str(tmp_path / "day.json")), delivery)

    assert archive.events().count() == 10
    assert archive.events(Interval(FEBRUARY, MARCH)).count() == 6
    assert to_tuples(archive.corrupt_lines()) == [
        ("monday", '{"cut'),
        ("tuesday", '{"cut'),
    ]
