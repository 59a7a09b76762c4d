"""End-to-end load tests for the library and the CLI. The invalid events are synthetic."""

import uuid
from datetime import timedelta

import pytest

from statefold.cli import main
from statefold.interval import ArgumentError, Interval
from statefold.plans.backlog import Backlog
from statefold.plans.load import (
    CheckFailure,
    QualityError,
    load,
    load_with_quarantine,
    repair_statuses,
    try_load,
)
from statefold.queries.catalog import JOBS
from statefold.schema import LOAD_RUNS_SCHEMA
from statefold.sources.existing import open_existing_table
from statefold.sources.outputs import append_missing_rows
from statefold.sources.table import StateTable
from tests.compare import (
    assert_same,
    measure_action_shuffle_bytes,
    index_by_key,
    to_records,
    to_tuples,
)
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_consumer,
    make_consumer_df,
    make_event,
    make_event_df,
    frame,
    to_json_line,
    write_dataset,
)

INTERVAL = Interval(FEBRUARY, MARCH)
DAY = timedelta(days=1)


@pytest.fixture
def table(spark, new_table):
    seeded_table = new_table()
    seeded_table.overwrite(make_consumer_df(spark, make_consumer("c1")))
    return seeded_table


def get_status_by_id(df) -> dict[str, str]:
    return dict(to_tuples(df.select("id", "status")))


def test_load_previews_stage_counts_and_is_idempotent(spark, table, capsys):
    events_df = make_event_df(
        spark,
        make_event("c1", "Enabled"),
        make_event("c1", "Disabled", MARCH),
        make_event("c2", "Enabled"),
        make_event("c3", "Viewed"),
        make_event("c4", "Enabled", JUNE),
    )
    load(table, events_df, INTERVAL, preview=True)
    headings = [
        line for line in capsys.readouterr().out.splitlines() if line.endswith(" rows")
    ]
    assert headings == [
        "Table before: 1 rows",
        "Events: 4 rows",
        "Changes: 3 rows",
        "Table after: 2 rows",
    ]
    assert get_status_by_id(table.read()) == {"c1": "disabled", "c2": "enabled"}

    first_load_rows = to_records(table.read())
    report = load(table, events_df, INTERVAL)
    assert (report.rows_before, report.rows_after, report.failure) == (2, 2, None)
    assert to_records(table.read()) == first_load_rows


def test_single_invalid_event_fails_entire_batch(spark, table):
    events_df = make_event_df(
        spark, make_event("c1", "Disabled"), make_event("c2", "Enabled", email="bad")
    )
    with pytest.raises(QualityError, match="accuracy check on email") as exc_info:
        load(table, events_df, INTERVAL)
    assert exc_info.value.report.failure == CheckFailure(
        "changes", "accuracy", "email", 1
    )
    assert to_records(table.read()) == [make_consumer("c1")]


def test_load_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, table, monkeypatch
):
    original_merge = StateTable.merge

    def merge_after_executor_loss(*args) -> int:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_merge(*args)

    monkeypatch.setattr(StateTable, "merge", merge_after_executor_loss)
    load(
        table,
        make_event_df(spark, make_event("c1", "Disabled"), make_event("c2", "Enabled")),
        INTERVAL,
    )
    assert get_status_by_id(table.read()) == {"c1": "disabled", "c2": "enabled"}


def test_post_load_row_count_is_read_from_table(spark, table, monkeypatch):
    monkeypatch.setattr(table, "merge", lambda changes, policy: 1)
    assert (
        load(
            table, make_event_df(spark, make_event("c2", "Enabled")), INTERVAL
        ).rows_after
        == 1
    )


def test_optional_timeliness_and_schema_checks_block_load(spark, table):
    events_df = make_event_df(
        spark, make_event("c1", "Disabled"), make_event("c2", "Enabled", email="a@b")
    )
    stale_report = try_load(table, events_df, INTERVAL, max_age=MARCH - FEBRUARY)
    assert stale_report.failure == CheckFailure(
        "changes", "timeliness", "updated_at", 1
    )
    strict_report = try_load(table, events_df, INTERVAL, max_age=30 * DAY, strict=True)
    assert strict_report.failure == CheckFailure("merged rows", "schema", "phone", 1)
    assert to_records(table.read()) == [make_consumer("c1")]


def test_load_with_quarantine_applies_earlier_valid_event_and_is_idempotent(
    spark, table, tmp_path
):
    invalid_event = make_event("c1", "Updated", MARCH, email="bad")
    events_df = make_event_df(
        spark, make_event("c1", "Disabled"), invalid_event, invalid_event
    )
    for _ in range(2):
        _, quarantine_df = load_with_quarantine(
            table, events_df, INTERVAL, str(tmp_path / "aside")
        )
        assert (
            to_records(quarantine_df) == [invalid_event | {"faults": "bad_email"}] * 2
        )
        assert get_status_by_id(table.read()) == {"c1": "disabled"}


def test_initial_quarantine_write_avoids_shuffle(spark, tmp_path):
    invalid_events = [make_event(None, None)] * 2 + [
        make_event("", "Enabled") | {"event": None, "timestamp": None}
    ]
    path = str(tmp_path / "aside")
    invalid_df = make_event_df(spark, *invalid_events)
    assert (
        measure_action_shuffle_bytes(
            spark, lambda: append_missing_rows(invalid_df, path)
        )
        == 0
    )
    assert_same(spark.read.parquet(path), invalid_df)

    extra_duplicate_df = make_event_df(spark, *invalid_events, invalid_events[0])
    assert_same(append_missing_rows(extra_duplicate_df, path), extra_duplicate_df)
    assert append_missing_rows(make_event_df(spark), f"{path}-empty").isEmpty()
    assert_same(append_missing_rows(invalid_df, f"{path}-empty"), invalid_df)


def test_repair_statuses_applies_masked_change(spark, table):
    events_df = make_event_df(
        spark, make_event("c1", "Updated"), make_event("c1", "Viewed", MARCH)
    )
    repair_statuses(table, events_df, INTERVAL)
    assert get_status_by_id(table.read()) == {"c1": "closed"}


def test_backlog_merge_matches_sequential_loads(spark, table, new_table):
    events = [
        make_event("c1", "Updated", JUNE, phone="1"),
        make_event("c1", "Disabled", FEBRUARY, agent="a"),
        make_event("c2", "Enabled", JUNE, phone="2") | {"received_at": MARCH + DAY},
        make_event("c2", "Updated", FEBRUARY, phone="3"),
        make_event("c3", "Enabled", MARCH, email="bad"),
    ]
    runs = [
        (7, FEBRUARY, []),
        (3, MARCH, [str(FEBRUARY)]),
        (4, MARCH, ["yesterday"]),
        (1, MARCH + DAY, [str(JUNE), str(JUNE)]),
    ]
    backlog = Backlog.check(
        make_event_df(spark, *events), frame(spark, runs, LOAD_RUNS_SCHEMA)
    )
    run_log = index_by_key(backlog.run_log(table.read()), "run_id")
    backlog_table = new_table()
    backlog_table.overwrite(table.read())
    backlog.merge_into(backlog_table)

    for run_id, started_at, args in runs:
        try:
            interval = Interval.from_arguments(args, started_at)
        except ArgumentError:
            assert run_log[run_id]["outcome"] == "bad_arguments"
            continue
        received_events = [row for row in events if row["received_at"] <= started_at]
        report = try_load(table, make_event_df(spark, *received_events), interval)
        assert run_log[run_id]["outcome"] == ("failed" if report.failure else "loaded")
        for metric in ("rows_before", "event_count", "change_count", "rows_after"):
            assert run_log[run_id][metric] == getattr(report, metric)
    assert to_records(backlog_table.read()) == to_records(table.read())


@pytest.fixture
def table_name() -> str:
    return f"consumers_{uuid.uuid4().hex}"


@pytest.fixture
def command(spark, table_name, tmp_path):
    """Return a CLI runner for a new table. Its input events are valid except for one in March."""
    events = [
        make_event("c1", "Enabled", JUNE),
        make_event("c1", "Disabled", FEBRUARY),
        make_event("c2", "Enabled", MARCH),
        make_event("c3", None, MARCH),
    ]
    events_dir = tmp_path / "events"
    events_dir.mkdir()
    (events_dir / "first.json").write_text("\n".join(map(to_json_line, events)))

    def run_command(name: str, *args) -> int:
        reads_files = name in ("load", "follow") and "--archive" not in args
        source_args = ["--events", events_dir] if reads_files else []
        target_args = ["--table", table_name, "--location", tmp_path / "table"]
        return main([str(arg) for arg in (name, *target_args, *source_args, *args)])

    return run_command


def test_cli_loads_and_truncates(spark, command, table_name, capsys):
    assert command("load", JUNE, FEBRUARY) == 0
    assert "went from 0 to 1 rows" in capsys.readouterr().out
    assert command("load", "--newest-wins", "--no-preview", JUNE, JUNE) == 0
    assert "|" not in capsys.readouterr().out
    assert get_status_by_id(spark.table(table_name)) == {"c1": "disabled"}
    assert command("truncate") == 0
    assert spark.table(table_name).isEmpty()
    assert command("superseded") == 0
    assert capsys.readouterr().out == ""


def test_cli_derives_new_table_bucket_count_from_input_size(
    command, tmp_path, monkeypatch
):
    input_bytes = (tmp_path / "events" / "first.json").stat().st_size
    monkeypatch.setattr("statefold.sources.table._BUCKET_BYTES", input_bytes / 4.5)
    assert command("load", "--no-preview", JUNE, JUNE) == 0
    assert (tmp_path / "table" / "parquet-5-buckets").exists()


def test_cli_loads_and_truncates_existing_table(spark, table_name, tmp_path, capsys):
    consumers_df = make_consumer_df(
        spark,
        *map(make_consumer, ("c1", "c2")),
        make_consumer("c3", created_at_year=2020),
    )
    writer = consumers_df.select(sorted(consumers_df.columns)).write.partitionBy(
        "created_at_year"
    )
    writer.saveAsTable(table_name, "orc", path=str(tmp_path / "owned"))
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (team = 'mail')")
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table_name}").first()

    half_second = timedelta(seconds=0.5)
    event_times = {
        "c1": FEBRUARY,
        "c2": MARCH + half_second,
        "c4": FEBRUARY + half_second,
        "c5": MARCH + 2 * half_second,
    }
    events = [make_event(id, "Disabled", ts) for id, ts in event_times.items()]
    data_dir = write_dataset(tmp_path, consumer_events=events)
    source_args = [
        "--log",
        f"{data_dir}/consumer_events.parquet",
        f"{FEBRUARY}.000001",
        f"{MARCH}.5",
    ]
    assert main(["load", "--no-preview", "--table", table_name, *source_args]) == 0
    assert "went from 3 to 4 rows" in capsys.readouterr().out
    expected = {"c1": "enabled", "c2": "disabled", "c3": "enabled", "c4": "disabled"}
    assert get_status_by_id(spark.table(table_name)) == expected

    assert main(["truncate", "--table", table_name]) == 0
    assert spark.table(table_name).isEmpty()
    assert spark.sql(f"SHOW CREATE TABLE {table_name}").first() == original_ddl


def test_open_existing_table_rejects_incompatible_partitioning(spark, table_name):
    make_consumer_df(spark, make_consumer("c1")).write.partitionBy(
        "status"
    ).saveAsTable(table_name)
    with pytest.raises(ValueError, match="created_at_year"):
        open_existing_table(spark, table_name)


def test_cli_reports_failed_quality_check(spark, command, table_name, tmp_path, capsys):
    assert command("load", "--no-preview") == 1
    assert "completeness check on reason" in capsys.readouterr().err
    assert spark.table(table_name).isEmpty()
    for _ in range(2):
        assert command("load", "--no-preview", "--quarantine", tmp_path / "aside") == 0
        assert get_status_by_id(spark.table(table_name)) == {
            "c1": "disabled",
            "c2": "enabled",
        }
        assert to_tuples(spark.read.parquet(str(tmp_path / "aside")).select("id")) == [
            ("c3",)
        ]


def test_cli_follow_ingests_new_files_incrementally(
    spark, command, table_name, tmp_path
):
    assert command("follow", "--progress", tmp_path / "job") == 0
    assert get_status_by_id(spark.table(table_name)) == {
        "c1": "disabled",
        "c2": "enabled",
    }

    lines = [
        to_json_line(make_event(id, "Updated", FEBRUARY + DAY)) for id in ("c1", "c2")
    ]
    (tmp_path / "events" / "second.json").write_text(
        "\n".join([*lines, "made-up corrupt line"])
    )
    assert command("follow", "--progress", tmp_path / "job") == 0
    assert get_status_by_id(spark.table(table_name)) == {
        "c1": "closed",
        "c2": "enabled",
    }
    rejected_df = spark.read.parquet(str(tmp_path / "job" / "rejected"))
    assert to_tuples(rejected_df.select("id", "event")) == [
        ("c3", "{}"),
        (None, "made-up corrupt line"),
    ]


def test_cli_loads_from_archive(spark, command, table_name, tmp_path):
    archive_args = ["--archive", str(tmp_path / "archive")]
    with pytest.raises(FileNotFoundError, match="no archive"):
        command("load", *archive_args)

    assert (
        main(
            [
                "archive",
                *archive_args,
                "--events",
                str(tmp_path / "events"),
                "--delivery",
                "1",
            ]
        )
        == 0
    )
    assert command("load", *archive_args, JUNE, JUNE) == 0
    assert get_status_by_id(spark.table(table_name)) == {"c1": "enabled"}


@pytest.mark.parametrize("times", [["2024-02-01"], [JUNE, FEBRUARY, MARCH]])
def test_cli_rejects_invalid_interval_before_creating_table(command, tmp_path, times):
    with pytest.raises(SystemExit, match="2"):
        command("load", *times)
    assert not (tmp_path / "table").exists()


def test_cli_lists_and_runs_builtin_jobs(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)

    data_dir = write_dataset(tmp_path, consumers=[make_consumer("c1")])
    output_dir = str(tmp_path / "output")
    assert (
        main(["run", "mailable_audience", "--data", data_dir, "--output", output_dir])
        == 0
    )
    assert to_tuples(spark.read.parquet(output_dir)) == [
        ("old@example.com", "c1", "Test One", "North", 1)
    ]
