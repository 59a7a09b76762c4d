"""Tests for the MERGE INTO statement used with transactional table formats.

Spark has no built-in transactional format, so DuckDB executes the SQL and Spark only resolves it.
"""

import duckdb
import pytest
from pyspark.errors import AnalysisException, UnsupportedOperationException

from statefold.cli import main
from statefold.interval import Interval
from statefold.operators.merge import build_merge_sql, route_changes, upsert
from statefold.plans.events import filter_by_interval, get_latest_changes
from statefold.plans.load import load
from statefold.plans.state import LAST_LOAD_WINS, LATEST_EVENT_WINS
from statefold.queries.dates import HISTORY_INTERVAL
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources.transactional import TransactionalTable
from tests.compare import assert_same, normalize_result
from tests.odd_data import generate_edge_case_tables
from tests.samples import (
    FEBRUARY,
    MARCH,
    make_consumer_df,
    make_event,
    make_event_df,
    to_json_line,
)


@pytest.mark.parametrize("policy", [LAST_LOAD_WINS, LATEST_EVENT_WINS])
def test_merge_sql_matches_dataframe_upsert(spark, policy):
    tables = generate_edge_case_tables()
    target_df = make_consumer_df(spark, *tables["consumers"])
    changes_df = get_latest_changes(
        filter_by_interval(
            make_event_df(spark, *tables["consumer_events"]), HISTORY_INTERVAL
        )
    )
    with duckdb.connect() as conn:
        conn.from_arrow(normalize_result(target_df)).create("consumers")
        conn.register("routed", normalize_result(route_changes(changes_df, policy)))
        conn.execute(
            build_merge_sql("consumers", "routed", CONSUMER_SCHEMA.names, policy)
        )
        merged = conn.table("consumers").to_arrow_table()
    assert_same(merged, upsert(target_df, changes_df, policy))


def test_load_delegates_merge_to_table_format(spark):
    table = TransactionalTable.open(spark, "consumers_without_merge", using="parquet")
    events_df = make_event_df(spark, make_event("c1", "Enabled"))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        load(table, events_df, Interval(FEBRUARY, MARCH), policy=LATEST_EVENT_WINS)


def test_cli_delegates_merge_and_delete_to_table_format(spark, tmp_path):
    (tmp_path / "day.json").write_text(to_json_line(make_event("c1", "Enabled")))
    table_args = ["--table", "consumers_of_a_command", "--using", "parquet"]
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        main(["load", *table_args, "--no-preview", "--events", str(tmp_path)])
    with pytest.raises(AnalysisException, match="DELETE"):
        main(["truncate", *table_args])
