import pytest

from statefold.queries.catalog import JOBS, get_reference_sql
from tests.compare import assert_same, run_sql


@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(job, dataset, result, folders):
    assert_same(result, run_sql(get_reference_sql(job), folders[dataset]))


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("dataset", ["generated", "odd"])
def test_job_result_is_not_empty(result):
    assert result.num_rows


@pytest.mark.parametrize("job, dataset", [("load_run_log", "odd")])
def test_edge_case_dataset_covers_all_load_failure_modes(result):
    assert set(result["outcome"].to_pylist()) == {"loaded", "failed", "bad_arguments"}
    failed_columns = set(result["failed_column"].drop_null().to_pylist())
    assert failed_columns == {"id", "event", "reason", "email", "email_verified_at"}


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_nested_loop_joins_or_row_at_a_time_udfs(run):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in run.plan
