"""Check that every query expressible in plain SQL exactly matches its reference SQL result."""

from functools import partial

import pytest

from tenantlens import queries
from tenantlens.sql import STATEMENTS
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    run_checks_concurrently,
    session_settings,
    watching_writes,
)

# Loads that can be split into any number of incremental runs.
REPLAYED_LOADS = [
    "load_capacities",
    "load_delegated_settings",
    "load_git_connections",
    "load_refreshables",
    "load_scan_metadata",
    "load_tenant_settings",
    "load_workspaces",
]


def compare(spark, source_dir, name, **parameters):
    result_df = getattr(queries, name)(spark, source_dir, **parameters)
    assert_scalable(result_df)
    assert_matches_sql(result_df, name, source_dir)


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, sample_dir):
    with watching_writes(assert_scalable):
        return run_checks_concurrently(request, partial(compare, spark, sample_dir))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_sample_data_with_scalable_writes(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        return run_checks_concurrently(request, partial(compare, spark, awkward_dir))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(awkward_outcomes, name):
    awkward_outcomes[name].result()


@pytest.fixture(scope="module")
def replayed_outcomes(request, spark, awkward_dir):
    return run_checks_concurrently(
        request, partial(compare, spark, awkward_dir, runs=4)
    )


@pytest.mark.parametrize("name", REPLAYED_LOADS)
def test_matches_sql_with_more_incremental_runs(replayed_outcomes, name):
    replayed_outcomes[name].result()
