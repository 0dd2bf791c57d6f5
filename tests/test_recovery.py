"""Test that jobs interrupted before every checkpoint match the output of uninterrupted runs."""

from contextlib import suppress
from dataclasses import dataclass, field

import pytest

from tenantlens.operators.arrival import split_by_arrival
from tenantlens.plans.deployment.connections import DRY_RUN_ADDRESSES
from tenantlens.plans.deployment.job import Deployment
from tenantlens.plans.loads.job import EXTRACT_LOADS
from tenantlens.sinks.files import Journal
from tenantlens.sinks.lakehouse import Lakehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    collect_without_load_metadata,
    collect_dicts,
)


@dataclass(frozen=True)
class FaultInjectingJournal(Journal):
    """Journal that raises InterruptedError on the first attempt to record each step."""

    stops: set = field(default_factory=set)

    def record(self, **state):
        step = (
            self.folder,
            str([state.get(key) for key in ("landed", "curated", "remaining")]),
        )
        if step not in self.stops:
            self.stops.add(step)
            raise InterruptedError
        super().record(**state)


class FaultInjectingLakehouse(Lakehouse):
    def __init__(self, *arguments):
        super().__init__(*arguments)
        self.stops = set()

    def journal(self, job):
        return FaultInjectingJournal(
            self.spark, super().journal(job).folder, self.stops
        )

    def retry(self, job, *arguments):
        """Retry the job on InterruptedError until it succeeds."""
        self.stops.clear()
        while True:
            with suppress(InterruptedError):
                return job(*arguments)


@pytest.fixture(scope="module")
def load_outcomes(request, spark, awkward_dir):
    def check_recovery(name):
        lake = FaultInjectingLakehouse.temporary(spark)
        load = EXTRACT_LOADS[name](lake, awkward_dir)
        source_df = load.source_rows()
        first_batch_df, second_batch_df = split_by_arrival(
            source_df, load.mark_columns[0], 2
        )
        EXTRACT_LOADS[name](Lakehouse(spark, lake.root), awkward_dir).run(
            first_batch_df
        )
        lake.retry(load.run, second_batch_df)
        assert len(lake.stops) >= 2

        assert_same_rows(
            collect_dicts(load.read_raw().select(source_df.columns)),
            collect_dicts(source_df),
        )
        reference_lake = load.replayed(spark, awkward_dir, runs=1)
        for table in load.tables:
            assert_same_rows(
                collect_without_load_metadata(table.read(lake)),
                collect_without_load_metadata(table.read(reference_lake)),
            )

    return run_checks_concurrently(request, check_recovery)


@pytest.mark.parametrize("name", EXTRACT_LOADS)
def test_load_recovers_from_interruptions(load_outcomes, name):
    load_outcomes[name].result()


def test_deployment_recovers_from_interruptions(spark, awkward_dir):
    lake = FaultInjectingLakehouse.temporary(spark)
    summary_df = lake.retry(Deployment(lake, awkward_dir, DRY_RUN_ADDRESSES).run)
    assert len(lake.stops) == 5
    assert_matches_sql(summary_df, "deploy_and_upgrade", awkward_dir)
    requests_df = lake.read_json("requests/items", "deploy_id bigint, item_pos int")
    assert requests_df.count() == requests_df.distinct().count() > 0
