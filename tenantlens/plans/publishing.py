"""Publishes a lakehouse to SQL clients and dashboards."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.loads.job import EXTRACT_LOADS
from tenantlens.plans.reports.scheduled import PERIOD_REPORTS
from tenantlens.session import run_concurrently
from tenantlens.sinks.catalog import attach_tables, overwrite_table
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import staged
from tenantlens.sources.tables import Source
from tenantlens.streaming.job import FEEDS

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source], DataFrame]

CURATED_TABLES = [
    *(
        table
        for job in [*EXTRACT_LOADS.values(), *FEEDS.values()]
        for table in job.tables
    ),
    PERIOD_REPORTS,
]


def publish_reports(lake: Lakehouse, source: Source, reports: Iterable[Report]) -> None:
    """Write each report to the table `report_<name>`.

    Each report is fully staged before the overwrite, so a failed report leaves its table intact.
    """
    for report in reports:
        table = f"report_{report.__name__}"
        with staged(report(lake.spark, source)) as rows:
            overwrite_table(lake, table, rows)
        logger.info("published %s", table)


def attach_lakehouse(lake: Lakehouse) -> None:
    """Register the current version of every lakehouse table in the session catalog."""
    attach_tables(lake)
    run_concurrently(
        lake.spark, *[partial(table.publish, lake) for table in CURATED_TABLES]
    )


def superseded_folders(lake: Lakehouse) -> list[str]:
    """List folders no longer referenced by any curated table, for a retention policy to delete."""
    return [
        folder for table in CURATED_TABLES for folder in table.superseded_folders(lake)
    ]
