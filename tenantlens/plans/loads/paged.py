"""Loads for paginated extracts: tenant settings, delegated settings and git connections."""

import json
from abc import abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import first_per_key, last_per_key
from tenantlens.plans.loads.extract import ExtractLoad
from tenantlens.session import run_concurrently
from tenantlens.sinks.scratch import staged
from tenantlens.sinks.tables import KeyedTable, MergedTable
from tenantlens.sources.extractions import (
    ENTRY_ORDER,
    EXTRACTION_KEY,
    summarize_extractions,
    git_connections,
    filter_pages_by_extraction,
    parse_extract_pages,
    read_pages,
    explode_setting_entries,
    get_setting_overrides,
)

TENANT_SETTINGS = MergedTable(
    "tenant_settings",
    """tenant_id bigint, snapshot_date date, setting_name string, area string, enabled boolean,
    delegated boolean, security_groups array<string>, extracted_at timestamp, page_id bigint,
    position int""",
    divided_by="snapshot_date",
)
DELEGATED_SETTINGS = KeyedTable(
    "delegated_settings",
    """tenant_id bigint, capacity_id string, setting_name string, enabled boolean,
    extracted_at timestamp""",
    key=("tenant_id",),
)
GIT_CONNECTIONS = KeyedTable(
    "git_connections",
    """tenant_id bigint, workspace_id string, provider string, repository string, branch string,
    folder string, synced_at timestamp""",
    key=("tenant_id",),
)


class PagedLoad(ExtractLoad):
    """Base class for loading extracts whose rows are pages of JSON entries."""

    source_table = "extract_pages"
    id_column = "page_id"
    mark_columns = ("page_id", "extracted_at")

    def source_rows(self) -> DataFrame:
        return read_pages(self.lake.spark, self.source, self.name)


class TenantSettingLoad(PagedLoad):
    """Maintains a daily snapshot per tenant, rewriting only the partitions that have new pages.

    Pages can arrive late, so they are upserted into their partition. `reload` overwrites instead.
    """

    name = "tenant_settings"
    tables = (TENANT_SETTINGS,)

    def reload(self, days: Collection[date]) -> None:
        """Overwrite the partitions for `days` with current source data, leaving others unchanged.

        This is a regular run: pages land in the raw layer, and the next run resumes it on failure.
        """
        self.run()
        load_run = self.progress()["landed"] + 1
        self.write_raw(
            self.source_rows().where(utc_day("extracted_at").isin(list(days))), load_run
        )
        reloads = self.progress().get("reloads", {}) | dict.fromkeys(
            map(str, days), load_run
        )
        self._record(landed=load_run, reloads=reloads)
        self.curate_landed()

    @classmethod
    def counts_in_history(cls, progress: dict) -> Column:
        """Extend the history filter to exclude pages superseded by a reload of their day."""
        reloads = F.from_json(
            F.lit(json.dumps(progress.get("reloads", {}))), "map<string, int>"
        )
        first_run = F.coalesce(
            reloads[utc_day("extracted_at").cast("string")], F.lit(0)
        )
        return super().counts_in_history(progress) & (F.col("load_run") >= first_run)

    def curate(self, rows: DataFrame, load_run: int) -> None:
        malformed_body = F.when(~F.col("readable"), F.col("body"))
        parsed = parse_extract_pages(rows, self.name).withColumn("body", malformed_body)
        with staged(parsed) as pages:
            self._store(pages, load_run)

    def _store(self, pages: DataFrame, load_run: int) -> None:
        entries = explode_setting_entries(pages).withColumn(
            "snapshot_date", utc_day("extracted_at")
        )
        has_name = F.col("setting_name").isNotNull()
        malformed_pages = pages.where(~F.col("readable")).select(
            *EXTRACTION_KEY, "page_id", "body", F.lit("unreadable page").alias("reason")
        )
        unnamed = entries.where(~has_name).withColumn(
            "reason", F.lit("entry without a name")
        )
        rejected = malformed_pages.unionByName(unnamed, allowMissingColumns=True)
        run_concurrently(
            self.lake.spark,
            lambda: self.set_aside(rejected, load_run),
            lambda: self._merge(entries.where(has_name), load_run),
        )

    def _merge(self, entries: DataFrame, load_run: int) -> None:
        reloads = self.progress().get("reloads", {})
        if days := [
            date.fromisoformat(day) for day, run in reloads.items() if run == load_run
        ]:
            TENANT_SETTINGS.replace(self.lake, self._snapshots(entries), days)
        else:
            TENANT_SETTINGS.upsert(self.lake, entries, self._snapshots)

    @staticmethod
    def _snapshots(entries: DataFrame) -> DataFrame:
        """Deduplicate by tenant, day and setting, keeping the latest extraction's first entry."""
        newest_first = [-F.unix_micros("extracted_at"), *ENTRY_ORDER]
        return first_per_key(
            entries, ["tenant_id", "snapshot_date", "setting_name"], newest_first
        )


class LatestExtractionLoad(PagedLoad):
    """Stores the rows of each tenant's latest valid extraction (one with no malformed pages).

    A late-arriving page can complete a previously loaded extraction, or invalidate it and force a
    fallback to an older one. Affected tenants are therefore rebuilt from the raw layer, using an
    index to read only the relevant runs.
    """

    @abstractmethod
    def flatten(self, pages: DataFrame) -> DataFrame:
        """Flatten the parsed pages of one extraction per tenant into target table rows."""

    def curate(self, rows: DataFrame, load_run: int) -> None:
        self.write_raw_index(
            summarize_extractions(parse_extract_pages(rows, self.name)), load_run
        )
        index = self.read_raw_index()
        affected = index.where(F.col("load_run") == load_run)
        aggregated = (
            join_on(
                index,
                affected.select("tenant_id").distinct(),
                ["tenant_id"],
                "left_semi",
            )
            .groupBy(EXTRACTION_KEY)
            .agg(
                F.min(F.when(~F.col("readable"), F.col("load_run"))).alias(
                    "spoiled_in"
                ),
                F.collect_set("load_run").alias("runs"),
            )
        )
        with staged(aggregated) as statuses:
            run_concurrently(
                self.lake.spark,
                lambda: self._quarantine(rows, statuses, load_run),
                lambda: self._replace_tenants(statuses),
            )

    def _quarantine(self, rows: DataFrame, statuses: DataFrame, load_run: int) -> None:
        """Quarantine all pages of newly invalid extractions and new pages of already invalid ones."""
        first_invalid_run = F.col("spoiled_in")
        newly_invalid = self._raw_pages(
            statuses.where(first_invalid_run == load_run)
        ).select(rows.columns)
        rejected = newly_invalid.union(
            filter_pages_by_extraction(
                rows, statuses.where(first_invalid_run < load_run)
            )
        )
        reason = F.lit("extraction with an unreadable page")
        self.set_aside(rejected.withColumn("reason", reason), load_run)

    def _replace_tenants(self, statuses: DataFrame) -> None:
        """Replace each affected tenant's rows with its latest valid extraction.

        `statuses` lists every extraction of those tenants, with the `runs` that contain its pages.
        """
        valid_extractions = statuses.where(F.col("spoiled_in").isNull())
        latest_valid = last_per_key(valid_extractions, ["tenant_id"], ["extracted_at"])
        pages = parse_extract_pages(self._raw_pages(latest_valid), self.name)
        tenants = statuses.select("tenant_id").distinct()
        self.tables[0].replace_keys(self.lake, tenants, self.flatten(pages))

    def _raw_pages(self, extractions: DataFrame) -> DataFrame:
        load_runs = extractions.select(F.explode("runs")).distinct().collect()
        return filter_pages_by_extraction(
            self.read_raw([f"load_run={run}" for (run,) in load_runs]), extractions
        )


class DelegatedSettingLoad(LatestExtractionLoad):
    """Maintains each tenant's current capacity-level setting overrides."""

    name = "delegated_settings"
    tables = (DELEGATED_SETTINGS,)

    def flatten(self, pages: DataFrame) -> DataFrame:
        return get_setting_overrides(pages)


class GitConnectionLoad(LatestExtractionLoad):
    """Maintains the current workspace git connections."""

    name = "git_connections"
    tables = (GIT_CONNECTIONS,)

    def flatten(self, pages: DataFrame) -> DataFrame:
        return git_connections(pages)


def load_tenant_settings(
    spark: SparkSession, source_dir: str, runs: int = 1
) -> DataFrame:
    """Load in `runs` batches and return the daily snapshots of each tenant's settings."""
    lake = TenantSettingLoad.replayed(spark, source_dir, runs)
    return TENANT_SETTINGS.read(lake).drop("extracted_at", *ENTRY_ORDER)


def load_delegated_settings(
    spark: SparkSession, source_dir: str, runs: int = 1
) -> DataFrame:
    """Load in `runs` batches and return overrides from each tenant's latest valid extraction."""
    return DELEGATED_SETTINGS.read(
        DelegatedSettingLoad.replayed(spark, source_dir, runs)
    )


def load_git_connections(
    spark: SparkSession, source_dir: str, runs: int = 2
) -> DataFrame:
    """Load in `runs` batches and return connections from each tenant's latest valid extraction."""
    return GIT_CONNECTIONS.read(GitConnectionLoad.replayed(spark, source_dir, runs))
