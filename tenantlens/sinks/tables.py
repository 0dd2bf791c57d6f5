"""Curated table types: appended by day, merged by date partition, keyed, and derived.

All use plain Parquet and assume a single writer at a time.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantlens.operators.joins import join_on
from tenantlens.sinks.catalog import publish_view
from tenantlens.sinks.lakehouse import PARQUET_OPTIONS, Lakehouse
from tenantlens.sources.inline import empty_table, empty_table_sql

# A keyed table's delta layers are compacted when its layer count exceeds MAX_LAYERS. The base
# layer is rewritten with them only once they reach BASE_COMPACTION_RATIO of its size.
MAX_LAYERS = 8
BASE_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class CuratedTable(ABC):
    """A table definition (name and schema), independent of any particular lakehouse."""

    name: str
    schema: str

    @property
    def folder(self) -> str:
        return f"curated/{self.name}"

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @abstractmethod
    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the table. The result is empty before the first write."""

    @abstractmethod
    def publish(self, lake: Lakehouse) -> None:
        """Publish the table as a SQL view of the same name."""

    def superseded_folders(self, lake: Lakehouse) -> list[str]:
        """Return folders the table no longer references. Delete them only with no writer active."""
        return []

    def _all_but(
        self, lake: Lakehouse, pattern: str, current: Collection[str]
    ) -> list[str]:
        unused = set(lake.location(self.folder).names(pattern)) - set(current)
        return [lake.path(f"{self.folder}/{name}") for name in sorted(unused)]

    def _publish_files(
        self, lake: Lakehouse, path: str | None, condition: str = "true"
    ) -> None:
        """Publish a view over the Parquet files at a path or glob, or an empty view for None."""
        query = f"SELECT {', '.join(self.fields.names)} FROM parquet.`{path}` WHERE {condition}"
        publish_view(lake, self.name, query if path else empty_table_sql(self.schema))


@dataclass(frozen=True)
class AppendedTable(CuratedTable):
    """An event table partitioned by the `day` column and then by `load_run`.

    A retried run overwrites its own partitions, which gives exactly-once appends.
    Rows within a file are sorted by `order` to improve compression.
    """

    day: str
    order: tuple[str, ...] = ()

    def read(self, lake: Lakehouse, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other partitions' files."""
        return self._read_folders(lake, days).where(self._is_current(lake))

    def days_of_run(self, lake: Lakehouse, load_run: int) -> list[date]:
        """Return the days that a load run wrote to."""
        stored_days = lake.location(self.folder).partition_values(
            self.day, f"load_run={load_run}"
        )
        return [date.fromisoformat(day) for day in stored_days]

    def append(
        self, lake: Lakehouse, rows: DataFrame, load_run: int, placed: bool = False
    ) -> None:
        """Append a load run's rows, overwriting the output of any earlier attempt of that run.

        Set `placed` to skip the shuffle when the rows are already partitioned by day.
        """
        self._write(lake, rows.withColumn("load_run", F.lit(load_run)), placed)

    def replace_days(
        self, lake: Lakehouse, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the given days with the matching `rows`, leaving other days unchanged.

        A run's partition that gets no new rows is soft-deleted: kept on disk but skipped on read.
        """
        previous_files = set(self._read_folders(lake, days).inputFiles())
        self._write(lake, rows.where(F.col(self.day).isin(list(days))))

        journal = lake.journal(self.folder)
        deleted_runs = journal.last() | {str(day): [] for day in days}
        for file in previous_files.intersection(
            self._read_folders(lake, days).inputFiles()
        ):
            day, load_run = (
                folder.partition("=")[2] for folder in file.split("/")[-3:-1]
            )
            deleted_runs[day].append(int(load_run))
        journal.record(
            **{day: sorted(set(runs)) for day, runs in deleted_runs.items() if runs}
        )

    def publish(self, lake: Lakehouse) -> None:
        path = lake.path(self.folder) if self._stored_days(lake, None) else None
        self._publish_files(lake, path, self._is_current(lake))

    def _is_current(self, lake: Lakehouse) -> str:
        """Return a SQL predicate that excludes soft-deleted partitions."""
        deleted_predicates = [
            f"({self.day} = DATE '{day}' AND load_run = {load_run})"
            for day, load_runs in lake.journal(self.folder).last().items()
            for load_run in load_runs
        ]
        return (
            f"NOT ({' OR '.join(deleted_predicates)})" if deleted_predicates else "true"
        )

    def _read_folders(
        self, lake: Lakehouse, days: Collection[date] | None
    ) -> DataFrame:
        stored_days = self._stored_days(lake, days)
        if not stored_days:
            return empty_table(lake.spark, self.schema)
        root = lake.path(self.folder)
        paths = (
            [root]
            if days is None
            else [f"{root}/{self.day}={day}" for day in stored_days]
        )
        rows = (
            lake.spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        )
        return rows.select(self.fields.names)

    def _write(self, lake: Lakehouse, rows: DataFrame, placed: bool = False) -> None:
        rows = rows.select(self.fields.names)
        (
            (rows if placed else rows.hint("rebalance", self.day))
            .sortWithinPartitions(self.day, "load_run", *self.order)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **PARQUET_OPTIONS)
            .partitionBy(self.day, "load_run")
            .parquet(lake.path(self.folder))
        )

    def _stored_days(self, lake: Lakehouse, days: Collection[date] | None) -> list[str]:
        all_days = lake.location(self.folder).partition_values(self.day)
        return (
            all_days
            if days is None
            else sorted({str(day) for day in days} & set(all_days))
        )


@dataclass(frozen=True)
class MergedTable(CuratedTable):
    """A copy-on-write table partitioned by the date column `divided_by`.

    A merge rewrites only the affected partitions. It writes them to a new version folder and then
    commits the partition-to-folder mapping, so an interrupted merge leaves the table unchanged.
    """

    divided_by: str

    def read(self, lake: Lakehouse, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given dates."""
        partitions = lake.journal(self.folder).last().get("parts", {})
        selected = (
            partitions.keys()
            if dates is None
            else partitions.keys() & set(map(str, dates))
        )
        return self._read(lake, [partitions[name] for name in sorted(selected)])

    def current_folders(self, lake: Lakehouse) -> list[str]:
        """Return the partition folders in the current snapshot."""
        return sorted(lake.journal(self.folder).last().get("parts", {}).values())

    def superseded_folders(self, lake: Lakehouse) -> list[str]:
        return self._all_but(lake, "version-*/part=*", self.current_folders(lake))

    def upsert(
        self,
        lake: Lakehouse,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_run: int | None = None,
    ) -> None:
        """Upsert `changes`, using `merge_fn` to reduce each key's existing and new rows to one.

        Pass `load_run` if `merge_fn` is additive, so that already merged runs are skipped.
        """
        state = lake.journal(self.folder).last()
        last_merged_run = state.get("load_run")
        if (
            load_run is not None
            and last_merged_run is not None
            and load_run <= last_merged_run
        ):
            return
        affected_partitions = (
            changes.select(self.divided_by).distinct().collect() if state else []
        )
        dates = [value for (value,) in affected_partitions]
        self.replace(
            lake, merge_fn(self.read(lake, dates).unionByName(changes)), dates, load_run
        )

    def replace(
        self,
        lake: Lakehouse,
        rows: DataFrame,
        dates: Collection[date],
        load_run: int | None = None,
    ) -> None:
        """Drop the partitions for `dates` and overwrite every partition present in `rows`."""
        journal = lake.journal(self.folder)
        state = journal.last()
        partitions = state.get("parts", {})
        for value in dates:
            partitions.pop(str(value), None)

        version = _new_version()
        partition_column = F.col(self.divided_by).cast("string").alias("part")
        rebalanced = rows.select(*self.fields.names, partition_column).hint(
            "rebalance", "part"
        )
        writer = rebalanced.write.options(**PARQUET_OPTIONS).partitionBy("part")
        writer.parquet(lake.path(f"{self.folder}/{version}"))
        for name in lake.location(f"{self.folder}/{version}").partition_values("part"):
            partitions[name] = f"{version}/part={name}"
        last_merged_run = state.get("load_run") if load_run is None else load_run
        journal.record(parts=partitions, load_run=last_merged_run)

    def publish(self, lake: Lakehouse) -> None:
        """Publish the table's current snapshot as a SQL view of the same name."""
        folders = ",".join(self.current_folders(lake))
        self._publish_files(
            lake, f"{lake.path(self.folder)}/{{{folders}}}" if folders else None
        )

    def _read(self, lake: Lakehouse, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(lake.spark, self.schema)
        paths = [lake.path(f"{self.folder}/{folder}") for folder in folders]
        return lake.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable(CuratedTable):
    """A merge-on-read table of current rows by `key`, where writes store only the changed keys.

    Each write adds a delta *layer*, and a key's rows come from the latest layer that contains it.
    Layers are compacted periodically. A layer is visible only once committed to the journal, so
    an interrupted write leaves the table unchanged.
    """

    key: tuple[str, ...]

    def read(self, lake: Lakehouse) -> DataFrame:
        layers = self.current_folders(lake)
        if not layers:
            return empty_table(lake.spark, self.schema)
        return (
            self._read(lake, layers)
            .where(~F.col("is_marker"))
            .select(self.fields.names)
        )

    def current_folders(self, lake: Lakehouse) -> list[str]:
        """Return the layers in the current snapshot, oldest first."""
        return lake.journal(self.folder).last().get("layers", [])

    def superseded_folders(self, lake: Lakehouse) -> list[str]:
        return self._all_but(lake, "version-*", self.current_folders(lake))

    def upsert(
        self,
        lake: Lakehouse,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `changes`, using `merge_fn` to reduce each key's existing and new rows to one."""
        changed_keys = changes.select(*self.key).distinct()
        existing = join_on(self.read(lake), changed_keys, self.key, "left_semi")
        self._add_layer(lake, self._as_layer(merge_fn(existing.unionByName(changes))))

    def replace_keys(self, lake: Lakehouse, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows for the given keys and insert `rows`, which must belong to those keys."""
        layer = self._as_layer(rows)
        if self.current_folders(lake):
            tombstones = keys.select(*self.key, F.lit(True).alias("is_marker"))
            layer = layer.unionByName(tombstones, allowMissingColumns=True)
        self._add_layer(lake, layer)

    def publish(self, lake: Lakehouse) -> None:
        """Publish the table's current snapshot as a SQL view of the same name."""
        layers = [
            f"parquet.`{self._path(lake, name)}`" for name in self.current_folders(lake)
        ]
        if not layers:
            self._publish_files(lake, None)
            return
        columns = ", ".join(self.fields.names)
        query = (
            f"SELECT {columns} FROM ({self._last_per_key(layers)}) WHERE NOT is_marker"
        )
        publish_view(lake, self.name, query)

    def _as_layer(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.fields.names, F.lit(False).alias("is_marker"))

    def _add_layer(self, lake: Lakehouse, rows: DataFrame) -> None:
        layers = [*self.current_folders(lake), self._write(lake, rows)]
        if len(layers) > MAX_LAYERS:
            base_size, *delta_sizes = (
                lake.location(f"{self.folder}/{name}").size() for name in layers
            )
            retained = (
                layers[:1]
                if sum(delta_sizes) < BASE_COMPACTION_RATIO * base_size
                else []
            )
            layers = [
                *retained,
                self._write(lake, self._read(lake, layers[len(retained) :])),
            ]
        lake.journal(self.folder).record(layers=layers)

    def _write(self, lake: Lakehouse, rows: DataFrame) -> str:
        version = _new_version()
        writer = rows.select(*self.fields.names, "is_marker").write.options(
            **PARQUET_OPTIONS
        )
        writer.parquet(self._path(lake, version))
        return version

    def _read(self, lake: Lakehouse, layers: Sequence[str]) -> DataFrame:
        reader = lake.spark.read.schema(f"{self.schema}, is_marker boolean")
        base, *deltas = (
            reader.parquet(self._path(lake, name)).withColumn("layer", F.lit(index))
            for index, name in enumerate(layers)
        )
        if not deltas:
            return base
        changes = reduce(DataFrame.union, deltas)
        last_layers = changes.groupBy(*self.key).agg(F.max("layer").alias("last_layer"))
        is_outdated = F.col("layer") < F.col("last_layer")
        return join_on(
            base.union(changes), last_layers, self.key, "left_anti", is_outdated
        )

    def _last_per_key(self, layers: Sequence[str]) -> str:
        """Build the SQL equivalent of `_read` for use in a view definition."""
        base, *deltas = (
            f"SELECT *, {n} AS layer FROM {name}" for n, name in enumerate(layers)
        )
        if not deltas:
            return base
        changes = " UNION ALL ".join(deltas)
        key = ", ".join(self.key)
        join_condition = " AND ".join(
            f"stored.{name} <=> last.{name}" for name in self.key
        )
        return f"""
            SELECT * FROM ({base} UNION ALL {changes}) AS stored
            ANTI JOIN (SELECT {key}, max(layer) AS layer FROM ({changes}) GROUP BY {key}) AS last
            ON {join_condition} AND stored.layer < last.layer"""

    def _path(self, lake: Lakehouse, layer: str) -> str:
        return lake.path(f"{self.folder}/{layer}")


@dataclass(frozen=True)
class DerivedTable(CuratedTable):
    """A table computed on read by a SQL `query` with `{name}` placeholders for its `inputs`."""

    query: str
    inputs: tuple[CuratedTable, ...]

    def read(self, lake: Lakehouse) -> DataFrame:
        return lake.spark.sql(
            self.query, **{table.name: table.read(lake) for table in self.inputs}
        )

    def superseded_folders(self, lake: Lakehouse) -> list[str]:
        return [
            folder for table in self.inputs for folder in table.superseded_folders(lake)
        ]

    def publish(self, lake: Lakehouse) -> None:
        for table in self.inputs:
            table.publish(lake)
        qualified_names = {
            table.name: f"`{lake.database}`.{table.name}" for table in self.inputs
        }
        publish_view(lake, self.name, self.query.format(**qualified_names))


def _new_version() -> str:
    return f"version-{uuid.uuid4().hex}"
