"""Incremental cross-document line deduplication using an LSM-style index of line hashes.

A *run* is a table of line hashes, bucketed and sorted by hash. Each new batch is shuffled once into
the same buckets and sort-merge anti-joined against the lines already known to be repeated. The
remaining lines are written as a new run. These joins never shuffle the existing runs. When a level
has enough runs, they are compacted into a single run at the next level.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array
from tenantlens.llm.tables import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    settle,
)
from tenantlens.operators.joins import join_on
from tenantlens.sinks.files import Journal, Location
from tenantlens.sinks.scratch import ScratchFolder

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Line hash, its document count within the run, and the doc_id that would retain the line.
RUN_SCHEMA = "line_hash binary, documents long, keeper long"


@dataclass(frozen=True)
class LineDedupIndex:
    """Index of line hashes from all ingested batches, persisted in `folder`.

    A line counts as repeated once it appears in `min_documents` documents. It is then retained only
    by the largest doc_id in the first batch that contained it. A document must not span batches.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 5
    runs_per_level: int = 3

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Ingest a batch of `hash_lines` output, unless `batch_id` was already ingested.

        The batch is committed by the journal write, so a failed call is safe to retry. New runs use
        one bucket per shuffle partition, so they scale with the session's setting.
        """
        state = self._state()
        if batch_id in state["batches"]:
            return
        num_buckets = self._buckets()
        levels = state["levels"]
        entries = (
            lines.where(F.col("doc_id").isNotNull())
            .groupBy("line_hash")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.max("doc_id").cast("long").alias("keeper"),
            )
            .repartition(num_buckets, "line_hash")
        )
        for run_path in self.current_folders():
            known_repeated = self._read(run_path).where(self._is_repeated())
            entries = entries.join(
                known_repeated.hint("merge"), "line_hash", "left_anti"
            )

        pending_runs = [self._write(entries, num_buckets)]
        for runs in levels:
            runs += pending_runs
            pending_runs = []
            if len(runs) >= self.runs_per_level:
                merged = self._compacted(runs)
                pending_runs = [
                    self._write(
                        merged.repartition(num_buckets, "line_hash"), num_buckets
                    )
                ]
                runs.clear()
        state["levels"] = [*levels, pending_runs] if pending_runs else levels
        state["batches"].append(batch_id)
        self._journal().record(**state)

    def repeated(self, lines: DataFrame) -> DataFrame:
        """Return (line_hash, keeper) for the `hash_lines` hashes that are repeated in the index."""
        hashes = (
            lines.select("line_hash")
            .distinct()
            .repartition(self._buckets(), "line_hash")
        )
        totals = hashes.withColumns(
            {"documents": F.lit(0), "keeper": F.lit(None).cast("long")}
        )
        for run_path in self.current_folders():
            entries = self._read(run_path).toDF("line_hash", "more", "later_keeper")
            totals = totals.join(entries.hint("merge"), "line_hash", "left").select(
                "line_hash",
                (F.col("documents") + F.coalesce("more", F.lit(0))).alias("documents"),
                F.coalesce("keeper", "later_keeper").alias("keeper"),
            )
        return totals.where(self._is_repeated()).select("line_hash", "keeper")

    def current_folders(self) -> list[str]:
        """Return active run paths, oldest first. Other runs were compacted and can be removed."""
        return [
            self._path(run)
            for runs in reversed(self._state()["levels"])
            for run in runs
        ]

    def _is_repeated(self) -> Column:
        return F.col("documents") >= self.min_documents

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")

    def _state(self) -> dict:
        state = self._journal().last() or {
            "min_documents": self.min_documents,
            "batches": [],
            "levels": [],
        }
        if state["min_documents"] != self.min_documents:
            raise ValueError(
                f"{self.folder} counts lines up to {state['min_documents']} documents"
            )
        return state

    def _path(self, run: str) -> str:
        return Location(self.spark, f"{self.folder}/runs/{run}").absolute()

    def _compacted(self, runs: list[str]) -> DataFrame:
        # Read as plain Parquet: Spark 4.1 can fail to group rows across a union of bucketed scans.
        run_dfs = [
            self.spark.read.schema(RUN_SCHEMA)
            .parquet(self._path(run))
            .withColumn("place", F.lit(index))
            for index, run in enumerate(runs)
        ]
        return (
            reduce(DataFrame.union, run_dfs)
            .groupBy("line_hash")
            .agg(
                F.sum("documents").alias("documents"),
                F.min_by("keeper", "place").alias("keeper"),
            )
        )

    def _write(self, entries: DataFrame, num_buckets: int) -> str:
        run = f"{uuid.uuid4().hex}-{num_buckets}"
        with self._passing_table() as table:
            writer = entries.write.bucketBy(num_buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, "parquet", path=self._path(run))
        return run

    def _read(self, path: str) -> DataFrame:
        num_buckets = int(path.rpartition("-")[2])
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {num_buckets} BUCKETS LOCATION {{path}}",
                path=path,
            )
            return self.spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. Dropping the external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return (doc_id, text_hash, position, line_hash) for each line that meets `min_length`.

    Lines are normalised before hashing by trimming ASCII whitespace and lowercasing A-Z. Length is
    measured in code points after trimming.
    """
    lines = select_with_document_key(docs, "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_lines("text")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    normalised = F.translate(stripped, UPPER_CASE, UPPER_CASE.lower())
    return lines.where(F.length(stripped) >= min_length).select(
        *DOCUMENT_KEY, "position", F.unhex(F.md5(normalised)).alias("line_hash")
    )


def drop_lines(docs: DataFrame, lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Remove each `repeated` line from `text`, except in the document identified by `keeper`.

    `lines` is the `hash_lines` output for `docs`. Adds or replaces `n_lines` (the original line
    count) and `n_dropped`.
    """
    dropped_positions = (
        join_on(lines, repeated, ["line_hash"], "inner")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = join_findings(
        docs.drop("n_lines", "n_dropped"), dropped_positions, "left"
    ).select(
        "row",
        _split_lines("row.text").alias("lines"),
        coalesce_array("dropped").alias("dropped"),
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(positions, lambda index: F.col("lines")[index]), "\n"
    )
    cleaned_row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), cleaned_text)
    )
    return joined.withColumn("row", cleaned_row).select(
        "row.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents; the largest doc_id keeps them.

    The corpus is loaded into a new index in `batches` descending id ranges; the batch count does
    not affect the result. The output has the same form as `drop_lines`. Null or empty text counts
    as one empty line and is left unchanged. Rows that share an id count as one document. Rows with
    a null id are not counted and never retain a repeated line.
    """
    spark = docs.sparkSession
    lines = settle(hash_lines(docs, min_length))
    probabilities = F.lit([i / batches for i in range(batches + 1)])
    quantiles = lines.agg(F.percentile_approx("doc_id", probabilities)).first()[0] or []
    boundaries = sorted(set(quantiles[1:-1]), reverse=True)

    dedup_index = LineDedupIndex(spark, ScratchFolder(spark).absolute(), min_documents)
    for upper_bound, lower_bound in pairwise([None, *boundaries, None]):
        batch = (
            lines if upper_bound is None else lines.where(F.col("doc_id") < upper_bound)
        )
        batch = (
            batch
            if lower_bound is None
            else batch.where(F.col("doc_id") >= lower_bound)
        )
        dedup_index.add(f"from {lower_bound}", batch)
    return drop_lines(docs, lines, dedup_index.repeated(lines))


def _split_lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")
