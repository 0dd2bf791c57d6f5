"""Test helpers for building small source datasets and comparing results."""

import base64
import json
import math
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.sources.schemas import TABLE_SCHEMAS
from tenantlens.sql import build_equivalent_sql

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from the first Monday of the test period."""
    return START + timedelta(days=days, **timedelta_kwargs)


def guid(number: int) -> str:
    return f"{number:08x}-aaaa-4bbb-8ccc-{number:012x}"


def encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def item(
    org_id: str | None, name: str | None, *texts: str, kind: str = "Notebook"
) -> dict:
    """Build a manifest item with one definition part per text."""
    definition = {
        "definition": {"parts": [{"payload": encoded(text)} for text in texts]}
    }
    return {"org_id": org_id, "displayName": name, "type": kind} | (
        definition if texts else {}
    )


def manifest(deploy_id: int, items: list, **sections: object) -> dict:
    body = json.dumps({"items": items, **sections})
    return {
        "deploy_id": deploy_id,
        "tenant_id": 1,
        "workspace_id": "target",
        "started_at": at(minutes=deploy_id),
        "body": body,
    }


def listing_page(
    page_id: int,
    listing: str,
    entries: list,
    request_token: str | None = None,
    onward: str | None = None,
    deploy_id: int = 1,
) -> dict:
    return {
        "page_id": page_id,
        "deploy_id": deploy_id,
        "listing": listing,
        "request_token": request_token,
        "fetched_at": at(),
        "body": json.dumps({"value": entries, "continuationToken": onward}),
    }


def call(call_id: int, kind: str, **fields: object) -> dict:
    return {
        "call_id": call_id,
        "deploy_id": 1,
        "called_at": at(seconds=call_id),
        "call_kind": kind,
    } | fields


def activity(activity_id: int, day: float = 0, **fields: object) -> dict:
    return {
        "activity_id": activity_id,
        "tenant_id": 1,
        "created_at": at(day),
        "published_at": at(day),
        "operation": "View",
        "user_id": "ann@a.example",
        "workspace_id": "w",
    } | fields


def record(record_id: int, day: float = 0, **fields: object) -> dict:
    """Build a row for one of the four extract tables that share the same header columns."""
    return {"record_id": record_id, "tenant_id": 1, "extracted_at": at(day)} | fields


def refresh(
    record_id: int,
    model_id: str,
    start_hour: float,
    end_hour: float,
    status: str = "Completed",
    **fields,
) -> dict:
    """Build an extract row for a refresh that ran from `start_hour` to `end_hour`."""
    last_refresh = {
        "started_at": at(hours=start_hour),
        "ended_at": at(hours=end_hour),
        "status": status,
    } | fields
    return record(
        record_id, artifact_id=model_id, capacity_id="c", last_refresh=last_refresh
    )


def extract_page(page_id: int, day: float, extract_name: str, *entries: dict) -> dict:
    header = {"page_id": page_id, "tenant_id": 1, "extracted_at": at(day)}
    return header | {
        "extract_name": extract_name,
        "body": json.dumps({"value": entries}),
    }


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write the source tables to `folder` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        arrow_table = pa.Table.from_pylist(tables.get(name, []), _arrow_schema(name))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, _arrow_schema(table)))


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return rows.toArrow().to_pylist()


def collect_without_load_metadata(table: DataFrame) -> list[dict]:
    """Collect a curated table, excluding values that depend on how the loads were batched."""
    if "sketch" in table.columns:
        table = table.withColumn("sketch", F.hll_sketch_estimate("sketch"))
    return collect_dicts(table.drop("load_run", "last_increment"))


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def run_sql(source_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(rows: DataFrame, query: str, source_dir: str) -> None:
    """Assert that the schema and rows match the result of the query's equivalent SQL."""
    expected = run_sql(source_dir, build_equivalent_sql(query))
    assert (
        rows.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_dicts(rows), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    actual = sorted(map(_to_python_value, actual), key=_sort_key)
    expected = sorted(map(_to_python_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run `check` concurrently for the `name` of each selected test that uses the fixture.

    A single query over a few rows barely uses one core. Each test then reads the result of its
    own future.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}


def explain_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    match = re.search("Cartesian|NestedLoop|BatchEvalPython", explain_plan(rows))
    assert not match, f"the plan has a {match[0]} step"


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]):
    """Patch `DataFrame.write` to call `inspect` on each DataFrame before it is written."""
    original_write = ClassicDataFrame.write

    def inspect_and_get_writer(rows: DataFrame):
        inspect(rows)
        return original_write.fget(rows)

    with patch.object(ClassicDataFrame, "write", property(inspect_and_get_writer)):
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, object]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_python_value(value: object) -> object:
    if isinstance(value, dict):
        return _to_python_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_python_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict | list | tuple):
        return (1, [_sort_key(element) for element in _to_python_value(value)])
    return (0, 0) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
