import pytest

from tenantlens.sources.inline import inline_table
from tenantlens.sources.schemas import TABLE_SCHEMAS
from tenantlens.sources.tables import read_source
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


@pytest.mark.parametrize("table", TABLE_SCHEMAS)
def test_json_and_parquet_sources_return_same_rows(spark, lake, awkward_dir, table):
    parquet_df = read_source(spark, awkward_dir, table)
    lake.write_json(f"{table}.json", parquet_df)
    assert_same_rows(
        collect_dicts(read_source(spark, lake.root, table)), collect_dicts(parquet_df)
    )


def test_malformed_json_record_fails_read(spark, tmp_path):
    # The JSON record is intentionally truncated.
    (tmp_path / "activity_log.json").write_text('{"activity_id": 1, "tenant_')
    with pytest.raises(Exception, match="activity_log.json"):
        read_source(spark, str(tmp_path), "activity_log").collect()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifests.parquet"):
        read_source(spark, str(tmp_path), "manifests")


@pytest.mark.parametrize("rows", [[], [("Gävle", -0.1, 2**40), (None, None, None)]])
def test_inline_table_preserves_exact_values(spark, rows):
    assert set(
        collect_sorted_tuples(
            inline_table(spark, rows, "place string, x double, n bigint")
        )
    ) == set(rows)
