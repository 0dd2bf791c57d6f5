import json
from datetime import date

import pytest

from tenantlens import queries
from tenantlens.plans.deployment.connections import CONNECTION_NAMES, ServiceAddress
from tenantlens.plans.deployment.job import MISSING_TABLES_PATH, Deployment
from tenantlens.plans.deployment.tables import (
    REGION_LOOKUP_TABLE,
    create_defined_tables,
)
from tenantlens.sinks.catalog import list_columns, overwrite_table, read_table
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.manifests import read_manifests, table_definitions
from tests.support import (
    call,
    encoded,
    guid,
    item,
    listing_page,
    manifest,
    collect_sorted_tuples,
)

# Dummy service addresses for testing.
ADDRESSES = {
    name: ServiceAddress(
        f"https://api{index}.example/admin", f"https://api{index}.example"
    )
    for index, name in enumerate(CONNECTION_NAMES)
}
REQUEST_KINDS = ["connections", "items", "rebinds", "refreshes"]


@pytest.fixture
def upgrade_dir(source):
    """An upgrade that exercises every deployment step, plus an intentionally truncated manifest."""
    malformed_item = item("old-bad", "Bad") | {
        "definition": {"parts": [{"payload": "not base64!"}]}
    }
    model_parts = ["old-ws old-conn old-lake old-sm", "old-ws"]
    release = manifest(
        1,
        [
            item("old-lake", "Main_Lakehouse", kind="Lakehouse"),
            item("old-sm", "Sales", *model_parts, kind="SemanticModel"),
            item("old-lost", "Lost", kind="SemanticModel"),
            malformed_item,
        ],
        old_workspace="old-ws",
        connections={"conn_fabric_service_api_admin_old": "old-conn"},
        sqlEndPointProperties={"connectionString": "old.example", "id": "old-db"},
        table_definitions=[
            {"table": name, "create_sql": "..."} for name in ("there", "absent")
        ],
    )
    model = {"id": "new-sm", "displayName": "Sales", "type": "SemanticModel"}
    endpoint = {
        "sqlEndpointProperties": {"connectionString": "new.example", "id": "new-db"}
    }
    lakehouse = {"displayName": "Main_Lakehouse", "properties": endpoint}
    connection = {"id": "c", "displayName": CONNECTION_NAMES[0]}
    return source(
        manifests=[release, release | {"deploy_id": 2, "body": release["body"][:-9]}],
        listing_pages=[
            listing_page(1, "connections", [], onward="more"),
            listing_page(2, "connections", [connection], "more"),
            listing_page(3, "items_before", [model]),
            listing_page(4, "items_after", [model]),
            listing_page(5, "lakehouses", [lakehouse]),
            listing_page(6, "tables", [{"name": "there"}]),
            listing_page(7, "tables", []) | {"body": "timed out"},
        ],
        service_calls=[
            call(
                1, "connection", target_name=CONNECTION_NAMES[1], result_id="new-conn"
            ),
            call(2, "item", item_pos=0, status_code=202),
            call(3, "poll", item_pos=0, status="Succeeded", result_id="new-lake"),
        ],
        region_catalog=[{"region_name": "North", "latitude": 1.5, "place": "Gävle"}],
    )


def read_written_requests(lake):
    def read_requests(kind):
        lines = lake.spark.read.text(lake.path(f"requests/{kind}")).collect()
        return [json.loads(line) for (line,) in sorted(lines)]

    return {kind: read_requests(kind) for kind in REQUEST_KINDS}


def test_deployment_writes_all_requests_and_quarantines_invalid_records(
    lake, upgrade_dir
):
    summary_df = Deployment(lake, upgrade_dir, ADDRESSES).run()
    assert collect_sorted_tuples(summary_df) == [
        (1, "upgrade", 1, 3, 1, 1, 1),
        (2, "rejected", 2, 0, 0, 0, 0),
    ]

    requests = read_written_requests(lake)
    connection = requests["connections"][0]["body"]
    assert [request["deploy_id"] for request in requests["connections"]] == [1, 2, 2]
    assert connection["displayName"] == CONNECTION_NAMES[1]
    assert connection["credentialDetails"]["credentials"] == {
        "credentialType": "Anonymous"
    }
    parameters = connection["connectionDetails"]["parameters"]
    assert (
        tuple(parameter["value"] for parameter in parameters)
        == ADDRESSES[CONNECTION_NAMES[1]]
    )

    assert [
        (request["item_pos"], request["route"]) for request in requests["items"]
    ] == [
        (0, "workspaces/target/items/"),
        (1, "workspaces/target/items/new-sm/updateDefinition"),
        (2, "workspaces/target/items/"),
    ]
    assert requests["items"][1]["body"]["definition"]["parts"] == [
        {"payload": encoded("target new-conn new-lake old-sm")},
        {"payload": encoded("old-ws")},
    ]

    (rebind,) = requests["rebinds"]
    (update,) = rebind["body"]["updateDetails"]
    assert update["datasourceSelector"]["connectionDetails"]["server"] == "old.example"
    assert update["connectionDetails"] == {
        "server": "new.example",
        "database": "new-db",
    }
    assert [request["route"] for request in requests["refreshes"]] == [
        "datasets/new-sm/refreshes"
    ]

    assert collect_sorted_tuples(
        lake.read_parquet(MISSING_TABLES_PATH), "table_name"
    ) == [("absent",)]
    assert collect_sorted_tuples(
        read_table(lake, REGION_LOOKUP_TABLE), "Latitude", "Location"
    ) == [(1.5, "Gävle")]
    assert collect_sorted_tuples(lake.quarantined("manifests"), "deploy_id") == [(2,)]
    assert collect_sorted_tuples(lake.quarantined("listing_pages"), "page_id") == [(7,)]
    assert collect_sorted_tuples(lake.quarantined("items"), "display_name") == [
        ("Bad",)
    ]
    assert collect_sorted_tuples(
        lake.quarantined("models"), "model_name", "reason"
    ) == [("Lost", "no model id")]


def test_interrupted_deployment_resumes_and_rerun_is_idempotent(
    lake, upgrade_dir, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    deployment = Deployment(lake, upgrade_dir, ADDRESSES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Deployment, "rebind_models", interrupt)
        deployment.run()
    with monkeypatch.context() as patch:
        patch.setattr(Deployment, "land_manifests", interrupt)
        resumed_output = collect_sorted_tuples(deployment.run()), read_written_requests(
            lake
        )

    assert (
        collect_sorted_tuples(deployment.run()),
        read_written_requests(lake),
    ) == resumed_output
    assert read_table(lake, REGION_LOOKUP_TABLE).count() == 1


def test_resumed_deployment_defers_new_manifest_to_next_run(lake, source, monkeypatch):
    def interrupt(_):
        raise InterruptedError

    releases = [manifest(deploy_id, [item("a", "A")]) for deploy_id in (1, 2)]
    deployment = Deployment(lake, source(manifests=releases[:1]), ADDRESSES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Deployment, "resolve_connections", interrupt)
        deployment.run()
    source(manifests=releases)
    assert collect_sorted_tuples(deployment.run(), "deploy_id", "outcome") == [
        (1, "install")
    ]
    assert collect_sorted_tuples(deployment.run(), "deploy_id", "outcome") == [
        (1, "install"),
        (2, "install"),
    ]


def test_replacements_chain_and_can_form_new_matches_with_adjacent_text(spark, source):
    chain_length = 10
    replacements = [(f"<{step}>", f"<{step + 1}>") for step in range(chain_length)] + [
        ("x", "b"),
        ("abc", "!"),
    ]
    items = [item(old_id, old_id) for old_id, _ in replacements]
    items += [
        item("own", "A", "<0> own later"),
        item("later", "B", "axc ABC"),
        item(None, "C", ""),
    ]
    source_dir = source(
        manifests=[manifest(1, items)],
        service_calls=[
            call(position, "item", item_pos=position, result_id=new_id)
            for position, new_id in enumerate(
                [*dict(replacements).values(), "OWN", "LATER"]
            )
        ],
    )
    deployed = collect_sorted_tuples(
        queries.deploy_items(spark, source_dir), "item_pos", "payload"
    )
    expected = [f"<{chain_length}> own later", "! ABC", ""]
    assert [payload for _, payload in deployed[-3:]] == list(map(encoded, expected))


def test_bulk_rewrite_matches_whole_guids_and_does_not_chain(spark, source):
    text = f"{guid(1)},{guid(2)} x{guid(1)} {guid(1)}-a {guid(1).upper()} é{guid(1)}"
    source_dir = source(
        manifests=[
            manifest(1, [item(guid(1), "A"), item(guid(2), "B"), item("c", "C", text)])
        ],
        service_calls=[
            call(n, "item", item_pos=n, result_id=guid(n + 2)) for n in (0, 1)
        ],
    )
    expected = (
        f"{guid(2)},{guid(3)} x{guid(1)} {guid(1)}-a {guid(1).upper()} é{guid(2)}"
    )
    rewritten_df = queries.rewrite_identifiers_bulk(spark, source_dir)
    assert collect_sorted_tuples(rewritten_df) == [(1, 2, encoded(expected), 4, 3)]


def test_forward_references_match_arbitrary_and_overlapping_ids(spark, source):
    ids = ["aba", "bab", "(a+\\", "📈 x", "? x", "a\nb", "[long]" * 2000]
    text = "".join(["ababa", *ids[2:4], *ids[5:]])
    source_dir = source(
        manifests=[manifest(1, [item(None, "A", text), *map(item, ids, ids)])]
    )
    references = collect_sorted_tuples(
        queries.forward_references(spark, source_dir), "old_id", "occurrences"
    )
    assert references == sorted((old_id, 1) for old_id in ids if old_id != "? x")


@pytest.mark.parametrize("depth", [299, 9999])
def test_deploy_waves_handle_deep_dependency_chains_and_cycles(spark, source, depth):
    chain = [item(guid(n), "N", guid(n + 1)) for n in range(depth + 1)]
    cycle = [
        item("p!", "P", "q!"),
        item("q!", "Q", "p!"),
        item("r!", "R", f"p! {guid(depth)}"),
    ]
    source_dir = source(
        manifests=[manifest(1, [*chain, *cycle, item("s!", "S", "s!")])]
    )
    waves = collect_sorted_tuples(
        queries.deploy_waves(spark, source_dir), "item_pos", "wave"
    )
    assert [wave for _, wave in waves] == [*range(depth, -1, -1), None, None, None, 0]


def test_tables_are_created_once_and_only_from_valid_definitions(spark, lake, source):
    # The unsafe and invalid SQL statements are synthetic test inputs.
    statements = [
        ("a", "DROP TABLE kept"),
        ("a", "CREATE TABLE a (x INT); DROP TABLE kept"),
        ("a", "CREATE TABLE a (x INT) USING csv OPTIONS (path '/elsewhere')"),
        ("a", "CREATE TABLE a (x NO_SUCH_TYPE)"),
        ("a", "CREATE TABLE a (x INT, X INT)"),
        ("a", "CREATE TABLE b (x INT)"),
        ("A", "create table A (\n  Price DECIMAL(9,2), tags ARRAY<STRING>\n)"),
        ("a", "CREATE TABLE a (too_late INT)"),
        ("Kept", "CREATE TABLE Kept (other STRING)"),
    ]
    definitions = [
        {"table": name, "create_sql": statement} for name, statement in statements
    ]
    release = manifest(1, [], table_definitions=definitions)
    manifests_df = read_manifests(spark, source(manifests=[release]))
    overwrite_table(
        lake, "kept", spark.createDataFrame([(date(2025, 1, 1),)], "day date")
    )

    assert create_defined_tables(lake, table_definitions(manifests_df)) == ["a"]
    invalid_positions = collect_sorted_tuples(
        lake.quarantined("table_definitions"), "definition_pos"
    )
    assert invalid_positions == [(position,) for position in range(6)]
    assert create_defined_tables(lake, table_definitions(manifests_df)) == []
    assert collect_sorted_tuples(list_columns(lake)) == [
        ("a", 0, "price", "decimal(9,2)"),
        ("a", 1, "tags", "array<string>"),
        ("kept", 0, "day", "date"),
    ]
    assert read_table(lake, "kept").count() == 1


def test_empty_table_preserves_schema_in_new_catalog(spark, lake, source):
    def create_table(target_lake, columns):
        definition = {"table": "t", "create_sql": f"CREATE TABLE t ({columns})"}
        source_dir = source(manifests=[manifest(1, [], table_definitions=[definition])])
        return create_defined_tables(
            target_lake, table_definitions(read_manifests(spark, source_dir))
        )

    reopened_lake = Lakehouse(spark, lake.root, f"{lake.database}_new")
    assert (create_table(lake, "x INT"), create_table(reopened_lake, "y STRING")) == (
        ["t"],
        [],
    )
    assert collect_sorted_tuples(list_columns(reopened_lake)) == [("t", 0, "x", "int")]


def test_long_pagination_chain_follows_tokens_regardless_of_fetch_order(spark, source):
    tokens = [None, *map(str, range(1, 70)), "30"]
    pages = [
        listing_page(-n, "tables", [], tokens[n], tokens[n + 1]) for n in range(70)
    ]
    source_dir = source(
        listing_pages=[*pages, listing_page(1, "tables", [], "stranded", "5")]
    )
    chain_df = queries.listing_chain_order(spark, source_dir)
    page_order = collect_sorted_tuples(chain_df, "chain_pos", "page_id", "ending")
    assert page_order == [
        (None, 1, None),
        *[(n, -n, None) for n in range(69)],
        (69, -69, "loop"),
    ]


def test_responses_after_terminal_response_are_ignored(spark, source):
    statuses = ["Running", None, "Failed", "Succeeded"]
    polls = [
        call(n, "poll", operation_id=9, status=status)
        for n, status in enumerate(statuses)
    ]
    codes = [500, None, 202, 200]
    rebind_calls = [
        call(10 + n, "rebind", status_code=code) for n, code in enumerate(codes)
    ]
    source_dir = source(service_calls=[*polls, *polls, *rebind_calls, *rebind_calls])
    operations_df = queries.operation_status(spark, source_dir)
    assert collect_sorted_tuples(operations_df, "status", "terminal", "polls") == [
        ("Failed", True, 3)
    ]
    attempts = collect_sorted_tuples(queries.rebind_attempts(spark, source_dir))
    assert attempts == [(1, None, 3, codes[:3], 202, False)]


def test_stale_ids_are_reported_with_cause(spark, source):
    items = [
        item("<made>", "A"),
        item("<failed>", "B"),
        item("<own>", "C", "<ws> <made> <failed> <own> <next> <unknown>", "<ws>"),
        item("<next>", "D"),
    ]
    source_dir = source(
        manifests=[manifest(1, items, old_workspace="<ws>")],
        service_calls=[
            call(n, "item", item_pos=n, result_id=f"new{n}") for n in (0, 2, 3)
        ],
    )
    assert collect_sorted_tuples(
        queries.stale_identifiers(spark, source_dir), "part_pos", "old_id", "cause"
    ) == [
        (0, "<failed>", "no_new_id"),
        (0, "<next>", "deployed_later"),
        (0, "<own>", "deployed_later"),
        (1, "<ws>", "later_part"),
    ]


def test_drift_is_reported_only_for_existing_tables_with_changed_definitions(
    spark, source
):
    def make_release(deploy_id, **statements):
        definitions = [
            {"table": name, "create_sql": ddl} for name, ddl in statements.items()
        ]
        return manifest(deploy_id, [], table_definitions=definitions)

    existing_tables = [{"name": "same"}, {"name": "changed"}]
    source_dir = source(
        manifests=[
            make_release(1, same="CREATE TABLE t (x INT)", changed="v1", dropped="v1"),
            make_release(
                2, same="create table `t`(\n x  int );", changed="v2", dropped="v2"
            ),
            make_release(3, dropped="v2"),
            make_release(4, dropped="v1"),
        ],
        listing_pages=[
            listing_page(1, "tables", existing_tables, deploy_id=2),
            *[
                listing_page(n, "tables", [{"name": "dropped"}], deploy_id=n)
                for n in (3, 4)
            ],
        ],
    )
    drifted_tables = collect_sorted_tuples(
        queries.table_definition_drift(spark, source_dir)
    )
    assert drifted_tables == [
        (2, "changed", 1, "v1", "v2"),
        (4, "dropped", 2, "v2", "v1"),
    ]
