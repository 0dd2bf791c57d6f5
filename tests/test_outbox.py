"""Test which outbox requests are ready to send and that each contains the complete item."""

import json

import pytest

from tenantlens import queries
from tenantlens.plans.deployment.connections import ServiceAddress
from tenantlens.plans.deployment.job import Deployment
from tenantlens.plans.deployment.outbox import CONNECTION_OUTBOX_PATH, ITEM_OUTBOX_PATH
from tenantlens.sql import build_equivalent_sql
from tests.support import (
    call,
    collect_dicts,
    encoded,
    item,
    listing_page,
    manifest,
    run_sql,
    collect_sorted_tuples,
)

# The connection names and addresses are synthetic.
NAMES = ["reports admin", "platform admin"]
ADDRESSES = dict.fromkeys(
    NAMES, ServiceAddress("https://api.example/admin", "https://api.example")
)

REPORT = {
    "org_id": "<report>",
    "displayName": "Report",
    "description": 'kept "as it is"',
    "tags": [1, 2.5, None, {"a": None}],
    "definition": {
        "format": "v2",
        "parts": [
            {
                "path": "a.json",
                "payload": encoded("<ws> <model> <conn> <report> <later>"),
            },
            {"path": "b.json", "payload": encoded("<ws>")},
        ],
    },
}


@pytest.fixture
def first_install():
    items = [
        item("<model>", "Sales", "<ws>", kind="SemanticModel"),
        REPORT,
        item("<later>", "Listed without an id"),
        item("<bad>", "Bad") | {"definition": {"parts": []}},
        item("<other>", "Other", kind="SemanticModel"),
        None,
    ]
    connections = {"conn_fabric_service_api_admin_old": "<conn>"}
    item_without_id = {
        "id": "",
        "displayName": "Listed without an id",
        "type": "Notebook",
    }
    models = [
        {"id": name, "displayName": name, "type": "SemanticModel"}
        for name in ("Sales", "Other")
    ]
    return {
        "manifests": [
            manifest(1, items, old_workspace="<ws>", connections=connections)
        ],
        "listing_pages": [
            listing_page(1, "items_before", [item_without_id]),
            listing_page(2, "items_after", models),
        ],
    }


def test_items_become_ready_as_dependency_ids_resolve(lake, source, first_install):
    def update_and_read_outbox(*calls):
        source_dir = source(**first_install, service_calls=list(calls))
        states_df = Deployment(
            lake, source_dir, ADDRESSES, NAMES, ["Sales"]
        ).update_outbox()
        lines = lake.spark.read.text(lake.path(ITEM_OUTBOX_PATH)).collect()
        ready_requests = {
            row["item_pos"]: row for row in (json.loads(line) for (line,) in lines)
        }
        return [
            row[1:]
            for row in collect_sorted_tuples(
                states_df, "item_pos", "state", "waiting_for"
            )
        ], ready_requests

    states, ready_requests = update_and_read_outbox()
    assert [
        state for state, _ in states
    ] == "ready waiting no_route invalid ready ready".split()
    assert states[1] == ("waiting", ["<conn>", "<model>"])
    assert (
        sorted(ready_requests) == [0, 4, 5]
        and ready_requests[0]["route"] == "workspaces/target/items/"
    )

    item_call = call(1, "item", item_pos=0, status_code=202)
    connection_call = call(2, "connection", target_name=NAMES[1], result_id="C")
    states, ready_requests = update_and_read_outbox(item_call, connection_call)
    assert (states[1], sorted(ready_requests)) == (("waiting", ["<model>"]), [4, 5])
    unsent_df = lake.read_json(
        CONNECTION_OUTBOX_PATH, "body struct<displayName string>"
    )
    assert collect_sorted_tuples(unsent_df, "body.displayName") == [(NAMES[0],)]

    _, ready_requests = update_and_read_outbox(
        item_call, connection_call, call(3, "poll", item_pos=0, result_id="M")
    )
    expected = json.loads(json.dumps(REPORT))
    expected["definition"]["parts"][0]["payload"] = encoded(
        "target M C <report> <later>"
    )
    assert ready_requests[1]["body"] == expected
    assert collect_sorted_tuples(
        lake.read_json("requests/refreshes", "model_name string")
    ) == [("Sales",)]


def test_item_waits_only_until_an_earlier_item_resolves_the_id(spark, source):
    items = [
        item("<x>", "A"),
        item(None, "B", "<x>"),
        item("<x>", "C"),
        item(None, "D", "<x>"),
    ]
    calls = [call(1, "item", item_pos=2, result_id="X")]
    states_df = queries.deployment_outbox(
        spark, source(manifests=[manifest(1, items)], service_calls=calls)
    )
    waiting_df = states_df.where("state = 'waiting'")
    assert collect_sorted_tuples(waiting_df, "run_no", "item_pos") == [
        (1, 1),
        (1, 3),
        (2, 1),
    ]
    assert collect_sorted_tuples(states_df.where("sent"), "run_no", "item_pos") == [
        (2, 2)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_ready_request_payloads_match_deployment(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    deployed_items = run_sql(
        source_dir, build_equivalent_sql("deploy_items")
    ).to_pylist()
    payloads = {
        (row["deploy_id"], row["item_pos"]): row["payload"] for row in deployed_items
    }
    states = collect_dicts(queries.deployment_outbox(spark, source_dir))
    assert len(states) == 2 * len(payloads)
    for row in states:
        payload = payloads[row["deploy_id"], row["item_pos"]]
        assert (row["request"] is not None) == (row["state"] == "ready")
        if row["run_no"] == 2 and row["request"] and payload is not None:
            assert (
                json.loads(row["request"])["definition"]["parts"][0]["payload"]
                == payload
            )
