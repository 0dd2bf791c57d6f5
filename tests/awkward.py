"""Synthetic source tables with deliberately malformed data for the tests.

Values are drawn from small pools, so nulls, ties, duplicates, cycles and boundary timestamps
are common.
"""

import json
import random
from datetime import datetime

from tests.support import at, encoded, guid

OLD_IDS = [*map(guid, range(10, 18)), "ref-1", "ref-12", "aba", "a.$1\\", "é📈", ""]
NEW_IDS = [*map(guid, range(14, 24)), "ab", "ref-", ""]
NAMES = ["Sales", "sales", "Sales ", "Отчёт", "Main_Lakehouse", ""]
CONNECTIONS = [
    "pbi-service-api admin",
    "fabric-service-api admin",
    "PBI-service-api admin",
]
USERS = [
    "ann@a.example",
    " Ann@A.example ",
    "BOB@a.example",
    "çy@b.example",
    "di@b.example",
]
USERS += ["", " "]
SETTINGS = ["Export", "export", "Share"]
TOKENS = ["t1", "t2", "t3", "T1", ""]
WORKSPACES = [f"w{number}" for number in range(12)]
CAPACITIES = [f"c{number}" for number in range(5)]
ARTIFACTS = [f"a{number}" for number in range(24)]
DAYS = [0, 1, 2, 8, 20, 25, 26, 27, 28, 34, 35, 37, 38, 41, 42, 48, 49, 55]
SECONDS = [0, 0, 0.000001, 30, 3600, 43200.5, 86399.999999]


class EdgeCaseTables:
    """Generates all source tables from one seed. IDs and required columns are never null."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "manifests": [self.manifest(deploy_id) for deploy_id in range(40)],
            "listing_pages": self.rows("page_id", 700, self.listing_page),
            "service_calls": self.rows("call_id", 2500, self.service_call),
            "region_catalog": [self.region(name) for name in ("North", "South", "Öst")],
            "activity_log": self.rows("activity_id", 2500, self.activity),
            "workspace_extracts": self.rows("record_id", 300, self.workspace),
            "capacity_extracts": self.rows("record_id", 120, self.capacity),
            "workspace_scans": self.rows("record_id", 100, self.scan),
            "refreshable_extracts": self.rows("record_id", 1500, self.refreshable),
            "extract_pages": self.rows("page_id", 220, self.extract_page),
        }

    def rows(self, id_column: str, count: int, make_row) -> list[dict]:
        rows = [{id_column: row_id} | make_row() for row_id in range(count)]
        rows += self.random.sample(rows, count // 5)
        self.random.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def pick(self, pool):
        return self.maybe(self.random.choice(pool))

    def some(self, make_value, max_count: int = 4):
        return self.maybe(
            [self.maybe(make_value()) for _ in range(self.random.randint(0, max_count))]
        )

    def time(self, days=DAYS, seconds=SECONDS) -> datetime:
        return at(self.random.choice(days), seconds=self.random.choice(seconds))

    def header(self) -> dict:
        return {"tenant_id": self.random.randrange(4), "extracted_at": self.time()}

    def body(self, document: dict) -> str | None:
        included_fields = {
            key: value for key, value in document.items() if value or self.pick([0, 1])
        }
        text = json.dumps(
            included_fields, indent=self.pick([2]), ensure_ascii=bool(self.pick([0, 1]))
        )
        malformed = [
            None,
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"[{text}]",
            '{"error":1}',
        ]
        return self.random.choice(malformed) if self.random.random() < 0.08 else text

    def region(self, name: str) -> dict:
        return {
            "region_name": name,
            "continent": self.random.choice(["Upper", "Lower"]),
            "latitude": self.random.choice([12.0, -3.5, 0.1 + 0.2]),
            "longitude": self.random.choice([0.0, -179.9999, 100.0]),
            "place": "Gävle",
        }

    def payload(self) -> str | None:
        pool = [
            *OLD_IDS,
            guid(10).upper(),
            "ba",
            "x",
            "_",
            "📈",
            " ",
            " ",
            " ",
            " ",
            "\r\n",
            '"',
        ]
        valid = encoded("".join(self.random.choices(pool, k=self.random.randint(0, 7))))
        malformed = [
            f"{valid[:4]}\r\n{valid[4:]}\n",
            valid[:-1],
            f"!{valid[1:]}",
            "/w==",
            "QQ==QQ==",
        ]
        return self.pick([valid] * 20 + malformed)

    def endpoint(self) -> dict | None:
        return self.maybe(
            {"connectionString": self.pick(["s1", "s2"]), "id": self.pick(NEW_IDS)}
        )

    def named(self) -> dict:
        return {
            "displayName": self.pick(NAMES),
            "type": self.pick(["SemanticModel", "Report"]),
        }

    def item(self) -> dict:
        definition = self.maybe(
            {"parts": self.some(lambda: {"payload": self.payload()}, 5)}
        )
        return {
            "org_id": self.pick(OLD_IDS),
            "definition": definition,
            "extra": [1],
        } | self.named()

    def table_definition(self) -> dict:
        name = self.random.choice(["facts", "Facts", "days", "users"])
        columns = self.random.choice(
            ["id BIGINT", "Id STRING, seen TIMESTAMP", "day DATE, n INT"]
        )
        statements = [f"CREATE TABLE {name} ({columns})"] * 3
        statements += [f"DROP TABLE {name}", f"CREATE TABLE other ({columns})"]
        return {"table": self.maybe(name), "create_sql": self.pick(statements)}

    def manifest(self, deploy_id: int) -> dict:
        fields = ["conn_pbi_service_api_admin_old", "conn_fabric_service_api_admin_old"]
        document = {
            "old_workspace": self.pick(OLD_IDS),
            "connections": self.maybe({field: self.pick(OLD_IDS) for field in fields}),
            "items": self.some(self.item, 9),
            "sqlEndPointProperties": self.endpoint(),
            "table_definitions": self.some(self.table_definition),
        }
        return {
            "deploy_id": deploy_id,
            "tenant_id": 1,
            "workspace_id": guid(self.random.randrange(16, 21)),
            "started_at": self.time(DAYS[:3]),
            "body": self.body(document),
        }

    def entry(self) -> dict:
        return self.named() | {
            "id": self.pick(NEW_IDS),
            "displayName": self.pick(NAMES + CONNECTIONS),
            "name": self.pick(["facts", "DAYS"]),
            "properties": self.maybe({"sqlEndpointProperties": self.endpoint()}),
        }

    def listing_page(self) -> dict:
        listings = [
            "connections",
            "items_before",
            "items_after",
            "lakehouses",
            "tables",
        ]
        page = {"value": self.some(self.entry), "continuationToken": self.pick(TOKENS)}
        return {
            "deploy_id": self.random.randrange(2, 43),
            "listing": self.random.choice(listings),
            "request_token": self.pick([None, *TOKENS]),
            "fetched_at": self.time(),
            "body": self.body(page),
        }

    def service_call(self) -> dict:
        return {
            "deploy_id": self.random.choice([3] * 20 + list(range(2, 43))),
            "called_at": self.time(DAYS[:1]),
            "call_kind": self.random.choice(
                ["connection", "item", "poll", "rebind", "refresh"]
            ),
            "target_name": self.pick(NAMES[:3] + CONNECTIONS),
            "item_pos": self.pick(range(-1, 9)),
            "operation_id": self.pick(range(3)),
            "status_code": self.pick([200, 202, 429, 500]),
            "status": self.pick(["Running"] * 5 + ["Succeeded", "Failed", "succeeded"]),
            "result_id": self.pick(NEW_IDS + [None] * 4),
        }

    def activity(self) -> dict:
        details = {
            "client": self.pick(["web", ""]),
            "durationMs": self.pick([0, 7, 2**40]),
            "export": self.maybe({"rowCount": self.pick([5, -1, 900])}),
        }
        duplicate_key_bodies = [
            '{"note":1,"note":null}',
            '{"note":null,"Note":{"x":1},"note":2,"":3}',
        ]
        is_burst = self.random.random() < 0.06
        return {
            "tenant_id": self.random.randrange(5),
            "created_at": self.maybe(self.time([20] if is_burst else DAYS)),
            "published_at": self.time(),
            "operation": self.pick(
                ["View", "View", "view", "Edit", "Export", "Query", "Run"]
            ),
            "user_id": self.pick(
                USERS + [f"rare{self.random.randrange(40)}@a.example"]
            ),
            "workspace_id": (
                "w1" if is_burst else self.pick(WORKSPACES[1:] + ["unknown"])
            ),
            "artifact_id": self.pick(ARTIFACTS[:8] * 80 + ARTIFACTS),
            "succeeded": self.pick([True, False]),
            "details": self.pick([self.body(details)] * 8 + duplicate_key_bodies),
        }

    def workspace(self) -> dict:
        return self.header() | {
            "workspace_id": self.random.choice(WORKSPACES),
            "display_name": self.pick(NAMES[:1] * 6 + NAMES[:2]),
            "workspace_type": self.pick(["Workspace"] * 4 + ["Personal"]),
            "state": self.pick(["Active"] * 9 + ["active", "Deleted"]),
            "capacity_id": self.pick(CAPACITIES[:1] * 4 + CAPACITIES + ["unknown"]),
            "description": self.pick(["", 'two\nlines, "quoted"   \x00']),
        }

    def capacity(self) -> dict:
        return self.header() | {
            "capacity_id": self.random.choice(CAPACITIES),
            "display_name": self.pick(NAMES),
            "sku": self.pick(["C2", "C256", "c4", "C3"]),
            "state": self.pick(["Active", "Active", "Paused"]),
            "region_name": self.pick(["North", "South", "Öst", "north"]),
            "admins": self.some(lambda: self.pick(USERS)),
        }

    def datasource(self) -> dict:
        return {
            "source_type": self.pick(["Sql"]),
            "server": self.pick(["db.example", "DB.EXAMPLE"]),
            "database_name": self.pick(["main", "Main"]),
        }

    def artifact(self) -> dict:
        return {
            "artifact_id": self.pick(ARTIFACTS[:3] * 3 + ARTIFACTS),
            "artifact_type": self.pick(["Report", "SemanticModel", "Lakehouse"]),
            "display_name": self.pick(NAMES[:2]),
            "owner_id": self.pick(USERS),
            "modified_at": self.maybe(self.time(DAYS[:1], SECONDS[:3])),
            "upstream_ids": self.some(lambda: self.pick(ARTIFACTS + ["unknown"]), 3),
            "datasources": self.some(self.datasource),
        }

    def member(self) -> dict:
        return {
            "user_id": self.pick(USERS),
            "user_type": self.pick(["Member", "Guest", "guest"]),
            "access_right": self.pick(
                ["Admin", "Member", "Contributor", "Viewer", "admin"]
            ),
        }

    def scan(self) -> dict:
        return self.header() | {
            "workspace_id": self.random.choice(WORKSPACES[:-1]),
            "members": self.some(self.member, 8),
            "artifacts": self.some(self.artifact, 9),
        }

    def refreshable(self) -> dict:
        days = [27, 40, 41, 42]
        seconds = [0, 0, 30, 3600, 43200.5, 86000.25]
        last_refresh = {
            "started_at": self.maybe(self.time(days, seconds)),
            "ended_at": self.maybe(self.time(days)),
            "status": self.pick(["Completed", "Failed"] * 3 + ["InProgress", "failed"]),
            "refresh_type": self.pick(["Scheduled"]),
            "error_code": self.pick(["E1", "E2", "e1"]),
        }
        return self.header() | {
            "artifact_id": self.random.choice(ARTIFACTS),
            "workspace_id": self.pick(WORKSPACES),
            "capacity_id": self.pick(CAPACITIES[:2] * 20 + CAPACITIES),
            "last_refresh": self.maybe(last_refresh),
        }

    def setting(self) -> dict:
        return {
            "settingName": self.pick(SETTINGS),
            "area": self.pick(["Sharing", "Export"]),
            "enabled": self.pick([True, True, False]),
            "delegated": self.pick([True, True, False]),
            "securityGroups": self.some(lambda: self.pick(["b", "B", "📈", "￮"]), 3),
        }

    def overrides(self) -> dict:
        return {
            "capacityId": self.pick(CAPACITIES),
            "overrides": self.some(self.setting),
        }

    def git_connection(self) -> dict:
        timestamps = [
            "2025-03-09T02:30:00Z",
            "2025-02-30T10:11:12Z",
            "2025-03-04 10:11:12",
            "soon",
        ]
        remote = {
            "provider": "git",
            "repository": self.pick(NAMES),
            "branch": self.pick(["main"]),
        }
        return {
            "workspaceId": self.pick(WORKSPACES),
            "syncedAt": self.pick(timestamps),
            "remote": self.maybe(remote),
        }

    def extract_page(self) -> dict:
        factories = {
            "tenant_settings": self.setting,
            "delegated_settings": self.overrides,
            "git_connections": self.git_connection,
        }
        name = self.random.choice(list(factories))
        return {
            "tenant_id": self.random.randrange(4),
            "extracted_at": self.time([0, 7, 14], [0, 30, 86399.999999]),
            "extract_name": name,
            "body": self.body({"value": self.some(factories[name], 6)}),
        }
