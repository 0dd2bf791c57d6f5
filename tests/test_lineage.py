"""Test the lineage reports against a breadth-first search reference implementation."""

import random
from collections import defaultdict

import pytest

from tenantlens.operators import graphs, reach
from tenantlens.plans.reports.lineage import (
    guest_source_exposure,
    lineage_impact,
    workspace_dependency_groups,
)
from tenantlens.sinks.scratch import materialize
from tests.support import (
    activity,
    assert_same_rows,
    collect_dicts,
    read_rows,
    record,
    collect_sorted_tuples,
)


def read_current_artifacts(source_dir):
    scans = read_rows(source_dir, "workspace_scans")
    scans.sort(key=lambda scan: (scan["extracted_at"], scan["record_id"]))
    return {
        scan["workspace_id"]: [
            artifact
            for artifact in scan["artifacts"] or []
            if artifact and artifact["artifact_id"] is not None
        ]
        for scan in scans
    }


def shortest_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node].difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_lineage_impact(source_dir):
    all_artifacts = [
        artifact
        for artifacts in read_current_artifacts(source_dir).values()
        for artifact in artifacts
    ]
    report_ids = {
        artifact["artifact_id"]
        for artifact in all_artifacts
        if artifact["artifact_type"] == "Report"
    }
    dependents = defaultdict(set)
    for artifact in all_artifacts:
        for upstream_id in artifact["upstream_ids"] or []:
            dependents[upstream_id].add(artifact["artifact_id"])
    for artifact_id in {artifact["artifact_id"] for artifact in all_artifacts}:
        distances = shortest_distances(artifact_id, dependents)
        downstream = distances.keys() - {artifact_id}
        direct_count = len(dependents[artifact_id] - {artifact_id})
        yield artifact_id, direct_count, len(downstream), len(
            downstream & report_ids
        ), max(distances.values())


def reference_dependency_groups(source_dir):
    workspaces = read_current_artifacts(source_dir)
    workspaces_by_artifact = defaultdict(set)
    adjacency = defaultdict(set)
    for workspace, artifacts in workspaces.items():
        for artifact in artifacts:
            workspaces_by_artifact[artifact["artifact_id"]].add(workspace)
    for workspace, artifacts in workspaces.items():
        for upstream_id in {
            parent_id
            for artifact in artifacts
            for parent_id in artifact["upstream_ids"] or []
        }:
            for neighbour in workspaces_by_artifact[upstream_id] - {workspace}:
                adjacency[workspace].add(neighbour)
                adjacency[neighbour].add(workspace)
    for workspace in workspaces:
        component = shortest_distances(workspace, adjacency)
        yield workspace, min(component), len(component), len(adjacency[workspace])


def make_lineage_scans(*workspaces):
    """Build one workspace scan for each mapping of artifact ID to upstream IDs."""
    return [
        record(
            index,
            workspace_id=f"w{index * 37 % 1009}",
            artifacts=[
                {
                    "artifact_id": str(artifact_id),
                    "artifact_type": "Report" if index % 3 == 0 else None,
                    "upstream_ids": list(map(str, upstream_ids)),
                }
                for artifact_id, upstream_ids in dependencies.items()
            ],
        )
        for index, dependencies in enumerate(workspaces)
    ]


def assert_lineage_reports_match(spark, source_dir):
    assert_same_rows(
        collect_dicts(lineage_impact(spark, source_dir)),
        reference_lineage_impact(source_dir),
    )
    groups_df = workspace_dependency_groups(spark, source_dir)
    assert_same_rows(collect_dicts(groups_df), reference_dependency_groups(source_dir))


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_lineage_reports_match(spark, sample_dir)


def test_matches_reference_on_edge_cases(spark, awkward_dir):
    assert_lineage_reports_match(spark, awkward_dir)


def test_matches_reference_on_long_chain_and_cycle(spark, source):
    chain = [{node: [node - 1]} for node in range(40)]
    cycle = [{f"c{node}": [f"c{(node + 1) % 8}"]} for node in range(8)]
    assert_lineage_reports_match(
        spark, source(workspace_scans=make_lineage_scans(*chain, *cycle))
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_reference_with_hubs_and_widely_shared_artifacts(
    spark, source, monkeypatch, seed
):
    rng = random.Random(seed)
    id_pool = [*range(70), *[0, 1, 2] * 8]
    workspaces = [
        {rng.choice(id_pool): rng.choices(id_pool, k=rng.randrange(3)) for _ in "ab"}
        for _ in range(60)
    ]
    monkeypatch.setattr(reach, "HUB_GROWTH", seed)
    monkeypatch.setattr(graphs, "NARROW_SIDE", 1)
    assert_lineage_reports_match(
        spark, source(workspace_scans=make_lineage_scans(*workspaces))
    )


def test_materialized_rows_are_linear_in_bottleneck_graph_size(
    spark, source, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    branches, row_counts = range(50), []
    leaves = [{f"in{a}.{b}": [] for b in branches} for a in branches]
    inputs = [{f"in{a}": list(leaves[a]), **leaves[a]} for a in branches]
    outputs = [
        {f"out{a}": ["neck"], **{f"out{a}.{b}": [f"out{a}"] for b in branches}}
        for a in branches
    ]
    bottleneck = {"neck": [f"in{a}" for a in branches]}
    source_dir = source(
        workspace_scans=make_lineage_scans(*inputs, bottleneck, *outputs)
    )
    monkeypatch.setattr(reach, "materialize", materialize_and_count)
    assert_same_rows(
        collect_dicts(lineage_impact(spark, source_dir)),
        reference_lineage_impact(source_dir),
    )
    assert sum(row_counts) < 5 * 5101


def test_guest_exposure_includes_sources_at_end_of_long_chain(spark, source):
    chain = {node: [node - 1] for node in range(40)}
    shared_scan, private_scan = make_lineage_scans(
        {"report": [39], "board": ["report"]}, chain
    )
    shared_scan["members"] = [
        {"user_id": " Gil", "user_type": "Guest"},
        {"user_id": "staff"},
    ]
    private_scan["artifacts"][0]["datasources"] = [{"server": "DB"}, {"server": "db"}]
    shared_scan["artifacts"][1]["datasources"] = [None]
    exports = [activity(1, user_id="GIL", operation="Export", artifact_id="report")] * 2
    source_dir = source(
        workspace_scans=[shared_scan, private_scan], activity_log=exports
    )
    assert collect_sorted_tuples(guest_source_exposure(spark, source_dir)) == [
        ("gil", None, None, None, 1, 0, 0),
        ("gil", None, "db", None, 2, 40, 1),
    ]
