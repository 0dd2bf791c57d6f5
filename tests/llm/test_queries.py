"""Tests for the queries and pipeline on the sample corpus and on synthetic tables."""

import hashlib
import random
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tenantlens.llm import queries, sql
from tenantlens.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_balanced_and_contiguous,
    apply_random_edits,
    make_df,
    reference_line_results,
    brute_force_neighbours,
    random_text,
    reference_pii_spans,
    write_table,
)
from tests.support import (
    assert_scalable,
    run_checks_concurrently,
    explain_plan,
    read_rows,
    collect_sorted_tuples,
    watching_writes,
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


def run_without_python_udfs(
    query, spark, source_dir: str, *columns: str
) -> list[tuple]:
    """Run a query, assert that no step runs Python on the executors, and return sorted rows."""

    def assert_native_plan(df) -> None:
        assert_scalable(df)
        assert not any(
            keyword in explain_plan(df) for keyword in ("Python", "Arrow", "Pandas")
        )

    with watching_writes(assert_native_plan):
        result_df = query(spark, source_dir)
    assert_native_plan(result_df)
    return collect_sorted_tuples(result_df, *columns)


def run_duckdb_sql(statement: str, source_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{source_dir}/documents.parquet").create_view("documents")
        return sorted(conn.sql(statement).fetchall())


def digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_contamination_flags_match_benchmark_ngram_overlap(spark, sample_dir, texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(sample_dir, "benchmark"))
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts
    ]
    actual = run_without_python_udfs(
        queries.benchmark_contamination, spark, sample_dir, "doc_id", "contaminated"
    )
    assert actual == sorted(expected) and any(flag for _, flag in actual)


def test_toxicity_on_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(source_dir, "labels")}
    scored = collect_sorted_tuples(
        queries.toxicity_scores(spark, source_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in scored
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in scored
        if held_out and doc_id in labels
    ]
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert errors < 0.1 * outcomes.count((1, 1))


def test_nearest_embeddings_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = sorted(read_rows(source_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    exact = brute_force_neighbours(vectors, range(0, len(rows), 100), 10)
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(spark, source_dir), "query_id", "vec_id"
    )
    assert len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in exact} & set(actual)
    ) >= 0.9 * len(exact)


def test_identical_texts_share_a_shard(spark, sample_dir, texts):
    columns = ("doc_id", "size", "text_crc32", "shard", "slot")
    assignments = run_without_python_udfs(
        queries.document_shards, spark, sample_dir, *columns
    )
    assert_balanced_and_contiguous(assignments, queries.NUM_SHARDS)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert [assignment[:3] for assignment in assignments] == sorted(expected)
    shards_by_checksum = defaultdict(set)
    for _, _, checksum, shard, _ in assignments:
        shards_by_checksum[checksum].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_pii_spans_and_digests_match_reference(spark, sample_dir, texts):
    def summarize_pii(text: str) -> tuple:
        spans = reference_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_KINDS
        ]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return *counts, digest(serialized), serialized

    actual = run_without_python_udfs(queries.personal_data_spans, spark, sample_dir)
    assert actual == sorted((doc_id, *summarize_pii(text)) for doc_id, text in texts)


def test_near_duplicate_components(spark, sample_dir):
    with watching_writes(assert_scalable):
        components_df = queries.near_duplicate_components(spark, sample_dir)
    assert collect_sorted_tuples(components_df) == run_duckdb_sql(
        sql.NEAR_DUPLICATE_COMPONENTS, sample_dir
    )


def test_deduplicated_lines(spark, sample_dir, texts):
    expected = [
        (doc_id, *counts, digest(text))
        for doc_id, text, *counts in reference_line_results(texts)
    ]
    assert run_without_python_udfs(
        queries.deduplicated_lines, spark, sample_dir
    ) == sorted(expected)
    assert run_duckdb_sql(sql.DEDUPLICATED_LINES, sample_dir) == sorted(expected)


def test_mixture_meets_token_budget_and_upweights_low_resource_languages(
    spark, sample_dir
):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    columns = ("doc_id", "domain", "n_tokens", "rate")
    mixture = run_without_python_udfs(
        queries.domain_mixture, spark, sample_dir, *columns
    )

    def compute_sampling_rate(*langs: str) -> float:
        selected = [
            (tokens, rate)
            for doc_id, _, tokens, rate in mixture
            if languages[doc_id] in langs
        ]
        return sum(tokens * rate for tokens, rate in selected) / sum(
            tokens for tokens, _ in selected
        )

    lang_matches = [
        domain == languages[doc_id]
        for doc_id, domain, *_ in mixture
        if domain != "low_quality"
    ]
    assert np.mean(lang_matches) > 0.95
    assert compute_sampling_rate(*set(languages.values())) == pytest.approx(
        queries.MIXTURE_SHARE, abs=0.01
    )
    assert compute_sampling_rate("es") > compute_sampling_rate("en") + 0.1


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with known toxic, duplicate and contaminated documents.

    IDs below 40 contain a made-up insult, 100 and 101 are exact and near duplicates of 50,
    and 102 contains a benchmark item.
    """
    rng = random.Random(1)
    source_dir = tmp_path_factory.mktemp("planted")
    separators = [" zorkish "] * 40 + [" "] * 60
    doc_texts = [
        separator.join(random_text(rng, 24) for _ in range(5))
        for separator in separators
    ]
    benchmark_text = random_text(rng, 20)
    doc_texts += [
        doc_texts[50],
        apply_random_edits(rng, doc_texts[50], 1),
        f"{random_text(rng, 90)} {benchmark_text}",
    ]
    doc_texts += [None, "", "x" * 500_000]
    docs = [
        (n, text, rng.choice(["en", "de", None]), None, None)
        for n, text in enumerate(doc_texts)
    ]
    write_table(
        source_dir, "documents", [*docs, docs[60], (None,) * 5], DOCUMENTS_SCHEMA
    )
    labels = [(n, 1, int(n < 40)) for n in range(100)]
    write_table(source_dir, "labels", labels, "doc_id long, quality int, toxic int")
    write_table(
        source_dir, "benchmark", [(1, benchmark_text)], "item_id long, text string"
    )
    return str(source_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        def run(session, docs_df, source_dir):
            stage_inputs.append(
                [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")]
            )
            assert docs_df.columns == list(DOCUMENT_COLUMNS)
            return stage(
                session, docs_df.withColumn("shard", docs_df["lang"]), source_dir
            )

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assignments = collect_sorted_tuples(
        corpus_pipeline.run(spark, planted_dir), "doc_id", "shard", "slot"
    )

    _, detoxified, deduplicated, decontaminated, sampled = stage_inputs
    assert detoxified == [None, *sorted([*range(40, 106), 60])]
    assert deduplicated == [None, *range(40, 100), *range(102, 106)]
    assert decontaminated == [doc_id for doc_id in deduplicated if doc_id != 102]
    assert set(sampled) < set(decontaminated) and len(sampled) == len(set(sampled)) > 30
    assert [doc_id for doc_id, *_ in assignments] == sampled
    assert_balanced_and_contiguous(assignments, queries.NUM_SHARDS)


@pytest.fixture(scope="module")
def empty_stage_outcomes(request, spark, planted_dir):
    def check(name: str) -> None:
        stage = dict(corpus_pipeline.STAGES)[name]
        assert stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), planted_dir).isEmpty()

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(empty_stage_outcomes, name):
    empty_stage_outcomes[name].result()


@pytest.fixture(scope="module")
def odd_table_outcomes(request, spark, tmp_path_factory):
    colliding_columns = "row score shard size spans word count text_hash domain rate line position".split()
    extra_ddl = "".join(f", {name} string" for name in colliding_columns)
    edge_case_rows = {
        f"documents {DOCUMENTS_SCHEMA}": [
            (1, "", None, None, None),
            *[(2, "a b", "en", "web", 3)] * 2,
        ],
        "labels doc_id long, quality int, toxic int, text string": [
            (2, 1, 1, "x"),
            (2, 0, 0, "x"),
        ],
        "benchmark item_id long, text string, doc_id long": [(1, "", 2)],
        "embeddings vec_id long, embedding array<float>": [
            (n, [1.0]) for n in range(5)
        ],
    }
    source_dirs = {
        expected_count: tmp_path_factory.mktemp("tables") for expected_count in (0, 4)
    }
    for table_spec, rows in edge_case_rows.items():
        table, schema = table_spec.split(" ", 1)
        padded_rows = [
            (*row, *colliding_columns) for row in [*rows, (None,) * len(rows[0])]
        ]
        for expected_count, source_dir in source_dirs.items():
            write_table(
                source_dir,
                table,
                padded_rows if expected_count else [],
                schema + extra_ddl,
            )

    def check(name: str) -> None:
        for expected_count, source_dir in source_dirs.items():
            assert (
                len(getattr(queries, name)(spark, str(source_dir)).collect())
                == expected_count
            )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "deduplicated_lines",
        "document_shards",
        "domain_mixture",
        "near_duplicate_components",
        "nearest_embeddings",
        "personal_data_spans",
        "toxicity_scores",
    ],
)
def test_query_handles_empty_input_edge_case_rows_and_column_collisions(
    odd_table_outcomes, name
):
    odd_table_outcomes[name].result()
