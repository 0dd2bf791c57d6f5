"""Helpers for building small synthetic corpora, and reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars long"


def table(rows: list[tuple], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def write_table(directory: Path, name: str, rows: list[tuple], schema: str) -> None:
    pq.write_table(table(rows, schema), directory / f"{name}.parquet")


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefgh", length: int = 3
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(words(rng, n_words, alphabet))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1, length=6)[0]
    return " ".join(tokens)


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", lower_ascii(text or ""))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_duplicate_groups(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each (doc_id, text) row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    link_counts = [0] * len(rows)
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for index in merged:
                    components[index] = merged
    component_doc_ids = [
        {rows[index][0] for index in component} - {None} for component in components
    ]
    return [
        (
            row[0],
            len(shingle_sets[index]),
            min(component_doc_ids[index], default=None),
            link_counts[index],
        )
        for index, row in enumerate(rows)
    ]


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_line_results(rows: list[tuple]) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, index + 1, vec_id, distances[vec_id].item())
            for index, vec_id in enumerate(neighbour_ids[:k])
        ]
    return results


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
