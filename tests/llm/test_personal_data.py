# All addresses, numbers and accounts in this file are synthetic test data.
import random

from pyspark.sql import functions as F

from tenantlens.llm.personal_data import RECOGNISERS, find_personal_data, redact
from tests.llm.corpus import TEXTS_SCHEMA, make_df, reference_pii_spans
from tests.support import collect_dicts, collect_sorted_tuples


def detect_pii_spans(
    spark, texts: list[str], recognisers=RECOGNISERS
) -> list[list[dict]]:
    rows = collect_dicts(
        find_personal_data(make_df(spark, list(enumerate(texts))), recognisers)
    )
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_linear_time_patterns_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- ()\n_aZé😀0",
        "a@b.c",
        "12",
        "255",
        "256",
        "007",
        "1.2.3",
        "+1 (555) 010-9999",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "x.y@mail.example",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts.append(" or ".join(texts))
    for text, spans in zip(
        texts, detect_pii_spans(spark, texts, RECOGNISERS[:4]), strict=True
    ):
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans
        ] == reference_pii_spans(text)


def test_validates_checksums_and_scores_by_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.55)],
        "Visa 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "her SSN is 123-45-6789": [("ssn", 0.75)],
        "part 123-45-6789": [],
        "SSN 000-45-6789": [],
        "123456780 is the routing number": [("routing", 0.65)],
        "routing number 123456781": [],
        "call (555) 010-9999 or 555.010.9998": [("local_phone", 0.75)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "recall 555-010-9999": [],
    }
    actual = detect_pii_spans(spark, list(expected))
    assert [[(s["kind"], s["score"]) for s in spans] for spans in actual] == list(
        expected.values()
    )


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    long_prefixes = [
        "a" * 500_000 + " @",
        "1 " * 250_000,
        "1" * 500_000,
        "1." * 1000 + "+" * 500_000,
    ]
    texts = [f"{prefix} a@b.example" for prefix in long_prefixes] + [
        "a@b" + ".c" * 250_000
    ]
    for text, spans in zip(texts, detect_pii_spans(spark, texts), strict=True):
        assert (spans[-1]["kind"], spans[-1]["end"]) == ("email", len(text))


def test_redaction_handles_edge_case_rows_and_column_name_collisions(spark):
    nested_pii_text = "😀 4111111111111111@mail.example, 10.0.0.1."
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, nested_pii_text, 1),
        (2, nested_pii_text, 1),
        (3, "nothing", None),
    ]
    spans_df = find_personal_data(make_df(spark, rows, f"{TEXTS_SCHEMA}, spans int"))
    redacted_text = redact(F.col("text"), F.col("spans")).alias("text")
    assert collect_sorted_tuples(spans_df.select("doc_id", redacted_text)) == [
        (None, None),
        (1, ""),
        (2, "😀 [EMAIL], [IP]."),
        (2, "😀 [EMAIL], [IP]."),
        (3, "nothing"),
    ]
    assert find_personal_data(make_df(spark, [])).isEmpty()
