import base64
import random
from collections import Counter

import pytest

from tenantlens.llm.token_counts import TokenLedger, Vocabulary, count_tokens
from tenantlens.sinks.files import Journal
from tests.llm.corpus import make_df, random_text
from tests.support import assert_same_rows, collect_sorted_tuples

CHANGES_SCHEMA = "change string, doc_id long, text string, source string, lang string"


def make_vocabulary(name: str, *merged_tokens: bytes) -> Vocabulary:
    tokens = [*(bytes([value]) for value in range(256)), *merged_tokens]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    return Vocabulary(name, b"\n".join(lines))


BYTES = make_vocabulary("small.tiktoken")
PAIRS = make_vocabulary("small.tiktoken", b"ab")


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    totals = {}
    for _, text, source, lang in rows:
        num_bytes = len((text or "").encode())
        num_merges = (text or "").count("ab")
        for version, num_tokens in (BYTES.version, num_bytes), (
            PAIRS.version,
            num_bytes - num_merges,
        ):
            totals.setdefault((source, lang, version), Counter()).update(
                d=1, b=num_bytes, t=num_tokens
            )
    return [(*group_key, *sums.values()) for group_key, sums in totals.items()]


def test_totals_match_reference_across_random_change_batches(spark, tmp_path):
    rng, ledger, live_rows, expected_totals = (
        random.Random(1),
        TokenLedger(spark, str(tmp_path)),
        [],
        {},
    )
    for batch_id in "abcd":
        changes = [
            (
                rng.choice(["insert", "insert", "revise", "delete", None]),
                rng.choice([*range(25), None]),
                rng.choice(
                    [random_text(rng, 20), random_text(rng, 3), "é😀", "", None]
                ),
                rng.choice(["web", "web", "books", None]),
                rng.choice(["en", None]),
            )
            for _ in range(30)
        ]
        changes += changes[:5]
        retracted_ids = {
            row[1] for row in changes if row[0] in ("revise", "delete")
        } - {None}
        live_rows = [row for row in live_rows if row[0] not in retracted_ids]
        live_rows += [row[1:] for row in changes if row[0] in ("insert", "revise")]
        expected_totals[batch_id] = reference_token_counts(live_rows)
        assert ledger.commit(
            batch_id, make_df(spark, changes, CHANGES_SCHEMA), [BYTES, PAIRS]
        )
        assert not ledger.commit(
            "a", make_df(spark, changes, CHANGES_SCHEMA), [BYTES, PAIRS]
        )
        assert_same_rows(
            collect_sorted_tuples(ledger.totals()), expected_totals[batch_id]
        )
    assert_same_rows(
        collect_sorted_tuples(ledger.totals(as_of="b")), expected_totals["b"]
    )


def test_failed_commit_is_atomic_and_retryable(spark, tmp_path, monkeypatch):
    def simulate_crash(*_, **__):
        raise OSError("lost before the batch was recorded")

    ledger = TokenLedger(spark, str(tmp_path))
    changes_df = make_df(
        spark,
        [("insert", 1, "abc", "web", "en", "x")],
        f"{CHANGES_SCHEMA}, tokens string",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", simulate_crash)
        ledger.commit("a", changes_df, [PAIRS])
    with pytest.raises(Exception, match="Unknown change: upsert"):
        ledger.commit("a", changes_df.replace("insert", "upsert"), [PAIRS])
    assert (
        ledger.commit("empty", make_df(spark, [], CHANGES_SCHEMA), [PAIRS])
        and ledger.totals().isEmpty()
    )

    ledger.commit("a", changes_df, [PAIRS])
    assert collect_sorted_tuples(ledger.totals()) == [
        ("web", "en", PAIRS.version, 1, 3, 2)
    ]
    ledger.commit("b", changes_df.replace("insert", "delete"), [])
    assert ledger.totals().isEmpty()


def test_compaction_keeps_only_live_entries_and_preserves_totals(spark, tmp_path):
    def commit(batch_id, *changes):
        rows = [(*change, "web", "en") for change in changes]
        return ledger.commit(batch_id, make_df(spark, rows, CHANGES_SCHEMA), [PAIRS])

    ledger = TokenLedger(spark, str(tmp_path))
    commit(
        "a",
        ("insert", 1, "ab"),
        ("insert", 1, "ab"),
        ("insert", 2, "x"),
        ("insert", 3, "x"),
    )
    commit("b", ("revise", 2, "xyz"), ("delete", 3, None), ("insert", None, "x"))
    obsolete_dirs = ledger.compact()
    assert len(obsolete_dirs) == 2
    assert not any(
        directory in path
        for directory in obsolete_dirs
        for path in ledger.entries().inputFiles()
    )
    live_entries = collect_sorted_tuples(
        ledger.entries(), "doc_id", "documents", "tokens"
    )
    assert live_entries == [(None, 1, 1), (1, 2, 2), (2, 1, 3)]

    assert not commit("a", ("delete", 2, None)) and commit("c", ("delete", 1, None))
    assert collect_sorted_tuples(ledger.totals(), "documents", "tokens") == [(2, 4)]
    assert collect_sorted_tuples(ledger.totals(as_of="b"), "documents", "tokens") == [
        (4, 6)
    ]


def test_very_long_word_is_tokenized_without_truncation(spark):
    docs_df = make_df(
        spark, [(None, 1, "ab" * 600_000 + " " * 30_000, None, None)], CHANGES_SCHEMA
    )
    assert collect_sorted_tuples(count_tokens(docs_df, [PAIRS]), "tokens") == [
        (630_000,)
    ]


def test_loads_each_supported_tokenizer_format(spark):
    filenames = ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
    docs_df = make_df(
        spark, [(None, 1, "Hello world <|endoftext|>", None, None)], CHANGES_SCHEMA
    )
    counts_df = count_tokens(
        docs_df, [Vocabulary.load(filename) for filename in filenames]
    )
    json_count, tiktoken_count, sentencepiece_count = (
        n for _, n in collect_sorted_tuples(counts_df, "tokenizer", "tokens")
    )
    assert json_count == tiktoken_count == 9 and sentencepiece_count > 4
