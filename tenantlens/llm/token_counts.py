"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch of changes is tokenized once and stored as signed per-document entries, whose sum is
added to the previous batch's totals. A later batch retracts a document using those entries, so it
needs neither the old text nor the old tokenizer. Compaction nets out the entries, so the data read
by a retraction scales with the live corpus rather than with its history.
"""

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.batches import BroadcastDataclass, iter_text_chunks
from tenantlens.sinks.files import Journal
from tenantlens.sources.inline import empty_table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "bytes", "tokens")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, bytes long, tokens long"
ENTRIES_SCHEMA = f"doc_id long, {TOTALS_SCHEMA}"

# Pre-tokenization pattern for byte-level BPE rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in word length, so longer unbroken runs are split before tokenizing.
MAX_RUN_LENGTH = 10_000
LONG_RUN_PATTERN = re.compile(rf"(\S{{{MAX_RUN_LENGTH}}}|\s{{{MAX_RUN_LENGTH}}})")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: BPE ranks (.tiktoken), a SentencePiece .model or a .json definition."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a file from `directory` (default: TOKENIZER_DIR). Executors do not need the file."""
        if Path(name).suffix not in (".tiktoken", ".model", ".json"):
            raise ValueError(f"{name} is no known kind of tokenizer file")
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )

    @property
    def version(self) -> str:
        """The file name plus a content hash, so that a modified file gets separate totals."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def encoder(self) -> Callable[[str], Sequence]:
        """Return a function that tokenizes text, treating special tokens as ordinary text.

        Only the library for this file format has to be installed.
        """
        if self.name.endswith(".tiktoken"):
            import tiktoken

            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            return tiktoken.Encoding(
                self.name,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            ).encode_ordinary
        if self.name.endswith(".model"):
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, documents, bytes, tokens) per row and vocabulary.

    Texts are never truncated. A null text counts as one document with zero bytes and tokens.
    """
    broadcasts = {
        vocab.version: BroadcastDataclass(docs.sparkSession, vocab)
        for vocab in vocabularies
    }

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = {}
        for chunk in iter_text_chunks(batches):
            encoders = encoders or {
                version: vocab.value.encoder() for version, vocab in broadcasts.items()
            }
            split_texts = [_split_long_runs(text) for text in chunk["text"].to_pylist()]
            for version, encode in encoders.items():
                token_counts = [
                    sum(len(encode(piece)) for piece in pieces)
                    for pieces in split_texts
                ]
                yield (
                    chunk.drop_columns("text")
                    .append_column("tokenizer", pa.repeat(version, len(chunk)))
                    .append_column("tokens", pa.array(token_counts, pa.int64()))
                )

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        "lang",
        F.octet_length(text).cast("long").alias("bytes"),
        text.alias("text"),
    )
    counts = texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, source string, lang string, bytes long, tokenizer string, tokens long",
    )
    entries = counts.withColumn("documents", F.lit(1).cast("long"))
    return entries.select("doc_id", *GROUP_COLUMNS, *MEASURES)


@dataclass(frozen=True)
class TokenLedger:
    """The signed entries and running totals of all committed batches, stored in `folder`."""

    spark: SparkSession
    folder: str

    def commit(
        self, batch_id: str, changes: DataFrame, vocabularies: Sequence[Vocabulary]
    ) -> bool:
        """Apply a batch of changes. Return False if `batch_id` is already committed.

        `changes` has the columns (change, doc_id, text, source, lang). The change types are:

        - 'insert' counts the row with each of `vocabularies`. Duplicate rows each count. To
          backfill a new tokenizer, insert the corpus again with only that tokenizer.
        - 'delete' retracts the id's entries from earlier batches, for every tokenizer. An unknown
          or null id retracts nothing, and duplicate deletes retract only once.
        - 'revise' does both.

        A row with a null `change` is ignored, and any other value fails the batch. A null source
        or language forms its own group. A batch writes to new directories and takes effect only
        once it is recorded in the journal, so a failed call is safe to retry.
        """
        committed = self._committed()
        if batch_id in committed:
            return False

        change = F.col("change")
        unknown_change_error = F.raise_error(
            F.concat(F.lit("Unknown change: "), change)
        )
        should_insert = (
            F.when(change.isin("insert", "revise"), True)
            .when(change.isNull() | (change == "delete"), False)
            .otherwise(unknown_change_error)
        )
        retracted_ids = (
            changes.where(change.isin("delete", "revise")).select("doc_id").distinct()
        )
        prior_totals = _net_totals(
            self.entries().join(retracted_ids, "doc_id", "left_semi"),
            "doc_id",
            *GROUP_COLUMNS,
        )
        retractions = prior_totals.withColumns(
            {name: -F.col(name) for name in MEASURES}
        )

        attempt = uuid.uuid4().hex
        delta = count_tokens(changes.where(should_insert), vocabularies).unionByName(
            retractions
        )
        delta.write.parquet(self._path(attempt, "entries"))
        stored_delta = self._read([attempt], "entries", ENTRIES_SCHEMA).drop("doc_id")
        _net_totals(
            self.totals().unionByName(stored_delta), *GROUP_COLUMNS
        ).write.parquet(self._path(attempt, "totals"))
        self._journal().record(
            batches=committed | {batch_id: attempt}, runs=[*self._runs(), attempt]
        )
        return True

    def compact(self) -> list[str]:
        """Replace the entries with their net sums per document, leaving the totals unchanged.

        Returns the directories that are no longer referenced, which the caller may clean up. A
        failed call leaves the ledger unchanged.
        """
        old_runs, attempt = self._runs(), uuid.uuid4().hex
        _net_totals(self.entries(), "doc_id", *GROUP_COLUMNS).write.parquet(
            self._path(attempt, "entries")
        )
        self._journal().record(batches=self._committed(), runs=[attempt])
        return [self._path(run, "entries") for run in old_runs]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return document, byte and token totals by source, lang and tokenizer.

        `as_of` selects the totals after a given batch, and defaults to the latest.
        """
        committed = self._committed()
        attempts = (
            list(committed.values())[-1:] if as_of is None else [committed[as_of]]
        )
        return self._read(attempts, "totals", TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the signed per-document entries of all committed batches, netted where compacted."""
        return self._read(self._runs(), "entries", ENTRIES_SCHEMA)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")

    def _committed(self) -> dict[str, str]:
        return self._journal().last().get("batches", {})

    def _runs(self) -> list[str]:
        """Return the ids of the attempts whose entries are in use."""
        return self._journal().last().get("runs") or list(self._committed().values())

    def _path(self, attempt: str, table: str) -> str:
        return f"{self.folder}/batches/{attempt}/{table}"

    def _read(self, attempts: list[str], table: str, schema: str) -> DataFrame:
        if not attempts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(a, table) for a in attempts)
        )


def _net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.where(F.col("documents") != 0)


def _split_long_runs(text: str) -> list[str]:
    return [text] if len(text) <= MAX_RUN_LENGTH else LONG_RUN_PATTERN.split(text)
