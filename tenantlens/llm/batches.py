"""Input helpers for Python tasks: size-bounded Arrow batches of text, and broadcast models."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 << 20

Model = TypeVar("Model")


class BroadcastDataclass(Generic[Model]):
    """A dataclass wrapper that broadcasts only the fields, as executors may lack its module."""

    def __init__(self, spark: SparkSession, model: Model) -> None:
        self._class = type(model)
        self._fields = spark.sparkContext.broadcast(vars(model))

    @property
    def value(self) -> Model:
        return self._class(**self._fields.value)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
