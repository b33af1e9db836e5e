"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the text form of ``key`` (null counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def add_columns(df: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """``df`` without its ``text`` column and with what ``compute`` derives from it, batch by batch."""
    rest = [c for c in df.columns if c != text]
    fields = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in rest), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *(pa.array(v) for v in new.values())], [*rest, *new]
            )

    return df.select(*rest, text).mapInArrow(run, fields)


def keep_rows(df: DataFrame, text: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df`` whose ``text`` is ``wanted``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column(text)), pa.bool_()))

    return df.mapInArrow(run, df.schema)
