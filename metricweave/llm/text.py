"""Helpers shared by the text operators: Arrow batches in and out, and ASCII word splitting.

Words are runs of characters other than space and \\t \\n \\v \\f \\r; bytes.split() splits UTF-8
text at exactly these.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one output batch holds; texts are read one at a time, so memory follows the longest text.
BATCH_ROWS = 2000
#: Bytes of rows that Spark hands to Python at once; a batch of whole texts is held on both sides.
INPUT_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Lower the session's bytes per Arrow batch to INPUT_BYTES, if it allows more.

    Spark has this for whole sessions only. By default, each task holds up to 10,000 texts twice.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() <= INPUT_BYTES:
        spark.conf.set(name, INPUT_BYTES)


def map_rows(
    df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Apply a generator over a partition's rows (as tuples), with Arrow between Spark and Python."""
    arrow = arrow_schema(df.sparkSession, schema)
    small_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)

        made = iter(rows(read()))
        while part := list(islice(made, batch_rows)):
            columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), arrow.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes of text that are hashed at once; longer texts are cut between words.
HASHED_BYTES = 1 << 20
BETWEEN_WORDS = re.compile(rb"[\x20\x09-\x0D]")
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A fixed random number for every byte, and an odd base with its inverse modulo 2**64.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
BASE = 0x2545F4914F6CDD1B


@lru_cache(2)
def powers(base: int, bits: int) -> np.ndarray:
    """base**i modulo 2**64 for i below 2**bits."""
    found = np.ones(1, np.uint64)
    for i in range(bits):
        found = np.concatenate([found, found * np.uint64(pow(base, 1 << i, 1 << 64))])
    return found


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, the same in every process; A-Z may count as a-z.

    A word's hash is a polynomial of its bytes, taken from running sums over the whole text.
    """
    if len(data) > HASHED_BYTES and (cut := BETWEEN_WORDS.search(data, HASHED_BYTES)):
        parts, at = [], 0
        while cut:
            parts.append(word_hashes(data[at : cut.start()], fold_case))
            at = cut.end()
            cut = BETWEEN_WORDS.search(data, at + HASHED_BYTES)
        return np.concatenate([*parts, word_hashes(data[at:], fold_case)])
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~BLANK[codes]
    start, end = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    bits = max(len(codes), 1 << 16).bit_length()
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((FOLDED_CODES if fold_case else BYTE_CODES)[codes] * powers(BASE, bits)[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * powers(pow(BASE, -1, 1 << 64), bits)[start])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every window of `size` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out += hashes[i : n + i]
    return mix(out)


def word_count(text: str):
    """Words of a text column; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def add_columns(
    df: DataFrame, inputs: list[str], values: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """The rows of df with columns made in Python from some of its own; the others pass by untouched.

    `values` gives one tuple for each row of inputs, in the same order.
    """
    at = [df.columns.index(c) for c in inputs]
    added = arrow_schema(df.sparkSession, schema)
    small_batches(df.sparkSession)
    full = T.StructType([*df.schema.fields, *df.sparkSession.createDataFrame([], schema).schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                made = zip(*values(zip(*(batch.column(i).to_pylist() for i in at), strict=True)), strict=True)
                columns = [pa.array(c, t) for c, t in zip(made, added.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=full.names)

    return df.mapInArrow(run, full)


def unused(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of df has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def reliable(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder, so that lost executors don't force a recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """df written as a table below the shared checkpoint folder; later reads take only the columns they need."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
