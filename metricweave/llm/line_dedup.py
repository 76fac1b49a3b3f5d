"""Lines repeated across documents, found through a sharded minimal perfect hash.

Lines are known by a 128-bit hash of their key. Those found in enough documents are dealt into
shards; a shard's minimal perfect hash numbers its lines without gaps, and compact arrays at these
numbers hold a fingerprint, the document count and the document that keeps the line. Documents
send their line hashes to the shards and probe the arrays; no line text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns, map_rows, mix, reliable, unused

MIN_CHARS = 40
MIN_DOCS = 5
#: Lines that one shard's arrays hold, about 30 bytes each.
SHARD_LINES = 500_000
#: Copies of each shard, so that documents sharing one line don't meet in one task.
COPIES = 8
#: Documents whose lines are looked up together.
PROBE_ROWS = 1_000


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key: ASCII white space stripped at both ends, A-Z lower-cased."""
    from xxhash import xxh3_128_digest

    key = line.strip()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxh3_128_digest(key.lower())


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id and the distinct line hashes of each text, joined in one binary."""

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in read:
            found = {line_hash(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
            if found:
                yield doc_id, b"".join(sorted(found))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, hashes binary")


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1: at each level, keys alone in their slot stay there."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        before = 0
        for level in levels:
            self.ranks.append(before + np.cumsum(level, dtype=np.int64) - 1)
            before += int(level.sum())

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = cls.slots(keys, len(levels), size := 2 * len(keys))
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for keys it wasn't built from, any number or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            slots = self.slots(keys[left], i, len(level))
            here = level[slots]
            found[left[here]] = self.ranks[i][slots[here]]
            left = left[~here]
        return found

    def dump(self) -> bytes:
        return b"".join(len(v).to_bytes(8, "little") + np.packbits(v).tobytes() for v in self.levels)

    @classmethod
    def load(cls, data: bytes) -> PerfectHash:
        levels, at = [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            end = at + 8 + (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data[at + 8 : end], np.uint8), count=size).astype(bool))
            at = end
        return cls(levels)


def halves(hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(hashes, np.uint64).reshape(-1, 2)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def repeated_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """hash, n_docs and last_doc (the largest doc_id) of the lines found in at least min_docs documents."""
    # a binary of 16-byte hashes, cut by Spark
    each = F.transform(F.sequence(F.lit(0), (F.length("hashes") / 16 - 1).cast("int")), lambda i: F.substring(F.col("hashes"), i * 16 + 1, F.lit(16)))
    lines = hashes.select("doc_id", F.explode(each).alias("hash"))
    return lines.groupBy("hash").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").cast("long").alias("last_doc")).where(F.col("n_docs") >= min_docs)


def build_index(lines: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard: its perfect hash and the fingerprint, count and keeper arrays."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        place, mark = halves(b"".join(group["hash"]))
        order = np.argsort((numbers := PerfectHash.build(place))(place))
        arrays = mark, group["n_docs"].to_numpy(np.int64), group["last_doc"].to_numpy(np.int64)
        return pd.DataFrame([(group["shard"].iloc[0], numbers.dump(), *(a[order].tobytes() for a in arrays))])

    dealt = lines.withColumn("shard", shard_of(F.col("hash"), n_shards))
    return dealt.groupBy("shard").applyInPandas(build, "shard int, numbers binary, marks binary, counts binary, keepers binary")


def shard_of(line, n_shards: int):
    """A hash's first two bytes deal it to a shard."""
    return (F.conv(F.hex(F.substring(line, 1, 2)), 16, 10).cast("int") % n_shards).cast("int")


def probe(hashes: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """doc_id and the joined hashes of the lines that it loses; documents that lose none have no row."""

    def split(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, joined in read:
            pairs = np.frombuffer(joined, np.uint64).reshape(-1, 2)
            first = pairs.view(np.uint8).reshape(-1, 16)
            shards = (first[:, 0].astype(np.int64) * 256 + first[:, 1]) % n_shards
            for shard in np.unique(shards):
                yield int(shard), doc_id, pairs[shards == shard].tobytes()

    def look_up(read: Iterator[tuple]) -> Iterator[tuple]:
        arrays: tuple = ()
        waiting: list[tuple] = []

        def answer() -> Iterator[tuple]:
            if waiting and arrays:
                numbers, marks, keepers = arrays
                joined = b"".join(w[1] for w in waiting)
                place, mark = halves(joined)
                owner = np.repeat(np.array([w[0] for w in waiting]), [len(w[1]) // 16 for w in waiting])
                at = numbers(place)
                lost = np.flatnonzero((at >= 0) & (marks[at] == mark) & (keepers[at] != owner))
                for doc_id, group in groupby(lost, key=lambda i: owner[i]):
                    yield int(doc_id), b"".join(joined[16 * i : 16 * i + 16] for i in group)
            waiting.clear()

        for _, _, doc_id, sent, marks, keepers in read:
            if doc_id is None:  # the next shard's arrays
                yield from answer()
                arrays = PerfectHash.load(sent), np.frombuffer(marks, np.uint64), np.frombuffer(keepers, np.int64)
            else:
                waiting.append((doc_id, sent))
                if len(waiting) == PROBE_ROWS:
                    yield from answer()
        yield from answer()

    sent = map_rows(hashes.where("doc_id is not null"), split, "shard int, doc_id long, sent binary")
    probes = sent.select("shard", (F.abs(F.xxhash64("doc_id")) % COPIES).cast("int").alias("copy"), "doc_id", "sent", F.lit(None).cast("binary").alias("marks"), F.lit(None).cast("binary").alias("keepers"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
    arrays = index.select("shard", copies, F.lit(None).cast("long").alias("doc_id"), F.col("numbers").alias("sent"), "marks", "keepers")
    met = arrays.unionByName(probes).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("doc_id").asc_nulls_first())
    return map_rows(met, look_up, "doc_id long, lost binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """docs with their texts rid of repeated lines, plus n_lines (before) and n_dropped.

    A line whose key has at least min_chars characters and is found in at least min_docs documents
    stays only in the one with the largest doc_id. Texts are split at \\n; null and empty texts are
    one empty line, and a null text stays null. Rows that repeat a doc_id count as one document and
    are treated alike; rows without a doc_id keep their lines. Columns of docs named n_lines or
    n_dropped are replaced.
    """
    hashes = line_hashes(docs, min_chars)
    lines = reliable(repeated_lines(hashes.where("doc_id is not null"), min_docs))
    n_shards = min(lines.count() // SHARD_LINES + 1, 65_536)
    lost = probe(hashes, build_index(lines, n_shards), n_shards)
    lost = lost.groupBy(F.col("doc_id").alias("loser")).agg(F.collect_list("lost").alias("lost"))

    docs = docs.drop("n_lines", "n_dropped")
    own, drops, kept = docs.columns, unused(docs, "drops"), unused(docs, "kept_text")
    joined = docs.join(lost.withColumnsRenamed({"lost": drops, "loser": f"{drops}_id"}), F.col("doc_id") == F.col(f"{drops}_id"), "left").drop(f"{drops}_id")

    def values(read: Iterator[tuple]) -> Iterator[tuple]:
        for text, parts in read:
            lines = (text or "").split("\n")
            if parts:
                gone = {part[i : i + 16] for part in parts for i in range(0, len(part), 16)}
                left = [line for line in lines if line_hash(line.encode(), min_chars) not in gone]
                yield "\n".join(left), len(lines), len(lines) - len(left)
            else:
                yield text, len(lines), 0

    made = add_columns(joined, ["text", drops], values, f"{kept} string, n_lines long, n_dropped long")
    return made.select(*(F.col(kept).alias(c) if c == "text" else F.col(c) for c in own), "n_lines", "n_dropped")


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and the SHA-256 of the text that stays."""
    made = drop_repeated_lines(docs.select("doc_id", "text"))
    return made.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
