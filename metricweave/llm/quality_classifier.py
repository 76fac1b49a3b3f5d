"""Tell good documents from bad ones by statistics of their text, with gradient-boosted trees.

Training sorts every statistic into a few dozen bins and grows each tree level by level from sums per
bin. All trees are full binary trees of one depth, held in flat arrays: the children of node i are
2i + 1 and 2i + 2, so many documents walk down a tree at once by array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import BLANK, add_columns, map_rows, unused, window_hashes, word_hashes

#: Labelled documents that training reads at most, picked by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 60, 4, 64
LEARNING_RATE, RIDGE = 0.2, 1.0
THRESHOLD = 0.3

#: Kinds of bytes whose share of a text is measured.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>", b"@/\\_=+~^`[]{}", b"\n", bytes(range(128, 256)))
KIND_OF = np.array([next((i for i, k in enumerate(KINDS) if b in k), len(KINDS)) for b in range(256)])


def repeated_share(hashes: np.ndarray) -> float:
    return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def text_statistics(text: str | None) -> list[float]:
    """Measures of length, spelling, layout and repetition; a null text counts as empty."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8)
    words = word_hashes(data)
    inside = np.concatenate([[False], ~BLANK[codes], [False]])
    lengths = np.diff(np.flatnonzero(inside[1:] != inside[:-1]))[::2]
    last = codes[np.flatnonzero(inside[1:-1] & ~inside[2:])]  # each word's last byte
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, uses = np.unique(words, return_counts=True)
    shares = np.bincount(KIND_OF[codes], minlength=len(KINDS) + 1)[: len(KINDS)] / max(len(codes), 1)
    return [
        np.log1p(len(words)),
        lengths.mean() if len(words) else 0.0,
        lengths.std() if len(words) else 0.0,
        *shares,
        np.isin(KIND_OF[last], (3, 4, 5)).mean() if len(words) else 0.0,
        repeated_share(words),
        uses.max(initial=0) / max(len(words), 1),
        repeated_share(window_hashes(words, 3)),
        repeated_share(window_hashes(words, 8)),
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        np.log1p(len(words) / max(len(lines), 1)),
    ]


@dataclass
class BoostedTrees:
    """Trees in flat arrays, a row each; a document's score is the logistic of its leaves' sum."""

    base: float
    statistic: np.ndarray  # what each inner node looks at
    above: np.ndarray  # and the value beyond which a document goes right
    leaves: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for statistic, above, leaves in zip(self.statistic, self.above, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(statistic):  # all reach the leaves at the same depth
                node = 2 * node + 1 + (x[rows, statistic[node]] > above[node])
            total += leaves[node - len(statistic)]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit 0/1 labels y. With one label only, or none, every score is that label's share (or a half)."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not 0 < y.sum() < len(y):
        return BoostedTrees(base, *(np.zeros((0, inner), t) for t in (np.int64, float)), np.zeros((0, inner + 1)))
    n, width = x.shape
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)])
    cells = binned + np.arange(width) * BINS
    total = np.full(n, base)
    statistic, above, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * BINS + cells).ravel()
            size = count * width * BINS
            g, h = (np.bincount(cell, np.repeat(v, width), size).reshape(count, width, BINS).cumsum(2) for v in (slope, curve))
            gain = g**2 / (h + RIDGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + RIDGE)
            best = gain[..., :-1].reshape(count, -1).argmax(1)  # the last bin has nothing to its right
            chosen, cut = np.divmod(best, BINS - 1)
            statistic[t, first : first + count], above[t, first : first + count] = chosen, edges[cut, chosen]
            node = 2 * node + 1 + (binned[np.arange(n), chosen[node - first]] > cut[node - first])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        leaves[t] = LEARNING_RATE * g / (h + RIDGE)
        total += leaves[t][leaf]
    return BoostedTrees(base, statistic, above, leaves)


def train_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learn from labels (doc_id, quality); rows with a null in either are left out.

    A document labelled twice counts as good if one label says so.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(training_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "quality")

    def measure(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, quality in read:
            yield str(doc_id), text_statistics(text), int(quality > 0)

    measured = map_rows(texts, measure, "doc_id string, statistics array<double>, good int").collect()
    measured.sort()  # the same trees whichever task ends first
    return grow_trees(np.array([r["statistics"] for r in measured]), np.array([r["good"] for r in measured], float))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, kept from training so that scores can be checked on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(model: BoostedTrees, read: Iterator[tuple]) -> Iterator[tuple]:
    """A score (0 to 1) for each row, whose last value is the text; the values before it are kept."""
    while some := list(islice(read, 256)):
        scores = model(np.array([text_statistics(row[-1]) for row in some]))
        yield from ((*row[:-1], score) for row, score in zip(some, scores.tolist(), strict=True))


def quality_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (higher: likelier good) and predicted (1 from THRESHOLD) for every row of docs.

    Null and empty texts are scored like any other. Other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels.where(~held_out())))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_rows(docs.select("doc_id", "text"), lambda read: quality_scores(known.value, read), f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, as they were, whose score reaches the threshold."""
    known, score = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels.where(~held_out()))), unused(docs, "score")
    return add_columns(docs, ["text"], lambda read: quality_scores(known.value, iter(read)), f"{score} double").where(F.col(score) >= threshold).drop(score)
