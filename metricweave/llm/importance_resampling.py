"""Draw documents so that the sample reads like a target corpus, by the words and word pairs they use.

Each word and pair of words falls in a hash bucket. A bucket's gain is how much more often the target
uses it than the documents do; a document's weight is the mean gain of its features. Adding a random
number from a Gumbel distribution, fixed by the document's id, and taking the highest sums draws
without replacement in proportion to the weights.

Texts are searched many at a time: they are joined with a byte that UTF-8 never uses, one pass of a
regular expression finds the words of all, and the places where texts start tell which pairs would
cross from one into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from math import floor, log
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.envelope import with_sequence
from .text import map_rows, reliable, unused

BUCKETS, PERCENT, LEAST_WORDS, SEED = 10_000, 25, 20, 7
#: Bytes that are searched at once; longer texts are cut where a word starts.
JOINED_BYTES = 1 << 20

WORDS = re.compile(rb"[0-9a-z\x80-\xf4]+")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xf4]")
SEPARATOR = b"\xff"


def pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes, int]]:
    """(text, bytes, own length): what is searched of each text, A-Z in lower case.

    Each piece also holds the first word behind its own length, to form a pair with its last one.
    """
    for i, text in enumerate(texts):
        data, at = (text or "").encode().lower(), 0
        while len(data) - at > JOINED_BYTES and (gap := NO_WORD.search(data, at + JOINED_BYTES)) and (word := WORDS.search(data, gap.end())):
            yield i, data[at : word.end()], word.start() - at
            at = word.start()
        yield i, data[at:], len(data) - at


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For all words, then all pairs, of some texts at a time: the text of each word, and of each feature, and its bucket."""
    left = pieces(texts)
    while piece := next(left, None):
        group, size = [piece], len(piece[1])
        while size < JOINED_BYTES and (piece := next(left, None)):
            group.append(piece)
            size += len(piece[1])
        text, data, own = zip(*group, strict=True)
        starts = np.cumsum([0, *(len(d) + 1 for d in data[:-1])])
        found = list(WORDS.finditer(SEPARATOR.join(data)))
        at = np.fromiter(map(re.Match.start, found), np.int64, len(found))
        words = list(map(re.Match.group, found))
        piece_of = np.searchsorted(starts, at, "right") - 1
        inside = at - starts[piece_of] < np.array(own)[piece_of]
        text_of = np.array(text)[piece_of]

        single = list(map(crc32, words))
        behind = (b" " + (SEPARATOR + b" ").join(words)).split(SEPARATOR)  # each word with a space before it
        pairs = np.fromiter(map(crc32, behind[1:], single), np.int64, max(len(words) - 1, 0))
        paired = inside[:-1] & (piece_of[1:] == piece_of[:-1])
        yield (
            text_of[inside],
            np.concatenate([text_of[inside], text_of[:-1][paired]]),
            np.concatenate([np.array(single, np.int64)[inside], pairs[paired]]) % BUCKETS,
        )


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a text column fall in each bucket."""

    def count(read: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(BUCKETS, np.int64)
        while some := [text for (text,) in islice(read, 256)]:
            for _, _, bucket in features(some):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield from zip(used.tolist(), total[used].tolist(), strict=True)

    counts = np.zeros(BUCKETS, np.int64)
    for r in map_rows(texts, count, "bucket int, n long", BUCKETS).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log of the target's share over the source's, each with one more feature, in thousandths."""
    total, wanted = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    share = lambda s, t: (t + 1.0) * total / ((s + 1.0) * wanted)
    return np.array([floor(1000 * log(share(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def selection_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank for every row of docs (doc_id, text).

    Of the documents with at least `least_words` words, `percent` are drawn and ranked from 1, the
    highest score first and the smaller doc_id among equals; the others have no rank. Null and empty
    texts have no features and weight 0. A row without a doc_id draws as if its id were empty. Rows
    that repeat a document are drawn each for itself. Other columns are ignored. An empty target
    favours what the documents use least.
    """
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))

    def weigh(read: Iterator[tuple]) -> Iterator[tuple]:
        while some := list(islice(read, 256)):
            n_words, n_features, gain = (np.zeros(len(some), np.int64) for _ in range(3))
            for word_text, text, bucket in features([text for _, text in some]):
                n_words += np.bincount(word_text, minlength=len(some))
                n_features += np.bincount(text, minlength=len(some))
                gain += np.bincount(text, gains[bucket], len(some)).astype(np.int64)
            weight = gain // np.maximum(n_features, 1)
            yield from zip((doc_id for doc_id, _ in some), n_words.tolist(), n_features.tolist(), weight.tolist(), strict=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = map_rows(docs.select("doc_id", "text"), weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = reliable(weighed).select("*", score.alias("score"), (F.col("n_words") < least_words).alias("short"), (-score).alias("low"))
    ranked = with_sequence(scored, ("short", "low", "doc_id"), "rank")
    drawn = percent * ranked.where("not short").count() // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn documents, with all their columns; rows that share a doc_id come along with one that is drawn."""
    drawn = unused(docs, "drawn")
    ids = selection_ranks(docs, target, percent, least_words, seed).where("rank is not null").select(F.col("doc_id").alias(drawn))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(drawn)), "left_semi")
