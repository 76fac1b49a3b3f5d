"""Toxic passages as maximum-scoring segments over word log-odds.

Training compares how many toxic and clean documents use each word, with a Dirichlet prior that
pulls rare words to zero. Inflected forms of a word are often rarer than the word: where several
words that begin alike are telling together, their beginning is, and stands for forms never seen.
Scoring scans a text once: telling words add their log-odds, every other word costs a little, and all
maximal segments fall out of one linear pass. How surprising a segment is follows from the extreme-value distribution of such maxima in clean text of the same
length; a logistic curve over that gives the probability that a document is toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import add_columns, map_rows, reliable, unused, window_hashes, word_hashes

#: Labelled documents that training reads at most, picked by a hash of their id.
TRAINING_ROWS = 40_000
#: Words that may count as telling by chance, among all that the labelled documents use.
BY_CHANCE = 0.1
#: Bytes of the beginnings that are looked up for a word, the longest first.
BEGINNINGS = (8, 7, 6, 5, 4)
#: Weight of the prior, in word uses.
PRIOR = 2_000.0
#: What each word between telling ones takes from a segment's score.
GAP = 0.1
THRESHOLD = 0.3

#: ASCII letters and digits stay, other ASCII becomes white space.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(LETTERS).split()


@dataclass
class ToxicityModel:
    weights: dict[bytes, float] = field(default_factory=dict)  # of whole words
    beginnings: dict[bytes, float] = field(default_factory=dict)
    scale: float = 1.0  # lambda of the extreme-value distribution
    rate: float = 1.0  # its K: segments that a clean word starts by chance
    curve: tuple[float, ...] = (-4.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        shortest = BEGINNINGS[-1]
        self.starts = {w[:shortest] for w in (*self.weights, *self.beginnings)}

    def weight(self, word: bytes) -> float | None:
        """The log-odds of a telling word, by itself or by its longest telling beginning."""
        if word in self.weights:
            return self.weights[word]
        return next((self.beginnings[word[:n]] for n in BEGINNINGS if word[:n] in self.beginnings), None)

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments as (first word, last word, score)."""
        starts, shortest = self.starts, BEGINNINGS[-1]
        kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
        total, next_word = 0.0, 0
        for at, word in enumerate(words):
            if word[:shortest] not in starts or (weight := self.weight(word)) is None:
                continue
            total -= GAP * (at - next_word)
            before, total, first, next_word = total, total + weight, at, at + 1
            while True:
                left = len(kept) - 1
                while left >= 0 and kept[left][0] >= before:
                    left -= 1
                if left < 0 or kept[left][1] >= total:
                    break
                before, first = kept[left][0], kept[left][2]
                del kept[left:]
            kept.append((before, total, first, at))
        return [(first, last, after - before) for before, after, first, last in kept]

    def surprise(self, score: float, n_words: int) -> float:
        """-log of the number of segments this good that clean text of this length has by chance."""
        return self.scale * score - float(np.log(self.rate * max(n_words, 1)))

    def judge(self, text: str | None) -> tuple[list[tuple[int, int, float]], tuple[float, float]]:
        """Significant passages with their surprise, and the features that the curve weighs."""
        words = plain_words(text)
        found = [(a, b, self.surprise(s, len(words))) for a, b, s in self.segments(words)]
        passages = [p for p in found if p[2] > 0]
        return passages, (min(max((p[2] for p in passages), default=0.0), 20.0), float(np.log1p(len(passages))))

    def probability(self, features: tuple[float, float]) -> float:
        return float(1 / (1 + np.exp(-(self.curve[0] + np.dot(self.curve[1:], features)))))


def train_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labels (doc_id, toxic); rows with a null in either are left out.

    A document labelled twice counts as toxic if one label says so. Without any labelled document
    the model knows no words and calls everything clean. Of copies and most near copies one counts, or
    a document copied often would make all its words telling.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(training_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "toxic")

    def marks(read: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in read:
            words = word_hashes((text or "").encode())
            yield int(window_hashes(words, min(len(words), 5)).min(initial=2**63) >> np.uint64(1)), text, toxic

    marked = map_rows(texts, marks, "mark long, text string, toxic int", 500)
    texts = reliable(marked.groupBy("mark", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"))

    def uses(read: Iterator[tuple]) -> Iterator[tuple]:
        seen = Counter(), Counter()
        for text, toxic in read:
            words = plain_words(text)
            seen[toxic > 0].update(set(words))
            seen[toxic > 0][b""] += len(words)  # no word is empty: all words of the class
        for word in seen[0] | seen[1]:
            yield word, seen[1][word], seen[0][word]

    counts = map_rows(texts, uses, "word binary, toxic long, clean long", 20_000).groupBy("word")
    counts = reliable(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    words = counts.where("length(word) > 0")
    totals = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    n_toxic, n_clean, n_words = (float(n or 0) for n in totals)
    if not n_toxic or not n_clean:
        return ToxicityModel()

    def telling(toxic: Column, clean: Column) -> Column:
        """Whether toxic documents use a word so much more that few words would do so by chance."""
        n, base = toxic + clean, n_toxic / (n_toxic + n_clean)
        evidence = toxic * F.log(toxic / (n * base)) + F.coalesce(clean * F.log(clean / (n * (1 - base))), F.lit(0.0))
        return (toxic > n * base) & (evidence > float(np.log(n_words / BY_CHANCE)))

    # a beginning must be telling even without the word that is used most by toxic documents
    most = F.max(F.struct("toxic", "clean")).alias("most")
    begun = words.select(F.explode(F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in BEGINNINGS))).alias("word"), "toxic", "clean")
    begun = begun.where("word is not null").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), most)
    begun = begun.where(telling(F.col("toxic") - F.col("most.toxic"), F.col("clean") - F.col("most.clean")))
    beginning = lambda b: F.lit(b).alias("beginning")
    known = words.where(telling(F.col("toxic"), F.col("clean"))).select("*", beginning(False)).union(begun.select("word", "toxic", "clean", beginning(True)))
    prior = PRIOR * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    odds = lambda n, total: F.log((F.col(n) + prior) / (total + PRIOR - F.col(n) - prior))
    lexicon = known.withColumn("weight", odds("toxic", n_toxic) - odds("clean", n_clean)).orderBy("word", "beginning").collect()
    clean_words = float(counts.where("length(word) = 0").first()["clean"])
    model = ToxicityModel(*({bytes(r["word"]): r["weight"] for r in lexicon if r["beginning"] == b} for b in (False, True)))
    fit_extremes(model, np.array([r["weight"] for r in lexicon]), np.array([r["clean"] for r in lexicon], float), clean_words)

    def features(read: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in read:
            yield *model.judge(text)[1], int(toxic > 0)

    seen = map_rows(texts, features, "best double, passages double, toxic int").groupBy("best", "passages", "toxic").count().toPandas()
    model.curve = logistic_fit(seen[["best", "passages"]].to_numpy(float), seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    return model


def fit_extremes(model: ToxicityModel, weights: np.ndarray, clean_uses: np.ndarray, clean_words: float) -> None:
    """The scale at which chance segments thin out, from the word scores' distribution in clean text."""
    if not len(weights):
        return
    share = (clean_uses + 0.5) / max(clean_words, 1.0)
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        grows = share @ np.exp(middle * weights) + (1 - share.sum()) * np.exp(-middle * GAP) > 1
        low, high = (low, middle) if grows else (middle, high)
    model.scale = low
    model.rate = float(share @ np.exp(low * weights))


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Weighted logistic regression by Newton's method, with an intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    keep = ridge * np.eye(len(beta))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + keep, x.T @ (weight * (y - p)) - keep @ beta)
        beta += np.clip(step, -5, 5)
    return tuple(beta)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of docs with toxicity (0 to 1) and toxic_passages, from its whole text.

    A passage is the place of its first and last word, counting runs of letters and digits, and its
    surprise. Null and empty texts have none and get the score of texts without telling words.
    Columns of docs that have these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def values(read: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in read:
            passages, features = known.value.judge(text)
            yield known.value.probability(features), [dict(zip(("first_word", "last_word", "surprise"), p, strict=True)) for p in passages]

    schema = "toxicity double, toxic_passages array<struct<first_word: int, last_word: int, surprise: double>>"
    return add_columns(docs.drop("toxicity", "toxic_passages"), ["text"], values, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents, kept from training so that scores can be checked on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and the number of toxic passages of every document."""
    model = train_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, as they were, whose toxicity is below the threshold."""
    own = docs.columns
    score = unused(docs, "toxicity")
    model = train_toxicity(docs, labels.where(~held_out()))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def values(read: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in read:
            yield (known.value.probability(known.value.judge(text)[1]),)

    return add_columns(docs, ["text"], values, f"{score} double").where(F.col(score) < threshold).select(own)
