"""Documents scored by masked pseudo-likelihood.

A small network looks at the two words on each side of a hidden word and predicts it. Summed over
all words of a document, the conditional log-probabilities measure how much it reads like the rest
of the corpus.

A Spark table holds the count of every distinct word. The most frequent ones are predicted one by
one, by a softmax in two steps: the commonest words and some groups, then the words of the group.
For all others the network predicts that a rare word stands here, and the word's count gives its
share of them. Counts of frequent words are sent to all tasks; the rest are joined.

Training passes over all documents once, in rounds. In a round every partition trains its own copy
of the network in numpy on its share of the documents, and Spark averages the copies by the words
that they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_rows, reliable, word_hashes

#: Words predicted in the first step, groups of others, and words of each group.
SINGLE, GROUPS, MEMBERS = 64, 32, 256
PREDICTED = SINGLE + GROUPS * MEMBERS
#: Places for words that are told apart as context; the last known ones and the text's ends share one.
CONTEXT = 4096
#: Words whose counts every task holds, 16 bytes each.
KNOWN = 1_000_000
WIDTH = 16
#: Places of the context words relative to the hidden one.
WINDOW = (-2, -1, 1, 2)
PAD = max(WINDOW)
ROUNDS = 2
#: Words of a training step, of a scoring step, and of a partition that are counted at once.
BATCH, SCORED, COUNTED = 4096, 8192, 2_000_000
RATE = 0.1
#: Values of one row when copies of the network are averaged.
SLICE = 8192


def text_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode(), fold_case=True)


class Vocabulary:
    """Numbers words by their count, the commonest first, from the counts of the known ones."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.lexsort((words, -counts))
        named, others = order[:PREDICTED], order[PREDICTED:]
        self.counts = counts[named]
        self.rare = max(total - int(self.counts.sum()), 1)  # occurrences of all words that aren't predicted
        by_word = np.argsort(words[named])
        self.named, self.numbers = words[named][by_word], by_word.astype(np.int32)
        by_word = others[np.argsort(words[others])]
        self.others, self.shares = words[by_word], np.log(counts[by_word] / self.rare)

    @staticmethod
    def find(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words stand in a sorted table, and which of them do."""
        at = np.searchsorted(table, words)
        found = at < len(table)
        found[found] = table[at[found]] == words[found]
        return at, found

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word; PREDICTED for those that aren't predicted one by one."""
        at, found = self.find(self.named, words)
        numbers = np.full(len(words), PREDICTED)
        numbers[found] = self.numbers[at[found]]
        return numbers


def exponentials(odds: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp of each value plus its column's bias, in place, and the sums of the rows. Biases are logs of shares, so none is large."""
    odds += bias
    np.exp(np.minimum(odds, np.float32(60), out=odds), out=odds)
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def classes(numbers: np.ndarray) -> np.ndarray:
    """What the first step predicts for numbered words: themselves, their group, or a rare word."""
    grouped = np.where(numbers < PREDICTED, SINGLE + (numbers - SINGLE) % GROUPS, SINGLE + GROUPS)
    return np.where(numbers < SINGLE, numbers, grouped).astype(np.int16)


class Network:
    """One hidden layer between the context words' vectors and the two steps of the prediction."""

    shapes = {
        "vectors": (len(WINDOW) * CONTEXT, WIDTH),
        "bias": (WIDTH,),
        "out": (WIDTH, SINGLE + GROUPS + 1),
        "out_bias": (SINGLE + GROUPS + 1,),
        "words": (GROUPS, WIDTH, MEMBERS),
        "words_bias": (GROUPS, MEMBERS),
    }

    def __init__(self, flat: np.ndarray):
        at, self.flat = 0, flat.astype(np.float32)
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))  # views: training changes flat
            at += size
        self.seen = {n: np.full(s if n != "vectors" else s[:1], 1e-6, np.float32) for n, s in self.shapes.items()}

    @classmethod
    def untrained(cls, vocabulary: Vocabulary) -> Network:
        """Random vectors; the biases predict every word as often as it occurs."""
        rng = np.random.default_rng(5)
        made = cls(np.concatenate([rng.normal(0, 0.1, int(np.prod(s))) for s in cls.shapes.values()]))
        counts = np.full(PREDICTED, 1e-3)
        counts[: len(vocabulary.counts)] = vocabulary.counts
        grouped = counts[SINGLE:].reshape(MEMBERS, GROUPS).T
        made.bias[...] = 0
        first = np.concatenate([counts[:SINGLE], grouped.sum(axis=1), [vocabulary.rare]])
        made.out_bias[...] = np.log(first / first.sum())
        made.words_bias[...] = np.log(grouped / grouped.sum(axis=1, keepdims=True))
        return made

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """The hidden layer for rows of context words (one column per place)."""
        total = self.bias + self.vectors[context[:, 0]]
        for column in context.T[1:]:
            total += self.vectors[column]
        return np.tanh(total, out=total)

    def grouped(self, hidden: np.ndarray, numbers: np.ndarray, target: np.ndarray) -> Iterator[tuple]:
        """For words sorted by target, per group: its rows, exponentials and their sums, and the places of the right words."""
        bounds = np.searchsorted(target, np.arange(SINGLE, SINGLE + GROUPS + 1, dtype=target.dtype))
        for group in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[group], bounds[group + 1])
            inside, sums = exponentials(hidden[rows] @ self.words[group], self.words_bias[group])
            yield group, rows, inside, sums, (np.arange(len(sums)), (numbers[rows] - SINGLE) // GROUPS)

    def log_chances(self, context: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Log-probability of each hidden word, or of any rare word where it isn't predicted itself."""
        target = classes(numbers)
        order = np.argsort(target, kind="stable")
        numbers, target, hidden = numbers[order], target[order], self.hidden(context[order])
        chance, sums = exponentials(hidden @ self.out, self.out_bias)
        found = chance[np.arange(len(target)), target].astype(np.float64) / sums
        for _, rows, inside, sums, right in self.grouped(hidden, numbers, target):
            found[rows] *= inside[right] / sums
        logs = np.empty(len(found))
        logs[order] = np.log(np.maximum(found, 1e-30))
        return logs

    def train(self, context: np.ndarray, numbers: np.ndarray) -> None:
        """One step of gradient descent, scaled by past gradients."""
        target = classes(numbers)
        order = np.argsort(target, kind="stable")
        context, numbers, target = context[order], numbers[order], target[order]
        hidden, share = self.hidden(context), np.float32(1 / len(target))
        error, sums = exponentials(hidden @ self.out, self.out_bias)
        error *= (share / sums)[:, None]
        error[np.arange(len(target)), target] -= share
        back = error @ self.out.T
        for group, rows, inside, sums, right in self.grouped(hidden, numbers, target):
            inside *= (share / sums)[:, None]
            inside[right] -= share
            back[rows] += inside @ self.words[group].T
            self.step("words", hidden[rows].T @ inside, group)
            self.step("words_bias", inside.sum(axis=0), group)
        back *= 1 - hidden * hidden
        self.step("out", hidden.T @ error)
        self.step("out_bias", error.sum(axis=0))
        self.step("bias", back.sum(axis=0))
        for column in context.T:
            order = np.argsort(column, kind="stable")
            words = column[order]
            first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            change, rows = np.add.reduceat(back[order], first, axis=0), words[first]
            self.seen["vectors"][rows] += (change * change).mean(axis=1)
            self.vectors[rows] -= RATE * change / np.sqrt(self.seen["vectors"][rows])[:, None]

    def step(self, name: str, change: np.ndarray, part=...) -> None:
        self.seen[name][part] += change * change
        getattr(self, name)[part] -= RATE * change / np.sqrt(self.seen[name][part])


def batches(texts: Iterator[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Context rows, the hidden words' numbers and each text's length, for whole texts of about `size` words together."""
    offsets = np.arange(len(WINDOW)) * CONTEXT
    gap = np.full(PAD, -1)
    held: list[np.ndarray] = []
    total = 0

    def made() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        line = np.concatenate([gap, *(part for text in held for part in (text, gap))])
        place = np.flatnonzero(line >= 0)
        context = np.where(line < CONTEXT - 1, line + 1, 0)
        return (np.stack([context[place + w] for w in WINDOW], axis=1) + offsets).astype(np.int16), line[place], np.array([len(t) for t in held])

    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield made()
            held, total = [], 0
    if held:
        yield made()


def steps(words: int, size: int) -> list[slice]:
    """Equal parts of some words, of `size` or a little more if there are as many."""
    ends = np.linspace(0, words, max(words // size, 1) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n, how often it occurs in the corpus."""

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        held, total = [], 0

        def counted() -> tuple:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return words.view(np.int64), n

        for (text,) in read:
            held.append(text_words(text))
            total += len(held[-1])
            if total >= COUNTED:
                yield counted()
                held, total = [], 0
        if total:
            yield counted()

    parts = map_rows(docs.select("text"), rows, "words array<long>, counts array<long>", 1)
    each = parts.select(F.inline(F.arrays_zip("words", "counts"))).toDF("word", "n")
    return each.groupBy("word").agg(F.sum("n").alias("n"))


def split_counts(counts: DataFrame, most: int) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of at most `most` frequent words, and the counts of all others."""
    size = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("size")).collect()
    least, held = 1 << 30, 0
    for r in sizes:
        if (held := held + r["words"]) > most:
            break
        least = r["size"]
    known = counts.where(size >= least).toArrow()
    words, n = (known[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    return Vocabulary(words.view(np.uint64), n, sum(r["n"] for r in sizes)), counts.where(size < least)


def train_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Each document is trained on in one round, chosen by its id's hash."""
    network = Network.untrained(vocabulary)
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast((network.flat, vocabulary))

        def learn(read: Iterator[tuple], start=start) -> Iterator[tuple]:
            flat, vocabulary = start.value
            own, seen = Network(flat.copy()), 0
            for context, hidden, _ in batches((vocabulary.number(text_words(text)) for (text,) in read), BATCH):
                for part in steps(len(hidden), BATCH):
                    own.train(context[part], hidden[part])
                seen += len(hidden)
            if seen:
                for i, at in enumerate(range(0, len(own.flat), SLICE)):
                    yield i, float(seen), (own.flat[at : at + SLICE] * np.float32(seen)).tobytes()

        def average(read: Iterator[tuple]) -> Iterator[tuple]:
            total: dict[int, list] = {}  # a few slices, each added up as it streams by
            for i, seen, values in read:
                own = total.setdefault(i, [0.0, 0.0])
                own[0] += seen
                own[1] = own[1] + np.frombuffer(values, np.float32).astype(np.float64)
            for i, (seen, values) in total.items():
                yield i, seen, (values / seen).astype(np.float32).tobytes()

        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        copies = map_rows(share, learn, "slice int, seen double, part binary", 8)
        parts = map_rows(copies.repartition("slice"), average, "slice int, seen double, part binary", 8).orderBy("slice").collect()
        if parts:
            network = Network(np.concatenate([np.frombuffer(p["part"], np.float32) for p in parts]))
    return network


def pseudo_likelihood(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed over all words) and score, its mean per word.

    Words are split at ASCII white space and compared in lower case. Texts without words, null ones
    included, have a log-likelihood of 0 and no score. Repeated rows count and score each time.
    """
    counts = reliable(count_words(docs))
    vocabulary, others = split_counts(counts, KNOWN)
    known = docs.sparkSession.sparkContext.broadcast((train_network(docs, vocabulary, rounds).flat, vocabulary))

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        flat, vocabulary = known.value
        network, ids, held = Network(flat), [], []

        def texts() -> Iterator[np.ndarray]:
            for doc_id, text in read:
                ids.append(doc_id)
                held.append(text_words(text))
                yield vocabulary.number(held[-1])

        for context, hidden, lengths in batches(texts(), SCORED):
            logs = np.concatenate([network.log_chances(context[part], hidden[part]) for part in steps(len(hidden), SCORED)])
            rare = np.flatnonzero(hidden == PREDICTED)
            words = np.concatenate(held)[rare]
            at, found = vocabulary.find(vocabulary.others, words)
            logs[rare[found]] += vocabulary.shares[at[found]]
            rare, words = rare[~found], words[~found].view(np.int64)
            ends = np.concatenate([[0], lengths.cumsum()])
            sums, left = np.diff(np.concatenate([[0.0], logs.cumsum()])[ends]), np.searchsorted(rare, ends)
            for i, doc_id in enumerate(ids):
                yield doc_id, int(lengths[i]), float(sums[i]), words[left[i] : left[i + 1]]
            ids.clear()
            held.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, n_words long, known double, others array<long>")
    scored = reliable(scored).withColumn("row", F.monotonically_increasing_id())  # written, so rows keep their numbers
    shares = scored.select("row", F.explode("others").alias("word")).join(others, "word")
    shares = shares.groupBy(F.col("row").alias("of")).agg(F.sum(F.log(F.col("n") / vocabulary.rare)).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return scored.join(shares, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score")
    )
