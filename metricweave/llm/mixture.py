"""Mix sources to target weights, as output shards that each hold a fair share of every source.

Each source's documents are permuted by a hash and cut into blocks. How many words a source gives
fixes how many blocks are drawn, some of them more than once. A splitting tree then divides these
quotas: at every node the blocks of each source are dealt to the two halves of the shards by a
multivariate hypergeometric draw, as if all blocks were shuffled together, until each shard has its
own exact quotas. Shards take disjoint blocks and shuffle their documents locally.

Only one row per source ever reaches the driver. Tasks walk down the tree to the shards of their own
documents, drawing each node from its own seed, so no list of shards exists anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .text import WORD, reliable, unused, word_count

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Times that a source's documents may be repeated.
MOST_REPEATS = 3
#: Words (and documents) of a block, and words of an output shard.
BLOCK_WORDS, BLOCK_DOCS, SHARD_WORDS = 500_000, 100_000, 5_000_000
#: Partitions of the mix at most; with more shards than that, each partition holds several whole ones.
PARTITIONS = 50_000
#: Nodes of the splitting tree that a task remembers. Others are drawn again.
KNOWN_NODES = 100_000
SEED = 17


def target_words(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> list[float]:
    """Words that each source should give: shares of the total by weight, at most `most` times its size."""
    weight = np.resize(np.array(weights, float), len(sizes))
    size = np.array(sizes, float)
    target, free = np.zeros(len(size)), size > 0
    while free.any():
        share = (size.sum() - target[~free].sum()) * weight / weight[free].sum()
        over = free & (share > most * size)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = most * size[over]
        free &= ~over
    return target.tolist()


class SplittingTree:
    """Deals each source's drawn blocks to shards of equal size (or one more).

    A node covers a run of shards and knows how many blocks of each source they share. Its left half
    takes the first of them, as many as a draw seeded by the node says.
    """

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def left_quotas(self, first: int, shards: int, quotas: np.ndarray) -> np.ndarray:
        """What the left half takes of the quotas of the node that covers `shards` shards from `first` on."""
        if (known := self.drawn.get((first, shards))) is None:
            rng = np.random.default_rng((self.seed, first, shards))
            taken = int(quotas.sum()) * (shards // 2) // shards
            known = rng.multivariate_hypergeometric(quotas, taken, method="marginals")
            if len(self.drawn) < KNOWN_NODES:
                self.drawn[first, shards] = known
        return known

    def shard_of(self, source: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """The shards of some blocks, each given by its source's number and its slot among the source's blocks."""
        found = np.zeros(len(slot), np.int64)
        nodes = [(0, self.shards, self.quotas, np.arange(len(slot)), slot)]
        while nodes:
            first, shards, quotas, rows, slots = nodes.pop()
            if shards == 1:
                found[rows] = first
            elif len(rows):
                half = shards // 2
                left = self.left_quotas(first, shards, quotas)
                own = left[source[rows]]
                here = slots < own
                nodes.append((first, half, left, rows[here], slots[here]))
                nodes.append((first + half, shards - half, quotas - left, rows[~here], (slots - own)[~here]))
        return found


@dataclass
class SourcePlan:
    """What the mix takes of a source: every document `rounds` times, and once more before the cut."""

    source: str | None
    size: int
    target: float
    blocks: int
    rounds: int
    rest: int  # words beyond the full rounds
    cut_block: int = -1
    cut_place: int = 0
    cut_words: int = 0  # taken of the document at the cut

    @property
    def drawn(self) -> int:
        return self.rounds * self.blocks + self.cut_block + 1

    @property
    def step(self) -> int:
        """Numbers the source's drawn blocks in permuted order: a factor that shares no divisor with their number."""
        return next(s for s in count(max(1, round(self.drawn * 0.618))) if gcd(s, max(self.drawn, 1)) == 1)


def place(docs: DataFrame, seed: int) -> Column:
    """A document's place in the permuted order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def plan_table(docs: DataFrame, plans: list[SourcePlan]) -> DataFrame:
    rows = [(p.source, i, p.size, p.target, p.blocks, p.rounds, p.rest, p.cut_block, p.cut_place, p.cut_words, max(p.drawn, 1), p.step) for i, p in enumerate(plans)]
    names = "mixed_source string, number int, source_size long, target double, blocks long, rounds long, rest long, cut_block long, cut_place long, cut_words long, drawn long, step long"
    return F.broadcast(docs.sparkSession.createDataFrame(rows, names))  # a row per source, all from the driver


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED) -> list[SourcePlan]:
    """One plan per source, in the order of names by code point with null last."""
    sized = reliable(docs.select("source", word_count("text").alias("size"), place(docs, seed).alias("place")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plans = []
    for r, target in zip(sources, target_words([r["size"] for r in sources], weights, most), strict=True):
        rounds, rest = divmod(round(target), max(r["size"], 1))
        blocks = max(r["size"] // BLOCK_WORDS, r["docs"] // BLOCK_DOCS) + 1
        plans.append(SourcePlan(r["source"], r["size"], target, blocks, rounds, rest))

    # the block, then the document, at which a source's rest ends
    known = sized.join(plan_table(docs, plans), F.col("source").eqNullSafe(F.col("mixed_source"))).withColumn("block", F.pmod("place", "blocks"))
    by_block = known.groupBy("mixed_source", "rest", "block").agg(F.sum("size").alias("words"))
    cuts = first_reaching(by_block, "block", "words")
    inside = known.join(cuts.select(F.col("mixed_source").alias("cut_source"), F.col("block").alias("at"), "before"), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("at")))
    inside = inside.groupBy("mixed_source", (F.col("rest") - F.col("before")).alias("rest"), "block", "place").agg(F.sum("size").alias("words"))
    found = {r["mixed_source"]: r for r in first_reaching(inside, "place", "words").collect()}
    for p in plans:
        if r := found.get(p.source):
            p.cut_block, p.cut_place, p.cut_words = r["block"], r["place"], r["rest"] - r["before"]
    return plans


def first_reaching(rows: DataFrame, order: str, words: str) -> DataFrame:
    """Per source, the first row whose running words reach the rest, with the words before it."""
    running = W.partitionBy("mixed_source").orderBy(order).rowsBetween(W.unboundedPreceding, 0)
    summed = rows.withColumn("before", F.sum(words).over(running) - F.col(words))
    return summed.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col(words) >= F.col("rest")))


def planned(docs: DataFrame, plans: list[SourcePlan], seed: int, mix: str = "mix") -> DataFrame:
    """docs and a struct column: the source's plan, the document's size, place and block, and its words in the last round."""
    plan, source = plan_table(docs, plans), unused(docs, "mixed_source")
    plan = plan.select(F.col("mixed_source").alias(source), F.struct(*plan.columns[1:]).alias(mix))
    joined = docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col(source))).drop(source)
    m = lambda c: F.col(f"{mix}.{c}")
    size, at = word_count("text"), place(docs, seed)
    joined = joined.withColumn(mix, F.struct(f"{mix}.*", size.alias("size"), at.alias("place"), F.pmod(at, m("blocks")).alias("block")))
    at_cut = m("block") == m("cut_block")
    extra = (
        F.when((m("block") < m("cut_block")) | (at_cut & (m("place") < m("cut_place"))), m("size"))
        .when(at_cut & (m("place") == m("cut_place")), F.least(m("size"), m("cut_words")))
        .otherwise(0)
    )
    return joined.withColumn(mix, F.struct(f"{mix}.*", extra.alias("extra")))


def draw_mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of docs, with shard and place, by which rows are dealt and sorted.

    A document appears as often as it is drawn. The one at which a source's quota ends is cut to
    the words still missing, with single spaces between them. Columns of docs named shard or place
    are replaced. An empty table gives an empty mix.
    """
    docs = docs.drop("shard", "place")
    return dealt_rows(docs, plan_mixture(docs, weights, most, seed), seed)


def dealt_rows(docs: DataFrame, plans: list[SourcePlan], seed: int) -> DataFrame:
    """The rows that the plans draw, dealt to shards and shuffled there."""
    mix, drawn = unused(docs, "mix"), unused(docs, "drawn")
    shards = int(sum(p.target for p in plans) // SHARD_WORDS) + 1
    tree = SplittingTree([p.drawn for p in plans], shards, seed)

    @F.pandas_udf("long")
    def shard_of(source: pd.Series, slot: pd.Series) -> pd.Series:
        return pd.Series(tree.shard_of(source.to_numpy(), slot.to_numpy()))

    m = lambda c: F.col(f"{mix}.{c}")
    rounds = F.transform(
        F.sequence(F.lit(0).cast("long"), m("rounds")),
        lambda r: F.struct(r.alias("round"), F.when(r < m("rounds"), m("size")).otherwise(m("extra")).alias("words")),
    )
    rounds = F.filter(rounds, lambda r: (r["round"] < m("rounds")) | (r["words"] > 0))
    each = planned(docs, plans, seed, mix).withColumn(drawn, F.explode(rounds))
    r = lambda c: F.col(f"{drawn}.{c}")
    slot = F.pmod((r("round") * m("blocks") + m("block")) * m("step"), m("drawn"))
    words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), F.lit(1), r("words").cast("int"))
    text = F.when(r("words") < m("size"), F.array_join(words, " ")).otherwise(F.col("text"))
    dealt = each.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns),
        shard_of(m("number"), slot).alias("shard"),
        F.xxhash64(F.lit(seed), m("place"), r("round")).alias("place"),
    )
    partitions = min(shards, PARTITIONS)
    return dealt.repartitionById(partitions, F.pmod("shard", F.lit(partitions)).cast("int")).sortWithinPartitions("shard", "place")


def mixture_counts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target and taken: the words that the drawn mix holds of each document.

    Documents without words give none. Rows that repeat a doc_id share one place, so the mix treats
    them alike. The same table gives the same mix.
    """
    docs = docs.select("doc_id", "source", "text", F.xxhash64("source", "text").alias("version"))
    plans = plan_mixture(docs, seed=seed)
    # equal rows are drawn alike, so each place in the mix counts once for all of them
    held = F.collect_set(F.struct("place", word_count("text").alias("words")))
    taken = F.aggregate(held, F.lit(0).cast("long"), lambda total, h: total + h["words"])
    drawn = dealt_rows(docs, plans, seed).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(taken.alias("taken"))
    every = planned(docs, plans, seed).select("doc_id", "version", "mix.size", "mix.source_size", "mix.target")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    return every.join(drawn, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
