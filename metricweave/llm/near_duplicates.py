"""Near-duplicate documents: SuperMinHash signatures, banding, verification and grouping.

Documents are sets of 5-word shingles. Equal sets are one node from the start, however many copies
there are. SuperMinHash gives every shingle one rank per signature place, no two in the same order,
which makes signatures vary less than with independent hashes; later ranks are larger, so hashing
stops as soon as no place can still fall. Nodes that agree on a whole band of places meet in a bucket.

Small buckets are compared pair by pair. Large ones, and those that share members with them, make
up a family, whose members are compared block by block; each block reports only the links that hold
its groups together. All links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import map_rows, mix, reliable, unused, window_hashes, word_hashes

SHINGLE = 5
#: Similarity in percent from which two documents are linked.
PERCENT = 85
#: Places of a signature. A prime, so that stepping through places reaches each of them once.
PLACES = 127
#: Share of the pairs just similar enough that may meet in no band; more similar ones are missed less.
MISSED = 5e-5
#: Members up to which a bucket is compared pair by pair.
SMALL = 12
#: Members of a family that are compared with each other at once.
BLOCK = 512


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = word_hashes((text or "").encode(), fold_case=True)
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash: per place, the smallest rank (and random fraction) that any element has there."""
    places = np.uint64(PLACES)
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    seeds = mix(elements)
    at, step = seeds % places, (seeds >> np.uint64(32)) % np.uint64(PLACES - 1) + np.uint64(1)
    for rank in range(PLACES):
        fraction = mix(seeds + np.uint64(rank + 1)) >> np.uint64(8)
        np.minimum.at(least, at, fraction | np.uint64(rank << 56))
        if int(least.max() >> np.uint64(56)) <= rank:
            break  # every place has a value that later ranks can't undercut
        at = (at + step) % places
    return least


def banding(percent: int) -> tuple[int, int]:
    """Bands, and places of each: the longest bands that miss no more than MISSED of the pairs at `percent`."""
    for rows in range(PLACES, 0, -1):
        bands = PLACES // rows
        apart = 1 - (percent / 100) ** rows
        if apart**bands <= MISSED:
            return next(n for n in range(1, bands + 1) if apart**n <= MISSED), rows
    raise ValueError(f"signatures of {PLACES} places can't find pairs at {percent} percent")


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (128-bit hash of the set; null if empty) and its band keys."""
    from xxhash import xxh3_128_digest

    n_bands, width = banding(percent)

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        salt = np.arange(1, n_bands + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        for doc_id, text in read:
            own = shingles(text)
            if len(own):
                bands = signature(own)[: n_bands * width].reshape(n_bands, width)
                keys = np.array([window_hashes(b, width)[0] for b in bands]) ^ salt
                yield doc_id, len(own), xxh3_128_digest(own.tobytes()), keys.view(np.int64)
            else:
                yield doc_id, 0, None, None

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, n_shingles long, node binary, bands array<long>")


def small_bucket_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Linked pairs (a, b) from comparing all members (key, node) of each bucket, on full sets."""
    groups = members.groupBy("key").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    pairs = groups.select(F.posexplode("nodes").alias("i", "a"), "nodes").select("a", F.explode(F.slice("nodes", F.col("i") + 2, F.lit(SMALL))).alias("b"))
    side = lambda n: sets.select(F.col("node").alias(n), F.col("elements").alias(f"{n}_set"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("n"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return shared.where(100 * F.col("n") >= percent * (F.col("sizes") - F.col("n"))).select("a", "b")


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that hold together the groups among the members (key, node) of large buckets.

    Buckets with common members are one family; all its blocks are compared with each other.
    """
    first = members.groupBy(F.col("key").alias("of")).agg(F.min("node").alias("b"))
    ties = members.join(first, F.col("key") == F.col("of")).select(F.col("node").alias("a"), "b")
    families = reliable(connected_components(ties))
    blocks = families.groupBy(F.col("root").alias("of")).agg((F.count("*") / BLOCK + 1).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = families.join(blocks, F.col("root") == F.col("of")).select("node", "root", "blocks", block.alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("node", "root", "block", other.alias("other")).join(sets, "node")
    dealt = dealt.select("node", "elements", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes, found = group["node"].tolist(), []
        near = near_matrix(group["elements"].tolist(), percent)
        left = np.ones(len(nodes), bool)
        for root in range(len(nodes)):
            new = np.array([root]) if left[root] else np.array([], int)
            left[root] = False
            while len(new):  # everything that is reached from the root
                reached = np.flatnonzero(near[new].any(axis=0) & left)
                left[reached] = False
                found += [(nodes[root], nodes[i]) for i in reached]
                new = reached
        return pd.DataFrame(found, columns=["a", "b"])

    return dealt.groupBy("root", "low", "high").applyInPandas(link, "a binary, b binary")


def near_matrix(sets: list[np.ndarray], percent: int, columns: int = 1024, slice_size: int = 1 << 17) -> np.ndarray:
    """Which of the sets are near each other: shared elements counted by matrix products.

    Elements are dealt into slices of about slice_size, so that no more of them are sorted at once.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    slices = len(elements) // slice_size + 1
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for part in range(slices):
        here = elements % slices == part
        _, column, uses = np.unique(elements[here], return_inverse=True, return_counts=True)
        common = uses > 1
        kept = common[column]
        row, column = owner[here][kept], (np.cumsum(common) - 1)[column[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(common.sum()), columns):
            a, b = np.searchsorted(column, (start, start + columns))
            has = np.zeros((len(sets), columns), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            shared += has @ has.T
    near = np.empty(shared.shape, bool)
    for i, counts in enumerate(shared):
        near[i] = 100 * counts >= percent * (sizes[i] + sizes - counts)
    return near


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept, for every row of docs.

    Two documents are linked if their shingle sets share at least `percent` of their union; groups
    are what links connect. Texts without words, null ones included, have no shingles and stand
    alone. Repeated rows are copies of each other. A row without a doc_id gets its group's smallest
    doc_id, and isn't kept if there is one.
    """
    seen = reliable(sketches(docs, percent))
    nodes = seen.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = reliable(nodes.select("node", F.explode("first.bands").alias("key")))
    sizes = members.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("size")).where("size > 1")
    members = reliable(members.join(sizes, F.col("key") == F.col("of")).select("key", "node", "size"))

    # full sets, of the documents that share a bucket only
    wanted = members.select("node").distinct().join(seen.groupBy("node").agg(F.min("doc_id").alias("id")), "node")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id")).select("node", "text")

    def elements(read: Iterator[tuple]) -> Iterator[tuple]:
        from xxhash import xxh3_128_digest

        for node, text in read:
            own = shingles(text)
            if xxh3_128_digest(own.tobytes()) == node:  # a repeated doc_id may have another text
                yield node, own.view(np.int64)

    sets = reliable(map_rows(texts, elements, "node binary, elements array<long>", 500).dropDuplicates(["node"]))
    links = small_bucket_links(members.where(F.col("size") <= SMALL), sets, percent)
    links = links.union(family_links(members.where(F.col("size") > SMALL), sets, percent))
    roots = connected_components(links)

    grouped = seen.drop("bands").join(roots.withColumnRenamed("node", "known"), F.col("node") == F.col("known"), "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = grouped.where("root is not null").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, F.col("root") == F.col("of"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("smallest"), F.col("smallest").isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """docs with one document of each group, the one with the smallest doc_id; rows that repeat it go too."""
    group, own = unused(docs, "kept_id"), docs.columns
    kept = near_duplicate_groups(docs, percent).where("kept").select(F.col("doc_id").alias(group)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(group)), "left_semi").dropDuplicates(["doc_id", "text"]).select(own)
