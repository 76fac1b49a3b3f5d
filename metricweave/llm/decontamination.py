"""Benchmark passages in documents, by counting shared q-grams along diagonals and aligning what is left.

Any part of a benchmark item counts, wherever it begins, if it is REGION letters long. An edit
destroys at most Q of a part's q-grams and shifts what follows by one place, so a part with few edits
still shares many q-grams with the text, all near one diagonal (place in the text less place in the
item). Shared q-grams are counted in overlapping bands of diagonals; where too few lie close together
there can't be a match. What is left is aligned within its band, one edit after another, to see
whether it belongs to a long enough region. Only letters and digits count, in lower case, so
that spacing and punctuation cost no edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns, map_rows, unused

#: Bytes of a q-gram.
Q = 12
#: Bytes of an item that make a leak (about 13 words); of a shorter item, all of it.
REGION = 60
#: Edits allowed per byte of a region.
EDIT_SHARE = 0.05
#: Diagonals of a band. Bands overlap by half, so those that few edits can shift to are in one together.
BAND = 8
#: Bytes looked at on each side of a run. Longer regions hold shorter ones with no more edits per byte.
REACH = 128
MOST_EDITS = int(EDIT_SHARE * REACH)
#: Benchmark characters that are searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000

LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all letters and digits in lower case, and the lower-cased text's bytes."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return data[LETTER[data]], data


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each place on."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    size, value = 1, data.astype(np.uint64)
    while size < 8:
        value = value[:-size] | value[size:] << np.uint64(8 * size)
        size *= 2
    first, last = value[: 8 - Q], value[Q - 8 :]
    return first * np.uint64(0x9E3779B97F4A7C15) + (last ^ first >> np.uint64(29))


def edits_allowed(size: int) -> int:
    """Edits that a region of some bytes may have: few enough to leave Q bytes in a row untouched."""
    return min(int(EDIT_SHARE * size), (size - Q) // Q)


@lru_cache(maxsize=None)
def least_shared(length: int) -> int:
    """Shared q-grams that some REGION bytes of any allowed region hold at least, for an item of this length.

    A region of n places for q-grams loses Q of them to each edit; what it keeps lies in few windows.
    """
    window, least = REGION - Q + 1, REGION
    for size in range(min(length, REGION), min(length, 2 * REACH) + 1):
        places = size - Q + 1
        shared = places - Q * edits_allowed(size)
        least = min(least, max(-(-shared // max(-(-places // window), 1)), shared - max(places - window, 0)))
    return max(least, 1)


def dense(owner: np.ndarray, at: np.ndarray, place: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which shared q-grams lie, in one of their bands, among enough others within REGION bytes of the item."""
    kept = np.zeros(len(at), bool)
    for shift in (0, BAND // 2):
        band = (at - place + shift) // BAND
        order = np.lexsort((place, band, owner))
        o, b, p, least = owner[order], band[order], place[order], needed[owner[order]]
        last = np.arange(len(o)) + least - 1  # where enough would have been counted
        inside = np.minimum(last, len(o) - 1)
        full = (last < len(o)) & (o[inside] == o) & (b[inside] == b) & (p[inside] - p <= REGION - Q)
        # every q-gram from the first to the last counted is part of the region
        depth = np.zeros(len(o) + 1, int)
        np.add.at(depth, np.flatnonzero(full), 1)
        np.add.at(depth, last[full] + 1, -1)
        kept[order[depth[:-1].cumsum() > 0]] = True
    return kept


class PassageIndex:
    """The q-grams of one block of benchmark items."""

    def __init__(self, items: list[tuple]):
        self.items = [item_id for item_id, _ in items]
        self.letters = [letters(text or "")[0].tobytes() for _, text in items]
        found = [grams(np.frombuffer(own, np.uint8)) for own in self.letters]
        sizes = np.array([len(codes) for codes in found], int)
        codes = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner = codes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = (np.arange(len(codes)) - np.repeat(sizes.cumsum() - sizes, sizes))[order]
        self.shift = np.uint64(64 - max(16, int(len(codes) * 16).bit_length()))
        self.present = np.zeros(1 << (64 - int(self.shift)), bool)
        self.present[self.slot(self.codes)] = True
        self.needed = np.array([least_shared(min(len(own), 2 * REACH)) for own in self.letters], int)

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0xD6E8FEB86659FD93)) >> self.shift

    def find(self, text: str | None) -> list[tuple]:
        """(item_id, start, end, edits) of every item found; places count characters of the text."""
        own, data = letters(text or "")
        codes = grams(own)
        at = np.flatnonzero(self.present[self.slot(codes)])
        if not len(at):
            return []
        first, last = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        times = last - first
        if not times.any():
            return []
        at = np.repeat(at, times)
        entry = np.repeat(last - times.cumsum(), times) + np.arange(len(at))
        best: dict[int, tuple[int, int, int]] = {}
        text_letters = own.tobytes()
        owner, in_item = self.owner[entry], self.place[entry]
        kept = dense(owner, at, in_item, self.needed)
        if not kept.any():
            return []
        for item, start, place, size in runs(owner[kept], at[kept], in_item[kept]):
            known = best.get(item)
            if known and known[0] <= start and start + size <= known[1]:
                continue
            if region := extended(self.letters[item], text_letters, place, start, size):
                best[item] = (min(known[0], region[0]), max(known[1], region[1]), min(known[2], region[2])) if known else region
        if not best:
            return []
        place = np.flatnonzero(LETTER[data])  # back from letters to characters
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return [(self.items[i], int(character[place[a]]), int(character[place[b - 1]]) + 1, c) for i, (a, b, c) in sorted(best.items())]


def runs(owner: np.ndarray, at: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Item, place in the text, place in the item and bytes of all unedited runs, the longest first."""
    order = np.lexsort((at, at - place, owner))
    owner, at, place = owner[order], at[order], place[order]
    new = (np.diff(owner) != 0) | (np.diff(at) != 1) | (np.diff(place) != 1)
    first = np.flatnonzero(np.concatenate([[True], new]))
    size = np.diff(np.append(first, len(at))) + Q - 1
    longest = np.argsort(-size, kind="stable")
    first = first[longest]
    yield from zip(owner[first].tolist(), at[first].tolist(), place[first].tolist(), size[longest].tolist(), strict=True)


def extended(item: bytes, text: bytes, place: int, start: int, size: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best region around a run of `size` bytes, if one is long enough.

    Of all regions allowed, the best is the one whose edits each gain more bytes than an edit needs.
    """
    least = min(REGION, len(item))
    before = reaches(item[max(place - REACH, 0) : place][::-1], text[max(start - REACH - MOST_EDITS, 0) : start][::-1])
    end, after_item = start + size, place + size
    after = reaches(item[after_item : after_item + REACH], text[end : end + REACH + MOST_EDITS])
    found = [
        (left + size + right - (i + j) / EDIT_SHARE, start - left_text, end + right_text, i + j)
        for i, (left, left_text) in enumerate(before)
        for j, (right, right_text) in enumerate(after)
        if left + size + right >= least and i + j <= edits_allowed(left + size + right)
    ]
    return max(found)[1:] if found else None


def reaches(item: bytes, text: bytes) -> list[tuple[int, int]]:
    """How far both can be read from their beginnings with 0, 1, 2... edits: bytes of the item and of the text."""
    front = {0: common(item, text, 0, 0)}  # by bytes that the text is ahead: the furthest place in the item
    found = [(front[0], front[0])]
    while len(found) <= MOST_EDITS and found[-1][0] < len(item):
        new = {}
        for ahead in range(-len(found), len(found) + 1):
            at = max(front.get(ahead, -9) + 1, front.get(ahead - 1, -9), front.get(ahead + 1, -9) + 1)
            at = min(at, len(item), len(text) - ahead)
            if at >= max(0, -ahead):
                new[ahead] = at + common(item, text, at, at + ahead)
        if not new:
            break
        front = new
        at, nearest = max((at, -abs(ahead)) for ahead, at in front.items())
        found.append((at, at + (-nearest if front.get(-nearest) == at else nearest)))
    return found


def common(a: bytes, b: bytes, i: int, j: int) -> int:
    """Bytes that a from i on and b from j on have in common."""
    first, most = i, min(len(a), len(b) - j + i)
    while i + Q <= most and a[i : i + Q] == b[j : j + Q]:
        i, j = i + Q, j + Q
    while i < most and a[i] == b[j]:
        i, j = i + 1, j + 1
    return i - first


def passage_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[PassageIndex]:
    """The benchmark's items in blocks of about block_chars characters, one at a time."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield PassageIndex([tuple(r) for r in part.select("item_id", "text").orderBy("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id, start, end and edits for each benchmark item found in a document's whole text.

    An item counts as found if any REGION letters of it are there, or the whole item if it is shorter. Items with fewer than Q letters, and null or empty texts, match nothing. Repeated rows
    give repeated results.
    """
    kind, item = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for index in passage_blocks(benchmark, block_chars):
        known = docs.sparkSession.sparkContext.broadcast(index)

        def rows(read: Iterator[tuple], known=known) -> Iterator[tuple]:
            for doc_id, text in read:
                for leak in known.value.find(text):
                    yield doc_id, *leak

        part = map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, item_id {item}, start int, end int, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, as they were, in which no benchmark item is found."""
    own, flag = docs.columns, unused(docs, "leaked")
    for index in passage_blocks(benchmark, block_chars):
        known = docs.sparkSession.sparkContext.broadcast(index)

        def values(read: Iterator[tuple], known=known) -> Iterator[tuple]:
            for (text,) in read:
                yield (bool(known.value.find(text)),)

        docs = add_columns(docs, ["text"], values, f"{flag} boolean").where(~F.col(flag)).select(own)
    return docs
