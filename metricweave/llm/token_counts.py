"""Exact token counts at every prefix of a text, by dynamic programming over byte-pair encoding.

The encoding of a prefix ends in some token t, and the tokens before it are the encoding of the
prefix without t. A token sequence is a valid encoding when each neighbouring pair is, so the count
at a position follows from one earlier position. Pieces (words, numbers, punctuation) are encoded
apart from each other; the steps of a piece are computed once and reused wherever it occurs.

The result keeps one signed byte per character: the change of the count when that character joins
the prefix. Its running sum answers any truncation or budget question without encoding again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_rows

#: How byte-level vocabularies split a text into pieces before merging: {L} letters, {N} numbers, {S} white space.
PIECES = " [{L}]+|[{L}]+|'(?:[stmd]|re|ve|ll)| [{N}]+|[{N}]+| [^{S}{L}{N}]+|[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces and token pairs remembered by a worker before it starts afresh.
REMEMBERED = 600_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def characters(category: str) -> str:
    """The characters of a general category, as ranges for a regular expression's set."""
    codes = np.array([unicodedata.category(chr(c))[0] == category for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], codes, [False]])))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


class PrefixCounter(dict):
    """Maps a piece to its steps: the change of the token count at each of its characters."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # tokens are numbered in the order in which merging makes them, single bytes first
        self.ids = {bytes([b]): b for b in range(256)}
        self.halves = [(b, b) for b in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in ((as_bytes(a), as_bytes(b)) for a, b in pairs):
            made = self.ids.setdefault(a + b, len(self.halves))
            if made == len(self.halves):
                self.halves.append((self.ids[a], self.ids[b]))
            self.joined.setdefault((self.ids[a], self.ids[b]), made)
        self.sizes = [len(t) for t in self.ids]
        self.shorter = [next((self.ids[t[i:]] for i in range(1, len(t)) if t[i:] in self.ids), -1) for t in self.ids]
        # a state is the longest beginning of a token that the bytes so far end with
        beginnings = dict.fromkeys([b"", *(t[:i] for t in self.ids for i in range(1, len(t) + 1))])
        self.states = {t: i for i, t in enumerate(beginnings)}
        self.texts = list(beginnings)
        self.ending = [next((self.ids[t[j:]] for j in range(len(t)) if t[j:] in self.ids), -1) for t in self.texts]
        self.moves: dict[int, int] = {}
        kinds = {"{L}": characters("L"), "{N}": characters("N"), "{S}": BLANKS}
        pattern = lambda p: re.compile(re.sub(r"\{[LNS]\}", lambda m: kinds[m[0]], p))
        self.pieces = pattern(PIECES).findall
        self.blanks = pattern("[{S}][{S}]+(?=[^{S}])").finditer
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t.get("special")]
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda t: [t]
        self.pair_fits: dict[int, bool] = {}

    def stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        Takes the tokens apart, latest merge first: the border is lost if the parts that touch it
        would have been joined before the merge that made them larger.
        """
        before = len(self.halves)
        while self.joined.get((left, right), before) >= before:
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:  # of equal merges, the one further left comes first
                before, right = right + 1, self.halves[right][0]
        return False

    def move(self, state: int, byte: int) -> int:
        text = self.texts[state] + bytes([byte])
        while text not in self.states:
            text = text[1:]
        found = self.moves[state << 8 | byte] = self.states[text]
        return found

    def counts(self, data: bytes) -> list[int]:
        """Tokens of data[:i] for i from 0 to its length."""
        moves, ending, sizes, fits = self.moves, self.ending, self.sizes, self.pair_fits
        last, count, state, end = [-1], [0], 0, 0
        for byte in data:
            end += 1
            if (to := moves.get(state << 8 | byte)) is None:
                to = self.move(state, byte)
            state = to
            token = ending[state]
            while start := end - sizes[token]:
                pair = last[start] << 32 | token
                if (fit := fits.get(pair)) is None:
                    fit = fits[pair] = self.stays(last[start], token)
                if fit:
                    break
                token = self.shorter[token]
            last.append(token)
            count.append(count[start] + 1)
        return count

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        count = self.counts(data)
        if len(data) != len(piece):  # only prefixes that end with a whole character
            count = [n for n, b in zip(count, [*data, 0], strict=True) if b & 0xC0 != 0x80]
        if piece in ("'re", "'ve", "'ll"):  # cut short, the quote and the letter are two pieces
            count[2] = 2
        steps = self[piece] = bytes([b - a & 255 for a, b in pairwise(count)])
        return steps

    def plain_steps(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.pair_fits) > REMEMBERED:
            self.pair_fits.clear()
        steps = np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int8)
        for run in self.blanks(text):  # a prefix ending in white space keeps the whole run as one piece
            more = int(np.frombuffer(self[run[0]], np.int8).sum()) - int(np.frombuffer(self[run[0][:-1]] + self[run[0][-1]], np.int8).sum())
            if more:
                steps = steps if steps.flags.writeable else steps.copy()
                steps[run.end() - 1] += more
                steps[run.end()] -= more
        return steps

    def steps(self, text: str) -> np.ndarray:
        """The change of the token count at each character of the text."""
        parts = self.cut(text)
        out = []
        for plain, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            own = self.plain_steps(plain + special[:-1])
            if special:  # one token once complete; ordinary text while it is not
                own = np.append(own, np.int8(1 - own[len(plain) :].sum(dtype=np.int64)))
            out.append(own)
        return np.concatenate(out)


@lru_cache(1)
def prefix_counter(definition: str) -> PrefixCounter:
    """One counter for all tasks of a worker process, so that what it has learnt is used again."""
    return PrefixCounter(definition)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and steps (one signed byte per character) of every whole text.

    tokenizer_file: a byte-level vocabulary in the JSON form of the tokenizers library, read where
    the job starts and sent along. Its special strings count as one token, as that library has it.
    Null texts count as empty: no bytes, no tokens, no steps. Repeated rows give repeated results.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        counter = prefix_counter(definition.value)
        for doc_id, text in read:
            steps = counter.steps(text or "")
            yield doc_id, len((text or "").encode()), int(steps.sum(dtype=np.int64)), steps.tobytes()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, n_bytes long, n_tokens long, steps binary", 200)


def tokens_in_prefix(steps: bytes, length: int) -> int:
    """Tokens of the first `length` characters."""
    return int(np.frombuffer(steps, np.int8)[:length].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most `budget` tokens."""
    within = np.flatnonzero(np.frombuffer(steps, np.int8).cumsum(dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def token_budget_report(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the document exceeds the limit."""
    counted = prefix_token_counts(docs, tokenizer_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
