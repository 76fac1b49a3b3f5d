"""Quality rules kept as a ledger: measure every document once, then decide as often as needed.

The ledger holds each document's measurements and one bit per rule that it fails. A policy is a
named, versioned set of rules; applying one, or asking what each rule removes on its own, reads the
bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import map_rows, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
#: Consecutive words that count as a repetition when they occur twice.
WINDOW = 5

#: Each rule and when a document fails it. A rule's place is its bit: add new ones at the end only.
#: Shares compare whole numbers, so that a document on a threshold is decided alike everywhere.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "shouting": "n_words >= 10 and 10 * n_upper > 5 * n_letters",
    "duplicate_lines": "n_lines >= 5 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words >= 10 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
    "few_letters": "n_words >= 10 and 10 * n_letters < 5 * word_chars",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is dropped."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_words"))
STRICT = Policy("strict", 1, tuple(RULES))


def repeated_words(hashes: np.ndarray, size: int = WINDOW) -> int:
    """Words that lie in a window of `size` words found at least twice, the first one included."""
    windows = window_hashes(hashes, size)
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    if not equal.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[:-size][again] += 1
    cover[size:][again] -= 1
    return int((cover.cumsum() > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    data = text.encode()
    words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = len(text) - int(kinds[9:14].sum() + kinds[32])
    upper, lower = int(kinds[65:91].sum()), int(kinds[97:123].sum())
    wide = int(kinds[0xC0:].sum())  # letters beyond ASCII, near enough for a share
    return (
        len(words),
        characters,
        int(kinds[list(SYMBOLS.encode())].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words) if len(words) > WINDOW else 0,
        len(lines),
        upper + lower + wide,
        upper,
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and failed, the bits of all rules that the whole text fails.

    Null and empty texts have no words and fail as too short. Repeated rows are judged one by one.
    """

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in read:
            yield doc_id, *measure(text or "")

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = sum((F.expr(rule).cast("long") * (1 << bit) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", bits)


def passes(policy: Policy, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    An empty ledger gives no rows.
    """
    own = F.col("failed").bitwiseAND(F.lit(policy.mask))
    found = ledger.groupBy(own.alias("failed")).count()  # at most one row per combination of rules
    rule = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules)))
    each = found.select("failed", "count", rule.alias("r"))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        count(F.col("failed") == F.col("r.bit")).alias("n_only"),
    )


def quality_verdicts(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The ledger with the base policy's and the given policy's verdicts."""
    return rule_ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(policy)).alias("kept"),
        "failed",
    )
