"""Personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, scheme marks, plus signs, digits and the words that
announce an identifier. A small parser for each kind then grows a span from its anchor, to the left
and right, and validates it. Text without anchors is never looked at again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from .text import map_rows

#: Span kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "url", "secret")
BASE_KINDS = KINDS[:4]
#: Words that announce an account number or credential; a value must follow.
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key", "account", "iban", "passport")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
LINK = re.compile(r"://[^\s\"'<>]*[^\s\"'<>.,;:!?)\]}]")
#: What may stand between a cue and its value: "number", "no.", "is", an assignment, a quote.
BETWEEN = re.compile(r"(?:[\s_-]{0,3}(?:(?:number|num|no|nr|id|is)(?![A-Za-z0-9_-])\.?|[\"']?[:=#])){0,4}\s{0,3}[\"']?", re.I)
#: Any long value with a digit in it.
VALUE = re.compile(r"(?=[A-Za-z_-]{0,80}[0-9])[A-Za-z0-9_-]{12,}")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[A-Z0-9]{1,3})?(?![A-Z0-9])|[A-Z]{2}[0-9]{2}(?i:[A-Z0-9]{11,30})(?![A-Za-z0-9])|[a-z]{2}[0-9]{2}[a-z0-9]{11,30}(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"[0-9]+(?:[ -][0-9]{2,})*(?![A-Za-z0-9_]|[.-]?[0-9])")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4}")
#: Six to nine letters and digits, some digits among them; a space may follow the letters in front.
PASSPORT = re.compile(r"(?:(?=(?:[A-Z]*[0-9]){2})[A-Z0-9]{6,9}|[A-Z]{1,2} [0-9]{5,8})(?![A-Z0-9_])", re.I)
PASSWORD = re.compile(r"(?=[^\s\"'<>]{0,80}[0-9])[^\s\"'<>]{5,}[^\s\"'<>.,;:)\]}]")


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN that begins here ends: the last end of a group at which its check digits are right."""
    m = IBAN.match(text, at)
    end = m.end() if m else at
    while end > at:
        plain = re.sub("[ -]", "", text[at:end])
        if 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", at, end), text.rfind("-", at, end))
    return None


def account_end(text: str, at: int) -> int | None:
    """Where an account number of 6 to 17 digits, or an IBAN, ends."""
    m = ACCOUNT.match(text, at)
    if m and 6 <= sum(c.isdigit() for c in m[0]) <= 17 and not DATE.fullmatch(m[0]):
        return m.end()
    return iban_end(text, at)


def passport_end(text: str, at: int) -> int | None:
    m = PASSPORT.match(text, at)
    return m.end() if m else None


def password_end(text: str, at: int) -> int | None:
    """Where a password ends; only an assignment announces one that may hold any characters."""
    m = PASSWORD.match(text, at) if text[max(at - 5, 0) : at].rstrip("\"' \t").endswith((":", "=")) else None
    return m.end() if m else None


#: Parsers for the values of some cues. Whatever they don't know may still be a long value.
PARSERS = {"iban": iban_end, "account": account_end, "passport": passport_end, "password": password_end, "passwd": password_end}


def value_span(text: str, cue: str, after: int) -> tuple[int, int] | None:
    """The value that a cue announces, from the end of the cue on."""
    at = BETWEEN.match(text, after).end()
    if (parse := PARSERS.get(cue)) and not text[at - 1].isalnum() and (end := parse(text, at)):
        return at, end
    m = VALUE.match(text, at)
    return m.span() if m else None


@lru_cache(1)
def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for mark in ("@", "://", "+", *"0123456789"):
        found.add_word(mark, (mark if not mark.isdigit() else "0", len(mark)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, (cue, len(form)))
    found.make_automaton()
    return found


def grown(text: str, at: int, allowed: str) -> tuple[int, int]:
    """The run of allowed characters around a position."""
    start = end = at
    while start and text[start - 1] in allowed:
        start -= 1
    while end < len(text) and text[end] in allowed:
        end += 1
    return start, end


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (code points, end exclusive) per kind, from left to right; those of a kind never overlap."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    tried = dict.fromkeys((*KINDS, "dotted", "spaced"), 0)  # where the next span of a kind may begin
    for last, (mark, size) in anchors().iter(text):
        at = last - size + 1
        if mark == "0":
            if at >= tried["dotted"]:
                start, tried["dotted"] = grown(text, at, "0123456789.")
                for m in ADDRESS.finditer(text, start, tried["dotted"]):
                    if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                        found["ip"].append(m.span())
            if at >= tried["spaced"]:
                start, tried["spaced"] = grown(text, at, "0123456789 -")
                for m in CARD.finditer(text, start, tried["spaced"]):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(m.span())
        elif mark == "@":
            if m := DOMAIN.match(text, at + 1):
                start = at
                while start > tried["email"] and LOCAL_PART.match(text[start - 1]):
                    start -= 1
                if start < at:
                    found["email"].append((start, m.end()))
                    tried["email"] = m.end()
        elif mark == "+":
            if at >= tried["phone"] and (m := PHONE.match(text, at)):
                tried["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif mark == "://":
            if at >= tried["url"] and (scheme := SCHEME.search(text, max(tried["url"], at - 20), at)) and (m := LINK.match(text, at)):
                found["url"].append((scheme.start(), m.end()))
                tried["url"] = m.end()
        elif at >= tried["secret"] and (span := value_span(text, mark, last + 1)):
            found["secret"].append(span)
            tried["secret"] = span[1]
    return found


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts of each base kind, a digest of the base spans and all spans of every whole text.

    Null and empty texts have no spans; repeated rows give repeated results.
    """

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in read:
            spans = find_spans(text or "")
            base = listed(spans, BASE_KINDS)
            yield doc_id, *(len(spans[k]) for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), listed(spans, KINDS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def redact(text: str, mask: str = "[{}]") -> str:
    """The text with every span replaced by its kind; where spans overlap, the one that starts first wins."""
    out, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, spans in find_spans(text).items() for s, e in spans):
        if start >= done:
            out += [text[done:start], mask.format(kind)]
            done = -end
    return "".join([*out, text[done:]])
