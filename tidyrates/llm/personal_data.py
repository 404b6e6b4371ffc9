"""Find personal data in texts: mail and network addresses, card and phone numbers.

Patterns with checks find the well-formed ones.  A semi-Markov conditional random
field then reads every stretch of digit groups and finds numbers that no pattern
covers, such as phone numbers without a country code.  It scores whole candidate
spans (their digits, grouping, separators and the word before them) and chooses
boundaries and types together by dynamic programming over spans of at most
``MOST_GROUPS`` groups, so the work grows with the text's length only.

The field is trained on the patterns' own findings in a bounded sample: about ``SAMPLE``
texts with digits, drawn by a hash of their ids, and of each up to five stretches of at most
``LONGEST`` characters from anywhere in the text.  Every finding is also shown without its
country code, as people write them at home.  Its findings never replace those of the patterns
and never overlap them.

All work grows with a text's length, however many or long its numbers are.

Null and empty texts have no findings.  Repeated rows are reported each.  Other
columns don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrates.llm.text import slices

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "likely_ip", "likely_card", "likely_phone")
TYPES = {"ip": 4, "card": 5, "phone": 6}  # what the field tells apart, and the places of its findings in KINDS
SAMPLE = 4_000  # texts the field is trained on
LONGEST = 200
MOST_GROUPS = 8
ROUNDS = 6
SCHEMA = "doc_id long, found array<struct<start: int, kind: int, end: int>>"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
STRETCH = re.compile(r"[+(]?[0-9][0-9\x20().+-]{5,}[0-9]")
GROUP = re.compile(r"[0-9]+")
CUE = re.compile(r"([A-Za-z]+)[^A-Za-z0-9]{0,3}$")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octet(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def _digits(text: str) -> str:
    return "".join(GROUP.findall(text))


def _emails(text: str) -> Iterator[re.Match]:
    """All matches of EMAIL, found from their @ signs: long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and MAILBOX.match(text, start - 1):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            yield match
            done = match.end()
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """Well-formed personal data, by the patterns alone."""
    found = [(m.start(), 0, m.end()) for m in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


@lru_cache(maxsize=50_000)
def _features(span: str, cue: str) -> tuple[str, ...]:
    """What a whole span looks like."""
    groups = GROUP.findall(span)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub("[0-9]", "", span))))
    octets = len(groups) == 4 and marks == "." and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    return (
        "any", f"digits {len(digits)}", f"groups {len(groups)}", f"lengths {'-'.join(str(len(g)) for g in groups)}",
        f"marks {marks}", f"after {cue}", f"checksum {len(digits) >= 12 and luhn(digits)}", f"octets {octets}",
    )


class Stretch:
    """Digit groups in a row, with every candidate span that starts and ends at a group."""

    def __init__(self, text: str, start: int, end: int):
        self.groups = [(m.start(), m.end()) for m in GROUP.finditer(text, start, end)]
        cue = CUE.search(text, max(0, start - 24), start)
        self.cue = cue[1].lower() if cue else ""
        self.text, self.start = text, start

    def begin(self, group: int) -> int:
        """A span takes in an opening bracket or plus sign before its first group."""
        begin = self.groups[group][0]
        while begin > self.start and self.text[begin - 1] in "(+":
            begin -= 1
        return begin

    def features(self, first: int, last: int) -> tuple[str, ...]:
        return _features(self.text[self.begin(first) : self.groups[last][1]], self.cue if first == 0 else "")


def _scores(stretch: Stretch, weights: dict, last: int) -> Iterator[tuple[int, str, float]]:
    """First group, type and score of every candidate that ends with group ``last``."""
    for first in range(max(0, last - MOST_GROUPS + 1), last + 1):
        features = stretch.features(first, last)
        for kind in TYPES:
            yield first, kind, sum(weights.get((f, kind), 0.0) for f in features)


def decode(stretch: Stretch, weights: dict) -> list[tuple[int, int, str]]:
    """The best division into typed spans and single groups that are nothing."""
    best: list[tuple[float, tuple | None]] = [(0.0, None)]
    for last in range(len(stretch.groups)):
        choice = best[last][0], (last, None)
        for first, kind, score in _scores(stretch, weights, last):
            if best[first][0] + score > choice[0]:
                choice = best[first][0] + score, (first, kind)
        best.append(choice)
    spans, at = [], len(stretch.groups)
    while at:
        first, kind = best[at][1]
        if kind:
            spans.append((first, at - 1, kind))
        at = first
    return spans[::-1]


def _add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + log(1 + exp(low - high)) if low > -1e9 else high


def _learn(stretch: Stretch, gold: set[tuple[int, int, str]], weights: dict, rate: float) -> None:
    """One step up the likelihood of the gold spans: forward and backward sums over all divisions."""
    n = len(stretch.groups)
    candidates = [list(_scores(stretch, weights, last)) for last in range(n)]
    ahead, behind = [0.0] + [-1e18] * n, [-1e18] * n + [0.0]
    for last in range(n):
        ahead[last + 1] = ahead[last]
        for first, _, score in candidates[last]:
            ahead[last + 1] = _add(ahead[last + 1], ahead[first] + score)
    for last in reversed(range(n)):
        behind[last] = _add(behind[last], behind[last + 1])
        for first, _, score in candidates[last]:
            behind[first] = _add(behind[first], behind[last + 1] + score)
    for last in range(n):
        for first, kind, score in candidates[last]:
            step = ((first, last, kind) in gold) - exp(min(0.0, ahead[first] + score + behind[last + 1] - ahead[n]))
            if abs(step) > 1e-3:
                for feature in stretch.features(first, last):
                    weights[feature, kind] += rate * step


def _examples(text: str) -> Iterator[tuple[Stretch, set]]:
    """Stretches of a text with the patterns' findings, and once more without country codes."""
    for match in STRETCH.finditer(text):
        before = text[max(0, match.start() - 24) : match.start()]
        for piece in dict.fromkeys((match[0], re.sub(r"^\+[0-9]+[\x20.-]*", "", match[0]))):
            shown = Stretch(before + piece, len(before), len(before) + len(piece))
            gold = set()
            shift = len(before) + len(piece) - match.end()
            for start, kind, end in base_spans(text[max(0, match.start()) : match.end()]):
                start, end = max(start + match.start() + shift, len(before)), end + match.start() + shift
                held = [g for g, (a, b) in enumerate(shown.groups) if a >= start and b <= end]
                if kind and held and len(held) <= MOST_GROUPS and not any(a <= held[-1] and held[0] <= b for a, b, _ in gold):
                    gold.add((held[0], held[-1], BASE[kind]))
            if shown.groups:
                yield shown, gold


def train(documents: DataFrame) -> dict:
    """Weights of the field, by (feature, type)."""
    stretch = r"[^\n]{0,24}[0-9][0-9 ().+-]{5,}[0-9]"  # with the words before it
    held = documents.where(F.coalesce("text", F.lit("")).rlike("[0-9][0-9 ().+-]{5,}[0-9]")).select("doc_id", "text")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(int((1 << 40) * min(1.0, SAMPLE / max(1, held.count()))))
    short = F.filter(F.regexp_extract_all("text", F.lit(stretch), F.lit(0)), lambda x: F.length(x) <= LONGEST + 24)
    mixed = F.array_sort(F.transform(short, lambda x: F.struct(F.xxhash64(x).alias("hash"), x.alias("text"))))
    rows = held.where(drawn).select("doc_id", F.slice(mixed, 1, 5)["text"].alias("lines")).orderBy(F.xxhash64("doc_id"), "lines").collect()
    examples = [example for row in rows for line in row.lines for example in _examples(line)]
    weights: dict = defaultdict(float)
    for step in range(ROUNDS):
        for stretch, gold in examples:
            _learn(stretch, gold, weights, 0.2 / (1 + step))
    return {key: value for key, value in weights.items() if abs(value) > 1e-3}


class _Taken:
    """Stretches of a text that are taken, for quick tests of overlap."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, _, end in spans:  # in order
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start), self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def all_spans(text: str, weights: dict) -> list[Span]:
    """The patterns' findings and those the field adds."""
    found = base_spans(text)
    taken = _Taken(found)
    for match in STRETCH.finditer(text):
        if taken.overlaps(match.start(), match.end()) and len(GROUP.findall(match[0])) < 2:
            continue
        stretch = Stretch(text, match.start(), match.end())
        for first, last, kind in decode(stretch, weights):
            start, end = stretch.begin(first), stretch.groups[last][1]
            if not taken.overlaps(start, end):
                found.append((start, TYPES[kind], end))
    return sorted(found)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Findings of every document: ``doc_id`` and ``found``, an array of (start, kind, end) in order.

    Positions count characters, the end is exclusive, and ``kind`` is the place in ``KINDS``.
    """
    weights = train(documents)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            found = [[dict(zip(("start", "kind", "end"), span)) for span in all_spans(text or "", weights)] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(searched, SCHEMA)
