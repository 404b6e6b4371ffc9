"""Count the tokens of texts under a byte-level BPE vocabulary, without making the tokens.

A text is split into pieces (words with their leading blank, numbers, punctuation, blanks).
Each piece starts as one symbol per byte.  The adjacent pair of lowest rank merges first,
taken from a heap; a linked list keeps the neighbours of what is left.  The count is the
number of bytes less the number of merges.  Work is ``n log n`` in a piece's length, so
a text that is one long word does no harm.  Pieces seen before cost one look-up.

The vocabulary's special strings count one token each where a text holds them.

Null and empty texts have no tokens.  Repeated rows are counted each.  Other columns
don't matter.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrates.llm.text import CHUNK, slices

SCHEMA = "doc_id long, n_bytes long, n_tokens long"
KNOWN_PIECES = 500_000  # pieces remembered at a time by one process
LONGEST_KNOWN = 40  # characters; longer pieces are counted anew each time

# Letters and digits of the regex module that tokenizers (Unicode 16) treat like punctuation.
NEWER_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F 11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
)
NEWER = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in NEWER_LETTERS.split())
HAS_NEWER = regex.compile(f"[{NEWER}]")
HAS_OTHER_SCRIPTS = regex.compile("[\u0558-\U0010FFFF]")  # a quick test that most texts fail


def _pattern(letter: str, digit: str, other: str, flags: int = 0) -> regex.Pattern:
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|\s+(?!\S)|\s+", flags)


PIECES = _pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
PIECES_WITH_NEWER = _pattern(rf"[\p{{L}}--[{NEWER}]]", rf"[\p{{N}}--[{NEWER}]]", rf"[[^\s\p{{L}}\p{{N}}][{NEWER}]]", regex.V1)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges of a byte-level BPE vocabulary: (left, right) gives (rank, merged symbol)."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a vocabulary for the tokenizers library."""
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        plain = not (parts["normalizer"] or model.get("ignore_merges") or model.get("dropout") or split.get("add_prefix_space"))
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or not plain:
            raise ValueError("only plain byte-level BPE vocabularies can be counted")
        ids = model["vocab"]
        self.start = [0] * 256
        for letter, byte in _byte_letters().items():
            self.start[byte] = ids[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = sorted((x["content"] for x in parts["added_tokens"]), key=len, reverse=True)

    def symbols(self, piece: str) -> int:
        """Symbols left of a piece when no pair can merge any more."""
        merges, symbols = self.merges, [self.start[b] for b in piece.encode()]
        left = size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(merges[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(heap)
        while heap:
            (_, merged), at, pair = heappop(heap)
            right = after[at]
            if right == size or (symbols[at], symbols[right]) != pair:
                continue  # one of the two has merged with another neighbour since
            left -= 1
            symbols[at], symbols[right] = merged, -1
            behind = after[at] = after[right]
            ahead = before[at]
            if behind < size:
                before[behind] = at
                pair = merged, symbols[behind]
                if pair in merges:
                    heappush(heap, (merges[pair], at, pair))
            if ahead >= 0:
                pair = symbols[ahead], merged
                if pair in merges:
                    heappush(heap, (merges[pair], ahead, pair))
        return left


class TokenCounter(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None

    def __missing__(self, piece: str) -> int:
        count = self.vocabulary.symbols(piece)
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = count
        return count

    def _plain(self, text: str) -> int:
        newer = not text.isascii() and HAS_OTHER_SCRIPTS.search(text) and HAS_NEWER.search(text)
        pattern = PIECES_WITH_NEWER if newer else PIECES
        pieces = pattern.findall(text) if len(text) <= CHUNK else (match[0] for match in pattern.finditer(text))
        return sum(map(self.__getitem__, pieces))

    def count(self, text: str) -> int:
        """Tokens of a text."""
        if not self.special:
            return self._plain(text)
        total = at = 0
        for match in self.special.finditer(text):
            total, at = total + self._plain(text[at : match.start()]) + 1, match.end()
        return total + self._plain(text[at:] if at else text)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter per process, so that later tasks know the pieces of earlier ones."""
    return TokenCounter(Vocabulary(definition))


def count_tokens(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Every document's size: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary_file`` is a local JSON file for the tokenizers library; it goes to every task.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    Vocabulary(definition)  # fails here, not in the tasks, if the file is of another kind

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in slices(batches):
            texts = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array([counter.count(text or "") for text in texts.to_pylist()], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, SCHEMA)
