"""Token counts against the tokenizers library, which makes every token."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidyrates.llm import token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")


def test_counts_match_the_library(spark):
    draw = random.Random(1)
    texts = [None, "", " ", "a" * 50_000, " " * 999 + "x", "<|endoftext|>" * 3 + " a <|endoftext|", "don't DON'T we'll\r\n\n \t b", "漢字かな🎉👩‍👩‍👧　x\x85y\x1cz"]
    kinds = [lambda: 32, lambda: 39, lambda: draw.randrange(32, 127), lambda: draw.randrange(0x80, 0x3000), lambda: draw.randrange(0x10000, 0x3FFFF)]
    texts += ["".join(chr(draw.choice(kinds)()) for _ in range(draw.randrange(60))) for _ in range(800)]
    texts += ["".join(f"{chr(c)}a1 " for c in range(begin, begin + 0x1000) if not 0xD800 <= c < 0xE000) for begin in range(0, 0x40000, 0x1000)]
    library = Tokenizer.from_file(VOCABULARY)
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "one more", None), (1, "same id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    counted = token_counts.count_tokens(documents, VOCABULARY).collect()
    expected = [(i, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in rows]
    assert sorted(map(tuple, counted), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(documents.limit(0), VOCABULARY).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        token_counts.count_tokens(None, os.path.join(os.path.dirname(VOCABULARY), "word_bpe_49k.json"))
