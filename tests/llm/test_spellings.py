"""Spelling variants against all pairs of words.  The words are made up for the tests."""

import random

import pytest

from tidyrates.llm import spellings

LETTERS = "abß"


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=10):
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [x for x in counts if near(word, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = [n, len(others), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word])
    return rows


def found(spark, counts, **options):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.group_spellings(spark, words, **options).collect()}


@pytest.mark.parametrize("crowded", [3, 500])
def test_all_near_words_are_found(spark, crowded):
    """Few letters give many near words, repeated letters and words that are parts of others."""
    draw = random.Random(1)
    words = {"".join(draw.choices(LETTERS, k=draw.randrange(1, 10))) for _ in range(300)}
    words |= {"a" * n for n in range(1, 12)} | {"x" * 5000, "x" * 5001, "x" * 2000 + "y" + "x" * 2999}
    counts = {word: draw.choice([2, 2, 30, 400, 5000]) for word in sorted(words)}
    assert found(spark, counts, crowded=crowded) == expected(counts)


def test_forms_lead_to_the_last_root(spark):
    chain = ["aaaaaaaa"[:i] + "bbbbbbbb"[i:] for i in range(9)]
    counts = {word: 10**i for i, word in enumerate(chain)}
    assert {root for _, root, *_ in found(spark, counts).values()} == {chain[-1]}


def test_words_are_counted_in_all_texts(spark):
    texts = ["Example, eXample; exampleÉ short", None, "", "examplé " * 2, "12 34", "example" * 2]
    rows = [(i, text, "n") for i, text in enumerate(texts)] + [(0, "EXAMPLE", "n")]
    words = spellings.frequent_words(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert {(r.word, r.n) for r in words.collect()} == {("example", 3), ("examplé", 2)}
    assert spellings.group_spellings(spark, words.limit(0)).count() == 0
