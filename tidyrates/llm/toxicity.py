"""Score documents for toxicity with weak supervision.

Training takes a bounded sample of labelled documents (``MAX_LABELLED``):

1. Terms, words and word beginnings, that toxic documents hold far more often
   than others are mined from the sample and dealt into lexicons.
2. Voters judge each document: one for each lexicon, and patterns such as several
   listed terms, their density, shouting and exclamation marks.
3. A generative label model estimates by expectation maximisation how often each
   voter is right on toxic and on clean documents, without looking at labels.
   Voters that still agree beyond what the class explains are correlated and
   share their weight.
4. A linear classifier over the terms learns the model's posterior labels.

Scoring reads each document once and moves no text.  Word beginnings let the
classifier recognise inflected forms it has never seen.

Null and empty texts get the score of a text without any term.  Labels that are
null, or whose document is missing, are not used; without toxic examples every
score is the smoothed share of toxic labels.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrates.llm.text import NOT_LETTERS, Lookup, slices, utf8, words

MAX_LABELLED = 20_000  # labelled documents used for training
TERMS = 400  # terms kept
MIN_DOCS = 3  # toxic documents that hold a term
STEMS = (4, 6)  # bytes of the word beginnings that count as terms
LEXICONS = 12
SCORE_SCHEMA = "score double"

CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[65:91] = True


class Model(NamedTuple):
    """Listed terms with the classifier's weights; the last two weigh the number and density of hits."""

    terms: Lookup
    weights: np.ndarray
    bias: float


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every term of every text, the number of its text, and the number of words per text."""
    found = words(column, NOT_LETTERS, STEMS)
    kinds = [found.hashes, *found.stems]
    return np.concatenate(kinds), np.tile(found.texts(), len(kinds)), found.counts


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that hold each term."""
    for batch in slices(batches):
        hashes, texts, _ = _terms(batch.column("text"))
        order = np.lexsort((texts, hashes))
        hashes, texts = hashes[order], texts[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[texts[new]]
        keys, places = np.unique(hashes[new], return_inverse=True)
        columns = [np.bincount(places, weights, len(keys)).astype(np.int64) for weights in (toxic, 1 - toxic)]
        yield pa.record_batch([pa.array(keys.view(np.int64)), *map(pa.array, columns)], names=["term", "toxic", "clean"])


def _mine_terms(sample: DataFrame, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """The terms that tell toxic documents apart best, by log-likelihood ratio over all terms of the sample."""
    counts = sample.mapInArrow(_holders, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where(F.col("toxic") >= MIN_DOCS)
    toxic, clean = F.col("toxic"), F.col("clean")
    rate, other = (toxic + 0.5) / (toxic_docs + 1), (clean + 0.5) / (clean_docs + 1)
    overall = (toxic + clean + 1) / (toxic_docs + clean_docs + 2)
    gain = toxic * F.ln(rate / overall) + clean * F.ln(other / overall)
    by_chance = F.ln("terms") + 1  # what the best of so many terms reaches by chance
    terms = counts.crossJoin(counts.agg(F.count(F.lit(1)).alias("terms")))  # one row
    telling = terms.withColumn("gain", gain).where((rate > 4 * other) & (F.col("gain") > by_chance))
    return np.array([r.term for r in telling.orderBy(F.desc("gain"), "term").limit(TERMS).collect()], np.int64).view(np.uint64)


def _features(column: pa.Array, terms: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) hits, and per text the number of words that hit and their share."""
    hashes, texts, counts = _terms(column)
    at, places = terms.find(hashes)
    word = at % max(1, len(hashes) // (1 + len(STEMS)))
    hits = np.bincount(np.searchsorted(np.cumsum(counts), np.unique(word), side="right"), minlength=len(counts))
    pairs = np.unique(texts[at] * max(1, len(terms.keys)) + places)
    return pairs // max(1, len(terms.keys)), pairs % max(1, len(terms.keys)), hits, hits / np.maximum(counts, 1)


def _tone(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Share of capitals, and exclamation marks, of each text."""
    data, offsets = utf8(column)
    sums = np.concatenate([[0], np.cumsum(CAPITALS[data])])
    marks = np.concatenate([[0], np.cumsum(data == ord("!"))])
    return np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1), np.diff(marks[offsets])


def _observe(terms: Lookup):
    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, places, hits, density = _features(batch.column("text"), terms)
            capitals, marks = _tone(batch.column("text"))
            held = np.split(places.astype(np.int32), np.cumsum(np.bincount(texts, minlength=batch.num_rows))[:-1])
            columns = [batch.column("doc_id"), pa.array(held, pa.list_(pa.int32())), pa.array(hits, pa.int64()), *map(pa.array, (density, capitals)), pa.array(marks, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "held", "hits", "density", "capitals", "marks"])

    return observed


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the positive class from 0/1 votes (rows are documents).

    Estimates each voter's accuracy on either class, then how far voters agree
    beyond that, divides a voter's weight by its correlated company, and repeats.
    """
    n, voters = votes.shape
    share = np.ones(voters)
    belief = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    for step in range(rounds):
        prior = (belief.sum() + 1) / (n + 2)
        hit = (belief @ votes + 1) / (belief.sum() + 2)
        alarm = ((1 - belief) @ votes + 1) / ((1 - belief).sum() + 2)
        evidence = votes @ (share * np.log(hit / alarm)) + (1 - votes) @ (share * np.log((1 - hit) / (1 - alarm)))
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if step % 10 == 9:
            rest = votes - np.outer(belief, hit) - np.outer(1 - belief, alarm)
            scale = np.sqrt((rest**2).mean(axis=0)) + 1e-9
            company = np.clip((rest / scale).T @ (rest / scale) / n, 0, 1)
            share = 1 / np.maximum(1, company.sum(axis=1) - np.diag(company) + 1)
    return belief


def fit_linear(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent; ``features`` is never copied."""
    step = 4 / (1 + float(np.einsum("ij,ij->i", features, features).max()))
    weights, momentum = np.zeros(features.shape[1] + 1), np.zeros(features.shape[1] + 1)
    weights[-1] = np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))
    for k in range(rounds):
        ahead = weights + k / (k + 3) * momentum
        error = 1 / (1 + np.exp(-(features @ ahead[:-1].astype(features.dtype) + ahead[-1]).astype(float))) - labels
        slope = np.append(error.astype(features.dtype) @ features, error.sum()).astype(float) / len(features)
        slope[:-1] += ridge * ahead[:-1]
        momentum = ahead - step * slope - weights
        weights = weights + momentum
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit the voters, the label model and the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; pass only the rows to learn from.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id")  # ``max_labelled`` rows of two numbers at most
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    terms = Lookup(_mine_terms(sample, toxic_docs, clean_docs) if toxic_docs else np.empty(0))
    if not len(terms.keys):
        share = (toxic_docs + 1) / (toxic_docs + clean_docs + 20)
        return Model(terms, np.zeros(2), float(np.log(share / (1 - share))))
    rows = sample.mapInArrow(_observe(terms), "doc_id long, held array<int>, hits long, density double, capitals double, marks long").toPandas()
    rows = rows.sort_values("doc_id")
    features = np.zeros((len(rows), len(terms.keys) + 2), np.float32)
    held = features[:, :-2]
    for row, places in enumerate(rows["held"]):
        held[row, np.asarray(places, np.int64)] = 1
    number, density = rows["hits"].to_numpy(), rows["density"].to_numpy()
    lexicons = [held[:, k::LEXICONS].max(axis=1) for k in range(min(LEXICONS, held.shape[1]))]
    patterns = [number >= 2, number >= 3, density >= 0.005, density >= 0.02, rows["capitals"] > 0.3, rows["marks"] >= 3]
    posterior = label_model(np.stack([*lexicons, *patterns], axis=1).astype(np.float64))
    features[:, -2:] = _amounts(number, density)
    weights, bias = fit_linear(features, posterior)
    return Model(terms, weights, bias)


def _amounts(hits: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.stack([np.minimum(hits, 8) / 2, np.minimum(density * 50, 2)], axis=1)


def scores(column: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic."""
    texts, places, hits, density = _features(column, model.terms)
    total = np.bincount(texts, model.weights[:-2][places], len(column)) + _amounts(hits, density) @ model.weights[-2:] + model.bias
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(batch.column("text"), model))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns, that score below ``threshold``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pc.less(pa.array(scores(batch.column("text"), model)), threshold))

    return documents.mapInArrow(kept, documents.schema)
