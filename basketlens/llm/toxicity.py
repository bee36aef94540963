"""Toxicity scores learned by weak supervision.

Terms (words, and word beginnings that catch whole families of forms) that labelled toxic
documents hold far more often than clean ones become voters. A generative label model
estimates by expectation maximisation how often each voter speaks in toxic and in clean texts,
and discounts voters that speak together more than the classes explain. A logistic regression
on the voters then learns the model's posterior labels and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored

SAMPLE_ROWS = 20_000  # labelled documents that the model is fitted on
VOTERS = 400
LABEL_ACCURACY = 0.99
STEM = 5
FOLDS = 5
EDGES = ".,;:!?\"'()[]{}<>|*%$#&-_…«»“”„¿¡"


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and ``stem*`` for the first letters of longer ones."""
    words = {word.strip(EDGES) for word in set((text or "").lower().split())}
    words.discard("")
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior chance of the toxic class for each row of votes.

    The ``known`` label is one more voter, right in ``LABEL_ACCURACY`` of all cases, so
    the two classes keep their meaning and single wrong labels can be outvoted.
    """
    given = np.where(known == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    chance = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        toxic = (chance @ votes + 0.1) / (chance.sum() + 1)
        clean = ((1 - chance) @ votes + 0.01) / ((1 - chance).sum() + 1)
        rest = votes - chance[:, None] * toxic - (1 - chance)[:, None] * clean
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.abs(rest.T @ rest / len(votes) / spread[:, None] / spread[None, :])
        weight = 1 / np.maximum(1, (together * (together > 0.1)).sum(axis=1))
        odds = (votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))) @ weight
        chance = 1 / (1 + np.exp(-np.clip(odds + given + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 25, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, both classes weighing the same."""
    inputs = np.hstack([votes, np.ones((len(votes), 1))])
    weights, decay = np.zeros(inputs.shape[1]), np.r_[np.full(votes.shape[1], ridge), 1e-9]
    heavy = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (heavy * (chance - target)) + decay * weights
        curve = (inputs * (heavy * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ inputs + np.diag(decay)
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights[:-1], float(weights[-1])


def fit_scorer(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Term weights and bias, from at most ``SAMPLE_ROWS`` labelled documents outside the held-out fold."""
    known = labels.filter("doc_id is not null and toxic is not null").filter(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS), "label-sample")
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array([sorted(terms_of(t.as_py())) for t in batch["text"]], pa.list_(pa.string()))], names=["doc_id", "toxic", "terms"])
    kinds = {f.name: f.dataType.simpleString() for f in known.schema}
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").mapInArrow(rows, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, terms array<string>")
    sample = stored(sample, "labelled-terms")
    size = sample.agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_clean = size[0] or 0, size[1] - (size[0] or 0)
    if not n_toxic or not n_clean:
        return {}, -30.0
    counts = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter("t > 1"))
    ratio = F.log((F.col("t") / n_toxic) / ((F.col("c") + 0.5) / n_clean))
    best = counts.withColumn("gain", ratio * F.col("t")).filter(ratio > 2).orderBy(F.desc("gain"), "term").limit(VOTERS)
    voters = [r.term for r in best.collect()]
    found = sample.select("doc_id", "toxic", F.array_intersect("terms", F.array(*[F.lit(v) for v in voters]) if voters else F.array().cast("array<string>")).alias("terms")).orderBy("doc_id").collect()
    place = {term: i for i, term in enumerate(voters)}
    votes = np.zeros((len(found), len(voters)))
    for i, row in enumerate(found):
        votes[i, [place[t] for t in row.terms]] = 1
    weights, bias = fit_linear(votes, label_model(votes, np.array([r.toxic for r in found])))
    return dict(zip(voters, weights.tolist())), float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for every document row.

    Only the text counts. NULL and empty texts score as texts without any voter. Without
    labels of both classes every score is near 0.
    """
    weights, bias = fit_scorer(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [bias + sum(weights[t] for t in sorted(terms_of(text.as_py()) & weights.keys())) for text in batch["text"]]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
