"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document's vector holds its character trigrams, weighted by how rare they are
among the labelled texts, and how often a word repeats the one before. It is
projected on the labelled texts' leading singular directions. Every document is compared with every labelled vector by cosine, in
blocks, and the labels of its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import broadcast_object

FEATURES = 2048
DIRECTIONS = 64
NEIGHBOURS = 15
PER_LABEL = 1500   # labelled texts of each label that are learnt from, at most
BLOCK = 512
SHARPNESS = 8.0


def text_features(text: bytes) -> np.ndarray:
    """Hashed counts of a text's byte trigrams, and last the share of words equal to the one before.

    Letters count in lower case.
    """
    text = text.lower()
    b = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
    code = (b[:-2] * 65599 + b[1:-1]) * 65599 + b[2:]
    counts = np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    words = text.split()
    return np.append(counts, sum(map(eq, words, words[1:])) / max(1, len(words) - 1)).astype(np.float32)


def _weighted(features: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit rows in which the trigrams together weigh as much as a text of one repeated word."""
    return _unit(np.hstack([_unit(np.sqrt(features[:, :-1]) * rarity), np.sqrt(features[:, -1:])]))


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that made them: at most ``2 * PER_LABEL`` rows, some MB."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours' votes, for each row; both labels weigh the same in all."""
        similar = _unit(_weighted(features, self.rarity) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.exp(SHARPNESS * np.take_along_axis(similar, nearest, axis=1).astype(np.float64))
        share = min(max(self.labels.mean(), 1e-9), 1 - 1e-9)
        votes /= np.where(self.labels[nearest] == 1, share, 1 - share)
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm == 0, 1, norm)


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_label: int = PER_LABEL) -> NeighbourModel:
    """Learn from at most ``per_label`` texts of each label, those with the smallest hash of text.

    Rows without a key, text or label are not learnt from. Where all
    labels are equal, so are the scores; without any label every score is 0.5.
    """
    wanted = labels.select(F.col(key), F.col(label).cast("int").alias("__label")).dropna().distinct()
    texts = docs.select(key, F.col(text).alias("__text"), F.xxhash64(text, key).alias("__hash")).dropna()
    known = texts.select(key, "__hash").join(wanted, key).distinct()
    picked = [known.filter(F.col("__label") == value).orderBy("__hash").limit(per_label) for value in (0, 1)]
    # at most 2 * per_label rows are broadcast, so only the picked texts move
    sampled = (texts.join(F.broadcast(picked[0].union(picked[1])), [key, "__hash"]).dropDuplicates(["__hash", "__label"])
               .select("__label", F.col("__text").cast("binary")).mapInArrow(_features_of, "label int, features binary"))
    rows = [(np.frombuffer(r["features"], np.float32), r["label"]) for r in sampled.collect()]
    if not rows:
        return NeighbourModel(np.ones(FEATURES, np.float32), np.eye(FEATURES + 1, 1, dtype=np.float32),
                              np.zeros((2, 1), np.float32), np.array([0.0, 1.0]))
    features = np.stack([r for r, _ in rows])
    rarity = np.log((1 + len(rows)) / (1 + (features[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _weighted(features, rarity)
    _, vectors = np.linalg.eigh(weighted.T.astype(np.float64) @ weighted)
    directions = vectors[:, ::-1][:, :DIRECTIONS].astype(np.float32)
    return NeighbourModel(rarity, directions, _unit(weighted @ directions), np.array([float(v) for _, v in rows]))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(t.as_py()).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], names=["label", "features"])


def score_quality(docs: DataFrame, model: NeighbourModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) to every row, from its whole text.

    A null text counts as empty. Equal texts get equal scores. A column of
    ``docs`` named ``score`` is replaced.
    """
    docs = docs.drop(*[c for c in ("score",) if c != text])
    shared = broadcast_object(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        neighbours = shared()
        for texts in batches:
            blocks = (texts.iloc[at:at + BLOCK] for at in range(0, len(texts), BLOCK))
            scores = [neighbours.score(np.stack([text_features(t) for t in block])) for block in blocks]
            yield pd.Series(np.concatenate(scores) if scores else np.empty(0))

    return docs.withColumn("score", score(F.coalesce(F.col(text), F.lit("")).cast("binary")))
