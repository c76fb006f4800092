"""A sparse toxicity classifier: logistic regression over hashed words, trained by FTRL-proximal.

The optimizer is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Training shards are fitted in parallel and their weights averaged. L1 regularization keeps a few
thousand of the millions of features, so scoring is one pass over the corpus without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from footfall.llm.arrays import HashIndex, mix64, lengths_to_row_indices, run_offsets
from footfall.llm.batches import map_slices, release_memory, iter_text_slices
from footfall.llm.columns import text_or_empty, unique_column_name
from footfall.llm.words import Words, split_normalized_words
from footfall.sources.scratch import materialize

# Word prefixes of these byte lengths are also features, so inflected forms share weights. Training
# determines which prefix length separates a toxic stem from harmless words.
STEM_BYTES = (4, 5, 6, 7)

# Maximum number of words between the two words of a skip-gram.
MAX_SKIPPED = 2

# Feature values of longer texts are scaled down so that many weak features don't inflate the score.
FULL_WEIGHT_WORDS = 400

# Pseudo-count used to smooth each feature's odds ratio.
_PRIOR_EXAMPLES = 4

# The feature indices and values of one example.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    `max_examples` caps the sample of labelled documents, with half the budget for each label.
    `max_weights` caps the size of the broadcast model.
    """

    max_examples: int = 32_768
    shard_bytes: int = 8 * 1024 * 1024
    epochs: int = 6
    learning_rate: float = 4.0
    l1: float = 2.0
    l2: float = 0.0
    max_weights: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1) from document `text`, joined on `doc_id`.

    Rows with a null id or label are ignored, an id with conflicting labels is toxic, and duplicate
    texts count once. With no training examples, the model scores everything 0.5.
    """
    examples = materialize(_sample_examples(documents, labels, config.max_examples))
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / config.shard_bytes)
    sharded = examples.withColumn("shard", pmod(F.hash("text"), lit(num_shards)))
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(shard, config)
        release_memory()
        return weights

    fitted = by_shard.applyInArrow(fit, "feature long, weight double")

    # The bias is stored as the weight of the null feature, which every shard emits.
    sums = fitted.groupBy("feature").agg(
        F.sum("weight").alias("sum"), count("*").alias("shards")
    )
    ranked = sums.orderBy(isnotnull("feature"), F.abs("sum").desc(), "feature")
    (_, bias, num_fitted), *rows = ranked.take(config.max_weights + 1) or [
        (None, 0.0, 1)
    ]
    features = np.array([row["feature"] for row in rows], np.int64).view(np.uint64)
    weights = np.array([row["sum"] for row in rows]) / num_fitted
    return ToxicityModel(
        np.sort(features), weights[np.argsort(features)], bias / num_fitted
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add, or replace, a column with each whole text's toxicity between 0 and 1.

    A null or empty text gets the score of the bias alone. Only `text` is read, so equal texts
    score alike whatever the other columns hold.
    """
    sc = documents.sparkSession.sparkContext
    bias = model.bias
    broadcast_model = sc.broadcast((model.features, model.weights))

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = broadcast_model.value
        feature_index = HashIndex(features)

        def score(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids, values = _build_feature_matrix(texts, feature_index)
            sums = np.bincount(
                text_ids, weights[feature_ids] * values, minlength=len(texts)
            )
            return pa.array(_sigmoid(sums + bias))

        for texts in batches:
            yield map_slices(score, texts)

    return documents.withColumn(column, toxicity(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    score_col = unique_column_name(documents, "score")
    return (
        with_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


class FtrlProximal:
    """Online logistic regression with per-coordinate learning rates and L1 penalties."""

    def __init__(self, l1: np.ndarray, l2: float, learning_rate: float) -> None:
        self._l1 = l1
        self._l2 = l2
        self._rate = learning_rate
        self._pull, self._squares = np.zeros((2, len(l1)))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights, each exactly zero until its accumulated gradient exceeds `l1`."""
        z = self._pull[features]
        excess = np.maximum(np.abs(z) - self._l1[features], 0)
        denominator = (1 + np.sqrt(self._squares[features])) / self._rate + self._l2
        return -np.sign(z) * excess / denominator

    def learn(
        self, features: np.ndarray, values: np.ndarray, label: int, weight: float
    ) -> None:
        """Run one update step on an example. Its feature indices must be distinct."""
        weights = self.weights(features)
        n_old = self._squares[features]
        gradient = weight * (_sigmoid(np.sum(weights * values)) - label) * values
        self._squares[features] = n_new = n_old + gradient**2
        self._pull[features] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self._rate * weights
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (True, False)
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    return texts.select(text_or_empty(), "toxic").distinct()


def _fit_shard(examples: pa.Table, config: Training) -> pa.Table:
    """Fit a model on one shard and return its non-zero weights and bias."""
    examples = examples.sort_by([("text", "ascending"), ("toxic", "ascending")])
    texts = examples["text"].combine_chunks()
    labels = examples["toxic"].to_numpy().astype(int)
    hashes = _find_repeated_features(texts)
    rows = list(_iter_sparse_rows(texts, HashIndex(hashes)))
    scales = np.append(_log_odds_ratios(rows, labels, len(hashes)), 1.0)

    l1 = np.append(np.full(len(hashes), config.l1), 0.0)
    learner = FtrlProximal(l1, config.l2, config.learning_rate)
    class_counts = np.bincount(labels, minlength=2) + 1
    class_weights = np.sqrt(class_counts.max() / class_counts)
    for epoch in range(config.epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            features = np.append(rows[i][0], len(hashes))
            values = np.append(rows[i][1], 1.0)
            learner.learn(
                features, values * scales[features], labels[i], class_weights[labels[i]]
            )

    weights = learner.weights() * scales
    nonzero = np.flatnonzero(weights[:-1])
    features = pa.array([*hashes[nonzero].view(np.int64), None], pa.int64())
    return pa.table({"feature": features, "weight": weights[np.append(nonzero, -1)]})


def _find_repeated_features(texts: pa.Array) -> np.ndarray:
    """Return the sorted hashes that occur more than once. Each slice emits at most two per hash."""
    parts = (
        np.sort(_extract_features(split_normalized_words(texts[rows]))[1])
        for rows in iter_text_slices(texts)
    )
    hashes = np.concatenate(
        [np.append(part[:2], part[2:][part[2:] != part[:-2]]) for part in parts]
    )
    hashes.sort()
    duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
    return duplicates[run_offsets(duplicates)[:-1]]


def _iter_sparse_rows(texts: pa.Array, feature_index: HashIndex) -> Iterator[SparseRow]:
    for rows in iter_text_slices(texts):
        text_ids, feature_ids, values = _build_feature_matrix(
            texts[rows], feature_index
        )
        splits = np.searchsorted(text_ids, np.arange(1, rows.stop - rows.start))
        feature_ids = feature_ids.astype(np.int32)
        values = values.astype(np.float32)
        yield from zip(
            np.split(feature_ids, splits), np.split(values, splits), strict=True
        )


def _log_odds_ratios(
    rows: list[SparseRow], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute log odds ratios to use as feature scales, so common words are penalized most.

    The idea is from Wang and Manning, "Baselines and Bigrams" (2012). A feature that occurs in
    only one example does not generalize and gets 0.
    """
    counts = np.zeros((2, num_features))
    for (features, _), label in zip(rows, labels, strict=True):
        counts[label, features] += 1
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = np.log(counts / class_shares + _PRIOR_EXAMPLES)
    return np.where(
        counts.sum(axis=0) > 1, np.abs(toxic - clean) / _PRIOR_EXAMPLES, 0.0
    )


def _build_feature_matrix(
    texts: pa.Array, feature_index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix of indexed features as (text, feature, value), sorted by text."""
    words = split_normalized_words(texts)
    text_ids, hashes = _extract_features(words)
    found, feature_ids = feature_index.find(hashes)
    coords, counts = np.unique(text_ids[found] << 32 | feature_ids, return_counts=True)
    length_norms = np.maximum(words.counts / FULL_WEIGHT_WORDS, 1)
    return (
        coords >> 32,
        coords & 0xFFFFFFFF,
        np.sqrt(counts / length_norms[coords >> 32]),
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem, bigram and skip-gram."""
    text_ids = lengths_to_row_indices(words.counts)
    hashes = words.hashes()
    feature_groups = [(text_ids, hashes)]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        stems = replace(
            words, starts=words.starts[longer], ends=words.starts[longer] + size
        )
        feature_groups.append((text_ids[longer], mix64(stems.hashes() + 1)))
    for step in range(1, MAX_SKIPPED + 2):
        same_text = text_ids[:-step] == text_ids[step:]
        pairs = 3 * hashes[:-step] + hashes[step:] + min(step, 2)
        feature_groups.append((text_ids[step:][same_text], mix64(pairs[same_text])))
    return tuple(map(np.concatenate, zip(*feature_groups, strict=True)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
