"""A fastText-style text classifier using averaged subword embeddings (Joulin et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.randomness import random_bits
from wardlight.llm.ragged import GOLDEN_GAMMA, Ragged, concat_ranges, mix64
from wardlight.llm.texts import (
    TextMetricsFn,
    is_utf8_continuation,
    add_text_metrics,
    release_memory,
    split_words,
    iter_text_chunks,
    valid_utf8_text,
)
from wardlight.session import checkpoint
from wardlight.sources.folder import Folder

# Words are padded with a space on each side so prefixes and suffixes differ from inner n-grams.
_NGRAM_SIZES = range(3, 6)

_ROW_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and size limits for the random training sample."""

    max_examples: int = 8000
    max_bytes: int = 24 << 20
    buckets: int = 1 << 19
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier that applies a softmax to the mean embedding of a text's hashed features.

    The features are words, their character 3- to 5-grams, and word bigrams.
    """

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Other label values and null ids are ignored, and multiple labels for one id are averaged.
        With no training examples, every text scores 0.5.
        """
        model = cls(
            *_train_sgd(_sample_training_examples(documents, labels, config), config)
        )
        release_memory()
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1 based solely on the full text.

        Rows are scored independently, regardless of id and without a shuffle. Null, empty and
        blank texts have no features and score 0.5. Empty input produces empty output.
        """
        # The model is linear before the softmax, so broadcast only each bucket's log-odds weight.
        log_odds = self.vectors @ (self.output[1] - self.output[0])
        log_odds_bc = documents.sparkSession.sparkContext.broadcast(log_odds)

        def make_scorer() -> TextMetricsFn:
            def score_batch(texts: Ragged) -> dict:
                margins = _HashedFeatures(texts, len(log_odds_bc.value)).means(
                    log_odds_bc.value
                )
                return {"score": (1 + np.tanh(margins / 2)) / 2}

            return score_batch

        return add_text_metrics(documents, make_scorer, "score double")

    def save(self, folder: Folder) -> None:
        """Save the model to a folder."""
        columns = {f"v{i}": column for i, column in enumerate(self.vectors.T)}
        table = pa.table({"bucket": np.arange(len(self.vectors)), **columns})
        folder.write("vectors", folder.spark.createDataFrame(table))
        folder.write_json("output.json", self.output.tolist())

    @classmethod
    def load(cls, folder: Folder) -> "SubwordClassifier":
        """Load a model written by ``save``."""
        table = (
            folder.read("vectors").toArrow().sort_by("bucket").drop_columns("bucket")
        )
        output = np.array(folder.read_json("output.json"), np.float32)
        return cls(
            np.column_stack([column.to_numpy() for column in table.columns]), output
        )


class _HashedFeatures:
    """Feature buckets for a batch of texts. Subwords are extracted once per distinct word."""

    def __init__(self, texts: Ragged, buckets: int):
        def to_bucket_ids(hashes: np.ndarray) -> np.ndarray:
            return ((mix64(hashes) >> 32) * buckets >> 32).view(np.int64)

        self._words, vocabulary = split_words(texts)
        word_hashes = vocabulary.hashes()
        subwords = _subword_hashes(vocabulary, word_hashes)
        self._subwords = subwords.holding(to_bucket_ids(subwords.values))

        # Hash the difference so that all bigrams of two identical words map to the same feature.
        hashes = word_hashes[self._words.values]
        prev_hashes = np.where(
            self._words.places() > 0, np.roll(hashes, 1), GOLDEN_GAMMA
        )
        self._pairs = self._words.holding(to_bucket_ids(hashes - prev_hashes))

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct bucket ids and the feature count for each bucket."""
        bags = []
        for words, bigrams in zip(self._words, self._pairs):
            features = np.concatenate(
                [self._subwords.take(words).values, bigrams]
            ).astype(np.int32)
            bucket_ids, counts = np.unique(features, return_counts=True)
            bags.append(
                (bucket_ids, counts.astype(np.min_scalar_type(counts.max(initial=0))))
            )
        return bags

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``weights`` over each text's features."""
        words, subwords = self._words, self._subwords
        word_sums = subwords.holding(weights[subwords.values]).sums(float)
        totals = words.holding(
            word_sums[words.values] + weights[self._pairs.values]
        ).sums(float)
        return totals / np.maximum(
            words.holding(subwords.lengths[words.values] + 1).sums(), 1
        )


def _subword_hashes(vocabulary: Ragged, word_hashes: np.ndarray) -> Ragged:
    """Return each word's hash followed by the hashes of its character n-grams."""
    n_characters = vocabulary.holding(~is_utf8_continuation(vocabulary.values)).sums()
    spaces = np.full((n_characters + 2).sum(), ord(" "), np.uint64)
    padded = Ragged.of_lengths(spaces, n_characters + 2)
    code_points = np.frombuffer(
        vocabulary.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    padded.values[concat_ranges(padded.offsets[:-1] + 1, n_characters)] = code_points

    ngram_counts = {
        size: np.maximum(padded.lengths - size + 1, 0) for size in _NGRAM_SIZES
    }
    n_subwords = 1 + sum(ngram_counts.values())
    subwords = Ragged.of_lengths(np.repeat(word_hashes, n_subwords), n_subwords)
    hashes = padded.values
    write_offsets = subwords.offsets[:-1] + 1
    for size in range(2, _NGRAM_SIZES.stop):
        hashes = hashes[:-1] * GOLDEN_GAMMA + padded.values[size - 1 :]
        if size in ngram_counts:
            starts = concat_ranges(padded.offsets[:-1], ngram_counts[size])
            subwords.values[concat_ranges(write_offsets, ngram_counts[size])] = hashes[
                starts
            ]
            write_offsets += ngram_counts[size]
    return subwords


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample untruncated labelled texts in seeded random order, up to the count and byte limits."""
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sizes = documents.select(
        "doc_id", F.zeroifnull(F.octet_length("text")).alias("size")
    )
    sort_keys = ["draw", "doc_id"]
    sampled = (
        sizes.groupBy("doc_id")
        .agg(F.sum(F.col("size") + _ROW_BYTES).alias("size"))
        .filter(F.col("size") <= config.max_bytes)
        .join(mean_labels, "doc_id")
        .withColumn("draw", random_bits("examples", config.seed, "doc_id"))
        .orderBy(*sort_keys)
        .limit(config.max_examples)
        .withColumn("size", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(F.col("size") <= config.max_bytes)
    )
    texts = documents.select("doc_id", valid_utf8_text()).join(
        F.broadcast(checkpoint(sampled)), "doc_id"
    )
    return texts.toArrow().sort_by(
        [(name, "ascending") for name in (*sort_keys, "text")]
    )


def _train_sgd(
    examples: pa.Table, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one text per step and linear learning rate decay."""
    chunks = iter_text_chunks(examples["text"].combine_chunks())
    bags = [
        bag
        for _, texts in chunks
        for bag in _HashedFeatures(texts, config.buckets).bags()
    ]
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(0, 1, (2, config.dimensions)).astype(np.float32)
    targets = np.column_stack([1 - labels, labels]).astype(np.float32)
    for step in range(config.steps if bags else 0):
        if step % len(bags) == 0:
            epoch_order = rng.permutation(len(bags))
        example_idx = epoch_order[step % len(bags)]
        bucket_ids, counts = bags[example_idx]
        frequencies = (counts / counts.sum()).astype(np.float32)
        feature_embeddings = embeddings.take(bucket_ids, axis=0)
        hidden = frequencies @ feature_embeddings
        logits = output_weights @ hidden
        exp_logits = np.exp(logits - logits.max())
        learning_rate = config.learning_rate * (1 - step / config.steps)
        scaled_error = learning_rate * (
            targets[example_idx] - exp_logits / exp_logits.sum()
        )
        embeddings[bucket_ids] = feature_embeddings + frequencies[:, None] * (
            scaled_error @ output_weights
        )
        output_weights += np.outer(scaled_error, hidden)
    return embeddings, output_weights
