"""A fastText-style quality classifier based on learned subword embeddings.

The features of a text are its words, word bigrams and per-word character n-grams, all hashed into one
embedding table. The mean embedding feeds a softmax over the two labels (Joulin et al., "Bag of Tricks
for Efficient Text Classification"). Both layers are trained with stochastic gradient descent (SGD) on
a bounded sample. Scoring uses the full text of every document and requires no shuffle.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.documents import doc_id, sample_labelled_documents, sanitized_text
from wattshed.llm.hashing import mix64
from wattshed.llm.words import Words, iter_chunks

_NUM_LABELS = 2
_SPACE = ord(" ")
_BLOCK_CHARS = 1 << 17
# Margins quantized to this step sum exactly, so scores don't depend on block boundaries.
_MARGIN_STEP = 2.0**-24

# Sparse feature vector of a text: its distinct hash buckets and their relative frequencies.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Attributes:
        buckets: number of hash buckets (rows of the embedding table).
        dimensions: embedding size (columns of the embedding table).
        min_chars, max_chars: character n-gram length range, counting a boundary marker at each end of a word.
        updates: number of SGD steps, one document per step, drawn from shuffled epochs.
        learning_rate: initial learning rate, which decays linearly to zero.
        max_documents, max_bytes: limits on the labelled sample, which is processed in a single task.
            Whole documents are taken in hash order until either limit is reached.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    min_chars: int = 3
    max_chars: int = 5
    updates: int = 20_000
    learning_rate: float = 0.1
    max_documents: int = 4000
    max_bytes: int = 24 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one embedding per hash bucket, and a softmax layer over the mean embedding."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1. A text with no words embeds to zero, so only the bias applies.

        The output layer is linear, so it is applied once to the embedding table instead of to each mean.
        """
        settings = self.settings
        bias = float(self.bias[1] - self.bias[0])
        margins = (
            np.round(self.embeddings @ (self.output[1] - self.output[0]) / _MARGIN_STEP)
            * _MARGIN_STEP
        )

        @F.arrow_udf("double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            mean_margins = [
                _HashedFeatures(chunk, settings).means(margins)
                for chunk in iter_chunks(texts)
            ]
            return pa.array(
                np.exp(-np.logaddexp(0, -(np.concatenate(mean_margins) + bias)))
            )

        return predict_udf(text)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ClassifierConfig = ClassifierConfig(),
) -> QualityModel:
    """Train on the documents with a ``label`` of 0 or 1. Training is deterministic for the same rows.

    With no labelled documents, every score is 0.5. Only the weights are collected to the driver.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _run_sgd(list(_iter_examples(batches, settings)), settings)
        yield pa.record_batch(
            {"layer": [0, 1, 2], "weights": [layer.tobytes() for layer in weights]}
        )

    sample_df = sample_labelled_documents(docs_df, labels_df, settings.max_documents)
    sorted_df = sample_df.repartition(1).sortWithinPartitions("draw", "text")
    layer_rows = sorted(
        sorted_df.mapInArrow(train, "layer long, weights binary").collect()
    )
    return _model_from_weights(settings, (row.weights for row in layer_rows))


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the settings and weights to a new Parquet directory, to score later corpora consistently."""
    layers = [layer.tobytes() for layer in (model.embeddings, model.output, model.bias)]
    model_table = pa.table(
        {"settings": [json.dumps(asdict(model.settings))], "layers": [layers]}
    )
    spark.createDataFrame(model_table).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by :func:`save_model`. The round trip is bit-exact."""
    model_row = spark.read.parquet(path).first()
    return _model_from_weights(
        ClassifierConfig(**json.loads(model_row.settings)), model_row.layers
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. The score depends only on the text."""
    return docs_df.select(doc_id(), model.probability(sanitized_text()).alias("score"))


def drop_low_scores(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``min_score``, preserving all columns."""
    return docs_df.filter(model.probability(sanitized_text()) >= min_score)


def _model_from_weights(
    settings: ClassifierConfig, weights: Iterable[bytes]
) -> QualityModel:
    layers = _init_weights(settings)
    for layer, layer_bytes in zip(layers, weights):
        layer[:] = np.frombuffer(layer_bytes, np.float32).reshape(layer.shape)
    return QualityModel(settings, *layers)


class _HashedFeatures:
    """Hashed features for a batch of texts.

    Each distinct word is hashed once. Characters are processed in fixed-size blocks, which keeps
    memory usage low even for multi-megabyte words.
    """

    def __init__(self, texts: pa.Array, settings: ClassifierConfig):
        self._settings = settings
        self._words = Words.of(texts)
        # Concatenate the vocabulary into one code point array, with spaces as word boundary markers.
        joined_vocab = " ".join(
            ["", *self._words.vocabulary.to_numpy(zero_copy_only=False), ""]
        )
        self._points = np.frombuffer(joined_vocab.encode("utf-32-le"), "<u4")
        self._marks = np.flatnonzero(self._points == _SPACE)
        self._hashes = np.zeros(len(self._marks) - 1, np.uint64)
        for positions, word_ids in self._blocks():
            offsets = (positions - self._marks[word_ids]).astype(np.uint64)
            np.add.at(
                self._hashes, word_ids, mix64(self._points[positions] | offsets << 32)
            )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over the features of each text. A text with no features gets 0."""
        words, (bigram_buckets, bigram_text_ids) = self._words, self._pairs()
        sums, counts = np.zeros((2, len(self._hashes)))
        for buckets, word_ids in self._subwords():
            sums += np.bincount(word_ids, bucket_values[buckets], len(sums))
            counts += np.bincount(word_ids, None, len(sums))

        def sum_per_text(
            word_values: np.ndarray, bigram_values: np.ndarray | None
        ) -> np.ndarray:
            num_texts = len(words.counts)
            return np.bincount(
                words.owners, word_values[words.codes], num_texts
            ) + np.bincount(bigram_text_ids, bigram_values, num_texts)

        return sum_per_text(sums, bucket_values[bigram_buckets]) / np.maximum(
            sum_per_text(counts, None), 1
        )

    def bag(self) -> FeatureBag:
        """Aggregate the features of all texts into a single feature bag."""
        counts = np.zeros(self._settings.buckets, np.uint32)
        word_counts = np.bincount(self._words.codes).astype(np.uint32)
        np.add.at(counts, self._pairs()[0], np.uint32(1))
        for buckets, word_ids in self._subwords():
            np.add.at(counts, buckets, word_counts[word_ids])
        active_buckets = np.flatnonzero(counts > 0).astype(np.int32)
        return active_buckets, (
            counts[active_buckets] / counts[active_buckets].sum()
        ).astype(np.float32)

    def _subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, word_ids)`` batches for the distinct words and their character n-grams."""
        yield self._buckets(self._hashes), np.arange(len(self._hashes))
        for positions, word_ids in self._blocks():
            ngram_hashes = self._points[positions].astype(np.uint64)
            for ngram_size in range(2, self._settings.max_chars + 1):
                in_bounds = positions + ngram_size - 1 <= self._marks[word_ids + 1]
                positions = positions[in_bounds]
                word_ids = word_ids[in_bounds]
                ngram_hashes = (
                    mix64(ngram_hashes[in_bounds])
                    ^ self._points[positions + ngram_size - 1]
                )
                if ngram_size >= self._settings.min_chars:
                    yield self._buckets(ngram_hashes), word_ids

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and text index of each word bigram.

        A bigram's hash is the difference of its word hashes, so all doubled words, including those
        unseen in training, share one embedding.
        """
        text_ids = self._words.owners
        same_text = text_ids[1:] == text_ids[:-1]
        return (
            self._buckets(np.diff(self._hashes[self._words.codes])[same_text]),
            text_ids[1:][same_text],
        )

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of code point positions and their word ids. A boundary marker belongs to the next word."""
        for start in range(0, len(self._points) - 1, _BLOCK_CHARS):
            positions = np.arange(
                start, min(start + _BLOCK_CHARS, len(self._points) - 1)
            )
            yield positions, np.searchsorted(self._marks, start) + np.cumsum(
                self._points[positions] == _SPACE
            ) - 1

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._settings.buckets)).astype(np.intp)


def _iter_examples(
    batches: Iterator[pa.RecordBatch], settings: ClassifierConfig
) -> Iterator[tuple[FeatureBag, int]]:
    documents_left = settings.max_documents
    bytes_left = settings.max_bytes
    for batch in batches:
        for row_index, label in enumerate(batch["label"].to_pylist()):
            if documents_left > 0 and bytes_left > 0:
                text = batch["text"][row_index : row_index + 1]
                documents_left = documents_left - 1
                bytes_left = bytes_left - text[0].as_buffer().size
                yield _HashedFeatures(text, settings).bag(), label


def _init_weights(
    settings: ClassifierConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bound = 1 / settings.dimensions
    embeddings = np.random.default_rng(settings.seed).uniform(
        -bound, bound, (settings.buckets, settings.dimensions)
    )
    output = np.zeros((_NUM_LABELS, settings.dimensions), np.float32)
    return embeddings.astype(np.float32), output, np.zeros(_NUM_LABELS, np.float32)


def _run_sgd(
    examples: Sequence[tuple[FeatureBag, int]], settings: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize the cross-entropy loss with SGD, one document per step.

    Averaging spreads the gradient over thousands of embeddings, so their mean barely changes per step.
    Embedding updates are scaled up so that a typical document's mean learns as fast as the softmax layer.
    """
    embeddings, output, bias = _init_weights(settings)
    if not examples:
        return embeddings, output, bias
    base_scale = 1 / float(
        np.median([freqs @ freqs for (_, freqs), _ in examples if len(freqs)] or [1])
    )
    rng = np.random.default_rng(settings.seed)
    epochs = [
        rng.permutation(len(examples))
        for _ in range(0, settings.updates, len(examples))
    ]

    for step, example_index in enumerate(np.concatenate(epochs)[: settings.updates]):
        (buckets, freqs), label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        logits = output @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / settings.updates)

        scale = base_scale / max(1.0, base_scale * float(freqs @ freqs))
        embeddings[buckets] = vectors - np.outer(freqs, scale * (error @ output))
        output -= np.outer(error, mean_embedding)
        bias -= error
    return embeddings, output, bias
