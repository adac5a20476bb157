"""Score text quality with a Naive Bayes SVM (NB-SVM).

Each text is represented as a set of hashed n-grams over its tokens (words and punctuation runs)
and their shapes. Shape features capture all-caps text, symbol noise and repetition, even in
out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from probewatch.llm.documents import sample_labelled_documents, with_text_analysis
from probewatch.llm.kernels.arrays import (
    distinct_pairs,
    group_into_lists,
    mix64,
    mix_pairs,
    to_struct_array,
)
from probewatch.llm.kernels.fitting import sigmoid
from probewatch.llm.kernels.nbsvm import NbSvm, fit_calibrated
from probewatch.llm.kernels.words import WORDS_AND_PUNCTUATION, Words

_MODEL_SCHEMA = (
    "ngram array<long>, ratio array<double>, weight array<double>, bias double"
)
_HASH_BITS = 22
_TOKEN_ORDER, _SHAPE_ORDER = 2, 3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sample limits and hyperparameters for training the quality model.

    The sample is capped at ``max_documents`` and stops growing at ``max_indicators`` n-grams.
    N-grams with a document frequency below ``min_documents`` are ignored. ``cost`` is the weight
    of the hinge loss.
    """

    max_documents: int = 10_000
    max_indicators: int = 16_000_000
    min_documents: int = 5
    cost: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A vocabulary of hashed ``ngrams`` and a calibrated NB-SVM over their indices."""

    ngrams: np.ndarray
    svm: NbSvm


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, without a shuffle.

    Texts with no known n-grams, including empty texts, are scored using only the model's bias.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        doc_indices, ngrams = _extract_ngrams(texts)
        features = _build_ngram_index(model.ngrams)[ngrams]
        in_vocab = features >= 0
        margins = model.svm.margins(
            *distinct_pairs(doc_indices[in_vocab], features[in_vocab]), len(texts)
        )
        return to_struct_array(score=sigmoid(margins))

    return with_text_analysis(docs, score_texts, "score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the model on a bounded sample of documents with a 0/1 ``label``, matched by ``doc_id``.

    N-grams are extracted in parallel. Coordinate descent is sequential, so it runs in a single
    task. With no labelled documents every text scores 0.5; with only one class, scores are close
    to that class's label.
    """

    def extract_features(texts: pa.Array) -> pa.StructArray:
        doc_indices, ngrams = distinct_pairs(*_extract_ngrams(texts))
        return to_struct_array(
            ngrams=group_into_lists(
                doc_indices, pa.array(ngrams, pa.int32()), len(texts)
            )
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, row_labels = _collect_training_rows(batches, config.max_indicators)
        model = _fit_from_ngrams(rows, row_labels, config)
        arrays = {
            "ngram": model.ngrams,
            "ratio": model.svm.ratios,
            "weight": model.svm.weights,
        }
        columns = {name: pa.array([values]) for name, values in arrays.items()}
        yield pa.record_batch({**columns, "bias": [model.svm.bias]})

    sample = sample_labelled_documents(docs, labels, config.max_documents)
    model_table = (
        with_text_analysis(sample, extract_features, "ngrams array<int>")
        .drop("text")
        .repartition(1)
        .sortWithinPartitions("draw", "ngrams")
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
    )
    if not len(model_table):
        return _fit_from_ngrams([], np.zeros(0, bool), config)
    ngrams, ratios, weights = (
        column[0].values.to_numpy() for column in model_table.columns[:3]
    )
    return QualityModel(ngrams, NbSvm(ratios, weights, model_table["bias"][0].as_py()))


def _collect_training_rows(
    batches: Iterator[pa.RecordBatch], max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    rows = []
    labels = []
    remaining_budget = max_indicators
    for batch in batches:
        for ngrams, label in zip(
            batch["ngrams"], batch["label"].to_pylist(), strict=True
        ):
            if remaining_budget > 0:
                rows.append(ngrams.values.to_numpy().copy())
                labels.append(label)
                remaining_budget -= len(ngrams)
    return rows, np.array(labels, bool)


def _fit_from_ngrams(
    rows: list[np.ndarray], labels: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    doc_frequency = np.zeros(1 << _HASH_BITS, np.int32)
    for row in rows:
        doc_frequency[row] += 1
    ngrams = np.flatnonzero(doc_frequency >= config.min_documents)
    ngram_index = _build_ngram_index(ngrams)
    features = [indices[indices >= 0] for indices in (ngram_index[row] for row in rows)]
    return QualityModel(
        ngrams, fit_calibrated(features, labels, len(ngrams), config.cost)
    )


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    ngram_index = np.full(1 << _HASH_BITS, -1, np.int32)
    ngram_index[ngrams] = np.arange(len(ngrams))
    return ngram_index


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every n-gram occurrence as parallel arrays."""
    tokens = Words(texts, WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    positions = tokens.positions()
    doc_indices, ngrams = [], []
    for unigrams, max_order in (
        (hashes, _TOKEN_ORDER),
        (_token_shapes(tokens, hashes), _SHAPE_ORDER),
    ):
        ngram_hashes = unigrams
        for lag in range(max_order):
            if lag:
                ngram_hashes = mix_pairs(ngram_hashes, np.roll(unigrams, lag))
            is_complete = positions >= lag
            doc_indices.append(tokens.owners[is_complete])
            ngrams.append(
                (ngram_hashes[is_complete] >> (64 - _HASH_BITS)).view(np.int64)
            )
    return np.concatenate(doc_indices), np.concatenate(ngrams)


def _token_shapes(tokens: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a shape hash for each token.

    The shape encodes the character classes of the token's first and last bytes, and whether it
    equals each of the previous two tokens.
    """
    char_classes = np.array([_character_class(byte) for byte in range(256)])
    shapes = (
        char_classes[tokens.data[tokens.starts]] << 8
        | char_classes[tokens.data[tokens.ends - 1]]
    )
    positions = tokens.positions()
    for lag in (1, 2):
        shapes = shapes << 1 | ((hashes == np.roll(hashes, lag)) & (positions >= lag))
    return mix64(shapes)


def _character_class(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )
