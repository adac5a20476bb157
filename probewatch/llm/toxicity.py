"""Toxic span detection with a token-level linear-chain conditional random field (CRF).

``fit_tagger`` trains on labelled tokens. When only document-level labels are available,
``fit_toxicity_model`` first derives weak token labels from them. ``with_toxicity`` runs
inference. A token is a lowercased run of letters and digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import evaluate_once
from probewatch.llm.documents import sample_labelled_documents, with_text_analysis
from probewatch.llm.kernels.arrays import (
    count_pairs,
    group_into_lists,
    mix_pairs,
    to_struct_array,
)
from probewatch.llm.kernels.chain import LinearChainCrf, fit_crf
from probewatch.llm.kernels.words import (
    ALPHANUMERIC_RUNS,
    SPANS_TYPE,
    Words,
    byte_classes,
    split_batch,
)
from probewatch.sources.scratch import staged

_FEATURE_BITS = 22
_STEM_BYTES = (4, 5, 6, 7, 8)
_N_TEMPLATES = 2 + len(_STEM_BYTES)
_MIN_MARGINAL = 0.1
_TOKEN_COUNTS = (0, 0.5, 1, 1.5, 2, 3, 100)
_DEFAULT_SCORES = (0, 0.5, 0.9, 0.95, 0.99, 0.999, 1)
_PASSAGE_LENGTHS = (math.inf, 3200, 1600, 800, 400, 200, 100)
# A document gets full weight for a cue that occurs at least once per this many tokens.
_TOKENS_PER_CUE = 100
_FULL_WEIGHT = 1000
_TOXIC_WINDOW_BOOST = 20
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPLIT = byte_classes(bytes(range(256)))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the ``scores`` for texts with 0, 0.5, 1, 1.5, 2, 3 and 100 toxic tokens.

    A text longer than ``passage_tokens`` tokens is scored by its most toxic passage of that length.
    """

    tagger: LinearChainCrf
    scores: Sequence[float] = _DEFAULT_SCORES
    passage_tokens: float = math.inf


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Add ``toxic_tokens``, ``score`` and ``toxic_spans`` columns without a shuffle.

    Forward-backward gives each token's marginal probability of being toxic. Their sum, ignoring
    small marginals, is the expected toxic token count. The score (0 to 1) is interpolated from that
    count in the most toxic passage, so clean text neither inflates nor dilutes it. Documents with
    no tokens get the minimum score. Spans are runs of tokens at or above ``span_threshold``, as
    half-open ranges of code points.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        tokens, marginals = _tag_texts(texts, model.tagger)
        max_counts = _max_passage_sum(tokens, marginals, model.passage_tokens)
        return to_struct_array(
            toxic_tokens=_max_passage_sum(tokens, marginals, math.inf),
            score=np.interp(max_counts, _TOKEN_COUNTS, model.scores),
            toxic_spans=tokens.spans(marginals >= span_threshold),
        )

    fields = f"toxic_tokens double, score double, toxic_spans {SPANS_TYPE}"
    return with_text_analysis(docs, score_texts, fields)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> ToxicityModel:
    """Train on at most ``max_documents`` documents that have a 0/1 ``label`` for their ``doc_id``.

    Fits the tagger on the output of ``generate_weak_labels``, then runs ``calibrate_tagger``.
    """
    with staged(sample_labelled_documents(docs, labels, max_documents)) as sample:
        return calibrate_tagger(fit_tagger(generate_weak_labels(sample)), sample)


def calibrate_tagger(tagger: LinearChainCrf, sample: DataFrame) -> ToxicityModel:
    """Calibrate the tagger's document scores on a sample from ``sample_labelled_documents``.

    Each score is the toxic fraction of documents with about that many toxic tokens, smoothed with
    the default score as one pseudo-observation. Long clean texts can accumulate ambiguous words by
    chance, so shorter passage lengths are also evaluated. Selects the longest length whose total
    squared error is within 1 (one misclassified document) of the minimum.
    """

    def count_by_passage_length(texts: pa.Array) -> pa.StructArray:
        tagged = _tag_texts(texts, tagger)
        counts = [_max_passage_sum(*tagged, length) for length in _PASSAGE_LENGTHS]
        return to_struct_array(
            counts=pa.array(np.transpose(counts).tolist(), pa.list_(pa.float64()))
        )

    counts_df = with_text_analysis(
        sample, count_by_passage_length, "counts array<double>"
    )
    rows = counts_df.select("counts", "label").collect()
    all_counts = np.reshape(
        [row["counts"] for row in rows], (-1, len(_PASSAGE_LENGTHS))
    )
    is_toxic = np.array([row["label"] for row in rows], float)
    models = []
    errors = []
    basis = np.eye(len(_TOKEN_COUNTS))
    for passage_length, counts in zip(_PASSAGE_LENGTHS, all_counts.T, strict=True):
        weights = np.array(
            [np.interp(counts, _TOKEN_COUNTS, one_hot) for one_hot in basis]
        )
        toxic_rates = (weights @ is_toxic + _DEFAULT_SCORES) / (weights.sum(1) + 1)
        scores = np.maximum.accumulate(toxic_rates).clip(0, 1)
        models.append(ToxicityModel(tagger, scores.tolist(), passage_length))
        errors.append(np.square(scores @ weights - is_toxic).sum())
    return models[np.argmax(np.array(errors) <= min(errors) + 1)]


def fit_tagger(
    tagged: DataFrame,
    max_windows: int = 30_000,
    window_size: int = 8,
    penalty: float = 0.1,
) -> LinearChainCrf:
    """Fit the CRF on ``tokens``, an array of structs with a ``token`` and a boolean ``toxic``.

    Sequences are split into windows of ``window_size`` tokens. At most ``max_windows`` are sampled
    by hash, oversampling those with a toxic token. Tokens are collected only as feature indices.
    Empty tokens, null tokens and null tags are skipped. If the training data has no toxic tokens,
    the tagger tags nothing.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["tokens"].flatten()
            window_ids = pc.list_parent_indices(batch["tokens"]).to_numpy()
            features = _extract_features(
                Words(pc.utf8_lower(entries.field("token")), _UNSPLIT)
            )
            is_first = np.diff(window_ids, prepend=-1) != 0
            yield pa.record_batch(
                [is_first, entries.field("toxic"), *features], names=names
            )

    names = ["first", "toxic", *(f"feature_{i}" for i in range(_N_TEMPLATES))]
    schema = ", ".join(
        ["first boolean", "toxic boolean", *(f"{name} int" for name in names[2:])]
    )
    sample = (
        _sample_windows(tagged, max_windows, window_size)
        .mapInArrow(featurise, schema)
        .toArrow()
    )
    is_first, tags, *features = (column.to_numpy() for column in sample.columns)
    return fit_crf(np.array(features), is_first, tags, 1 << _FEATURE_BITS, penalty)


def generate_weak_labels(
    sample: DataFrame, max_cues: int = 100_000, min_precision: float = 0.7
) -> DataFrame:
    """Derive labelled ``tokens`` for ``fit_tagger`` from ``sample_labelled_documents`` output.

    A word or stem is a candidate cue if at least ``min_precision`` of the documents containing it
    are toxic. Long texts where it is rare are down-weighted, since they can contain almost any word
    by chance. Of the top ``max_cues`` candidates by support, a cue is kept if it is far too frequent
    to be chance or is needed to cover toxic documents that no higher-ranked candidate covers.
    Support counts only distinct contexts, so duplicates of one text produce no cues, and clean
    documents reduce it. A token is labelled toxic only if it matches a cue in a toxic document.
    """
    cues = _select_toxic_cues(sample, max_cues, min_precision)

    def label_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            tokens = _tokenize(chunk["text"])
            matches = [
                np.asarray(pc.is_in(hashes, cues)) for hashes in _cue_hashes(tokens)
            ]
            is_toxic = np.any(matches, 0) & np.asarray(chunk["label"])[tokens.owners]
            entries = to_struct_array(
                token=tokens.strings().cast(pa.string()), toxic=is_toxic
            )
            yield pa.record_batch(
                {"tokens": group_into_lists(tokens.owners, entries, len(chunk))}
            )

    return sample.mapInArrow(
        label_tokens, "tokens array<struct<token: string, toxic: boolean>>"
    )


def _tag_texts(texts: pa.Array, tagger: LinearChainCrf) -> tuple[Words, np.ndarray]:
    tokens = _tokenize(texts)
    return tokens, tagger.marginals(_extract_features(tokens), tokens.positions() == 0)


def _max_passage_sum(tokens: Words, marginals: np.ndarray, length: float) -> np.ndarray:
    """Return each text's maximum ``length``-token rolling sum of marginals, ignoring small ones."""
    indices = np.flatnonzero(marginals >= _MIN_MARGINAL)
    doc_indices = tokens.owners[indices]
    prefix_sums = np.append(0, marginals[indices].cumsum())
    ends = np.searchsorted(
        indices, np.minimum(indices + length, tokens.offsets[doc_indices + 1])
    )
    max_sums = np.zeros(len(tokens.counts))
    np.maximum.at(max_sums, doc_indices, prefix_sums[ends] - prefix_sums[:-1])
    return max_sums


def _select_toxic_cues(
    sample: DataFrame, max_cues: int, min_precision: float
) -> pa.Array:
    cues, support = _candidate_cues(sample, max_cues, min_precision)

    def find_best_cue_rank(texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        best_ranks = np.full(len(texts), len(cues), np.int32)
        for hashes in _cue_hashes(tokens):
            ranks = pc.index_in(hashes, cues).fill_null(len(cues))
            np.minimum.at(best_ranks, tokens.owners, ranks.to_numpy())
        return to_struct_array(rank=best_ranks)

    ranks = with_text_analysis(
        sample.where("label"), find_best_cue_rank, "rank int"
    ).select("rank")
    covered = np.bincount(ranks.toArrow()["rank"].to_numpy(), minlength=len(cues) + 1)
    uncovered = covered[::-1].cumsum()[::-1]
    n_documents = sample.count()
    # The threshold is the number of consecutive uncovered toxic documents that a benign word would
    # match by chance with a probability of about 1 / sample size.
    toxic_rate = (uncovered + 1) / (uncovered + n_documents - uncovered[0] + 2)
    chance_threshold = np.log(n_documents + 1) / -np.log(toxic_rate)
    adds_coverage = np.minimum(covered[:-1], support) >= chance_threshold[:-1]
    return cues.filter(adds_coverage | (support >= 2 * chance_threshold[0]))


def _candidate_cues(
    sample: DataFrame, max_cues: int, min_precision: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the hashes and support of candidate cues, in descending order of support."""
    sum_cols = ("toxic", "toxic_weight", "weight")
    schema = ", ".join(f"{name} long" for name in ("cue", *sum_cols, "contexts"))
    precision = F.col("toxic_weight") / F.col("weight")
    support_factor = 2 - F.try_divide("weight", "toxic_weight")
    top_cues = (
        sample.mapInArrow(_count_cues, schema)
        .groupBy("cue")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.bit_count(F.bit_or("contexts")).alias("contexts"),
        )
        .withColumn("support", F.least("toxic", "contexts") * support_factor)
        .where((precision >= min_precision) & (F.col("support") > 1))
        .orderBy(F.desc("support"), F.desc("contexts"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    return top_cues["cue"].combine_chunks(), top_cues["support"].to_numpy()


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-cue toxic document count, toxic weight, total weight and toxic context bitmask."""
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        tokens = _tokenize(chunk["text"])
        labels = np.asarray(chunk["label"])
        hash_arrays = _cue_hashes(tokens)
        codes, cues = pd.factorize(np.concatenate(hash_arrays))
        contexts = np.zeros(len(cues), np.int64)
        bits = (
            _context_bits(tokens, hash_arrays[0].view(np.uint64))
            * labels[tokens.owners]
        )
        np.bitwise_or.at(contexts, codes, np.tile(bits, len(hash_arrays)))

        doc_indices, cue_codes, counts = count_pairs(
            np.tile(tokens.owners, len(hash_arrays)), codes
        )
        density = np.minimum(_TOKENS_PER_CUE * counts / tokens.counts[doc_indices], 1)
        weights = np.ceil(_FULL_WEIGHT * density)
        is_toxic = labels[doc_indices]
        terms = {
            "toxic": is_toxic,
            "toxic_weight": weights * is_toxic,
            "weight": weights,
        }
        sums = {
            name: np.bincount(cue_codes, term).astype(np.int64)
            for name, term in terms.items()
        }
        yield pa.record_batch({"cue": cues, **sums, "contexts": contexts})


def _context_bits(tokens: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each token's two neighbours within the same text to one of 63 bits."""
    is_first = tokens.positions() == 0
    prev_hashes = np.roll(hashes, 1) * ~is_first
    next_hashes = np.roll(hashes * ~is_first, -1)
    return 1 << (mix_pairs(prev_hashes, next_hashes) % 63).view(np.int64)


def _sample_windows(tagged: DataFrame, max_windows: int, window_size: int) -> DataFrame:
    valid = F.filter(
        "tokens", lambda entry: (entry["token"] != "") & entry["toxic"].isNotNull()
    )
    sequences = tagged.select(evaluate_once(valid).alias("tokens")).where(
        F.size("tokens") > 0
    )
    starts = F.sequence(F.lit(1), F.size("tokens"), F.lit(window_size))
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("tokens", start, window_size))
    )
    boost = F.when(F.array_max("tokens.toxic"), _TOXIC_WINDOW_BOOST).otherwise(1)
    return (
        sequences.select(windows.alias("tokens"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("tokens"), 1) / boost)
        .orderBy("draw")
        .limit(max_windows)
    )


def _tokenize(texts: pa.Array) -> Words:
    """Normalise and tokenize texts. Code points map one to one, preserving the original offsets."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    return Words(pc.utf8_lower(cleaned), ALPHANUMERIC_RUNS)


def _cue_hashes(tokens: Words) -> list[np.ndarray]:
    stems = [mix_pairs(tokens.prefixes(size), size) for size in _STEM_BYTES]
    return [hashes.view(np.int64) for hashes in (tokens.hashes(), *stems)]


def _extract_features(tokens: Words) -> np.ndarray:
    """Return hashed feature indices for each word, its stems and its three-byte suffix."""
    cues = [hashes.view(np.uint64) for hashes in _cue_hashes(tokens)]
    suffixes = mix_pairs(tokens.suffixes(3), 1)
    return (np.array([*cues, suffixes]) >> (64 - _FEATURE_BITS)).astype(np.int32)
