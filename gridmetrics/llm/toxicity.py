"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is. A logistic model scores each sentence from
its words, and noisy-or combines them: the document's score is 1 minus the product of all (1 - sentence score).
Training uses only document labels and maximises their likelihood under the noisy-or model. The sentence scores
then locate the toxic spans within a document.

During training, every document also has a small *leak* probability of being labelled toxic regardless of its
words. This absorbs label noise and out-of-vocabulary insults, which would otherwise be attributed to length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.batches import (
    Batches,
    to_list_array,
    find_run_starts,
    chunk_by_text_bytes,
)
from gridmetrics.llm.frames import document_id, text_bytes
from gridmetrics.llm.labelled import LabelledSample, draw_sample, sigmoid
from gridmetrics.llm.sentences import Sentences, SentenceSplitter

ROWS_PER_CLASS = 4000
BYTES_PER_CLASS = 16 * 1024 * 1024
DEFAULT_THRESHOLD = 0.5

_MAX_FEATURES = 8192
# Minimum z-score for feature selection: how many standard errors more frequent it must be in toxic documents.
_MIN_FEATURE_EVIDENCE = 2.5
_L1_PENALTY = 0.02
_L2_PENALTY = 0.01
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.4
_CHUNK_BYTES = 1 << 17
_SAMPLE_BATCH_ROWS = 512
_FILTER_BITS = 20

_SCORE_SCHEMA = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model: sorted feature hashes, their log-odds weights and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on at most ``rows_per_class`` documents and ``bytes_per_class`` bytes per class (1 is toxic).

    See ``labelled.draw_sample`` for which labels are used. If either class is missing, every document scores 0.
    """
    return fit_to_sample(
        draw_sample(docs, labels, label, rows_per_class, bytes_per_class)
    )


def fit_to_sample(sample: LabelledSample) -> ToxicityModel:
    """Fit a model on an existing labelled sample."""
    if len(set(sample.labels)) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features, z_scores = _select_toxic_features(sample)
    lexicon = _Lexicon(features)
    doc_indices = []
    sentence_indices = []
    feature_indices = []
    sentence_offset = 0
    for row_offset, sentences in _split_sample(sample):
        sentence_idx, feature_idx = lexicon.find(sentences)
        doc_indices.append(row_offset + sentences.row)
        sentence_indices.append(sentence_offset + sentence_idx)
        feature_indices.append(feature_idx)
        sentence_offset += len(sentences.row)
    weights, bias = _fit_noisy_or(
        sample,
        *map(np.concatenate, (doc_indices, sentence_indices, feature_indices)),
        z_scores,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the toxicity probability) and ``offending`` for every input row.

    ``offending`` holds the spans (code point offsets, end exclusive) of sentences scoring at least ``threshold``.
    If the document reaches the threshold but no single sentence does, it holds the highest-scoring sentences.

    Long texts are not truncated. A sentence with no model features scores 0, so length alone never makes a text
    toxic, and null and empty texts score 0. Identical texts get identical scores, null and duplicate ids are
    preserved, and empty input produces empty output. Only the ``doc_id`` and ``text`` columns are read.
    """
    texts_df = docs.select(document_id(), text_bytes())
    return texts_df.mapInArrow(
        partial(_score_batches, model=model, threshold=threshold), _SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``. Preserves all columns and does not shuffle."""

    def score_texts(texts: pa.Array) -> pa.Array:
        scored_batches = _score_batches(
            [pa.record_batch({"text": texts})], model, threshold
        )
        return pa.chunked_array(
            [chunk["score"] for chunk in scored_batches], pa.float64()
        ).combine_chunks()

    return docs.filter(F.arrow_udf(score_texts, "double")(text_bytes()) < threshold)


class _Lexicon:
    """Feature hash lookup. A bitmap prefilter rejects nearly all unknown words before the binary search."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[features >> (64 - _FILTER_BITS)] = True

    def find(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches as two parallel arrays."""
        kind_idx, word_idx = np.nonzero(
            self._possible[(sentences.features >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hashes = sentences.features[kind_idx, word_idx]
        feature_idx = np.searchsorted(self._features, hashes, "right") - 1
        is_known = self._features[feature_idx] == hashes
        return np.divmod(
            np.unique(
                sentences.sentence[word_idx[is_known]] * _MAX_FEATURES
                + feature_idx[is_known]
            ),
            _MAX_FEATURES,
        )


def _score_batches(
    batches: Batches, model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    splitter = SentenceSplitter()
    lexicon = _Lexicon(model.features)
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        sentences = splitter.split(chunk["text"])
        sentence_idx, feature_idx = lexicon.find(sentences)
        weight_sums = np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences.row)
        )
        logits = np.where(weight_sums > 0, model.bias + weight_sums, -np.inf)
        hazards = np.bincount(sentences.row, np.logaddexp(0.0, logits), chunk.num_rows)
        doc_scores, sentence_scores = np.abs(np.expm1(-hazards)), sigmoid(logits)

        max_scores = np.zeros(chunk.num_rows)
        np.maximum.at(max_scores, sentences.row, sentence_scores)
        is_offending = (doc_scores >= threshold)[sentences.row] & (
            sentence_scores >= np.minimum(max_scores, threshold)[sentences.row]
        )
        spans = [
            column[is_offending]
            for column in (sentences.start, sentences.end, sentence_scores)
        ]
        offending = to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
            np.searchsorted(sentences.row[is_offending], np.arange(chunk.num_rows + 1)),
        )
        passthrough_columns = {
            name: chunk[name] for name in chunk.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns | {"score": doc_scores, "offending": offending}
        )


def _split_sample(sample: LabelledSample) -> Iterator[tuple[int, Sentences]]:
    splitter, row_offset = SentenceSplitter(), 0
    batches = (
        pa.record_batch({"text": texts})
        for texts in batched(sample.texts, _SAMPLE_BATCH_ROWS)
    )
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        yield row_offset, splitter.split(chunk["text"])
        row_offset += chunk.num_rows


def _select_toxic_features(sample: LabelledSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of features significantly more frequent in toxic documents, with their z-scores."""
    hashes_by_label = ([np.empty(0, np.uint64)], [np.empty(0, np.uint64)])
    for row_offset, sentences in _split_sample(sample):
        rows = sentences.row[sentences.sentence]
        doc_starts = find_run_starts(rows)
        for row, hashes in zip(
            rows[doc_starts], np.split(sentences.features, doc_starts[1:], axis=1)
        ):
            sorted_hashes = np.sort(hashes, axis=None)
            hashes_by_label[sample.labels[row_offset + row]].append(
                sorted_hashes[find_run_starts(sorted_hashes)]
            )

    features, toxic_counts = np.unique(
        np.concatenate(hashes_by_label[1]), return_counts=True
    )
    clean_hashes = np.sort(np.concatenate(hashes_by_label[0]))
    clean_counts = np.searchsorted(clean_hashes, features, "right") - np.searchsorted(
        clean_hashes, features
    )
    n_clean, n_toxic = np.bincount(sample.labels)
    # After the arcsine transform, a proportion's standard error depends only on the number of documents.
    arcsine_diff = np.arcsin(np.sqrt(toxic_counts / n_toxic)) - np.arcsin(
        np.sqrt(clean_counts / n_clean)
    )
    z_scores = 2 * arcsine_diff / np.sqrt(1 / n_toxic + 1 / n_clean)
    top_idx = np.argsort(-z_scores, kind="stable")[:_MAX_FEATURES]
    selected_idx = np.sort(top_idx[z_scores[top_idx] >= _MIN_FEATURE_EVIDENCE])
    return features[selected_idx], z_scores[selected_idx]


def _fit_noisy_or(
    sample: LabelledSample,
    doc_idx: np.ndarray,
    sentence_idx: np.ndarray,
    feature_idx: np.ndarray,
    z_scores: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and bias by maximising the noisy-or likelihood with Adam.

    ``doc_idx`` maps each sentence to its document; ``sentence_idx`` and ``feature_idx`` list feature occurrences.
    Weights are non-negative and regularised, so words that only co-occur with toxic ones are explained away.
    Features with lower ``z_scores`` get a larger L2 penalty, so spurious words cannot combine to fit label noise.
    """
    # Sentences without features all have the bias as their logit, so only their count per document is needed.
    matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    n_features = len(z_scores)
    n_documents = len(sample.labels)
    matched_doc_idx = doc_idx[matched_sentences]
    n_unmatched = np.bincount(doc_idx, minlength=n_documents) - np.bincount(
        matched_doc_idx, minlength=n_documents
    )
    is_toxic = sample.labels == 1
    sample_weights = sample.weights / sample.weights[is_toxic][0]

    params = np.append(
        np.zeros(n_features),
        -np.log1p(np.array([len(doc_idx), n_documents]) / is_toxic.sum()),
    )
    l2_penalties = _L2_PENALTY * (z_scores.max(initial=0.0) / z_scores) ** 2
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        bias, leak = params[-2:]
        logits = bias + np.bincount(
            sentence_idx, params[feature_idx], len(matched_sentences)
        )
        hazards = np.logaddexp(0.0, logits)
        doc_hazards = (
            np.bincount(matched_doc_idx, hazards, n_documents)
            + n_unmatched * np.logaddexp(0.0, bias)
            + np.logaddexp(0.0, leak)
        )
        grad_hazards = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 50)), 1.0
        )
        grad_logits = grad_hazards[matched_doc_idx] * np.exp(logits - hazards)
        grad_bias = grad_logits.sum() + grad_hazards @ n_unmatched * sigmoid(bias)
        grad_leak = grad_hazards.sum() * sigmoid(leak)
        grad_weights = (
            np.bincount(feature_idx, grad_logits[sentence_idx], n_features)
            + _L1_PENALTY
            + l2_penalties * params[:-2]
        )
        gradient = np.append(grad_weights, [grad_bias, grad_leak])

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= (
            _LEARNING_RATE * min(1.0, 3 * (1 - step / _TRAINING_STEPS)) * direction
        )
        params[:-2] = np.maximum(params[:-2], 0.0)
    return params[:-2], float(params[-2])
