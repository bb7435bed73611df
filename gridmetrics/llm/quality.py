"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text.

One zstandard dictionary is trained per class. A text's *margin* is its compressed size with the bad dictionary
minus its compressed size with the good one, per input byte. A logistic regression, fitted on texts held out from
dictionary training, calibrates the margin to a probability.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gridmetrics.llm.batches import Batches, chunk_by_text_bytes
from gridmetrics.llm.frames import document_id, text_bytes
from gridmetrics.llm.labelled import LabelledSample, draw_sample, sigmoid

ROWS_PER_CLASS = 2000
BYTES_PER_CLASS = 8 * 1024 * 1024
DICTIONARY_BYTES = 128 * 1024

# Low-quality text is repetitive, so a small dictionary is enough. A large one would also learn its source prose.
_BAD_DICTIONARY_DIVISOR = 4
_COMPRESSION_LEVEL = 6
# In long texts, back-references outweigh the dictionary. Compressing in blocks keeps margins comparable across lengths.
_BLOCK_BYTES = 1024
# Smoothing term added to the text length, so a one-byte difference on a short text does not produce a large margin.
_PRIOR_BYTES = 64
_CALIBRATION_DIVISOR = 3
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50
_CHUNK_BYTES = 1 << 20


class QualityModel(NamedTuple):
    """Per-class compression dictionaries, the prior margin and the calibration coefficients."""

    good_dictionary: bytes
    bad_dictionary: bytes
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit a model on at most ``rows_per_class`` documents and ``bytes_per_class`` bytes per class; label 1 is good.

    Two thirds of the sample train the dictionaries and the rest is used for calibration. See ``labelled.draw_sample``
    for which labels are used. With a single class all texts score near its label, and with no labels they score 0.5.
    """
    return fit_to_sample(
        draw_sample(docs, labels, label, rows_per_class, bytes_per_class),
        dictionary_bytes,
    )


def fit_to_sample(
    sample: LabelledSample, dictionary_bytes: int = DICTIONARY_BYTES
) -> QualityModel:
    """Fit a model on an existing labelled sample."""
    texts = sample.texts
    calibration_mask = np.zeros(len(texts), bool)
    for label in (0, 1):
        calibration_mask[
            np.flatnonzero(sample.labels == label)[1::_CALIBRATION_DIVISOR]
        ] = True
    good_texts, bad_texts = (
        list(compress(texts, ~calibration_mask & (sample.labels == label)))
        for label in (1, 0)
    )
    model = QualityModel(
        _build_dictionary(good_texts, dictionary_bytes),
        _build_dictionary(bad_texts, dictionary_bytes // _BAD_DICTIONARY_DIVISOR),
    )

    held_out_texts = list(compress(texts, calibration_mask))
    weights = sample.weights[calibration_mask]
    if len(set(sample.labels[calibration_mask])) < 2:
        return model._replace(
            intercept=float(
                np.log((np.sum(sample.labels) + 1) / (np.sum(1 - sample.labels) + 1))
            )
        )
    model = model._replace(
        usual_margin=float(
            np.average(_Scorer(model).margins(held_out_texts), weights=weights)
        )
    )
    slope, intercept = _fit_calibration_curve(
        _Scorer(model).margins(held_out_texts), sample.labels[calibration_mask], weights
    )
    return model._replace(slope=slope, intercept=intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``margin`` and ``score`` (the probability of being good) for every input row.

    Texts are never truncated. Null and empty texts get the prior margin. Identical texts get the same score,
    null and duplicate ids are passed through, and empty input returns an empty result. Only ``doc_id`` and
    ``text`` are read.
    """
    texts = docs.select(document_id(), text_bytes())
    return texts.mapInArrow(
        partial(_score_batches, model=model), "doc_id long, margin double, score double"
    )


class _Scorer:
    def __init__(self, model: QualityModel):
        self._prior = _PRIOR_BYTES * model.usual_margin
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (model.good_dictionary, model.bad_dictionary)
        )

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        return np.array(
            [
                (self._bytes_saved(text) + self._prior) / (len(text) + _PRIOR_BYTES)
                for text in texts
            ]
        )

    def _bytes_saved(self, text: bytes) -> int:
        return sum(
            len(self._bad(block)) - len(self._good(block))
            for block in _split_blocks(text)
        )


def _score_batches(batches: Batches, model: QualityModel) -> Iterator[pa.RecordBatch]:
    scorer = _Scorer(model)
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        margins = scorer.margins(chunk["text"].to_pylist())
        scores = sigmoid(model.slope * margins + model.intercept)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "margin": margins, "score": scores}
        )


def _split_blocks(text: bytes) -> Iterator[bytes]:
    """Split the text into evenly sized blocks."""
    num_blocks = -(-len(text) // _BLOCK_BYTES)
    return (
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    )


def _build_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little to train on."""
    blocks = list(
        dict.fromkeys(block for text in texts for block in _split_blocks(text))
    )
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:max_bytes]


def _fit_calibration_curve(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by logistic regression, with an L2 penalty to keep them finite on separable data.

    Label smoothing would also keep them finite, but extreme low-quality outliers would flatten the curve for all texts.
    """
    mean, std = margins.mean(), margins.std() or 1.0
    features = np.column_stack([(margins - mean) / std, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0.0, logits) - labels * logits)
            + _L2_PENALTY / 2 * coefficients @ coefficients
        )

    best_coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ best_coef)
        gradient = features.T @ (weights * (probs - labels)) + _L2_PENALTY * best_coef
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        best_coef = min(
            (best_coef - step_size * step for step_size in (1.0, 0.5, 0.1, 0.0)),
            key=loss,
        )
    return float(best_coef[0] / std), float(best_coef[1] - best_coef[0] * mean / std)
