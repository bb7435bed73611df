"""Size-limited samples of labelled documents for training classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.frames import document_id, get_first_per_key, text_bytes
from gridmetrics.llm.staging import StagedTable

_NUM_FOLDS = 5


class LabelledSample(NamedTuple):
    """Full texts in a deterministic shuffled order, with binary ``labels`` (0 or 1).

    ``weights`` restore the class proportions of the full labelled dataset and have a mean of 1.
    """

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    bytes_per_class: int,
) -> LabelledSample:
    """Draw a stratified sample by id hash, limited to ``rows_per_class`` and ``bytes_per_class``.

    Texts are never truncated; a text that exceeds the remaining byte budget is skipped. Labels other than
    0 and 1, null ids and ids with conflicting labels are ignored. Duplicate ids are counted once.
    """
    valid_labels = labels.filter(
        F.col(label_col).cast("double").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    mean_labels = valid_labels.groupBy(document_id()).agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )
    doc_ids = docs.select(document_id()).distinct().hint("merge")
    labelled = StagedTable(
        mean_labels.filter(F.col("label").isin(0, 1))
        .join(doc_ids, "doc_id")
        .withColumn("draw", F.xxhash64("doc_id")),
        positives=F.count_if(F.col("label") == 1),
    )

    class_dfs = (labelled.rows.filter(F.col("label") == label) for label in (0, 1))
    negatives, positives = (
        class_df.orderBy("draw").limit(rows_per_class) for class_df in class_dfs
    )
    texts = docs.select(document_id(), text_bytes()).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    candidates = StagedTable(get_first_per_key(texts, ["doc_id"], "text"))

    remaining_bytes = [bytes_per_class, bytes_per_class]
    selected_keys = []
    for key, label, size in sorted(
        candidates.rows.select(
            "draw", F.col("label").cast("int"), F.length("text")
        ).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(key)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    table = candidates.rows.join(F.broadcast(selected_df), "draw").toArrow()
    class_counts = np.array(
        [labelled.count - labelled.totals["positives"], labelled.totals["positives"]]
    )
    labelled.discard()
    candidates.discard()

    order = np.argsort(table["draw"].to_numpy())
    targets = table["label"].to_numpy().astype(np.int64)[order]
    weights = (
        class_counts[targets]
        / np.bincount(targets)[targets]
        * len(targets)
        / max(labelled.count, 1)
    )
    return LabelledSample(
        [table["text"][row].as_py() for row in order], targets, weights
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without numerical overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
