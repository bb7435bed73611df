"""Queries that run each operator with its default parameters on the full tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    quality,
    simhash,
    suffix_dedup,
    tokenizer,
    toxicity,
    vector_search,
)
from gridmetrics.llm.corpus import Corpus
from gridmetrics.llm.labelled import held_out
from gridmetrics.llm.piece_model import load_model
from gridmetrics.llm.staging import StagedTable

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 100


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        Corpus(spark, data_dir).documents
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenize_corpus(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = tokenizer.encode(
        Corpus(spark, data_dir).documents, load_model(model_path), verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out 20% of labels."""
    corpus = Corpus(spark, data_dir)
    model = quality.fit_quality(corpus.documents, corpus.labels.filter(~held_out()))
    return _classify_scores(
        quality.score_quality(corpus.documents, model), QUALITY_THRESHOLD, "margin"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = toxicity.fit_toxicity(corpus.documents, corpus.labels.filter(~held_out()))
    return _classify_scores(
        toxicity.score_toxicity(corpus.documents, model),
        toxicity.DEFAULT_THRESHOLD,
        "offending",
    )


def _classify_scores(
    scores: DataFrame, threshold: float, explanation_col: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        explanation_col,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 by inner product, using those with an id divisible by 100 as queries."""
    vectors = Corpus(spark, data_dir).embeddings
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_k(
        vector_search.build_index(vectors), vector_search.build_index(query_vectors)
    )


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: TRY_CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS scaled
    FROM embeddings
), vectors AS (
    FROM usable WHERE len(scaled) = list_count(scaled)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        CAST(coalesce(list_sum(list_transform(list_zip(q.scaled, v.scaled), lambda p: p[1] * p[2])), 0) AS BIGINT)
            AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    docs = Corpus(spark, data_dir).documents
    metric_cols = mixing.word_count().alias("size"), mixing.prose_ratio().alias(
        "quality"
    )
    doc_metrics = StagedTable(docs.select("doc_id", "source", *metric_cols)).rows
    weights = mixing.assign_round_robin_weights(doc_metrics, SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        doc_metrics, weights, size=F.col("size"), quality=F.col("quality")
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    groups = exact_dedup.find_exact_duplicates(Corpus(spark, data_dir).documents)
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts
"""


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(Corpus(spark, data_dir).documents)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def dedup_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.dedup_lines(Corpus(spark, data_dir).documents)
