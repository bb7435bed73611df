"""Test the queries on the sample tables against SQL, brute-force references and held-out labels."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from gridmetrics.llm import queries
from gridmetrics.llm.__main__ import main
from tests.compare import assert_same_rows, to_arrow, collect_sorted
from tests.llm import brute_force


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL, "documents"),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
    ],
    ids=["exact copies", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement, table):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{medium_tables}/{table}.parquet"))
        assert_same_rows(
            to_arrow(query(spark, medium_tables)),
            connection.sql(statement).to_arrow_table(),
        )


def test_dedup_digests_match_brute_force(spark, small_tables):
    docs = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    texts = dict(zip(docs["doc_id"], docs["text"]))
    assert collect_sorted(queries.find_repeated_passages(spark, small_tables)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force.remove_duplicate_spans(docs["text"], 200)
        )
    ]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    assert collect_sorted(
        queries.cluster_near_duplicates(spark, small_tables),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.hamming_components(fingerprints, 4).items()
    ]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_meets_held_out_accuracy_and_recall_thresholds(
    spark, large_tables, query, label
):
    scored = (
        query(spark, large_tables)
        .select("doc_id", "held_out", "score", "predicted")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    holdout = scored[scored.held_out].merge(
        pq.read_table(f"{large_tables}/labels.parquet").to_pandas()
    )
    is_correct = holdout.predicted == holdout[label]
    assert is_correct.mean() >= 0.97
    assert is_correct.groupby(holdout[label]).mean().min() >= 0.85


def test_cli_writes_source_mix_preserving_corpus_size(spark, medium_tables, tmp_path):
    main(["source_mix", medium_tables, f"{tmp_path}/mix"])
    mix = pq.read_table(tmp_path / "mix").to_pandas()
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.02)
