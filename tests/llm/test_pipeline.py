"""Per-stage and end-to-end tests for the corpus pipeline. The injected documents are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from gridmetrics.llm.staging import StagedTable
from tests.llm.documents import documents, edge_case_rows, random_text

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, large_tables):
    rng = random.Random(18)
    clean_texts = [random_text(rng, 3000) for _ in range(12)]
    toxic_text = f"{random_text(rng, 40)}. You worthless idiot."
    injected_texts = {
        100: toxic_text,
        101: clean_texts[0].replace(" ", "\n"),
        102: f"{clean_texts[1]} ba",
    }
    rows = [
        (doc_id, text, "ab"[doc_id > 1])
        for doc_id, text in [*enumerate(clean_texts), *injected_texts.items()]
    ]
    docs = documents(
        spark, [*rows, *((*row, None) for row in edge_case_rows())], SCHEMA
    )

    id_counts = [Counter(row.doc_id for row in docs.collect())]
    schemas = [docs.schema.simpleString()]
    for _, stage in corpus_pipeline.STAGES:
        docs = StagedTable(stage(spark, docs, large_tables)).rows
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
        schemas.append(docs.schema.simpleString())

    assert len(set(schemas[:-1])) == 1
    assert id_counts[0] - id_counts[1] == Counter([100])
    assert id_counts[1] - id_counts[2] == Counter([101, -1, -2, -3, None])
    assert id_counts[2] - id_counts[3] == Counter([102])
    assert (
        id_counts[4][0] == id_counts[4][1] == 3
        and sum(id_counts[4][doc_id] for doc_id in range(2, 12)) == 6
    )
    assert id_counts[5] == id_counts[4]
    assert docs.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, small_tables, stage):
    assert stage(spark, documents(spark, [], SCHEMA), small_tables).collect() == []


def test_end_to_end_run_produces_tokenized_documents(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert len(rows) > 100
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
