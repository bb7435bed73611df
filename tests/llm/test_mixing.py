"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridmetrics.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixed_corpus,
)
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.documents import documents, edge_case_rows, random_text

SCHEMA = "doc_id long, text string, source string"


def weights(spark, **weight_by_source):
    return make_df(
        spark, list(weight_by_source.items()), "source string, weight double"
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uff5e", "\U0001f50c", None]
    docs = documents(spark, [(0, "", source) for source in 2 * sources], SCHEMA)
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1, 5, 2])
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 90,
        "large": 400,
        "larger": 450,
        "unweighted": 50,
        "blank": 0,
    }
    docs = documents(
        spark, [(0, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    weights_df = weights(
        spark,
        tiny=5,
        small=2,
        large=1,
        larger=3,
        blank=9,
        absent=9,
        unweighted=math.nan,
    )
    targets = dict(collect_sorted(mix_sources(docs, weights_df), "source", "target"))
    expected = {
        "tiny": 30,
        "small": 270,
        "large": 175,
        "larger": 525,
        "unweighted": 0,
        "blank": 0,
    }
    assert targets == pytest.approx(expected)


def test_takes_full_epochs_then_samples_to_within_half_a_document_of_target(
    spark, configure
):
    rng = random.Random(16)
    sources = rng.choices(["hot", "hot", "a", "b", None], k=1500)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *((*row, "a") for row in edge_case_rows()),
        (9999, "word " * 30_000, "long"),
    ]
    docs = documents(spark, rows, SCHEMA)
    weights_df = assign_round_robin_weights(docs, (5, 2, 1))
    mix_rows = mix_sources(docs, weights_df).collect()

    assert Counter((r.doc_id, r.size) for r in mix_rows) == Counter(
        (n, len(WORD_PATTERN.findall(t or ""))) for n, t, _ in rows
    )
    for source in {row.source for row in mix_rows}:
        source_rows = [row for row in mix_rows if row.source == source]
        epochs = source_rows[0].target // source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {epochs, epochs + 1} & {
            0,
            1,
            2,
            3,
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )

    configure("spark.sql.shuffle.partitions", 7)
    corpus_df = build_mixed_corpus(docs.repartition(5), weights_df)
    assert corpus_df.schema.simpleString() == docs.schema.simpleString()
    assert Counter((r.doc_id, r.text, r.size) for r in corpus_df.collect()) == Counter(
        (r.doc_id, r.text, "mine") for r in mix_rows for _ in range(r.copies)
    )


def test_sampling_is_weighted_by_document_quality(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source")
    )
    quality = F.lit([1.0, 4.0, None, math.nan])[(F.col("doc_id") % 4).cast("int")]
    mix_df = mix_sources(
        docs, weights(spark, s=1), size=F.lit(1), quality=quality, budget_share=0.1
    )
    sampling_rates = dict(
        mix_df.groupBy(F.col("doc_id") % 4).agg(F.avg("copies")).collect()
    )
    # With a single threshold on exponential keys, the exclusion probability decays exponentially with the weight.
    assert math.log(1 - sampling_rates[1]) / math.log(
        1 - sampling_rates[0]
    ) == pytest.approx(4, rel=0.1)
    assert sampling_rates[2] == sampling_rates[3] == 0


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        mix_sources(docs, assign_round_robin_weights(docs, (5, 2, 1))).collect() == []
    )
