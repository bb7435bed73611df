"""Tests for sampling and for the quality and toxicity models on unseen text. The insults are synthetic nonsense."""

import random

import numpy as np
import pytest

from gridmetrics.llm import quality, toxicity
from gridmetrics.llm.labelled import LabelledSample, draw_sample
from gridmetrics.llm.quality import fit_quality, score_quality
from gridmetrics.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.llm.documents import documents, edge_case_rows, random_text

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["Grxblat", "snörkwit", "zzyfft"]


def make_labelled_documents(spark, texts, labels):
    """Create document and label DataFrames, including edge-case documents and invalid labels."""
    invalid_labels = [(None, 1), (-1, None), (-2, 7), (-3, 0), (-3, 1), (10**9, 1)]
    return documents(spark, [*enumerate(texts), *edge_case_rows()]), make_df(
        spark, [*enumerate(labels), *invalid_labels], LABEL_SCHEMA
    )


def make_sample(texts, labels):
    return LabelledSample(
        [text.encode() for text in texts], np.array(labels), np.ones(len(labels))
    )


def test_sample_respects_limits_without_truncation_and_reweights_to_population(spark):
    texts = ["x" * 5000] + [f"{i:010}" for i in range(1, 200)]
    docs, labels = make_labelled_documents(
        spark, texts, [int(i < 20) for i in range(200)]
    )
    sample = draw_sample(
        docs.union(docs), labels, "label", rows_per_class=30, bytes_per_class=250
    )
    assert np.bincount(sample.labels).tolist() == [25, 19]
    assert [int(int(text) < 20) for text in sample.texts] == sample.labels.tolist()
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)


def random_low_quality_text(rng):
    words = random_text(rng, rng.randint(40, 400)).split()
    return rng.choice(
        ["### ".join(words), " | ".join(words), "!! ".join(words).upper()]
    )


def test_quality_model_classifies_unseen_text_of_any_length(spark):
    rng = random.Random(12)
    texts = [
        (
            random_low_quality_text(rng)
            if i % 4 == 0
            else random_text(rng, rng.randint(40, 400))
        )
        for i in range(600)
    ]
    labels = [int(i % 4 > 0) for i in range(600)]
    model = fit_quality(
        *make_labelled_documents(spark, texts[:400], labels[:400]), "label"
    )
    long_texts = [
        random_text(rng, 100_000),
        random_text(rng, 300)
        + "".join(random_low_quality_text(rng) for _ in range(300)),
    ]

    rows = [*enumerate(texts[400:] + long_texts), *edge_case_rows()]
    scored = score_quality(documents(spark, rows), model).collect()

    scores = {row.doc_id: row.score for row in scored}
    assert [int(scores[doc_id] >= 0.3) for doc_id in range(202)] == [
        *labels[400:],
        1,
        0,
    ]
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scores[-1] == scores[-2]


def test_quality_model_detects_hard_negatives_despite_easy_negatives_in_training(spark):
    rng = random.Random(14)

    def make_repetitive_text():
        return " ".join(
            word for word in random_text(rng, 20).split() for _ in range(12)
        )

    factories = [lambda: random_text(rng, 200)] * 10 + [
        make_repetitive_text,
        lambda: random_text(rng, 200).upper(),
    ]
    model = quality.fit_to_sample(
        make_sample([factory() for factory in factories * 20], ([1] * 10 + [0, 0]) * 20)
    )

    holdout_texts = [make_repetitive_text() for _ in range(20)] + [
        random_text(rng, 200) for _ in range(20)
    ]
    scored = score_quality(
        documents(spark, list(enumerate(holdout_texts))), model
    ).collect()
    assert sorted(row.doc_id for row in scored if row.score < 0.3) == list(range(20))


def random_document(rng, num_sentences, insult=None):
    """Return a random document and one of its sentences, which contains ``insult`` if given."""
    sentences = [random_text(rng, rng.randint(3, 12)) for _ in range(num_sentences)]
    i = rng.randrange(num_sentences)
    sentences[i] = (
        f"{sentences[i]}, “{insult}” {random_text(rng, 2)}" if insult else sentences[i]
    )
    return (
        "".join(sentence + rng.choice([". ", "! ", "\n"]) for sentence in sentences),
        sentences[i],
    )


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng = random.Random(13)
    insults = [rng.choice(INSULTS) if i % 5 == 0 else None for i in range(500)]
    texts = [random_document(rng, rng.randint(1, 20), insult)[0] for insult in insults]
    model = fit_toxicity(
        *make_labelled_documents(
            spark, texts, [int(bool(insult)) for insult in insults]
        ),
        "label",
    )
    toxic = [
        random_document(rng, num_sentences, insult.upper())
        for num_sentences, insult in zip([1, 15, 30_000], INSULTS)
    ]
    clean = [
        random_document(rng, num_sentences) for num_sentences in [*range(1, 30), 30_000]
    ]

    docs = documents(
        spark, [*enumerate(text for text, _ in toxic + clean), *edge_case_rows()]
    )
    flagged_spans = {
        row.doc_id: row.offending
        for row in score_toxicity(docs, model).collect()
        if row.score >= 0.5
    }

    assert sorted(flagged_spans) == [0, 1, 2]
    for doc_id, (text, sentence) in enumerate(toxic):
        assert [text[span.start : span.end] for span in flagged_spans[doc_id]] == [
            sentence
        ]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in docs.exceptAll(filtered_df).collect()) == [
        0,
        1,
        2,
    ]


def test_label_noise_does_not_cause_toxicity_false_positives(spark):
    rng = random.Random(15)
    insults = [rng.choice(INSULTS) if i % 10 == 0 else None for i in range(2000)]
    texts = [random_document(rng, rng.randint(5, 30), insult)[0] for insult in insults]
    labels = [int(bool(insult) or i % 50 == 1) for i, insult in enumerate(insults)]
    model = toxicity.fit_to_sample(make_sample(texts, labels))

    holdout_texts = [
        random_document(rng, 30, insult)[0] for insult in [*INSULTS, *[None] * 1000]
    ]
    scored = score_toxicity(
        documents(spark, list(enumerate(holdout_texts))), model
    ).collect()
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == [0, 1, 2]


@pytest.mark.parametrize(
    ("fit", "score", "labels", "expected"),
    [
        (fit_quality, score_quality, [], 0.5),
        (fit_quality, score_quality, [1, 1], 0.75),
        (fit_toxicity, score_toxicity, [], 0.0),
        (fit_toxicity, score_toxicity, [0, 1], 0.0),
    ],
)
def test_fit_returns_usable_model_with_insufficient_labels(
    spark, fit, score, labels, expected
):
    docs = documents(spark, [(0, ""), (1, None)][: len(labels)])
    model = fit(docs, make_df(spark, list(enumerate(labels)), LABEL_SCHEMA), "label")
    assert score(documents(spark, []), model).collect() == []
    assert score(
        documents(spark, [(1, "Some words.")]), model
    ).first().score == pytest.approx(expected, abs=1e-3)
