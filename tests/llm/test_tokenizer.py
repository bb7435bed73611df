"""Test that encoding matches the SentencePiece library and that decoding round-trips exactly."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gridmetrics.llm.piece_model import DEFAULT_MODEL_FILE, load_model
from gridmetrics.llm.tokenizer import decode, encode
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.documents import documents, edge_case_rows, random_text


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture
def spec():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
    return sentencepiece_model_pb2.ModelProto.FromString(model_bytes)


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, spec):
    rng = random.Random(10)
    fuzz_texts = [
        "".join(rng.choices("   \n\taeéthn=-*梦😀ла.1", k=rng.randrange(50)))
        for _ in range(1500)
    ]
    long_texts = [
        random_text(rng, 200_000),
        "a" * 100_001,
        "".join(rng.choices("acgt", k=40_000)),
    ]
    long_texts.append(" ".join("=" * length for length in range(250, 300)))
    rows = [
        *enumerate(
            [
                *fuzz_texts,
                *(" " * count + "a" for count in range(40)),
                "<s><unk><0x41>",
                *long_texts,
            ]
        ),
        *edge_case_rows(),
    ]
    reference = SentencePieceProcessor(model_proto=spec.SerializeToString())

    encoded = encode(documents(spark, rows), model, verify=True).toArrow()

    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["round_trip"])
        for row in encoded.to_pylist()
    ) == Counter(
        (doc_id, tuple(reference.encode(text or "")), True) for doc_id, text in rows
    )
    decoded = decode(spark.createDataFrame(encoded), model).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, spec, tmp_path):
    rng = random.Random(11)
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    for piece in spec.pieces:
        piece.score = -rng.randint(16, 200) / 16
    (tmp_path / "unigram.model").write_bytes(spec.SerializeToString())
    texts = [
        f"{random_text(rng, 6)} understanding  internationalisation😀"
        for _ in range(200)
    ]
    texts.append("".join(rng.choices("acgt", k=2000)))
    encoded_df = encode(
        documents(spark, list(enumerate(texts))), load_model(tmp_path / "unigram.model")
    )
    reference = SentencePieceProcessor(model_proto=spec.SerializeToString())
    assert [ids for _, ids in sorted(encoded_df.collect())] == reference.encode(texts)


def test_round_trip_preserves_space_symbol_and_replaces_invalid_utf8(spark, model):
    # The second text is deliberately invalid UTF-8.
    docs_df = make_df(
        spark, [(1, "a\u2581b".encode()), (2, b"a\xffb")], "doc_id long, text binary"
    )
    assert collect_sorted(decode(encode(docs_df, model), model)) == [
        (1, "a\u2581b"),
        (2, "a\ufffdb"),
    ]


def test_decode_handles_null_special_and_out_of_range_ids(spark, model):
    id_lists = [None, [], [1, 22557, 2], [None], [-1], [32000], [258]]
    decoded_df = decode(
        make_df(spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"), model
    )
    assert [text.strip() for _, text in collect_sorted(decoded_df)] == [
        "",
        "",
        "Hello",
        "\u2047",
        "\u2047",
        "\u2047",
        "\ufffd",
    ]


def test_load_model_rejects_lossy_normalization(spec, tmp_path):
    spec.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="white space"):
        load_model(tmp_path / "lossy.model")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_tokens(spark, model, rows):
    assert encode(documents(spark, rows), model, verify=True).collect() == [
        (doc_id, [], True) for doc_id, _ in rows
    ]
