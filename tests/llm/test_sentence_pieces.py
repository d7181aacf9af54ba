import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from citydesk.llm import queries
from citydesk.llm.piece_model import DEFAULT_MODEL, PieceModel
from citydesk.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_edge_case_texts(model):
    """Build texts with repeats that cause score ties, concatenated pieces and out-of-vocabulary characters."""
    rng = random.Random(0)
    pieces = [
        model.processor.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)
    ]
    concatenated_pieces = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    random_texts = ["".join(rng.choices("aabelnorst  -=*.", k=200)) for _ in range(200)]
    repeats = [
        unit * count
        for unit in ("a", " ", "-", "=", "ab", "é", "\n")
        for count in range(1, 40)
    ]
    long_repeats = [" " * 500 + "x", "=" * 1_001, "the" * 300, "漢\U0001f9ff" * 200]
    return [
        *concatenated_pieces,
        *random_texts,
        *repeats,
        *long_repeats,
        "<s> </s> <unk> <0x41>",
        "a▁b",
    ]


@pytest.mark.parametrize("frequent_words", [0, 50, 2**20])
def test_token_ids_match_sentencepiece(spark, model, frequent_words):
    rows = [*enumerate(make_edge_case_texts(model)), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "original", F.col("text")
    )
    encoded_df = encode_pieces(docs_df, model, frequent_words=frequent_words)
    result = encoded_df.withColumn(
        "decoded", decode_pieces(F.col("token_ids"), model)
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == model.processor.encode(row.original or ""), row.original
        assert row.decoded == (row.original or "").replace("▁", " ")
        assert row.round_trip == (row.decoded == (row.original or ""))
        assert row.word == row["a.b"] == "mine"


def test_unigram_model_selects_most_probable_segmentation(spark):
    def serialize_piece(piece, score, kind=1):
        piece_bytes = piece.encode()
        fields = bytes(
            [
                10,
                len(piece_bytes),
                *piece_bytes,
                21,
                *struct.pack("<f", score),
                24,
                kind,
            ]
        )
        return bytes([10, len(fields), *fields])

    # Build a synthetic model file with an <unk> piece and randomly scored pieces.
    rng = random.Random(0)
    pieces = {
        "".join(rng.choices("abcde", k=rng.randint(1, 4))) for _ in range(150)
    } - {"e"}
    pieces = sorted(
        {"▁", *pieces, *(f"▁{piece}" for piece in pieces if len(piece) < 3)}
    )
    entries = [
        serialize_piece("<unk>", 0, kind=2),
        *(serialize_piece(p, -rng.randint(8, 40) / 4) for p in pieces),
    ]
    unigram_model = PieceModel.from_bytes(b"".join(entries))
    texts = ["".join(rng.choices("aabbccdde xy", k=length)) for length in range(300)]
    texts.append("abc" * 99)
    assert unigram_model.is_unigram
    for row in encode_pieces(
        documents(spark, list(enumerate(texts))), unigram_model
    ).collect():
        assert row.token_ids == unigram_model.processor.encode(
            texts[row.doc_id]
        ), texts[row.doc_id]


def test_tokenizes_sample_documents(spark, model, tables_dir):
    expected = {
        doc.doc_id: model.processor.encode(doc.text)
        for doc in load_sample_documents(spark, tables_dir)
    }
    result = queries.piece_tokens(spark, tables_dir).collect()
    assert {row.doc_id: row.token_ids for row in result} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)


def test_decodes_edge_case_token_ids(spark, model):
    word_id = model.processor.piece_to_id("▁word")
    invalid_utf8_id = model.processor.piece_to_id("<0xFF>")
    cases = [
        None,
        [],
        [1, word_id, 2],
        [None, -5, 10**6, word_id, word_id],
        [word_id, invalid_utf8_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in cases], "ids array<int>")
    decoded = [
        row[0] for row in ids_df.select(decode_pieces(F.col("ids"), model)).collect()
    ]
    assert decoded == [None, "", "word", "word word", "word�"]


def test_empty_table(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []
