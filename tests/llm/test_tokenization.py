import os
from dataclasses import replace
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_columns,
    documents,
    generate_words,
)
from ullage.llm.lattice import segment_words
from ullage.llm.piece_model import PieceModel
from ullage.llm.queries import PIECE_MODEL_FILE
from ullage.llm.tokenization import decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_path():
    return f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.mark.parametrize("frequent_words", [40, 1 << 19])
def test_encoding_matches_sentencepiece_and_round_trips(
    spark, model, model_path, frequent_words
):
    rng, pieces = Random(12), list(model.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 30)) for _ in range(20)),
        *("".join(rng.choices(pieces, k=12)) for _ in range(300)),
        *(
            f"a{char * length}b"
            for char in " -=.*a\r"
            for length in (*range(1, 36), 67, 130)
        ),
        "<s> </s> <unk> <0x41> 2024-01-07 3.14159",
    ]
    encoded = encode_documents(documents(spark, texts), model, frequent_words)
    result = collect_sorted_columns(decode_documents(encoded, model))
    expected_texts = [text or "" for text in texts]
    assert result["piece_ids"] == SentencePieceProcessor(model_file=model_path).encode(
        expected_texts
    )
    assert result["text"] == expected_texts


def test_encoding_of_very_long_words_matches_sentencepiece(spark, model, model_path):
    texts = [
        "ab" * 20_000,
        "é" * 1000 + " " * 1000,
        *("1" + "=" * n for n in (255, 256, 257)),
    ]
    encoded = collect_sorted_columns(
        encode_documents(documents(spark, texts), model, verify=True)
    )
    assert encoded["piece_ids"] == SentencePieceProcessor(model_file=model_path).encode(
        texts
    )
    assert all(encoded["round_trip"])


def test_whitespace_marker_encodes_as_space_and_fails_round_trip(spark, model):
    encoded = collect_sorted_columns(
        encode_documents(documents(spark, ["a b", "a▁b", None]), model, verify=True)
    )
    assert encoded["piece_ids"][0] == encoded["piece_ids"][1]
    assert encoded["round_trip"] == [True, False, True]


def test_sentencepiece_normaliser_produces_same_word_splits(model, model_path):
    normalising_model = replace(
        model, normalise=SentencePieceProcessor(model_file=model_path).normalize
    )
    texts = pa.array([*EDGE_CASE_TEXTS[1:], "a▁b"])
    assert model.normalise is None
    assert (
        model.splitter()(texts).to_arrow()
        == normalising_model.splitter()(texts).to_arrow()
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, model):
    word_id = model.pieces[" a"][0]
    lead_byte_id = model.byte_ids[0xC3]
    rows = enumerate(
        [None, [], [1, word_id, 2], [word_id, -1, None, 10**6], [word_id, lead_byte_id]]
    )
    encoded = spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    texts = collect_sorted_columns(decode_documents(encoded, model))["text"]
    assert texts == ["", "", "a", "a" + " ⁇ " * 3, "a�"]


def test_unigram_model_selects_most_probable_segmentation(spark):
    scores = {
        "a": -2.0,
        "b": -3.1,
        "ab": -3.3,
        "ba": -2.7,
        "aab": -5.9,
        "bab": -4.2,
        "bb": -7.0,
    }
    pieces = {
        piece: (piece_id, scores[piece]) for piece_id, piece in enumerate(scores, 1)
    }
    model = PieceModel(pieces, [b"?", *map(str.encode, scores)], is_bpe=False)

    def compute_best_score(word):
        prefixes = filter(word.startswith, scores)
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    words = [(word,) for word in map("".join, product("ab", repeat=6))]
    segmented = segment_words(
        spark.createDataFrame([*words, ("abxb",)], "word string"), model
    )
    pieces_by_word = {
        word: [model.surfaces[n].decode() for n in ids]
        for word, ids in segmented.collect()
    }
    assert pieces_by_word.pop("abxb") == ["ab", "?", "b"]
    for word, path in pieces_by_word.items():
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            compute_best_score(word)
        )
