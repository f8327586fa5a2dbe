"""Encoding by transducers against the public library of the same models, and round trips."""

import os

import numpy as np
import pytest
import sentencepiece

from cartwise.llm import sentence_pieces

# Made up for the test, with odd spaces, bytes without a piece and a long run.
TEXTS = [None, "", " ", "Two  spaces\tand a tab\n", "Grüße, ça va? 漢字 😀 \U0010ffff", "a" * 500, "snake_case(x) != 0.125", " lead and trail "]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.load(sentence_pieces.default_model())


def test_ids_equal_the_library_and_decode_to_the_text(spark, model):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id int, text string, Piece_Ids string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    for r in rows:
        assert r.piece_ids == own.encode(r.text or "")
        assert r.decoded == (r.text or "")
    assert len(rows) == len(TEXTS)
    assert sentence_pieces.encode(docs.where("false"), model).count() == 0


def test_a_unigram_model_takes_the_path_of_least_weight():
    def field(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0.0, 2), ("a", -1.0, 1), ("b", -1.0, 1), ("ab", -1.5, 1), ("ba", -0.1, 1)]
    parts = [field(1, field(1, t.encode()) + b"\x15" + np.float32(s).tobytes() + bytes([24, kind])) for t, s, kind in pieces]
    plain = field(3, bytes([24, 0, 32, 0]))
    model = sentence_pieces.Transducers(b"".join(parts) + plain)
    assert model.encode("aba").tolist() == [1, 4]
    assert model.encode("abxxab").tolist() == [3, 0, 3]


def test_the_character_map_of_a_normaliser_is_read_whole():
    own = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = own.serialized_normalizer_spec
    rules = sentence_pieces.character_rules(dict(sentence_pieces._fields(spec() if callable(spec) else spec))[2])
    assert (rules["ﬁ"], rules["①"], rules["Ａ"]) == ("fi", "1", "A")
    assert "a" not in rules


def test_the_model_folder_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/models")
    assert os.path.dirname(sentence_pieces.default_model()) == "/models"
