import random
import struct

import numpy as np
import pytest
import sentencepiece

from loomix.llm.jobs import tokenizer_model
from loomix.llm.unigram_pieces import UnigramVocabulary, count_tokens, decode_ids, encode_texts
from tests.llm.rows import documents, frame


def field(number, value):
    size, out = len(value), b""
    while size > 127:
        out += bytes([size & 127 | 128])
        size >>= 7
    return bytes([number << 3 | 2]) + out + bytes([size]) + value


@pytest.fixture(scope="module")
def vocabulary():
    with open(tokenizer_model(), "rb") as file:
        return UnigramVocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    """SentencePiece itself with the same pieces and scores, as a unigram model with byte fallback."""
    own = sentencepiece.SentencePieceProcessor(model_file=tokenizer_model())
    score = {i: s for _, i, s in vocabulary.pieces}
    model = b""
    for i in range(own.get_piece_size()):
        kind = 2 if own.is_unknown(i) else 3 if own.is_control(i) else 6 if own.is_byte(i) else 1
        model += field(1, field(1, own.id_to_piece(i).encode()) + b"\x15" + struct.pack("<f", score.get(i, 0.0)) + bytes([0x18, kind]))
    model += field(2, b"\x18\x01\x98\x02\x01") + field(3, field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(vocabulary, text):
    return np.frombuffer(b"".join(vocabulary.encode(w) for part in vocabulary.words(text) for w in part), np.int32).tolist()


def test_encoding_equals_the_library(vocabulary, library):
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("abcdehhteé n \n\t▁日本\U0001F642\x00ñ.,ThE  ") for _ in range(rng.randrange(25)))
        ids = encode(vocabulary, text)
        assert ids == library.encode(text), text
        assert sum(vocabulary.count(w) for part in vocabulary.words(text) for w in part) == len(ids)


def test_texts_come_back_and_counts_agree(spark):
    rows = documents()
    docs = frame(spark, rows)
    ids = encode_texts(docs, tokenizer_model())
    back = {r.doc_id: r for r in decode_ids(ids, tokenizer_model()).collect()}
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer_model()).collect()}
    assert {k: r.text for k, r in back.items()} == dict(rows)
    assert {k: len(r.ids or []) for k, r in back.items()} == counts


def test_other_normalisations_are_refused():
    with open(tokenizer_model(), "rb") as file:
        model = file.read() + field(3, field(1, b"identity") + b"\x18\x00")  # no space in front
    with pytest.raises(ValueError):
        UnigramVocabulary(model)
