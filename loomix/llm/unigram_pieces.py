"""Unigram tokenization with the vocabulary of a SentencePiece model: encoding, decoding and counting.

An Aho-Corasick automaton over the pieces reads a text once.  At each position
it follows its output links through all pieces that end there, longest first,
and a Viterbi pass keeps the best way to reach the position.  Ties go to the
longest last piece, as in SentencePiece, because a later one must be better to win.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from loomix.llm.word_hash import text_blocks

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the least piece
_REMEMBERED = 400_000  # distinct words whose result a Python process keeps
_CHARACTERS = 1 << 20  # characters split into words at a time


class UnigramVocabulary:
    """Pieces and scores of a SentencePiece model with byte fallback.

    Models trained for byte-pair merges hold merge ranks instead of
    log-probabilities.  With ``ranked``, piece number r gets the score -log(r + 1),
    as word frequencies fall with rank.  Those scores are multiples of 1/1024: sums
    of them have no rounding error, so equal paths are real ties in any order of adding.
    """

    def __init__(self, model: bytes, ranked: bool = True) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "  Ab  ﬁ é\n\tc "
        if own.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep the text as it is are supported")
        self.bytes = {}
        self.spelling = [b""] * own.get_piece_size()
        pieces = []
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelling[i] = bytes([int(piece[3:5], 16)])
            elif not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i)):
                pieces.append((piece, i, own.get_score(i)))
                self.spelling[i] = piece.replace(SPACE, " ").encode()
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte pieces for unknown characters")
        if ranked:
            pieces = [(piece, i, round(-math.log(rank + 1) * 1024) / 1024) for rank, (piece, i, _) in enumerate(pieces, 1)]
        self.pieces = pieces
        self.unknown = min(score for _, _, score in pieces) - _UNKNOWN_PENALTY
        self.single = {piece for piece, _, _ in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i, score in pieces:
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        # A word is a stretch that no piece leaves, so each can be tokenized by itself.
        joined = {c for piece, _, _ in pieces if len(piece) > 1 for c in piece}
        alone = "".join(c for c in "\n\r\t" if c not in joined)
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in pieces)
        self.word = re.compile("(?s:.+)" if crossing else f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|[{alone}]" if alone
                               else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a part of it at a time."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        at, size = 0, _CHARACTERS
        while at < len(text):
            end = min(len(text), at + size)
            found = self.word.findall(text, at, end)
            if end < len(text):
                if len(found) == 1:
                    size *= 2
                    continue
                end -= len(found.pop())
            yield found
            at, size = end, _CHARACTERS

    def count(self, word: str) -> int:
        """The number of pieces on the best path; no path is kept."""
        if not self.single.issuperset(word):
            return len(self.encode(word)) // 4
        best, pieces = [0.0], [0]
        for last, (size, score, _) in self.automaton.iter(word):
            start = last + 1 - size
            reached = best[start] + score
            if last + 1 == len(best):  # the first piece that ends here
                best.append(reached)
                pieces.append(pieces[start] + 1)
            elif reached > best[-1]:
                best[-1], pieces[-1] = reached, pieces[start] + 1
        return pieces[-1]

    def encode(self, word: str) -> bytes:
        """The ids of the pieces on the best path, as 32-bit numbers."""
        best, steps = [0.0], [(0, -1)]

        def pass_unknown(end: int) -> None:
            """Step over characters before ``end`` that aren't pieces themselves, each at the price of an unknown one."""
            for i in range(max(0, len(best) - 2), end):
                if word[i] not in self.single:
                    reached = best[i] + self.unknown
                    if i + 1 == len(best):
                        best.append(reached)
                        steps.append((1, -1))
                    elif reached > best[i + 1]:
                        best[i + 1], steps[i + 1] = reached, (1, -1)

        plain = self.single.issuperset(word)
        for last, (size, score, i) in self.automaton.iter(word):
            if not plain and last + 1 > len(best) - 1:
                pass_unknown(last)
            reached = best[last + 1 - size] + score
            if last + 1 == len(best):
                best.append(reached)
                steps.append((size, i))
            elif reached > best[-1]:
                best[-1], steps[-1] = reached, (size, i)
        if not plain:
            pass_unknown(len(word))
        ids, at = [], len(word)
        while at:
            size, i = steps[at]
            ids += [i] if i >= 0 else [self.bytes[b] for b in reversed(word[at - 1].encode())]
            at -= size
        return np.array(ids[::-1], np.int32).tobytes()


class _Remembered(dict):
    """Results by word; emptied when full, so that memory stays bounded."""

    def __init__(self, make) -> None:
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = made = self.make(word)
        return made


@functools.lru_cache(maxsize=1)
def _vocabulary(model: bytes, ranked: bool) -> UnigramVocabulary:
    return UnigramVocabulary(model, ranked)


@functools.lru_cache(maxsize=1)
def _results(model: bytes, ranked: bool, kind: str) -> _Remembered:
    return _Remembered(getattr(_vocabulary(model, ranked), kind))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _kept(docs: DataFrame, columns: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)


def count_tokens(docs: DataFrame, model_path: str, ranked: bool = True) -> DataFrame:
    """Tokens of each whole text: doc_id, n_tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  Null and empty
    texts have 0 tokens.  The model file is read where this is called and sent to the tasks.
    """
    model = _read(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(model, ranked), _results(model, ranked, "count")
        for block in text_blocks(batches):
            n = [sum(sum(map(known.__getitem__, words)) for words in vocabulary.words(text.as_py() or "")) for text in block.column("text")]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, f"{_kept(docs, ['doc_id'])}, n_tokens long")


def encode_texts(docs: DataFrame, model_path: str, ranked: bool = True) -> DataFrame:
    """Token ids of each whole text: doc_id, ids (array of int).

    ``docs`` needs doc_id and text; other columns are ignored.  A null text has
    null ids and an empty one an empty array.
    """
    model = _read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(model, ranked), _results(model, ranked, "encode")
        for block in text_blocks(batches):
            texts = block.column("text")
            ids = [b"".join(b"".join(map(known.__getitem__, words)) for words in vocabulary.words(text.as_py() or "")) for text in texts]
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), arrays], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"{_kept(docs, ['doc_id'])}, ids array<int>")


def decode_ids(rows: DataFrame, model_path: str) -> DataFrame:
    """The text of each id array: doc_id, ids, text.

    Gives back the encoded text; only a character U+2581 comes back as a space,
    since it stands for one in the vocabulary.  Null ids give a null text.  Bytes that
    form no character become U+FFFD.
    """
    model = _read(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = _vocabulary(model, True).spelling
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if not x.is_valid else
                         b"".join(map(spelling.__getitem__, x.values.to_numpy().tolist())).decode("utf-8", "replace").removeprefix(" ")
                         for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, f"{_kept(rows, ['doc_id'])}, ids array<int>, text string")
