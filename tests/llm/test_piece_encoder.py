"""Cutting texts into pieces and keeping the ids of distinct ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm import piece_encoder, queries

# Made up: characters at which words, signs and white space of several scripts meet.
PARTS = [*"aBst5.-_'\n\t\r", "'re", "'s", " ", " ", "  ", "é", "ж", "中", "’", "́", "\xa0", "　", "\x1c", "\x85", "🙂", "<|endoftext|>"]


def test_ids_equal_the_tokenizer_wherever_pieces_meet(monkeypatch):
    monkeypatch.setattr(piece_encoder, "GROUP_BYTES", 1000)
    encoder = piece_encoder.PieceEncoder(queries.tokenizer_file(queries.BYTE_LEVEL), capacity=500)
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(5000)), None]
    expected = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for rows in (slice(None), slice(7, 90)):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts)[rows])]
        assert found == [e.ids for e in expected[rows]]


def test_a_word_is_encoded_once_whatever_signs_and_lines_surround_it():
    file = queries.tokenizer_file(queries.BYTE_LEVEL)
    encoder = piece_encoder.PieceEncoder(file)
    list(encoder.encode(pa.array(["an apple, an apple. (an apple)\nan apple; an apple\n"])))
    assert {p for p in encoder if b"apple" in p} == {b" apple"}
    assert piece_encoder.piece_encoder(file) is piece_encoder.piece_encoder(file)
