"""Ids from pre-tokens against the tokenizer on whole texts, made up of characters that are hard to cut between."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.pre_tokens import TextIds
from ledgerlens.llm.word_ids import word_ids

CHARACTERS = "abcHXYZ'’sStTdDmM lLrReE vV019 !?.,-_<|>«»éÉßÿþÞ×÷ªµº½²ǅİıſŉ\t\r\ṉ́​ \u0085 \x00\x01\x1c\x7f　中٣"


def test_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 60))) for _ in range(5000)]
    texts += ["a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "é", "", "it's 'tis DON'T 'shout' 2024!"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = TextIds(path)
    for _ in range(2):
        ids, first = encoder.encode(pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [*expected, []]


def test_no_text_at_all():
    encoder = TextIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for texts in ([], [None], ["", " "]):
        ids, first = encoder.encode(pa.array(texts, pa.string()))
        assert len(ids) == 0 and first.tolist() == [0] * (len(texts) + 1)


def test_byte_level_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = ["".join(rng.choices(CHARACTERS + "   \n\n中я😀“”", k=rng.randint(0, 60))) for _ in range(5000)]
    texts += ["a<|endoftext|>b <|endoftext|> c", "don't  'tis\n\n it's 2024!", "", " ", "й д  ж"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        ids, first = word_ids(path).encode(pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [*expected, []]
    for nothing in ([], [None], [""]):
        ids, first = word_ids(path).encode(pa.array(nothing, pa.string()))
        assert len(ids) == 0 and first.tolist() == [0] * (len(nothing) + 1)
