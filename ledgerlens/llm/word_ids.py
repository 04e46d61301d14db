"""Token ids of texts for byte-level vocabularies, from words that are each encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from ledgerlens.llm.pre_tokens import LATIN, TextIds
from ledgerlens.llm.text_batches import WHITE_SPACE, RangeHash, byte_table, column_bytes

BLANK, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[byte_table((0x21, 0x7E))] = SIGN
KINDS[byte_table((0x41, 0x5A), (0x61, 0x7A))] = LETTER
KINDS[byte_table((0x30, 0x39))] = DIGIT
KINDS[WHITE_SPACE] = BLANK
#: Apostrophes begin contractions, and bars stand in special tokens.
KINDS[[0x27, 0x7C]] = OTHER
#: Whether texts can be cut between two kinds of bytes.  White space stays with what follows it.
CUTS = np.zeros((5, 5), bool)
CUTS[LETTER : SIGN + 1, : SIGN + 1] = ~np.eye(5, dtype=bool)[LETTER : SIGN + 1, : SIGN + 1]

#: Words that are joined and encoded as one text.
JOINED = 500


class Words:
    """Where the words of joined texts lie; row i has those from ``first[i]`` to ``first[i + 1]``.

    A word keeps the white space before it.  Byte-level vocabularies have no token
    across its ends, so words encoded apart give the ids that they have in the text.
    """

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = column_bytes(column)
        self.kinds = KINDS[self.data]
        lead = np.flatnonzero(self.data[:-1] == 0xC3)
        lead = lead[LATIN[self.data[lead + 1]]]
        self.kinds[lead] = self.kinds[lead + 1] = LETTER
        cut = np.ones(len(self.data) + 1, bool)
        cut[1:-1] = CUTS.ravel()[self.kinds[:-1] * np.uint8(5) + self.kinds[1:]]
        # Blanks after other characters: those of two bytes from 0xC3, of three from 0xE4 and of four are no white space.
        blanks = np.flatnonzero((self.kinds[1:] == BLANK) & (self.kinds[:-1] == OTHER)) + 1
        last, second, third, fourth = (self.data[np.maximum(blanks - back, 0)] for back in (1, 2, 3, 4))
        cut[blanks] = (last == 0x27) | (last == 0x7C) | ((last >= 0x80) & ((second >= 0xC3) | (third >= 0xE4) | (fourth >= 0xF0)))
        cut[self.offsets] = True
        edges = np.flatnonzero(cut)
        self.starts, self.ends = edges[:-1], edges[1:]
        self.first = np.searchsorted(self.starts, self.offsets)
        self._others = np.append(0, np.cumsum(self.kinds != LETTER))

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data)(self.starts, self.ends)

    def texts(self, chosen: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[s:e].decode(errors="replace") for s, e in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())]

    def plain(self, chosen: np.ndarray) -> np.ndarray:
        """Which words are one blank and letters."""
        starts, ends = self.starts[chosen], self.ends[chosen]
        return (self.data[starts] == 0x20) & (ends - starts > 1) & (self._others[ends] - self._others[starts] == 1)


class WordEncoder:
    """Ids of words.  Plain ones are encoded many at once, as their first tokens begin with the blank."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        # Byte-level vocabularies write a blank as this letter.
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(self, texts: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the plain texts and then of the others, number of ids of each text in the given order)."""
        singles = [texts[i] for i in np.flatnonzero(plain).tolist()]
        joined = ["".join(singles[i : i + JOINED]) for i in range(0, len(singles), JOINED)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        lengths = np.zeros(len(texts), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self.begins_word[ids]), append=len(ids))
        others = [e.ids for e in self.tokenizer.encode_batch_fast([texts[i] for i in np.flatnonzero(~plain).tolist()], add_special_tokens=False)]
        lengths[~plain] = [len(e) for e in others]
        return np.append(ids, np.array([i for e in others for i in e], np.uint32)), lengths


_encoders: dict[str, TextIds] = {}


def word_ids(path: str) -> TextIds:
    """The encoder of this Python worker for a byte-level tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextIds(path, WordEncoder, Words)
    return _encoders[path]
