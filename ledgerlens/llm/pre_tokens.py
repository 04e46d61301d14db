"""Pre-tokens of texts for the vocabulary with word ends, and their ids, each distinct one encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from ledgerlens.llm.text_batches import RangeHash, byte_table, column_bytes

BLANK, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[byte_table((0x21, 0x7E))] = SIGN
KINDS[byte_table((0x41, 0x5A), (0x61, 0x7A))] = LETTER
KINDS[byte_table((0x30, 0x39))] = DIGIT
KINDS[byte_table((0x09, 0x0D), (0x20, 0x20))] = BLANK
#: Apostrophes begin contractions, and bars stand in special tokens.
KINDS[[0x27, 0x7C]] = OTHER
#: Second bytes of the Latin-1 letters, after 0xC3.
LATIN = byte_table((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
#: Whether texts can be cut between two kinds of bytes: each digit is a pre-token, and other characters stay with both neighbours.
CUTS = ~np.eye(5, dtype=bool)
CUTS[DIGIT, DIGIT] = True
CUTS[LETTER:, OTHER] = CUTS[OTHER, LETTER:] = False

#: Distinct pre-tokens kept by one Python worker; beyond this it starts afresh.
KEPT = 3_000_000
#: Pre-tokens that are joined by blanks and encoded as one text.
JOINED = 500


class PreTokens:
    """Where the pre-tokens of joined texts lie; row i has those from ``first[i]`` to ``first[i + 1]``.

    Some stay together, such as words with an apostrophe; ``plain`` tells which
    ones are single.  Encoded apart, all give the ids that they have in the text.
    """

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = column_bytes(column)
        kinds = np.append(KINDS[self.data], np.uint8(BLANK))
        lead = np.flatnonzero(self.data[:-1] == 0xC3)
        lead = lead[LATIN[self.data[lead + 1]]]
        kinds[lead] = kinds[lead + 1] = LETTER
        cut = np.ones(len(kinds), bool)
        cut[1:] = CUTS.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
        cut[lead + 1] = False
        cut[self.offsets] = True
        edges = np.flatnonzero(cut)
        full = kinds[edges[:-1]] != BLANK
        self.starts, self.ends = edges[:-1][full], edges[1:][full]
        self.first = np.searchsorted(self.starts, self.offsets)
        self._others = np.append(0, np.cumsum(kinds == OTHER))

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data)(self.starts, self.ends)

    def texts(self, chosen: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[s:e].decode(errors="replace") for s, e in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())]

    def plain(self, chosen: np.ndarray) -> np.ndarray:
        return self._others[self.ends[chosen]] == self._others[self.starts[chosen]]


class PreTokenEncoder:
    """Ids of pre-tokens.  Plain ones need no normalising but lower case, which saves most of the time of a single word."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.single = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.single.normalizer = normalizers.Sequence([])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.single.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the plain texts and then of the others, number of ids of each text in the given order)."""
        singles = [texts[i].lower() for i in np.flatnonzero(plain).tolist()]
        joined = [" ".join(singles[i : i + JOINED]) for i in range(0, len(singles), JOINED)]
        ids = [np.array(e.ids, np.uint32) for e in self.single.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        lengths = np.zeros(len(texts), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        others = [e.ids for e in self.whole.encode_batch_fast([texts[i] for i in np.flatnonzero(~plain).tolist()], add_special_tokens=False)]
        lengths[~plain] = [len(e) for e in others]
        return np.append(ids, np.array([i for e in others for i in e], np.uint32)), lengths


class TextIds:
    """Ids of whole texts, from a table of the pre-tokens that this worker has met.

    ``split`` finds the pre-tokens of a text column, and ``encoder`` gives their ids.
    """

    def __init__(self, path: str, encoder: type = PreTokenEncoder, split: type = PreTokens) -> None:
        self.encoder, self.split = encoder(path), split
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, found: PreTokens, hashes: np.ndarray, examples: np.ndarray) -> None:
        plain = found.plain(examples)
        ids, lengths = self.encoder.encode(found.texts(examples), plain)
        order = np.argsort(~plain, kind="stable")
        starts = np.empty(len(order), np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.lengths = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.starts, starts), (self.lengths, lengths)))
        self.ids = np.append(self.ids, ids)

    def look_up(self, column: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """The pre-tokens of a text column, and the place of each in this table."""
        found = self.split(column)
        distinct, examples, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            self.learn(found, distinct[new], examples[new])
        return found, np.searchsorted(self.hashes, distinct)[which]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column joined, and where each row begins in them (rows + 1 entries); null texts have none."""
        found, places = self.look_up(column)
        lengths = self.lengths[places]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[found.first]

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each row."""
        found, places = self.look_up(column)
        return np.diff(np.append(0, np.cumsum(self.lengths[places]))[found.first])


_encoders: dict[str, TextIds] = {}


def text_ids(path: str) -> TextIds:
    """The encoder of this Python worker for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextIds(path)
    return _encoders[path]
