"""An adaptive context-mixing range coder for token ids, run over many blocks at once."""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids of one block, and blocks coded side by side; these bound the memory of a task.
BLOCK_IDS = 1_024
LANES = 4_096
#: Per block: number of ids, their CRC-32, the number of ids that the model can code, and the blocks that share it.
HEADER = struct.Struct("<IIII")
#: Contexts of order 2 and of order 1 that the model tells apart.
SECOND_BITS, FIRST_BITS = 20, 16
#: Mixture chances are shares of 2**16, order-0 frequencies of 2**20 or, with large vocabularies, more.
CHANCE_BITS, SHARE_BITS = 16, 20
#: Order 0 is renewed whenever the steps have doubled, and after so many at the latest.
RENEW_STEPS = 128
U = np.uint64
#: Bits of a written word, and the least size of a range.
WORD, SHORT = U(32), U(1 << 32)


class _Model:
    """Predictions of order 0 to 2 for the next id of every block, learned from all blocks coded side by side.

    Order 2 and order 1 remember for each context which id followed last, and how
    often in a row.  Both confidences select an adaptive mixture that says how
    likely order 2 is right, order 1 is right, or neither; then order 0 codes the
    id by how often it was needed so far.
    """

    def __init__(self, lanes: int, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.share_bits = max(SHARE_BITS, vocabulary.bit_length() + 1)
        # Per context: four times the id that followed, plus how many times in a row (0 to 3).
        self.second, self.first = np.zeros(1 << SECOND_BITS, np.int32), np.zeros(1 << FIRST_BITS, np.int32)
        self.at2, self.at1, self.previous = (np.zeros(lanes, np.int64) for _ in range(3))
        # Per state of both confidences: how often order 2, order 1 or neither was right; the fourth column stays empty.
        self.outcomes = np.tile(np.array([1, 1, 2, 0]), (32, 1))
        self.counts, self.needed = np.zeros(vocabulary, np.int64), [np.zeros(0, np.int64)]
        self.step, self.due = 0, 1
        self.renew()

    def renew(self) -> None:
        """Mixture chances and order-0 shares from the counts so far; every outcome and every id keeps one share."""
        seen = self.outcomes[:, :3]
        chances = seen * ((1 << CHANCE_BITS) - 3) // seen.sum(axis=1, keepdims=True) + 1
        chances[:, 2] = (1 << CHANCE_BITS) - chances[:, 0] - chances[:, 1]
        self.chances, self.chances_below = np.zeros(128, U), np.zeros(128, U)
        self.chances.reshape(32, 4)[:, :3] = chances
        self.chances_below.reshape(32, 4)[:, 1:] = np.cumsum(chances, axis=1)

        self.counts += np.bincount(np.concatenate(self.needed), minlength=self.vocabulary)
        self.needed = [np.zeros(0, np.int64)]
        total = 1 << self.share_bits
        shares = self.counts * (total - self.vocabulary) // max(int(self.counts.sum()), 1) + 1
        shares[np.argmax(shares)] += total - shares.sum()
        self.shares, self.shares_below = shares.astype(U), (np.cumsum(shares) - shares).astype(U)
        self.owners = None

    def owner(self, share: np.ndarray) -> np.ndarray:
        """The ids that own these order-0 shares."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.shares.astype(np.int64))
        return self.owners[share]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 ids, and where the chances of each block's state begin."""
        two, one = self.second[self.at2], self.first[self.at1]
        self.sure2, self.sure1 = two & 3, one & 3
        two >>= 2
        one >>= 2
        return two, one, (self.sure2 * 32 + self.sure1 * 8 + (two == one) * np.int32(4)).astype(np.int64)

    def learn(self, ids: np.ndarray, place: np.ndarray, right2: np.ndarray, right1: np.ndarray, needed: np.ndarray) -> None:
        """Move every prediction towards the ids that came; ``place`` is the state and outcome of each."""
        packed = ids << 2
        self.second[self.at2] = packed + np.minimum(self.sure2 + 1, 3) * right2
        self.first[self.at1] = packed + np.minimum(self.sure1 + 1, 3) * right1
        self.outcomes += np.bincount(place, minlength=128).reshape(32, 4)
        before, self.previous = self.previous, ids.astype(np.int64)
        self.at2 = (before * 60493 + self.previous * 2592193 >> 4) & ((1 << SECOND_BITS) - 1)
        self.at1 = self.previous & ((1 << FIRST_BITS) - 1)
        self.needed.append(needed)
        self.step += 1
        if self.step == self.due:
            self.due += min(self.due, RENEW_STEPS)
            self.renew()


def _encode_lanes(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code the columns of ``ids`` (steps x lanes)."""
    steps, lanes = ids.shape
    model = _Model(lanes, vocabulary)
    low, span = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
    words, at = np.zeros((lanes, 2 * steps + 1), "<u4"), np.zeros(lanes, np.int64)

    def carry(lane: np.ndarray) -> None:
        """Add one to what these lanes have written."""
        place = at[lane] - 1
        while len(lane):
            words[lane, place] += np.uint32(1)
            full = words[lane, place] == 0
            lane, place = lane[full], place[full] - 1

    def settle(lane: np.ndarray) -> None:
        """Write a word of each of these lanes, whose ranges have become short."""
        words[lane, at[lane]] = low[lane] >> WORD
        at[lane] += 1
        low[lane] <<= WORD
        span[lane] <<= WORD

    for own in ids:
        two, one, state = model.predict()
        right2, right1 = two == own, one == own
        place = state + ~right2 * (2 - right1.view(np.int8))
        span >>= U(CHANCE_BITS)
        below = span * model.chances_below[place]
        low += below
        span *= model.chances[place]
        carry((low < below).nonzero()[0])
        settle((span < SHORT).nonzero()[0])
        rare = (~(right2 | right1)).nonzero()[0]
        needed = own[rare]
        part = span[rare] >> U(model.share_bits)
        below = part * model.shares_below[needed]
        moved, part = low[rare] + below, part * model.shares[needed]
        low[rare], span[rare] = moved, part
        carry(rare[moved < below])
        settle(rare[part < SHORT])
        model.learn(own, place, right2, right1, needed)
    # The highest word that any code inside the range can begin with; zeros follow it.
    low += SHORT - U(1)
    carry((low < SHORT - U(1)).nonzero()[0])
    settle(np.arange(lanes))
    return [own[:n].tobytes() for own, n in zip(words, at.tolist())]


def _decode_lanes(payloads: list[bytes], steps: int, vocabulary: int) -> np.ndarray:
    """The ids of blocks that were coded side by side (lanes x steps)."""
    lanes, longest = len(payloads), max(map(len, payloads)) // 4 + 2
    model = _Model(lanes, vocabulary)
    words = np.frombuffer(b"".join(p.ljust(4 * longest, b"\0") for p in payloads), "<u4")
    at = np.arange(lanes) * longest + 2
    # Where the written code lies inside the range.
    code, span = words[at - 2].astype(U) << WORD | words[at - 1], np.full(lanes, (1 << 64) - 1, U)

    def refill(lane: np.ndarray) -> None:
        """Read a word of each of these lanes, whose ranges have become short."""
        code[lane] = code[lane] << WORD | words.take(at[lane], mode="clip")
        at[lane] += 1
        span[lane] <<= WORD

    ids = np.zeros((steps, lanes), np.int32)
    for own in ids:
        two, one, state = model.predict()
        span >>= U(CHANCE_BITS)
        after2 = code >= span * model.chances_below[state + 1]
        after1 = code >= span * model.chances_below[state + 2]
        place = state + after2 + after1
        code -= span * model.chances_below[place]
        span *= model.chances[place]
        refill((span < SHORT).nonzero()[0])
        own[:] = two + (one - two) * after2
        rare = after1.nonzero()[0]
        part = span[rare] >> U(model.share_bits)
        needed = model.owner(np.minimum(code[rare] // part, U((1 << model.share_bits) - 1)).astype(np.int64))
        code[rare] -= part * model.shares_below[needed]
        part *= model.shares[needed]
        span[rare] = part
        refill(rare[part < SHORT])
        own[rare] = needed
        model.learn(own, place, two == own, one == own, needed)
    return np.ascontiguousarray(ids.T)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Cut ids into blocks of equal size (the last may miss some); up to ``LANES`` neighbours share a model and are read together."""
    if not len(ids):
        return []
    count = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // count)
    padded = np.zeros(count * steps, np.int32)
    padded[: len(ids)] = ids
    blocks = []
    for first in range(0, count, LANES):
        part = padded[first * steps : (first + LANES) * steps].reshape(-1, steps)
        vocabulary = int(part.max()) + 1
        for lane, payload in enumerate(_encode_lanes(np.ascontiguousarray(part.T), vocabulary), first):
            own = ids[lane * steps : (lane + 1) * steps].astype("<u4")
            blocks.append(HEADER.pack(len(own), zlib.crc32(own.tobytes()), vocabulary, len(part)) + payload)
    return blocks


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of all blocks of one or more calls of ``encode_blocks``; damaged or missing blocks are refused."""
    out, first = [], 0
    while first < len(blocks):
        _, _, vocabulary, lanes = HEADER.unpack_from(blocks[first])
        together = blocks[first : first + lanes]
        heads = [HEADER.unpack_from(b) for b in together]
        if len(together) < lanes or any(h[2:] != (vocabulary, lanes) for h in heads):
            raise ValueError(f"blocks {first} to {first + lanes - 1} are incomplete")
        ids = _decode_lanes([b[HEADER.size :] for b in together], max(h[0] for h in heads), vocabulary).astype("<u4")
        for lane, (n, crc, _, _) in enumerate(heads):
            if zlib.crc32(ids[lane, :n].tobytes()) != crc:
                raise ValueError(f"block {first + lane}, or one coded with it, is damaged: its checksum differs")
            out.append(ids[lane, :n])
        first += lanes
    return np.concatenate(out) if out else np.zeros(0, "<u4")
