"""Adaptive context-mixing range coder for token ids.

A sequence of ids is cut into blocks. Each block starts with a fresh model and
carries a checksum, so blocks can be decoded alone. All blocks of a sequence
are coded side by side: step t codes the t-th id of every block, with NumPy
arrays holding one entry per block.

The model of a block mixes three predictions of the next id:

* order 2: the id that last followed this pair of ids,
* order 1: the id that last followed this single id,
* order 0: adaptive frequencies of ranges of ids (small ids, which vocabularies
  give to frequent tokens, have narrow ranges).

The shares of the two context predictions follow how often predictions of the
same confidence have been right so far. Shares and frequencies split the coder's
interval; the part belonging to the id that occurs becomes the next interval.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
MAX_ID = 65_535

_HEADER = "<4sI"  # magic, number of blocks
_BLOCK = np.dtype([("ids", "<u4"), ("words", "<u4"), ("crc32", "<u4")])
_MAGIC = b"TIDS"

_SLOTS = 512  # contexts remembered for each order in a block
_MIX = 10  # bits of the split among the three predictions
_FREQ = 12  # bits of order-0 frequencies
_TOP, _LEAST = np.uint64(1 << 48), np.uint64(1 << 32)  # the interval stays at least _LEAST wide

# Order-0 ranges: (first id, bits of width, how many).
_SHIFTS = np.repeat([5, 6, 8, 10], [16, 8, 12, 60]).astype(np.int64)
_STARTS = np.concatenate([[0], np.cumsum(1 << _SHIFTS)[:-1]])
_RANGES = len(_SHIFTS)
_RANGE_OF = np.repeat(np.arange(_RANGES, dtype=np.uint8), 1 << _SHIFTS)
# Where a block's frequencies drift when range b occurs: all room but one unit each goes to b.
_DRIFT = np.where(np.arange(_RANGES + 1) <= np.arange(_RANGES)[:, None], 0, (1 << _FREQ) - _RANGES) + np.arange(_RANGES + 1)
_DRIFT = _DRIFT.astype(np.int16)


class _Model:
    """The adaptive state of all blocks."""

    def __init__(self, blocks: int):
        even = np.arange(_RANGES + 1) * ((1 << _FREQ) // _RANGES)
        even[-1] = 1 << _FREQ
        self.frequencies = np.tile(even.astype(np.int16), (blocks, 1))
        # Predicted id << 2 | confidence, for each order.
        self.after_one = np.zeros(blocks * _SLOTS, np.int32)
        self.after_two = np.zeros(blocks * _SLOTS, np.int32)
        # How often, in 1/1024, predictions of each confidence are right.
        self.right_one = np.full(blocks * 4, 200, np.int32)
        self.right_two = np.full(blocks * 4, 400, np.int32)
        self.base, self.base4 = np.arange(blocks) * _SLOTS, np.arange(blocks) * 4
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, ...]:
        """Predictions of order 2 and 1, and their shares of the interval, for the first n blocks."""
        last = self.last[:n]
        self.slot_one = self.base[:n] + (last & (_SLOTS - 1))
        self.slot_two = self.base[:n] + ((last * 40_503 + self.before[:n] * 2_531 >> 3) & (_SLOTS - 1))
        self.entry_one, self.entry_two = self.after_one[self.slot_one], self.after_two[self.slot_two]
        self.trust_one = self.base4[:n] + (self.entry_one & 3)
        self.trust_two = self.base4[:n] + (self.entry_two & 3)
        share_two = self.right_two[self.trust_two]
        share_one = ((1 << _MIX) - share_two) * self.right_one[self.trust_one] >> _MIX
        return self.entry_two >> 2, self.entry_one >> 2, share_two, np.maximum(share_one, 1)

    def update(self, n: int, ids: np.ndarray) -> None:
        for table, slot, entry, right, trust in (
            (self.after_two, self.slot_two, self.entry_two, self.right_two, self.trust_two),
            (self.after_one, self.slot_one, self.entry_one, self.right_one, self.trust_one),
        ):
            hit, confidence = entry >> 2 == ids, entry & 3
            table[slot] = np.where(hit, entry + (confidence < 3), np.where(confidence == 0, ids << 2, entry - 1))
            rate = right[trust]
            right[trust] = np.clip(rate + ((hit * np.int32(1 << _MIX)) - rate >> 4), 8, 960)
        frequencies = self.frequencies[:n]
        change = _DRIFT[_RANGE_OF[ids]]
        change -= frequencies
        change >>= 5
        frequencies += change
        self.before[:n] = self.last[:n]
        self.last[:n] = ids



def _renormalise(low: np.ndarray, width: np.ndarray):
    """Yield the blocks that must shift 16 bits, until all intervals are wide enough."""
    while True:
        settled = (low ^ (low + width)) < _TOP
        narrow = ~settled & (width < _LEAST)
        rows = np.flatnonzero(settled | narrow)
        if not len(rows):
            return
        cut = np.flatnonzero(narrow)
        width[cut] = (~low[cut] + np.uint64(1)) & (_LEAST - np.uint64(1))
        yield rows
        low[rows] <<= np.uint64(16)
        width[rows] <<= np.uint64(16)


def encode(ids: np.ndarray) -> bytes:
    """Code ids (0 to ``MAX_ID``) as self-contained bytes; no ids give a header alone."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    blocks = -(-len(ids) // BLOCK_IDS)
    table = np.zeros(blocks, _BLOCK)
    table["ids"] = BLOCK_IDS
    if blocks:
        table["ids"][-1] = len(ids) - BLOCK_IDS * (blocks - 1)
    table["crc32"] = [zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].astype("<u4").tobytes()) for i in range(blocks)]
    steps = np.zeros(blocks * BLOCK_IDS, np.int32)
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK_IDS).T)

    model = _Model(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out = np.zeros((blocks, BLOCK_IDS + 16), "<u2")
    filled = np.zeros(blocks, np.int64)

    def emit(low: np.ndarray, width: np.ndarray) -> None:
        nonlocal out
        for rows in _renormalise(low, width):
            at = filled[rows]
            if at.max() >= out.shape[1]:
                out = np.concatenate([out, np.zeros_like(out)], axis=1)
            out[rows, at] = low[rows] >> np.uint64(48)
            filled[rows] = at + 1

    for t in range(int(table["ids"].max(initial=0))):
        n = blocks if t < table["ids"][-1] else blocks - 1
        now, lows, widths = steps[t, :n], low[:n], width[:n]
        two, one, share_two, share_one = model.predict(n)
        is_two = two == now
        is_one = (one == now) & ~is_two
        start = np.where(is_two, 0, np.where(is_one, share_two, share_two + share_one))
        size = np.where(is_two, share_two, np.where(is_one, share_one, (1 << _MIX) - share_two - share_one))
        unit = widths >> np.uint64(_MIX)
        lows += unit * start.astype(np.uint64)
        widths[:] = unit * size.astype(np.uint64)
        rows = np.flatnonzero(~(is_two | is_one))
        if len(rows):
            value = now[rows]
            ranges = _RANGE_OF[value]
            first = model.frequencies[rows, ranges].astype(np.int64)
            unit = width[rows] >> np.uint64(_FREQ)
            begin = low[rows] + unit * first.astype(np.uint64)
            unit = unit * (model.frequencies[rows, ranges + 1] - first).astype(np.uint64) >> _SHIFTS[ranges].astype(np.uint64)
            low[rows] = begin + unit * (value - _STARTS[ranges]).astype(np.uint64)
            width[rows] = unit
        model.update(n, now)
        emit(lows, widths)
    for _ in range(4):  # the rest of each interval's lower end
        if blocks:
            if filled.max() >= out.shape[1]:
                out = np.concatenate([out, np.zeros_like(out)], axis=1)
            out[np.arange(blocks), filled] = low >> np.uint64(48)
            filled += 1
            low <<= np.uint64(16)
    table["words"] = filled
    return b"".join([struct.pack(_HEADER, _MAGIC, blocks), table.tobytes(), *(out[i, :k].tobytes() for i, k in enumerate(filled))])


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` coded; damaged data is an error."""
    magic, blocks = struct.unpack_from(_HEADER, data)
    if magic != _MAGIC:
        raise ValueError("not coded token ids")
    table = np.frombuffer(data, _BLOCK, blocks, struct.calcsize(_HEADER))
    words = np.frombuffer(data, "<u2", -1, struct.calcsize(_HEADER) + table.nbytes).astype(np.uint64)
    words = np.append(words, np.zeros(8, np.uint64))
    at = np.concatenate([[0], np.cumsum(table["words"], dtype=np.int64)[:-1]]) if blocks else np.zeros(0, np.int64)
    code = np.zeros(blocks, np.uint64)
    for _ in range(4):
        code = code << np.uint64(16) | words[at]
        at += 1
    model = _Model(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    steps = np.zeros((BLOCK_IDS, blocks), np.int32)
    for t in range(int(table["ids"].max(initial=0))):
        n = blocks if t < table["ids"][-1] else blocks - 1
        lows, widths = low[:n], width[:n]
        two, one, share_two, share_one = model.predict(n)
        unit = widths >> np.uint64(_MIX)
        place = np.minimum((code[:n] - lows) // unit, np.uint64((1 << _MIX) - 1)).astype(np.int64)
        is_two = place < share_two
        is_one = ~is_two & (place < share_two + share_one)
        start = np.where(is_two, 0, np.where(is_one, share_two, share_two + share_one))
        size = np.where(is_two, share_two, np.where(is_one, share_one, (1 << _MIX) - share_two - share_one))
        lows += unit * start.astype(np.uint64)
        widths[:] = unit * size.astype(np.uint64)
        now = np.where(is_two, two, one)
        rows = np.flatnonzero(~(is_two | is_one))
        if len(rows):
            unit = width[rows] >> np.uint64(_FREQ)
            place = np.minimum((code[rows] - low[rows]) // unit, np.uint64((1 << _FREQ) - 1)).astype(np.int16)
            frequencies = model.frequencies[rows]
            ranges = (frequencies <= place[:, None]).sum(axis=1) - 1
            each = np.arange(len(rows))
            first = frequencies[each, ranges].astype(np.int64)
            begin = low[rows] + unit * first.astype(np.uint64)
            unit = unit * (frequencies[each, ranges + 1] - first).astype(np.uint64) >> _SHIFTS[ranges].astype(np.uint64)
            inside = np.minimum((code[rows] - begin) // unit, ((1 << _SHIFTS[ranges]) - 1).astype(np.uint64))
            low[rows] = begin + unit * inside
            width[rows] = unit
            now[rows] = _STARTS[ranges] + inside.astype(np.int64)
        model.update(n, now)
        steps[t, :n] = now
        for rows in _renormalise(lows, widths):
            code[rows] = code[rows] << np.uint64(16) | words[np.minimum(at[rows], len(words) - 1)]
            at[rows] += 1
    ids = steps.T.reshape(-1)[: int(table["ids"].sum())].astype("<u4")
    for i, crc in enumerate(table["crc32"]):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].tobytes()) != crc:
            raise ValueError(f"block {i} of the coded ids is damaged")
    return ids
