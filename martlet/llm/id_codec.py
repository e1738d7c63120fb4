"""A context-mixing range coder for token ids.

A block of ids is cut into equally long lanes that are coded side by side,
one id of every lane per step, so each step is a few numpy operations.  All
lanes share one adaptive model that starts empty with every block:

* order 2 and order 1: the id last seen after the same two ids (or one id),
  with a confidence from 0 to 3;
* order 0: id frequencies, refreshed as the block goes on.

The three predictions are mixed with weights that adapt to how often each was
right at the present confidences, and the mixture drives a 64-bit range coder.
A block can be decoded alone; a checksum guards its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEADER = struct.Struct("<4sIIII")  # mark, ids, lanes, vocabulary size, crc32 of the ids
_MARK = b"MIX1"
_MOST_LANES = 4096
_LEAST_STEPS = 64  # a lane should be long enough for the model to learn
_CONTEXT_BITS = 18
_TOTAL_BITS = 30  # of a mixture: id slots times weights
_REFRESH = 64  # steps between refreshes of the id frequencies, once warmed up
_WORD = np.uint64(32)
_LOW_RANGE = np.uint64(1 << 32)


class _Mixture:
    """The shared model: predictions of order 0 to 2 and their mixing weights.

    What follows a context is kept as ``id * 4 + confidence``.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.slot_bits = max(18, int(vocabulary).bit_length() + 2)
        self.weight_bits = _TOTAL_BITS - self.slot_bits
        if self.weight_bits < 6:
            raise ValueError("the vocabulary is too large for this coder")
        self.after1 = np.zeros(vocabulary, np.int32)
        self.after2 = np.zeros(1 << _CONTEXT_BITS, np.int32)
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        # How often order 2, order 1 and order 0 explained an id, by confidence.
        self.right = np.tile(np.array([1.0, 1.0, 2.0]), (16, 1))
        self.seen = np.zeros(vocabulary, np.int64)
        self.refresh(np.zeros(0, np.int64))

    def refresh(self, ids: np.ndarray) -> None:
        """Take ``ids`` into the order-0 frequencies."""
        self.seen += np.bincount(ids, minlength=self.vocabulary)
        spare = (1 << self.slot_bits) - self.vocabulary
        width = 1 + self.seen * spare // max(1, int(self.seen.sum()))
        self.width = width.astype(np.int32)
        self.start = (np.cumsum(width) - width).astype(np.int32)
        self.id_at = np.repeat(np.arange(self.vocabulary, dtype=np.int32), width)

    def predict(self) -> None:
        mixed = self.before * np.int32(40503) ^ self.last * np.int32(97787)
        self.context = mixed & np.int32((1 << _CONTEXT_BITS) - 1)
        self.state2, self.state1 = self.after2.take(self.context), self.after1.take(self.last)
        self.guess2, self.guess1 = self.state2 >> 2, self.state1 >> 2
        self.case = (self.state2 & 3) * 4 + (self.state1 & 3)
        share = self.right[:, :2] / self.right.sum(axis=1, keepdims=True)
        weights = (share * ((1 << self.weight_bits) - 3)).astype(np.int32) + 1
        one, two = weights[:, 1], weights[:, 0]
        self.end2 = (two << self.slot_bits).take(self.case)
        self.end1 = (two + one << self.slot_bits).take(self.case)
        self.weight0 = ((1 << self.weight_bits) - two - one).take(self.case)

    def interval(self, ids: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the mixture."""
        start = self.end1 + self.weight0 * self.start.take(ids)
        width = self.weight0 * self.width.take(ids)
        known = np.flatnonzero(order < 2)
        end2, second = self.end2[known], order[known] == 0
        start[known] = np.where(second, 0, end2)
        width[known] = np.where(second, end2, self.end1[known] - end2)
        return start.astype(np.uint64), width.astype(np.uint64)

    def explained(self, ids: np.ndarray) -> np.ndarray:
        """0, 1 or 2: the first of order 2, order 1 and order 0 that gives the id."""
        return np.where(ids == self.guess2, 0, 2 - (ids == self.guess1))

    def look_up(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids whose parts of the mixture hold the positions, and their orders."""
        order = (position >= self.end2).astype(np.int32) + (position >= self.end1)
        slot = np.clip((position - self.end1) // self.weight0, 0, len(self.id_at) - 1)
        ids = self.id_at.take(slot)
        known = np.flatnonzero(order < 2)
        ids[known] = np.where(order[known] == 0, self.guess2[known], self.guess1[known])
        return ids, order

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        self.right += np.bincount(self.case * 3 + order, minlength=48).reshape(16, 3)
        new = ids << 2
        for state, guess, after, at in ((self.state2, self.guess2, self.after2, self.context),
                                        (self.state1, self.guess1, self.after1, self.last)):
            trust = state & 3
            after[at] = np.where(guess == ids, state + (trust < 3), np.where(trust > 1, state - 1, new))
        self.before, self.last = self.last, ids

    def due(self, step: int) -> bool:
        return step % _REFRESH == 0 or step < _REFRESH and step & (step - 1) == 0


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code a block of ids, each at least 0 and below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    lanes = int(np.clip(len(ids) // _LEAST_STEPS, 1, _MOST_LANES))
    steps = -(-len(ids) // lanes)
    head = _HEADER.pack(_MARK, len(ids), lanes, vocabulary, zlib.crc32(ids.tobytes()))
    if not steps:
        return head
    table = np.zeros(lanes * steps, np.int32)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)

    model = _Mixture(vocabulary, lanes)
    shift = np.uint64(_TOTAL_BITS)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    fresh = 0
    for step in range(steps):
        now = table[step]
        model.predict()
        order = model.explained(now)
        start, width = model.interval(now, order)
        unit = span >> shift
        moved = low + unit * start
        for lane in np.flatnonzero(moved < low):  # a carry runs into words already written
            at = used[lane] - 1
            while words[lane, at] == 0xFFFFFFFF:
                words[lane, at] = 0
                at -= 1
            words[lane, at] += 1
        low, span = moved, unit * width
        full = np.flatnonzero(span < _LOW_RANGE)
        words[full, used[full]] = low[full] >> _WORD
        used[full] += 1
        low[full] <<= _WORD
        span[full] <<= _WORD
        model.learn(now, order)
        if model.due(step):
            model.refresh(table[fresh:step + 1].ravel())
            fresh = step + 1
    every = np.arange(lanes)
    words[every, used] = low >> _WORD
    words[every, used + 1] = low & np.uint64(0xFFFFFFFF)
    used += 2
    kept = words[np.arange(steps + 2) < used[:, None]]
    return head + used.astype("<u4").tobytes() + kept.astype("<u4").tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a coded block; a damaged block raises ``ValueError``."""
    mark, count, lanes, vocabulary, checksum = _HEADER.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of coded token ids")
    steps = -(-count // lanes)
    table = np.zeros((steps, lanes), np.int32)
    if steps:
        used = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + 4 * lanes).astype(np.uint64)
        if int(used.sum()) != len(words):
            raise ValueError("a block of coded token ids is cut short")
        at = np.cumsum(used) - used
        code = words[at] << _WORD | words[at + 1]
        at += 2
        model = _Mixture(vocabulary, lanes)
        shift = np.uint64(_TOTAL_BITS)
        most = np.uint64((1 << _TOTAL_BITS) - 1)
        span = np.full(lanes, 2 ** 64 - 1, np.uint64)
        fresh = 0
        for step in range(steps):
            model.predict()
            unit = span >> shift
            now, order = model.look_up(np.minimum(code // unit, most).astype(np.int32))
            start, width = model.interval(now, order)
            code -= unit * start
            span = unit * width
            full = np.flatnonzero(span < _LOW_RANGE)
            code[full] = code[full] << _WORD | words[np.minimum(at[full], len(words) - 1)]
            at[full] += 1
            span[full] <<= _WORD
            table[step] = now
            model.learn(now, order)
            if model.due(step):
                model.refresh(table[fresh:step + 1].ravel())
                fresh = step + 1
    ids = np.ascontiguousarray(table.T).ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("a block of coded token ids fails its checksum")
    return ids
