"""Token ids of whole texts, with repeated pieces encoded once per Python worker.

A tokenizer splits a text before it merges characters, and never merges across
a split. Texts are therefore cut where every byte-pair tokenizer of this kind
splits (in front of white space, around a line break, between a letter and a
punctuation mark), pieces seen before are looked up by a 64-bit hash, and only
new ones go to the tokenizer. Most words of a text are repeats, so this is
several times faster than encoding everything, with the same ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tessera.llm.wordscan import spans_hash, text_bytes


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


_SPACE = _table((0x09, 0x0D), (0x20, 0x20))
_GRAPHIC = _table((0x21, 0x7E))
_LETTER = _table((0x41, 0x5A), (0x61, 0x7A))
_STOP = _table(*((ord(c), ord(c)) for c in ".,;:!?"))
_TAIL = _table((0x80, 0xBF))
#: First bytes of two-byte characters; none of these is white space.
_PAIR = _table((0xC3, 0xDF))
#: Bytes that never merge with a digit beside them: letters, common marks, white space, Latin, Greek and Cyrillic.
_NO_DIGIT = _LETTER | _STOP | _SPACE | _TAIL | _table((0xC3, 0xCB), (0xCE, 0xD1))
_MARK = "7"
_PIECE_BASE = 0xA24BAED4963EE407
_ENCODERS: dict[tuple[str, int], "Encoder"] = {}


def cut_points(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where pieces start: the texts' own starts and every safe cut inside them."""
    space = _SPACE[data]
    solid = _GRAPHIC[data]
    solid[1:] |= _TAIL[data[1:]] & _PAIR[data[:-1]]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (space[1:] & solid[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    # A single line break stands alone between two characters that are not white space.
    cut[2:-1] |= (data[1:-1] == 0x0A) & solid[:-2] & _GRAPHIC[data[2:]]
    cut[begin] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a tokenizer file, remembering up to ``keep`` distinct pieces."""

    def __init__(self, path: str, keep: int = 2_400_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        self.slots = np.zeros(1 << 16, dtype=np.uint64)
        self.piece = np.zeros(1 << 16, dtype=np.int32)
        self.ids = np.zeros(1 << 18, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each piece, or -1 for a new one."""
        mask = np.uint64(len(self.slots) - 1)
        out = np.full(len(hashes), -1, dtype=np.int64)
        left = np.arange(len(hashes))
        slot = hashes & mask
        while len(left):
            there = self.slots[slot]
            hit = there == hashes[left]
            out[left[hit]] = self.piece[slot[hit]]
            more = ~hit & (there != 0)
            left, slot = left[more], (slot[more] + np.uint64(1)) & mask
        return out

    def _store(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        mask = np.uint64(len(self.slots) - 1)
        slot = hashes & mask
        while len(hashes):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = hashes[free]
            mine = free & (self.slots[slot] == hashes)
            self.piece[slot[mine]] = numbers[mine]
            hashes, numbers, slot = hashes[~mine], numbers[~mine], (slot[~mine] + np.uint64(1)) & mask

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces end to end and their numbers.

        A call costs more than a short piece, so pieces are encoded many at a
        time with a digit after each: it never merges with the characters
        around it, so it shows where a piece ends. Pieces that hold digits or
        rarer characters, or end in white space, go alone.
        """
        odd = np.concatenate(([0], np.cumsum(~_NO_DIGIT[data], dtype=np.int32)))
        alone = (odd[ends] > odd[starts]) | _SPACE[data[ends - 1]]
        raw = data.tobytes()
        pieces = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist())]
        joined = np.flatnonzero(~alone).tolist()
        texts = [_MARK.join([pieces[i] for i in joined[k : k + 200]]) + _MARK for k in range(0, len(joined), 200)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, dtype=np.uint32) for e in self._batch(texts))])
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(joined):
            raise ValueError("this tokenizer merges digits with other characters")
        single = [e.ids for e in self._batch([pieces[i] for i in np.flatnonzero(alone)])]
        lengths = np.empty(len(pieces), dtype=np.int64)
        lengths[~alone] = np.diff(marks, prepend=-1) - 1
        lengths[alone] = [len(x) for x in single]
        out = np.empty(int(lengths.sum()), dtype=np.uint32)
        is_alone = np.repeat(alone, lengths)
        out[~is_alone] = ids[ids != self.mark]
        out[is_alone] = [i for x in single for i in x]
        return out, lengths

    def _batch(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        ids, lengths = self._encode_pieces(data, starts, ends)
        used, total = int(self.ends[self.known]), self.known + len(starts)
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(ids), len(self.ids)), dtype=np.uint32)))
        if total + 1 > len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros(max(len(starts), len(self.ends)), dtype=np.int64)))
        if 5 * total > 3 * len(self.slots):
            held = self.slots != 0
            old, numbers = self.slots[held], self.piece[held]
            size = max(2 * len(self.slots), 1 << (5 * total // 3).bit_length())
            self.slots, self.piece = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int32)
            self._store(old, numbers)
        self.ids[used : used + len(ids)] = ids
        self.ends[self.known + 1 : total + 1] = used + np.cumsum(lengths)
        self._store(hashes, np.arange(self.known, total, dtype=np.int32))
        self.known = total

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each text, and the number of ids of each."""
        if self.known > self.keep:
            self._forget()
        data, begin = text_bytes(texts)
        starts = cut_points(data, begin)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = np.maximum(spans_hash(data, starts, ends, _PIECE_BASE), np.uint64(1))
        which = self._find(hashes)
        new = np.flatnonzero(which < 0)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            self._learn(data, starts[new[first]], ends[new[first]], distinct)
            which[new] = self._find(hashes[new])
        from_ids = self.ends[which]
        lengths = self.ends[which + 1] - from_ids
        text_of_piece = np.searchsorted(begin, starts, side="right") - 1
        sizes = np.bincount(text_of_piece, weights=lengths, minlength=len(texts)).astype(np.int64) + 1
        before = np.cumsum(lengths) - lengths
        out = np.full(int(sizes.sum()), end_id, dtype=np.uint32)
        step = np.arange(int(lengths.sum()))
        out[step + np.repeat(text_of_piece, lengths)] = self.ids[step + np.repeat(from_ids - before, lengths)]
        return out, sizes


def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file, kept between tasks."""
    key = (path, os.getpid())
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(path)
    return _ENCODERS[key]


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per text: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32) * 4
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
