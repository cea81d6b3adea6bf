"""Compression of token ids by context mixing and arithmetic coding.

Ids are cut into blocks that are coded independently. Every id is predicted in
three ways: by the last id seen in its block after the same two ids (order 2),
after the same single id (order 1), and by the frequencies of ids in the group
(order 0). How far the first two are trusted depends on how often they were
right before. The mixed predictions split the range of an arithmetic coder.
All state is integer, so every machine decodes alike.

The blocks of a group advance in step: one numpy operation handles the next
id of each block. A group's frequencies are counted once and stored with it.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
GROUP_BLOCKS = 2048
U = np.uint64
LARGEST = (1 << 21) - 1
TOTAL_BITS = 28          # the coder's range is split into 2**28 parts
TRUST_BITS = 16          # of which the guesses take multiples of 2**12
SLOTS = 1024             # contexts remembered per block and order
ROWS = 64                # ids of each block whose parts of the range are looked up at once
WORD, WORD_MASK = U(32), U((1 << 32) - 1)


class _Guesses:
    """What every block in a group expects next, in flat arrays indexed by block and context.

    An entry is four times the place of an id in the group's list, plus how often it was confirmed, up to 3.
    """

    def __init__(self, blocks: int):
        self.base = np.arange(blocks) * SLOTS
        self.after_one = np.zeros(blocks * SLOTS, np.int32)
        self.after_two = np.zeros(blocks * SLOTS, np.int32)
        self.last = self.before = np.zeros(blocks, np.int32)

    def look(self) -> np.ndarray:
        """Set both guesses; returns how far they are confirmed, as one number below 16."""
        self.at_one = (self.last >> 4 & SLOTS - 1) + self.base
        self.at_two = ((self.last ^ self.before >> 3) >> 4 & SLOTS - 1) + self.base
        self.entry_one, self.entry_two = self.after_one.take(self.at_one), self.after_two.take(self.at_two)
        self.one, self.two = self.entry_one >> 2, self.entry_two >> 2
        return (self.entry_one & 3) << 2 | self.entry_two & 3

    def learn(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the ids that came; returns where the guesses of order 1 and 2 were right."""
        right_one, right_two = places == self.one, places == self.two
        fresh = places << 2
        self.after_one[self.at_one] = np.where(right_one, np.minimum(self.entry_one + 1, self.entry_one | 3), fresh)
        self.after_two[self.at_two] = np.where(right_two, np.minimum(self.entry_two + 1, self.entry_two | 3), fresh)
        self.before, self.last = self.last, places * 40503
        return right_one, right_two


class _Ranges:
    """Which part of the coder's range each guess and each id of a group takes."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, trust: np.ndarray):
        self.ids, self.sizes, self.trust = ids, sizes, trust
        self.bits = _slot_bits(len(ids))
        self.size = sizes.astype(U)
        self.first = (np.cumsum(sizes) - sizes).astype(U)
        ends = np.cumsum(trust.reshape(2, 16).astype(np.int64), axis=0) << TOTAL_BITS - TRUST_BITS
        self.end_two, self.end_one = ends.astype(U)
        self.unit = ((1 << TOTAL_BITS) - ends[1] >> self.bits).astype(U)  # at least 1, so that every id keeps a part

    @classmethod
    def counted(cls, ids: np.ndarray, counts: np.ndarray, seen: np.ndarray, right: np.ndarray) -> _Ranges:
        """From the ids' frequencies, and how often the guesses were made and right at each confirmation."""
        slots = 1 << _slot_bits(len(ids))
        sizes = 1 + counts * (slots - len(ids)) // counts.sum()
        sizes[sizes.argmax()] += slots - sizes.sum()
        most = (1 << TRUST_BITS) - max(64, slots >> TOTAL_BITS - TRUST_BITS) - 2
        return cls(ids, sizes, 1 + right * most // np.maximum(seen, 1))

    def packed(self) -> bytes:
        return zlib.compress(np.concatenate((self.trust.ravel(), np.diff(self.ids, prepend=0), self.sizes)).astype("<u4").tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> _Ranges:
        numbers = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64)
        steps, sizes = numbers[32:].reshape(2, -1)
        return cls(np.cumsum(steps), sizes, numbers[:32])


def _slot_bits(ids: int) -> int:
    return max(12, ids.bit_length() + 2)


def _checksums(grid: np.ndarray, count: int) -> np.ndarray:
    return np.array([zlib.crc32(block[: min(count - k * BLOCK_IDS, BLOCK_IDS)]) for k, block in enumerate(grid)], "<u4")


def _move(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shift blocks with little range left by one word; returns which, and the words that left.

    A range across a word's border is cut there, so that no later carry can change the word.
    """
    moved = np.flatnonzero(width <= WORD_MASK)
    a = low.take(moved)
    low[moved] = a << WORD
    width[moved] = np.minimum(width.take(moved), WORD_MASK - (a & WORD_MASK) + U(1)) << WORD
    return moved, a >> WORD


def encode_group(ids: np.ndarray) -> tuple[np.ndarray, list[bytes], bytes]:
    """Code up to ``BLOCK_IDS * GROUP_BLOCKS`` ids; returns each block's checksum and bytes, and the group's frequencies."""
    if int(ids.max()) > LARGEST:
        raise ValueError(f"ids up to {ids.max()} are too large; the coder takes ids up to {LARGEST}")
    blocks = -(-len(ids) // BLOCK_IDS)
    grid = np.full(blocks * BLOCK_IDS, ids[-1], "<u4")
    grid[: len(ids)] = ids
    grid = grid.reshape(blocks, BLOCK_IDS)
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int32)
    place[present] = np.arange(len(present))
    places = place.take(grid.T[: min(len(ids), BLOCK_IDS)])

    guesses = _Guesses(blocks)
    kinds = np.zeros(places.shape, np.uint8)  # confirmation of the guesses; 16 more if order 1 was right, 32 more if order 2
    for step, row in enumerate(places):
        kinds[step] = guesses.look()
        right_one, right_two = guesses.learn(row)
        kinds[step] += np.where(right_two, np.uint8(32), right_one * np.uint8(16))
    seen = np.bincount(kinds.ravel(), minlength=48).reshape(3, 16)
    ranges = _Ranges.counted(present, counts[present], seen.sum(axis=0), seen[[2, 1]])

    low, width = np.zeros(blocks, U), np.full(blocks, ~U(0), U)
    room = len(places) + 2  # a step moves a block by one word at most
    out, used = np.zeros(blocks * room, "<u4"), np.arange(blocks) * room
    none = np.zeros(16, U)
    guess_start = np.concatenate((ranges.end_one, ranges.end_two, none))
    guess_size = np.concatenate((none, ranges.end_one - ranges.end_two, ranges.end_two))
    unit = np.concatenate((ranges.unit, none, none))
    for top in range(0, len(places), ROWS):
        kind, some = kinds[top: top + ROWS], places[top: top + ROWS]
        units = unit.take(kind)
        starts = guess_start.take(kind) + ranges.first.take(some) * units
        sizes = guess_size.take(kind) + ranges.size.take(some) * units
        for start, size in zip(starts, sizes):
            width >>= U(TOTAL_BITS)
            low += width * start
            width *= size
            moved, words = _move(low, width)
            at = used.take(moved)
            out[at] = words
            used[moved] = at + 1
    for shift in (32, 0):
        out[used] = low >> U(shift) & WORD_MASK
        used += 1
    return _checksums(grid, len(ids)), [out[k * room: end].tobytes() for k, end in enumerate(used.tolist())], ranges.packed()


def decode_group(count: int, frequencies: bytes, sums: np.ndarray, coded: list[bytes]) -> np.ndarray:
    """The ``count`` ids of a group; raises ValueError if a block's checksum differs."""
    blocks = len(coded)
    ranges = _Ranges.unpacked(frequencies)
    holder = np.repeat(np.arange(len(ranges.ids), dtype=np.int32), ranges.sizes)
    data = np.frombuffer(b"".join(coded) + bytes(8), "<u4")
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, blocks)) // 4
    used = np.append(0, ends[:-1])
    code = data[used].astype(U) << WORD | data[used + 1]
    used += 2
    guesses = _Guesses(blocks)
    low, width = np.zeros(blocks, U), np.full(blocks, ~U(0), U)
    grid = np.zeros((BLOCK_IDS, blocks), np.int32)
    last_part, last_slot = U((1 << TOTAL_BITS) - 1), U(len(holder) - 1)
    for step in range(min(count, BLOCK_IDS)):
        kind = guesses.look()
        end_one, unit = ranges.end_one.take(kind), ranges.unit.take(kind)
        width >>= U(TOTAL_BITS)
        part = np.minimum((code - low) // width, last_part)
        slot = np.minimum((part - end_one) // unit, last_slot)  # of no use where a guess was right
        places = holder.take(slot.view(np.int64))
        start, size = end_one + ranges.first.take(places) * unit, ranges.size.take(places) * unit
        guessed = np.flatnonzero(part < end_one)
        if len(guessed):
            end_one, end_two = end_one.take(guessed), ranges.end_two.take(kind.take(guessed))
            by_two = part.take(guessed) < end_two
            places[guessed] = np.where(by_two, guesses.two.take(guessed), guesses.one.take(guessed))
            start[guessed] = np.where(by_two, U(0), end_two)
            size[guessed] = np.where(by_two, end_two, end_one - end_two)
        grid[step] = places
        low += width * start
        width *= size
        moved, _ = _move(low, width)
        at = used.take(moved)
        code[moved] = code.take(moved) << WORD | data.take(at, mode="clip")
        used[moved] = at + 1
        guesses.learn(places)
    ids = ranges.ids.astype("<u4")[np.ascontiguousarray(grid.T)]
    damaged = np.flatnonzero(_checksums(ids, count) != sums)
    if len(damaged):
        raise ValueError(f"block {damaged[0]} is damaged: its checksum differs")
    return ids.reshape(-1)[:count]
