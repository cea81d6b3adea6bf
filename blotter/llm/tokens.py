"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

The public tokenizers split a text before white space, and between a letter or
digit and a following punctuation mark, before they merge characters. So
encoding the pieces between those splits gives the ids of the whole text.
Pieces repeat, which makes this several times faster than encoding every text
afresh. Texts are cut and put together again a column at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Classes of single bytes, and the characters beyond ASCII with Unicode's White_Space property.
SPACE, MARK, WORD = 1, 2, 4
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces remembered by one worker; at about 150 bytes each.
REMEMBERED = 1_500_000
#: Bytes of text encoded at once.
PART_BYTES = 8 << 20


class TokenEncoder:
    """Encodes texts to unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.pieces = _byte_classes(spec)
        self.widths = _id_widths(spec)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.first, self.counts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, four little-endian bytes each."""
        out = []
        for lengths, ids in self.encode_column(pa.array(texts, pa.string())):
            data, ends = ids.tobytes(), np.cumsum(lengths) * 4
            out += [data[end - 4 * length: end] for length, end in zip(lengths.tolist(), ends.tolist())]
        return out

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of consecutive texts (null: empty): how many ids each has, and all their ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PART_BYTES, "right")) - 1)
            if self.pieces is None:
                yield self._encode_alone(texts[first:last].to_pylist())
            else:
                yield self._encode_part(data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
            first = last

    def _encode_part(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._piece_starts(data, bounds)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        numbers = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        counts = self.counts.take(numbers)
        ends = np.zeros(len(counts) + 1, np.int32)
        np.cumsum(counts, out=ends[1:])
        at = np.repeat(self.first.take(numbers) - ends[:-1], counts)
        at += np.arange(len(at), dtype=np.int32)
        ids = self.ids.take(at)
        return np.diff(ends[np.searchsorted(starts, bounds)]), ids

    def _piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kinds = self.pieces[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kinds[1:] == SPACE) & (kinds[:-1] != SPACE)) | ((kinds[1:] == MARK) & (kinds[:-1] == WORD))
        unsure = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1  # the character before may be white space too
        before = [data[unsure - back].astype(np.int64) << 8 * (back - 1) for back in (1, 2, 3)]
        wide = [int.from_bytes(space.encode(), "big") for space in WIDE_SPACES]
        cut[unsure[np.isin(before[0] | before[1], wide) | np.isin(sum(before), wide)]] = False
        cut[bounds] = True
        return np.flatnonzero(cut[:-1])

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """Where the pieces stand in ``first`` and ``counts``, after encoding those not met before."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            apart = [self.widths is None or _ends_in_space(piece.decode()) for piece in new]
            for encode, some in ((self._encode_joined, [p for p, alone in zip(new, apart) if not alone]),
                                 (self._encode_apart, [p for p, alone in zip(new, apart) if alone])):
                if some:
                    first, counts, ids = encode(some)
                    self.first = np.append(self.first, (first + len(self.ids)).astype(np.int32))
                    self.counts = np.append(self.counts, counts.astype(np.int32))
                    self.ids = np.append(self.ids, ids)
                    self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode many pieces as one text, and tell their ids apart by the bytes that each id stands for.

        A line break, which has an id of its own, parts a piece without leading white space from the one before.
        """
        parted = [piece if piece[:1].isspace() else b"\n" + piece for piece in pieces]
        texts = [b"".join(parted[at: at + 1000]).decode() for at in range(0, len(parted), 1000)]
        _, ids = self._encode_alone(texts)
        sizes = np.fromiter(map(len, parted), np.int64, len(parted))
        added = sizes - np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(sizes)) + 1
        first = np.append(0, ends[:-1]) + added
        return first, ends - first, ids

    def _encode_apart(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, ids = self._encode_alone([piece.decode() for piece in pieces])
        return np.cumsum(counts) - counts, counts, ids

    def _encode_alone(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for at in range(0, len(texts), 20_000):
            parts += [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts[at: at + 20_000], add_special_tokens=False)]
        return np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts)


def _ends_in_space(piece: str) -> bool:
    """Whether white space in this piece could run together with that of a neighbour."""
    return piece[-1].isspace() or piece[0] > "\x7f" and piece[0].isspace()


def _byte_classes(spec: dict) -> np.ndarray | None:
    """The class of every byte, by which texts are cut, or None if this tokenizer may join text across such cuts."""
    before = spec.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers", [before])
    plain = spec.get("normalizer") is None and [s.get("type") for s in steps] == ["ByteLevel"] \
        and steps[0].get("use_regex", True) and not steps[0].get("add_prefix_space", True)
    split = steps[0].get("type") == "Split" and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "") and steps[0].get("invert")
    if not plain and not split or not all(added["special"] for added in spec.get("added_tokens") or []):
        return None
    characters = map(chr, range(128))
    return np.array([SPACE if c in "\t\n\v\f\r " else WORD if c.isalnum() else MARK if c.isprintable() else 0 for c in characters]
                    + [0] * 128, np.uint8)


def _id_widths(spec: dict) -> np.ndarray | None:
    """How many bytes of text each id stands for, or None if the ids may stand for changed text."""
    from tokenizers.pre_tokenizers import ByteLevel

    model = spec["model"]
    vocabulary = model["vocab"]
    changed = spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" \
        or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    if changed or not set(ByteLevel.alphabet()) <= set(vocabulary):
        return None
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))
    return widths


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for the vocabulary file at ``path``."""
    return TokenEncoder(path)
