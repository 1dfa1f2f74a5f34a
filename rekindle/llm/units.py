"""Flat byte and word array representations of text batches, for vectorised processing within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def slices(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return consecutive slices of whole texts, about ``chunk_bytes`` each, to limit task memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class RangeHasher:
    """Computes the polynomial hash of any range of a sequence of symbol hashes in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(
            np.full(len(symbols) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the rolling hash of each window of ``length`` symbols, indexed by start position."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[:-length]


class ByteSequences:
    """Texts as a flat byte array, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def hashes(self, unit_slice: slice = slice(None)) -> np.ndarray:
        return mix64(np.arange(1, 257, dtype=np.uint64)).take(self.data[unit_slice])

    def symbols(self) -> np.ndarray:
        """Return an integer code per unit; two codes are equal if and only if their units are."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the original text for each range of units."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def without(self, spans: "Spans") -> pa.Array:
        """Return each text with ``spans`` removed."""
        return binary_array(
            self.data[spans.outside()],
            self.bounds - lengths_to_offsets(spans.covered()),
        )


class WordSequences:
    """Texts as a flat array of words (maximal runs of non-separator bytes). The methods mirror ``ByteSequences``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.bytes = ByteSequences(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(
            self.bytes.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(self._inside) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.bytes.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.bytes.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.bytes.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self, unit_slice: slice = slice(None)) -> np.ndarray:
        starts = self.starts[unit_slice]
        ends = self.ends[unit_slice]
        if not len(starts):
            return np.empty(0, np.uint64)
        data = np.concatenate(
            [self.bytes.data[starts[0] : ends[-1]], np.zeros(8, np.uint8)]
        )
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts, lengths = starts - starts[0], ends - starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = np.arange(len(starts))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lane = (
                uint64_view[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh64_intdigest(
                data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
            )
        return hashes

    def symbols(self) -> np.ndarray:
        return self.values().dictionary_encode().indices.to_numpy() + 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.bytes.excerpts(self.starts[starts], self.ends[ends - 1])

    def without(self, spans: "Spans") -> pa.Array:
        """Remove the words in ``spans`` from each text and join the rest with single spaces."""
        words = list_array(
            self.values().filter(spans.outside()),
            self.bounds - lengths_to_offsets(spans.covered()),
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))


class Spans:
    """Non-empty unit ranges, each within one text. Overlapping or adjacent ranges in the same text are merged."""

    def __init__(self, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_idx = find_run_indices(bounds, starts)
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        self.bounds = bounds
        self.text = text_idx[is_first]
        self.starts = starts[is_first]
        self.ends = max_ends[np.roll(is_first, -1)]

    def covered(self) -> np.ndarray:
        """Count the units covered by spans in each text."""
        return np.bincount(
            self.text, self.ends - self.starts, len(self.bounds) - 1
        ).astype(np.int64)

    def outside(self) -> np.ndarray:
        """Return a boolean mask of the units not covered by any span."""
        edges = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), self.bounds[-1:]]
        )
        return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))

    def by_text(self) -> pa.Array:
        """Return a ``SPANS_SCHEMA`` list per text, with offsets relative to that text and exclusive ends."""
        text_starts = self.bounds[self.text]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        return list_array(
            spans, np.searchsorted(self.text, np.arange(len(self.bounds)))
        )
