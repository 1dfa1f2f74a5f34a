"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from rekindle.llm.corpus import get_deduplicated_texts
from rekindle.llm.units import (
    ByteSequences,
    binary_array,
    lengths_to_offsets,
    slices,
    expand_runs,
)

ID_BYTES = 4

_TEXT_BUFFER_BYTES = 48 << 20
_CHUNKS_PER_RUN = 64
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each full text without special tokens, append ``end_id``, and split sequences longer than ``capacity``.

    Only a document's first piece may be shorter than ``capacity``. Returns one row per piece: ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32, as binary).

    Null or empty text produces only ``end_id``. Rows with a null id are dropped, duplicate ids keep the greatest
    text, other columns are ignored, and empty input returns no rows. The tokenizer file is read once on the driver
    and shipped to the executors in the task closure.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark gives each task one core, so the tokenizer must not spawn its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for buffered in _buffer_batches(batches):
            encoder = encoder or CachingEncoder(tokenizer_json)
            for batch, (ids, bounds) in zip(
                buffered, encoder.encode([batch["text"] for batch in buffered])
            ):
                ids_with_eos = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"],
                    ids_with_eos,
                    bounds + np.arange(len(bounds)),
                    capacity,
                )

    texts = get_deduplicated_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids while encoding each distinct word only once.

    A byte-level BPE tokenizer never merges across certain word boundaries, so texts can be split into chunks there.
    Texts are encoded unsplit for any other kind of tokenizer, or when they contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and the text boundary offsets for each batch of texts."""
        if self._token_bytes is None:
            yield from map(self._ask, batches)
            return
        chunks, chunk_offsets = zip(*map(self._chunk, batches))
        dict_array = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        ids_by_chunk = self._encode_chunks(dict_array.dictionary)
        starts = lengths_to_offsets(list(map(len, chunks))).tolist()
        for start, end, text_starts in zip(starts, starts[1:], chunk_offsets):
            encoded = ByteSequences(ids_by_chunk.take(dict_array.indices[start:end]))
            yield encoded.data.view("<u4"), encoded.bounds[text_starts] // ID_BYTES

    def _chunk(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before words and after runs of ASCII letters. Return the chunks and each text's first chunk index."""
        flat = ByteSequences(texts)
        is_letter = (flat.data | 32) - 97 < 26
        is_split = _is_word_boundary(flat.data)
        is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (flat.data[1:] < 128)
        for token in self._added:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_split[flat.bounds[text_idx] : flat.bounds[text_idx + 1]] = False
        is_split[flat.bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return binary_array(flat.data, split_offsets).cast(
            pa.binary()
        ), np.searchsorted(split_offsets, flat.bounds)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk.

        Chunks that start at a word boundary are concatenated into runs for encoding, then separated by byte length.
        """
        flat = ByteSequences(chunks)
        continues_run = _is_word_boundary(flat.data)[flat.bounds[:-1]] & (
            np.diff(flat.bounds) > 1
        )
        continues_run[::_CHUNKS_PER_RUN] = False
        runs = binary_array(flat.data, flat.bounds[np.append(~continues_run, True)])
        ids, _ = self._ask(runs.cast(pa.large_string()))
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flat.bounds
        )
        return binary_array(ids.view(np.uint8), ID_BYTES * bounds)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.empty(0, "<u4")]
        for batch_slice in slices(texts, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            encoded += [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer small batches until there is enough text for most words to be duplicates."""
    buffered, buffered_bytes = [], 0
    for sub_batch in (
        batch[batch_slice] for batch in batches for batch_slice in slices(batch["text"])
    ):
        buffered = [*buffered, sub_batch]
        buffered_bytes = buffered_bytes + sub_batch.nbytes
        if buffered_bytes >= _TEXT_BUFFER_BYTES:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces followed by non-whitespace."""
    is_non_whitespace = (data > 32) & ~np.isin(
        data, np.array(_WHITESPACE_LEAD_BYTES, np.uint8), kind="sort"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 32) & is_non_whitespace[1:]
    return is_boundary


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits only on the standard regex and its tokens reproduce the input byte for byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(bounds)
    piece_counts = -(-token_counts // capacity)
    doc_idx, piece_idx = expand_runs(piece_counts)
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    piece_tokens = binary_array(
        ids.view(np.uint8), ID_BYTES * np.append(bounds[doc_idx] + starts, len(ids))
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        ends - starts,
        piece_tokens.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
