"""Tokenize documents and split long ones into pieces that fit the maximum sequence length."""

import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from pacegate.llm.batches import flatten_strings, concat_ranges, split_batches_by_size
from pacegate.llm.rows import select_texts
from pacegate.llm.tasks import Batches, map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

BATCH_BYTES = 3 << 20
MAX_KNOWN_WORDS = 450_000
WORDS_PER_CALL = 200


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 split offsets: text boundaries and spaces or newlines known not to follow whitespace."""
    candidates = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    maybe_multibyte_space = (data[candidates - 2] == 0xC2) | np.isin(
        data[candidates - 3], [0xE1, 0xE2, 0xE3]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[(data[candidates - 1] > 0x20) & ~maybe_multibyte_space]] = (
        True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, which encodes each word with its leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            all("!" <= char <= "~" for char in token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in added_tokens
        )
    )


class Encoder:
    """Batch encoder that matches the tokenizer's output exactly, without adding special tokens.

    If tokens never span word boundaries, each distinct word is encoded once and cached, which is
    several times faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_spaces(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            encoded = self._one_by_one(batch)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, text_offsets = flatten_strings(batch)
        word_offsets = _find_word_boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        encoded = self._remembered(
            pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _remembered(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > MAX_KNOWN_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._new_words(dict_encoded.dictionary[n_cached:])]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _new_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode uncached words, batching those whose only whitespace is a leading space or newline."""
        is_batchable = pc.match_substring_regex(words, r"^[ \n][^\pZ\pC]+$").to_numpy(
            zero_copy_only=False
        )
        encoded = [
            self._strung(words.filter(is_batchable)),
            self._one_by_one(words.filter(~is_batchable)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_batchable, kind="stable"))
        )

    def _strung(self, words: pa.Array) -> pa.LargeListArray:
        data, word_offsets = flatten_strings(words)
        chunk_offsets = [*word_offsets[:-1:WORDS_PER_CALL], len(data)]
        chunks = [
            data[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
        ]
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _one_by_one(self, strings: pa.Array) -> pa.LargeListArray:
        return pa.array(
            map(self._ids_of, strings.to_pylist()), pa.large_list(pa.uint32())
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_into_pieces(
    doc_ids: np.ndarray,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it so that only the first piece can be short."""
    terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (doc_lengths - (piece_counts - 1) * max_length).repeat(
        piece_counts
    ) + piece_indices * max_length
    lengths = np.minimum(ends, max_length)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths) * terminated_ids.itemsize])
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(terminated_ids)]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    return pa.record_batch(
        [
            doc_ids.repeat(piece_counts),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            packed_ids,
        ],
        names=["doc_id", "piece", "start", "length", "ids"],
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_length`` tokens.

    Only documents over the limit are split, and the first piece holds the remainder. Returns
    doc_id, the ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` packed as
    little-endian uint32. The tokenizer is a ``tokenizers`` file that is only needed on the driver
    and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Document
    ids are handled by ``deduplicate_by_id``, extra columns are ignored, and empty input returns no rows.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            token_ids, doc_offsets = _get_encoder(definition.value).encode(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["doc_id"].to_numpy(), token_ids, doc_offsets, max_length, end_id
            )
            pa.default_memory_pool().release_unused()

    sanitized_docs = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_batches(sanitized_docs, encode_batches, PIECE_SCHEMA)
