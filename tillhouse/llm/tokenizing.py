"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from codecs import charmap_decode
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import null_to_empty, iter_text_blocks

SEQUENCE_TOKENS = 2048

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_BLOCK_BYTES = 8 << 20
_WORD_CACHE_SIZE = 1_000_000
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SPACE, _MAYBE_SPACE, _LETTER, _PUNCTUATION, _OTHER = range(5)
_BYTES_OF_KIND = {
    _SPACE: string.whitespace.encode(),
    # ASCII separator characters and the UTF-8 lead bytes of non-ASCII whitespace.
    _MAYBE_SPACE: b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3",
    _LETTER: string.ascii_letters.encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_BYTE_KINDS = bytes(
    next((kind for kind, chars in _BYTES_OF_KIND.items() if byte in chars), _OTHER)
    for byte in range(256)
)

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32) for each piece.

    Each document is encoded in full and terminated with ``end_id``; null or empty text yields only ``end_id``.
    Special token strings are encoded as ordinary text. Only documents longer than ``max_tokens`` are split,
    and every piece but the first is full length. Duplicate rows and rows with a null id are processed as
    usual. ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver. It
    defaults to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    )
    df = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return df.mapInArrow(
        partial(
            _tokenize_batches, path.read_text(encoding="utf-8"), max_tokens, end_id
        ),
        _PIECE_SCHEMA,
    )


def _tokenize_batches(
    definition: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        encoder = encoder or _CachingEncoder(definition)
        ids, end_offsets = encoder.encode(block["text"])
        ids = np.insert(ids, end_offsets, end_id).astype("<u4")
        doc_lengths = np.diff(end_offsets, prepend=0) + 1

        n_pieces = -(-doc_lengths // max_tokens)
        doc_idx = np.repeat(np.arange(len(block)), n_pieces)
        piece = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
        stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece) * max_tokens
        start = np.maximum(stop - max_tokens, 0)
        offsets = np.concatenate([[0], np.cumsum(stop - start) * 4]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(piece),
                    [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
                ),
            }
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, definition: str):
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        self._forget()

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self.by_words:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:].astype(np.int64)
        words, word_ends = _split_words(texts)
        if len(self.known_words) > _WORD_CACHE_SIZE:
            self._forget()
        # Put cached words first so their dictionary indices stay stable.
        encoded_words = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        n_cached, self.known_words = len(self.known_words), encoded_words.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(encoded_words.dictionary[n_cached:])]
        )
        ids = self.known_ids.take(encoded_words.indices[n_cached:])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_ends].astype(
            np.int64
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        apply_bpe = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode

        def encode_word(word: str) -> list[int]:
            # The pre-tokenizer never splits a run of letters, so apply the BPE merges directly.
            if word.removeprefix(" ").isalpha():
                return [
                    token.id
                    for token in apply_bpe(
                        charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            return encode(word, add_special_tokens=False).ids

        return pa.array(
            map(encode_word, words.to_pylist()), pa.list_(pa.uint32()), size=len(words)
        )


def _split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words and return them with the cumulative word count at the end of each text.

    Splits fall before the last whitespace character preceding a word, and between a letter and punctuation.
    Byte-level tokenizers always split at these positions, regardless of context.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[: text_offsets[-1]]
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (kinds[:-1] == _SPACE) & (
        kinds[1:] > _MAYBE_SPACE
    )
    is_boundary[1 : len(data)] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    # Do not split at trailing whitespace, since the next byte belongs to a different text.
    is_boundary[np.maximum(text_offsets - 1, 0)] = False
    is_boundary[: text_offsets[0]] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(offsets, text_offsets[1:])
