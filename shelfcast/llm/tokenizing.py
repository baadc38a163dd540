"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
from itertools import batched, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges
from shelfcast.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    split_batches_by_size,
)
from shelfcast.llm.corpus import text_or_empty

TOKEN_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
WORDS_PER_CALL = 200
# UTF-8 lead bytes above 0x20 that can start a whitespace character.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Return one row per chunk with doc_id, piece, start, length and `token_ids` (packed little-endian uint32).

    `eos_token_id` is appended to every document, so null or empty text produces one token. Only documents longer than
    `max_length` are split, with the remainder in the first chunk. Special token strings in the input are encoded as
    plain text. Every row is treated as a document, including duplicates and rows with a null doc_id.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches_by_size(batches):
            encoder = encoder or TextEncoder(broadcast_json.value)
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // max_length)
            doc_idx = lengths_to_run_ids(n_chunks)
            chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
            end = (
                doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_length
            )
            length = np.minimum(end, max_length)
            token_ids = binary_array(
                np.insert(ids, offsets[1:], eos_token_id), lengths_to_offsets(length)
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                end - length,
                length,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


class TextEncoder:
    """Tokenizer wrapper that caches encodings per distinct word when tokens cannot cross word boundaries."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(int)
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~np.isin(data[spaces + 1], UNICODE_SPACE_LEAD_BYTES)]] = (
            is_boundary[text_offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        id_bytes, word_offsets = flatten_bytes(
            self._encode_words(vocabulary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_TYPE.itemsize,
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered.clear()
        uncached = [word for word in words if word not in self._remembered]
        for has_prefix, group in groupby(
            sorted(uncached, key=_has_space_prefix), _has_space_prefix
        ):
            group_words = list(group)
            encoded = (
                self._encode_together(group_words)
                if has_prefix
                else self._encode_each(group_words)
            )
            self._remembered.update(
                zip(group_words, binary_array(*encoded).to_numpy(zero_copy_only=False))
            )
        return pa.array([self._remembered[word] for word in words], pa.binary())

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode words that each start a new token, recovering word offsets from token byte lengths."""
        ids, _ = self._encode_each(
            ["".join(batch) for batch in batched(words, WORDS_PER_CALL)]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            flatten_bytes(pa.array(words))[1],
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_TYPE
        ), lengths_to_offsets([len(ids) for ids in id_lists])


def _has_space_prefix(word: str) -> bool:
    return len(word) > 1 and word[0] == " " and not word[1].isspace()


def _splits_before_words(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which always starts a token at the space before a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
