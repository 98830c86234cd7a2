"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

import json
import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from proportia.llm.words import (
    WordSequences,
    as_bytes,
    offsets,
    slices_by_size,
    split_batches,
)

_BATCH_BYTES = 10 << 20
_BYTES_PER_CALL = 4 << 10

# Each task caches the token ids of the first words it sees, up to about this many bytes of words.
_MAX_CACHE_BYTES = 16 << 20


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Map batches of `doc_id` and `text` to `doc_id` and `token_ids` within a task.

    The ids match `Tokenizer.encode` without added special tokens, truncation or padding, with
    `end_id` appended to each document.
    """
    encoder = None
    for batch in split_batches(batches, _BATCH_BYTES):
        encoder = encoder or BatchEncoder(tokenizer_json)
        ids = [
            _append_end_id(chunk, end_id)
            for chunk in encoder.encode(as_bytes(batch["text"])).chunks
        ]
        table = pa.table(
            {"doc_id": batch["doc_id"], "token_ids": pa.chunked_array(ids)}
        )
        yield from table.to_batches()


def _append_end_id(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    list_offsets = token_ids.offsets.to_numpy()
    values = np.insert(token_ids.flatten().to_numpy(), list_offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        list_offsets + np.arange(len(list_offsets), dtype=np.int32), values
    )


class BatchEncoder:
    """Encodes texts in batches, producing the same ids as tokenizing each text individually.

    A plain byte-level tokenizer always starts a new token at a space that precedes a visible
    character, and at punctuation that follows a letter. For such tokenizers, texts are split at
    those boundaries and only uncached words are passed to the library.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _is_plain_byte_level(config)
        if self.by_word:
            # Byte-level vocabularies represent each byte as one character.
            token_sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            token_sizes |= {
                token_id: len(content) for token_id, content in added_tokens.items()
            }
            self.token_bytes = np.array(
                [token_sizes.get(n, 0) for n in range(max(token_sizes) + 1)]
            )
            # Leading bytes that cannot start a whitespace character or an added token.
            self.is_visible = np.zeros(256, bool)
            self.is_visible[
                [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
            ] = True
            self.is_visible[[content[0] for content in added_tokens.values()]] = False
            self.is_letter = np.isin(range(256), list(string.ascii_letters.encode()))
            delimiters = set(f"{string.punctuation}\n".encode()).difference(
                *added_tokens.values()
            )
            self.is_stop = np.isin(range(256), list(delimiters))
            self.known_words = pa.array([], pa.binary())
            self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> pa.ChunkedArray:
        """Return one list of token ids per text."""
        if not self.by_word:
            batches = slices_by_size([len(text) for text in texts], 1 << 20)
            return pa.chunked_array(
                [self._one_by_one(texts[batch]) for batch in batches]
            )
        sequences = WordSequences(texts, self._cuts)
        cache_indices = np.array(
            pc.index_in(sequences.words, self.known_words).fill_null(-1)
        )
        space_prefixes = [b" %c" % byte for byte in np.flatnonzero(self.is_visible)]
        has_space_prefix = pc.is_in(
            pc.binary_slice(sequences.words, 0, 2), pa.array(space_prefixes)
        )
        has_space_prefix = has_space_prefix.to_numpy(zero_copy_only=False)
        prefixed_misses = np.flatnonzero((cache_indices < 0) & has_space_prefix)
        cache_misses = np.concatenate(
            [prefixed_misses, np.flatnonzero((cache_indices < 0) & ~has_space_prefix)]
        )
        new_words = sequences.words.take(cache_misses)
        prefixed_words, other_words = np.split(
            new_words.to_numpy(zero_copy_only=False), [len(prefixed_misses)]
        )
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [
                self.known_ids,
                *self._in_a_row(prefixed_words),
                self._one_by_one(other_words),
            ]
        )
        if self.known_words.nbytes < _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return sequences.spelled(ids.take(cache_indices))

    def _cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        is_word_start = text_bytes == ord(" ")
        byte_values = text_bytes.astype(np.intp)
        is_word_start[-1:] = False
        is_word_start[:-1] &= self.is_visible[byte_values[1:]]
        before_delimiter = np.flatnonzero(self.is_stop[byte_values[1:]])
        is_word_start[
            before_delimiter[self.is_letter[byte_values[before_delimiter]]] + 1
        ] = True
        return is_word_start

    def _ids(self, texts: Iterable[bytes]) -> list[list[int]]:
        strings = [text.decode() for text in texts]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _one_by_one(self, texts: Iterable[bytes]) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.int32()))

    def _in_a_row(self, words: np.ndarray) -> Iterator[pa.ListArray]:
        """Encode words as concatenated strings, then split the ids per word using byte lengths."""
        word_sizes = np.fromiter(map(len, words), np.int64, len(words))
        for batch in slices_by_size(word_sizes, _BYTES_PER_CALL):
            ids = np.array(self._ids([b"".join(words[batch])])[0], np.int32)
            word_offsets = np.searchsorted(
                offsets(self.token_bytes[ids]), offsets(word_sizes[batch])
            )
            yield pa.ListArray.from_arrays(word_offsets.astype(np.int32), ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    )
