"""Word splitting and hashing within a task, plus small array helpers."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
WORD_TRANSLATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_texts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all texts' normalized words, and the per-text offsets."""
    hashes = [hash_words(split_words(text)) for text in texts]
    return np.concatenate(hashes), offsets([len(text_hashes) for text_hashes in hashes])


def lookup_word_hashes(
    texts: Iterable[bytes], vocabulary: pa.StringArray, hashes: pa.UInt64Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_texts`, but look up the precomputed `hashes` of the words in `vocabulary`.

    A lookup is much cheaper than hashing. Out-of-vocabulary words map to 0, and a text without
    words gets a single 0.
    """
    normalized = pa.array(
        [text.translate(WORD_TRANSLATION_TABLE).strip() for text in texts], pa.string()
    )
    words = pc.ascii_split_whitespace(normalized)
    word_hashes = hashes.take(pc.index_in(words.values, vocabulary)).fill_null(0)
    return word_hashes.to_numpy(), words.offsets.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, so that both high and low output bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, or an empty array if there are fewer than `n` words."""
    num_ngrams = max(0, len(hashes) - n + 1)
    ngram_hashes = hashes[:num_ngrams]
    for i in range(1, n):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + hashes[i : i + num_ngrams]
    return mix64(ngram_hashes)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. Fewer than `size` words form one shingle."""
    shingles = np.sort(hash_ngrams(hashes, max(1, min(size, len(hashes)))))
    return shingles[run_offsets(shingles)[:-1]]


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the `offsets` of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return column.cast(pa.binary()).to_pylist()


def split_bytes(data: bytes | np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Split `data` at `byte_offsets` without copying it."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def slices_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Return consecutive row slices, each smaller than `target_size` excluding its last row."""
    starts = offsets(np.asarray(sizes, np.int64) + 1)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_size).tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into about `target_bytes` of text each, to bound a task's working memory."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class WordSequences:
    """Texts as dictionary-encoded word sequences, so that each distinct word is tokenized once.

    `cuts` takes the bytes of a text and returns a boolean mask of the positions where words start.
    """

    def __init__(
        self, texts: Sequence[bytes], cuts: Callable[[np.ndarray], np.ndarray]
    ):
        chunks, self._firsts = [], []
        for batch in slices_by_size([len(text) for text in texts], 1 << 20):
            joined = b"".join(texts[batch])
            text_offsets = offsets([len(text) for text in texts[batch]])
            start_masks = [cuts(np.frombuffer(text, np.uint8)) for text in texts[batch]]
            is_start = np.concatenate([*start_masks, [True]])
            is_start[text_offsets] = True
            word_starts = np.flatnonzero(is_start)
            # End each chunk with an empty sentinel word, since Arrow would drop an empty chunk.
            chunks.append(split_bytes(joined, np.append(word_starts, len(joined))))
            self._firsts.append(np.searchsorted(word_starts, text_offsets))
        self._chunks = pa.chunked_array(chunks, pa.binary()).dictionary_encode().chunks
        self.words: pa.BinaryArray = self._chunks[-1].dictionary

    def spelled(self, word_token_ids: pa.ListArray) -> pa.ChunkedArray:
        """Return the token ids of each text, given the token ids of each entry in `words`."""
        id_chunks = []
        for chunk, first_word_indices in zip(self._chunks, self._firsts, strict=True):
            ids = word_token_ids.take(chunk.indices)
            id_chunks.append(
                pa.ListArray.from_arrays(
                    ids.offsets.take(first_word_indices), ids.values
                )
            )
        return pa.chunked_array(id_chunks)
