"""Detect benchmark items in documents using sliding-window SimHash (Charikar, 2002).

Items are grouped by length, and each group uses a window size slightly below its items' lengths,
so that a truncated item still fills a window. Every window of that size, in both items and
documents, gets a 64-bit SimHash of its words. Multi-index hashing (Norouzi et al., 2012) finds all
fingerprint pairs within a Hamming radius. Each pair yields a candidate position for the whole
item, which is then verified by an exact comparison of weighted shingles.

Verification rejects any candidate that shares no shingle with its item. Words more than an item's
length away from all of its shingles therefore cannot match, and are filtered out up front.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia.llm.corpus import texts, sanitized_text, exclude_documents
from proportia.llm.words import (
    as_bytes,
    hash_texts,
    lookup_word_hashes,
    hash_ngrams,
    offsets,
    split_words,
    slices_by_size,
    run_offsets,
    shingle_set,
    split_batches,
    hash_words,
)
from proportia.operators.joins import Lookup
from proportia.runtime import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"

# Each of a window's 64 bit counts must fit in one byte.
_MAX_WINDOW_WORDS = 255
_WINDOW_GROWTH = 1.25
_WINDOWS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 18
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a benchmark item to a document span of the same length.

    The weighted Jaccard similarity of their sets of `shingle_words`-word shingles must be at least
    `similarity`. An item's shingle has weight 1 / (number of items containing it), which discounts
    templates shared by many items; all other shingles have weight 1. A span is compared if any of
    its windows is within `radius` bits of the item's window at the same offset.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 7

    def window_for(self, item_words: int) -> int:
        """Return the largest geometrically spaced window size that fits the shortest valid match."""
        num_shingles = item_words - self.shingle_words + 1
        min_shingles = math.ceil(
            num_shingles * 2 * self.similarity / (1 + self.similarity)
        )
        sizes = [self.shingle_words]
        while (next_size := math.ceil(sizes[-1] * _WINDOW_GROWTH)) <= _MAX_WINDOW_WORDS:
            sizes.append(next_size)
        return sizes[bisect_right(sizes, min_shingles + self.shingle_words - 1) - 1]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 500_000,
) -> DataFrame:
    """Find the best match of each benchmark item (`item_id`, `text`) in each document containing it.

    Returns `doc_id`, `item_id`, `first_word` (zero-based), `n_words` and `similarity`. Text is
    tokenized with `words.split_words`, so matching ignores case, punctuation and spacing. Items
    with identical words are deduplicated to the smallest id. Null items and items shorter than one
    shingle are indistinguishable from ordinary text and never match. Rows with the same `doc_id`
    share one result. Similarity ties are broken by earliest position, then by longest span.

    The documents are never shuffled. The benchmark is sent to the tasks in partitions of about
    `index_words` words, and the documents are scanned once per partition.
    """
    items, total_words = _prepare_benchmark_items(benchmark, rule.shingle_words)
    num_partitions = max(1, math.ceil(total_words / index_words))
    text_df = texts(docs)
    partition_id = pmod(xxhash64("words"), lit(num_partitions))
    scans = (
        _scan_for_leaks(text_df, items.where(partition_id == i), rule)
        for i in range(num_partitions)
    )
    sort_key = struct("similarity", -col("first_word"), "n_words")
    best = max_by(struct("*"), sort_key).alias("best")
    return (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("best.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, and null-id rows, which cannot be verified."""
    return exclude_documents(
        docs.where("doc_id IS NOT NULL"), find_leaks(docs, benchmark, rule)
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated benchmark items and their total word count.

    Each item has normalized text (`plain`), word hashes (`words`) and the shingles it shares with
    other items (`common`).
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = [
                b" ".join(split_words(text)) for text in as_bytes(batch["text"])
            ]
            words = [hash_words(text.split()) for text in normalized]
            hashes = {
                "words": words,
                "shingles": [shingle_set(w, shingle_words) for w in words],
            }
            hash_cols = {
                name: pa.array(
                    [row.view(np.int64) for row in rows], pa.list_(pa.int64())
                )
                for name, rows in hashes.items()
            }
            item_cols = {
                "item_id": batch["item_id"],
                "plain": pa.array(normalized, pa.string()),
            }
            yield pa.record_batch(item_cols | hash_cols)

    schema = "item_id bigint, plain string, words array<bigint>, shingles array<bigint>"
    distinct_items = (
        benchmark.select(col("item_id").cast("bigint"), sanitized_text())
        .mapInArrow(hash_items, schema)
        .where(F.size("words") >= shingle_words)
        .groupBy(xxhash64("words").alias("item"), "plain", "words", "shingles")
        .agg(F.min("item_id").alias("item_id"))
    )
    items, metrics = materialize_with_metrics(
        distinct_items, words=F.sum(F.size("words"))
    )
    shingles = items.select("item", explode("shingles").alias("shingle"))
    common = Lookup(shingles.groupBy("shingle").count().where("count > 1")).join(
        shingles, ["shingle"]
    )
    common = common.groupBy("item").agg(
        collect_list(array("shingle", "count")).alias("common")
    )
    weighted = items.join(common, "item", "left").select(
        "item_id", "plain", "words", "common"
    )
    return materialize(weighted), metrics["words"] or 0


def _scan_for_leaks(text_df: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    index = _BenchmarkIndex(items.collect(), rule)
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 20):
            doc_ids = batch["doc_id"].to_pylist()
            matches = [
                (doc_ids[row], *rest)
                for row, *rest in index.find(as_bytes(batch["text"]))
            ]
            if matches:
                yield pa.record_batch(list(zip(*matches, strict=True)), schema=schema)

    return materialize(text_df.mapInArrow(find_matches, _MATCHES_SCHEMA))


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums for each of the 64 bits of the word hashes, packed eight per uint64.

    Counts overflow into adjacent bytes, but this cancels in differences over fewer than 256 words.
    """
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    return prefix_sums


def window_simhashes(prefix_sums: np.ndarray, size: int) -> np.ndarray:
    """Return the SimHash (bitwise majority of word hashes) of every window of `size` words."""
    bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint8)
    return np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all stored 64-bit fingerprints within `radius` bits of a query.

    Two such fingerprints differ by at most radius // 4 bits in at least one of their four 16-bit
    blocks, so each fingerprint is indexed, per block, under all values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            self.tables.append((sizes > 0, offsets(sizes).astype(np.int32), postings))

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, stored fingerprint indices) for pairs within the radius.

        Each pair is yielded at least once, and at most once per block.
        """
        blocks = queries.view(np.uint16).reshape(-1, _BLOCKS).T
        for block, (is_occupied, bucket_offsets, postings) in zip(
            blocks, self.tables, strict=True
        ):
            candidates = np.flatnonzero(is_occupied[block])
            starts = bucket_offsets[block[candidates]]
            sizes = bucket_offsets[1:][block[candidates]] - starts
            for batch in slices_by_size(sizes, _PAIRS_PER_BATCH):
                pair_offsets = offsets(sizes[batch])
                shift = np.repeat(starts[batch] - pair_offsets[:-1], sizes[batch])
                stored_idx = postings[np.arange(pair_offsets[-1]) + shift]
                query_idx = np.repeat(candidates[batch], sizes[batch])
                in_radius = (
                    np.bitwise_count(queries[query_idx] ^ self.fingerprints[stored_idx])
                    <= self.radius
                )
                if in_radius.any():
                    yield query_idx[in_radius], stored_idx[in_radius]


class _BenchmarkIndex:
    """One partition of the benchmark, indexed by window size."""

    def __init__(self, items: Sequence[tuple], rule: LeakRule):
        self.rule, self.items = rule, []
        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        vocabulary = set()
        for item_idx, (item_id, text, words, common) in enumerate(items):
            vocabulary.update(text.encode().split())
            hashes = np.array(words, np.int64).view(np.uint64)
            item_shingles = set(self._shingles(hashes).tolist())
            self.items.append((item_id, len(hashes), item_shingles, dict(common or ())))
            size = rule.window_for(len(hashes))
            fingerprints[size].append(
                window_simhashes(cumulative_bit_counts(hashes), size)
            )
            origins[size] += [
                (item_idx, offset) for offset in range(len(hashes) - size + 1)
            ]
        self.origins = {
            size: np.array(positions) for size, positions in origins.items()
        }
        self.longest = max((length for _, length, _, _ in self.items), default=0)
        self.indexes = {
            size: HammingIndex(np.concatenate(arrays), rule.radius)
            for size, arrays in fingerprints.items()
        }
        self.vocabulary = pa.array(sorted(vocabulary), pa.string())
        self.vocabulary_hashes = pa.array(hash_words(as_bytes(self.vocabulary)))
        # The search margin around a shingle is the length of the longest item containing it.
        by_length = sorted(self.items, key=lambda item: item[1])
        margins = {
            shingle: length
            for _, length, item_shingles, _ in by_length
            for shingle in item_shingles
        }
        self.shingles = pa.array(list(margins), pa.int64())
        self.reaches = np.array(list(margins.values()), np.int32)

    def find(self, documents: list[bytes]) -> Iterator[tuple]:
        """Yield (row, item id, first word, length, similarity) for each item's best match per row."""
        passages, sources = self._passages(documents)
        if not passages:
            return
        hashes, passage_offsets = hash_texts(passages)
        shingles = self._shingles(hashes)
        bounds = passage_offsets.tolist()
        best = {}
        for passage_idx, item_idx, item_start in self._proposals(
            hashes, passage_offsets
        ):
            _, length, item_shingles, item_counts = self.items[item_idx]
            start = max(item_start, bounds[passage_idx])
            end = min(item_start + length, bounds[passage_idx + 1])
            span_shingles = set(
                shingles[start : end - self.rule.shingle_words + 1].tolist()
            )
            if item_shingles.isdisjoint(span_shingles):
                continue
            intersection = math.fsum(
                1 / item_counts.get(s, 1) for s in item_shingles & span_shingles
            )
            union = math.fsum(
                1 / item_counts.get(s, 1) for s in item_shingles | span_shingles
            )
            if intersection >= self.rule.similarity * union:
                row, passage_start = sources[passage_idx]
                sort_key = (
                    -intersection / union,
                    passage_start + start - bounds[passage_idx],
                    start - end,
                )
                best[row, item_idx] = min(sort_key, best.get((row, item_idx), sort_key))
        for (row, item_idx), (similarity, start, length) in best.items():
            yield row, self.items[item_idx][0], start, -length, -similarity

    def _passages(
        self, documents: list[bytes]
    ) -> tuple[list[bytes], list[tuple[int, int]]]:
        """Return the passages that may contain an item, and the row and word offset of each."""
        passages, sources = [], []
        for row, spans in self._spans_in_reach(documents).items():
            words = split_words(documents[row])
            passages += [b" ".join(words[start:end]) for start, end in spans]
            sources += [(row, start) for start, _ in spans]
        return passages, sources

    def _spans_in_reach(
        self, documents: list[bytes]
    ) -> dict[int, list[tuple[int, int]]]:
        """Map rows to disjoint word spans covering all candidates that share an item's shingle."""
        hashes, doc_offsets = lookup_word_hashes(
            documents, self.vocabulary, self.vocabulary_hashes
        )
        shingle_idx = pc.index_in(self._shingles(hashes), self.shingles)
        hits = np.flatnonzero(shingle_idx.is_valid())
        margins = self.reaches[shingle_idx.drop_null().to_numpy()]
        rows = np.searchsorted(doc_offsets, hits, "right") - 1
        starts = np.sort(np.maximum(hits - margins, doc_offsets[rows]))
        ends = np.sort(np.minimum(hits + margins, doc_offsets[rows + 1]))
        # Merge overlapping spans: a new span starts only after all earlier ones have ended.
        group_starts = np.flatnonzero(starts >= np.append(0, ends)[:-1])
        spans = defaultdict(list)
        for lo, hi in pairwise([*group_starts, len(hits)]):
            row = int(rows[lo])
            start = starts[lo] - doc_offsets[row]
            end = ends[hi - 1] - doc_offsets[row]
            spans[row].append((int(start), int(end)))
        return spans

    def _shingles(self, hashes: np.ndarray) -> np.ndarray:
        return hash_ngrams(hashes, self.rule.shingle_words).view(np.int64)

    def _proposals(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (passage index, item index, item start) candidates from windows within the radius.

        Many window pairs produce the same candidate, especially in repetitive text. Candidates are
        deduplicated in batches of bounded size.
        """
        candidates = set()
        shape = (len(bounds), len(self.items), self.longest + _WINDOWS_PER_BATCH)
        for batch_start, size, window_idx, stored_idx in self._near_windows(hashes):
            rows = np.searchsorted(bounds, batch_start + window_idx, "right") - 1
            item_idx, item_offsets = self.origins[size][stored_idx].T
            keys = np.ravel_multi_index(
                (rows, item_idx, self.longest + window_idx - item_offsets), shape
            )
            keys = np.sort(keys[batch_start + window_idx + size <= bounds[rows + 1]])
            rows, item_idx, starts = np.unravel_index(
                keys[run_offsets(keys)[:-1]], shape
            )
            starts = starts + batch_start - self.longest
            candidates.update(
                zip(rows.tolist(), item_idx.tolist(), starts.tolist(), strict=True)
            )
            if len(candidates) > _PAIRS_PER_BATCH:
                yield from candidates
                candidates.clear()
        yield from candidates

    def _near_windows(self, hashes: np.ndarray) -> Iterator[tuple]:
        """Yield (batch start, window size, window indices, stored indices) for matching windows."""
        for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
            prefix_sums = cumulative_bit_counts(
                hashes[start : start + _WINDOWS_PER_BATCH + _MAX_WINDOW_WORDS]
            )
            for size, index in self.indexes.items():
                for window_idx, stored_idx in index.near(
                    window_simhashes(prefix_sums, size)[:_WINDOWS_PER_BATCH]
                ):
                    yield start, size, window_idx, stored_idx
