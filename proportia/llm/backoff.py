"""Stupid-backoff language-model scoring (Brants et al., 2007) using joins on hashed n-grams.

Documents are exploded into n-grams of every order, which are counted, joined back and summed:

1. Each block of documents pre-aggregates its n-gram counts and hash-partitions them into buckets.
2. Each bucket aggregates its rows into one partition of the count table and joins it to the
   n-grams queried by the blocks being scored. The counts are shuffled back to those blocks.
3. Each block applies backoff to every word and sums the log scores per document.

Everything a block sends to a bucket is packed into one row at six bytes per n-gram, since one row
per n-gram would shuffle about ten times the corpus size. Even the most frequent n-gram adds only
one entry per block to its bucket, which limits skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, try_divide

from proportia.llm.corpus import block_count, pack_blocks, unpack_block, task_count
from proportia.llm.words import (
    split_bytes,
    hash_texts,
    hash_ngrams,
    offsets,
    run_offsets,
)

# Additional hash bytes that identify an n-gram within its bucket. Regardless of corpus size, a
# bucket holds about as many n-grams as a block has words (a million by default), so about one
# lookup in a million is a hash collision.
_NGRAM_HASH_BYTES = 5
_MIN_BUCKETS = 512

# Counts below this threshold are stored in one byte; the rest overflow into `large_counts`.
_LARGE_COUNT_THRESHOLD = 255
_COUNTS_SCHEMA = "counts binary, large_counts array<bigint>"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each row using n-gram counts from `corpus`, or by default from all other rows.

    A word scores count(n-gram) / count(its first n - 1 words) for the longest observed n-gram
    ending at that word, times `discount` for each longer unseen n-gram. A unigram scores
    (count + 1) / (total words + 1). Text is tokenized as in `words.split_words`, and n-grams never
    cross document boundaries.

    Returns `doc_id`, `n_words`, `n_unseen` (out-of-vocabulary words), `n_backed_off` (discounted
    words), `log_score` (sum of natural logs) and `perplexity` (null if there are no words). Null
    and duplicate ids pass through, and duplicate rows contribute to each other's counts.

    Each task needs about 30 times `block_bytes` of memory. Packing is efficient as long as the
    words per block far outnumber the blocks, so above a terabyte use the largest blocks that fit.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order is at least 1, and discount is above 0 and at most 1")
    leave_one_out = corpus is None
    sources = [docs] if leave_one_out else [docs, corpus]
    block_counts = [block_count(source, block_bytes) for source in sources]
    num_buckets = max(_MIN_BUCKETS, order * max(block_counts))

    def explode(block: pa.Table) -> pa.Table:
        return _BlockNgrams(block, order, num_buckets).exploded()

    def score(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _BlockNgrams(block, order, num_buckets).scored(
            ngram_counts, discount, leave_one_out
        )

    block_dfs = [
        pack_blocks(source, num_blocks)
        for source, num_blocks in zip(sources, block_counts, strict=True)
    ]
    ngram_dfs = [
        block_df.groupBy("block")
        .applyInArrow(
            explode, f"bucket int, asker int, size int, grams binary, {_COUNTS_SCHEMA}"
        )
        .repartitionById(task_count(max(block_counts)), "bucket")
        for block_df in block_dfs
    ]
    queries_df = ngram_dfs[0].toDF(*(f"asked_{name}" for name in ngram_dfs[0].columns))
    counts_df = (
        ngram_dfs[-1]
        .groupBy("bucket")
        .cogroup(queries_df.groupBy("asked_bucket"))
        .applyInArrow(
            _count_and_join, f"bucket int, asker int, size int, {_COUNTS_SCHEMA}"
        )
        .repartitionById(task_count(block_counts[0]), "asker")
    )
    schema = "doc_id bigint, n_words bigint, n_unseen bigint, n_backed_off bigint, log_score double"
    cogrouped = block_dfs[0].groupBy("block").cogroup(counts_df.groupBy("asker"))
    scores_df = cogrouped.applyInArrow(score, schema)
    return scores_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _count_and_join(counted: pa.Table, asked: pa.Table) -> pa.Table:
    """Aggregate one bucket's partial counts and left-join the queried n-grams to the totals."""
    partial_counts = pa.table(
        {
            "gram": _unpack_ngram_hashes(counted["grams"]),
            "count": _unpack_counts(counted),
        }
    )
    totals = partial_counts.group_by("gram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    match_indices = pc.index_in(
        _unpack_ngram_hashes(asked["asked_grams"]), totals["gram"].combine_chunks()
    )
    matched_counts = (
        totals["count_sum"].combine_chunks().take(match_indices).fill_null(0).to_numpy()
    )
    row_offsets = offsets(pc.binary_length(asked["asked_counts"]).to_numpy())
    key_columns = {name: asked[f"asked_{name}"] for name in ("bucket", "asker", "size")}
    return pa.table(key_columns | _pack_counts(matched_counts, row_offsets))


class _BlockNgrams:
    """The n-grams of one block, in a deterministic order each time the block is unpacked."""

    def __init__(self, block: pa.Table, order: int, num_buckets: int):
        self.number = block["block"][0].as_py()
        self.order = order
        self.buckets = num_buckets
        self.rows, texts = unpack_block(block)
        self.hashes, doc_offsets = hash_texts(texts)
        self.lengths = np.diff(doc_offsets)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.lengths)
        self.place = (np.arange(len(self.hashes)) - doc_offsets[self.owner]).astype(
            np.int32
        )

    def _ngrams(
        self,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (size, end mask, n-gram codes, hash per code, bucket per code) for each size.

        The mask marks the words at which an n-gram ends. The n-gram of size 0 ends at every word,
        so its count is the total word count.
        """
        for size in range(self.order + 1):
            end_mask = self.place >= size - 1
            hashes = np.zeros_like(self.hashes)
            if size:
                hashes = hash_ngrams(self.hashes, size)[end_mask[size - 1 :]]
            codes, unique_hashes = _factorize(hashes)
            bucket_ids = (
                unique_hashes >> np.uint64(8 * _NGRAM_HASH_BYTES)
            ) % np.uint64(self.buckets)
            bucket_ids = bucket_ids.astype(np.min_scalar_type(self.buckets))
            sort_order = np.argsort(bucket_ids, kind="stable")
            new_codes = np.empty(len(unique_hashes), np.int32)
            new_codes[sort_order] = np.arange(len(unique_hashes))
            yield size, end_mask, new_codes[codes], unique_hashes[
                sort_order
            ], bucket_ids[sort_order]

    def exploded(self) -> pa.Table:
        """Return the distinct n-grams and their counts, packed into one row per size and bucket."""
        tables = []
        for size, _, codes, hashes, bucket_ids in self._ngrams():
            row_offsets = run_offsets(bucket_ids)
            low_bytes = (
                hashes.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_NGRAM_HASH_BYTES]
            )
            key_columns = {
                "bucket": bucket_ids[row_offsets[:-1]].astype(np.int32),
                "asker": np.full(len(row_offsets) - 1, self.number, np.int32),
                "size": np.full(len(row_offsets) - 1, size, np.int32),
                "grams": split_bytes(
                    low_bytes.ravel(), row_offsets * _NGRAM_HASH_BYTES
                ),
            }
            tables.append(
                pa.table(key_columns | _pack_counts(np.bincount(codes), row_offsets))
            )
        return pa.concat_tables(tables)

    def scored(
        self, ngram_counts: pa.Table, discount: float, leave_one_out: bool
    ) -> pa.Table:
        """Score the block's documents, iterating from unigrams up to the highest order.

        An observed n-gram replaces the lower-order score, and an unseen one discounts it.
        """
        ngram_counts = ngram_counts.sort_by("bucket")
        log_score = np.zeros(len(self.hashes))
        backed_off = np.zeros(len(self.hashes), bool)
        counts = unseen = None
        for size, end_mask, codes, _, _ in self._ngrams():
            context_counts = counts
            counts = np.zeros(len(self.hashes))
            counts[end_mask] = _unpack_counts(
                ngram_counts.filter(pc.equal(ngram_counts["size"], size))
            )[codes]
            if leave_one_out:
                doc_codes, _ = _factorize(
                    codes.astype(np.int64) * len(self.lengths) + self.owner[end_mask]
                )
                counts[end_mask] -= np.bincount(doc_codes)[doc_codes]
            if size == 1:
                log_score = np.log((counts + 1) / (context_counts + 1))
                unseen = counts == 0
            elif size > 1:
                hits = np.flatnonzero(counts)
                miss_mask = end_mask & (counts == 0)
                log_score[hits] = np.log(
                    counts[hits] / np.maximum(context_counts[hits - 1], counts[hits])
                )
                log_score[miss_mask] += math.log(discount)
                backed_off |= miss_mask

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(self.owner, values, len(self.lengths)).astype(dtype)

        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.lengths,
                "n_unseen": sum_by_document(unseen, np.int64),
                "n_backed_off": sum_by_document(backed_off, np.int64),
                "log_score": sum_by_document(log_score, np.float64),
            }
        )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` as (codes, unique values), in order of first occurrence."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _pack_counts(counts: np.ndarray, row_offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    large_offsets = np.searchsorted(large_indices, row_offsets).astype(np.int32)
    return {
        "counts": split_bytes(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), row_offsets
        ),
        "large_counts": pa.ListArray.from_arrays(large_offsets, counts[large_indices]),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).astype(
        np.int64
    )
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        table["large_counts"]
    ).to_numpy()
    return counts


def _unpack_ngram_hashes(column: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        -1, _NGRAM_HASH_BYTES
    )
    return np.pad(packed, [(0, 0), (0, 8 - _NGRAM_HASH_BYTES)]).view("<u8").ravel()
