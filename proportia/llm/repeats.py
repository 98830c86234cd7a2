"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, and each unit is normalized (case folded, whitespace collapsed) and
hashed. For each digest, the first occurrence in the corpus is kept and the others are removed.

A passage pasted into the middle of a line shares no complete line with its source. Passage units
cover this case: they are fixed-length word windows whose start positions are content-defined
(winnowing; Schleimer et al., 2003), and are therefore the same in every copy.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from proportia.functions.columns import ColumnOrName, as_column
from proportia.llm.corpus import deduplicate_by_id, texts, join_doc_results
from proportia.llm.words import run_offsets, split_batches, hash_words

# A unit includes its trailing line breaks, so removing it does not leave a blank line.
_UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"\S.*?(?:\n[^\S\n]*\n|\Z)", re.DOTALL),
}
# All whitespace code points are below the last entry, and higher code points are clipped to it.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class RepeatRule:
    """Configuration for splitting text into deduplication units.

    A `unit` ("line" or "paragraph") needs at least `min_chars` normalized characters, since shorter
    ones repeat by chance. Passage units have `passage_words` words (0 disables them) and start at
    most `stride` words apart. Every repeat of at least `passage_words + stride - 1` words is thus
    detected at any position, and removed except for fewer than `stride` words at either end.
    """

    unit: str = "line"
    min_chars: int = 20
    passage_words: int = 30
    stride: int = 10

    def units(self, text: str) -> tuple[list[bytes], list[int], list[int]]:
        """Return the units' digests and their start and end character offsets in the raw text."""
        digests, starts, ends = [], [], []
        for match in _UNIT_PATTERNS[self.unit].finditer(text):
            normalized = " ".join(match[0].casefold().split())
            if len(normalized) >= max(1, self.min_chars):
                digests.append(xxhash.xxh3_128_digest(normalized.encode()))
                starts.append(match.start())
                ends.append(match.end())
        words = (
            " ".join(text.casefold().split()).encode().split()
            if self.passage_words
            else []
        )
        if words and len(words) >= self.passage_words + self.stride - 1:
            hashes = hash_words(words)
            passage_len = self.passage_words
            windows = sliding_window_view(
                hashes[: len(hashes) - passage_len + 1], self.stride
            )
            passage_starts = windows.argmin(axis=1) + np.arange(len(windows))
            passage_starts = passage_starts[run_offsets(passage_starts)[:-1]]
            hash_bytes = hashes.tobytes()
            digests += [
                xxhash.xxh3_128_digest(hash_bytes[pos : pos + 8 * passage_len])
                for pos in (8 * passage_starts).tolist()
            ]
            word_spans = _find_word_spans(text)
            starts += word_spans[passage_starts, 0].tolist()
            ends += word_spans[passage_starts + passage_len - 1, 1].tolist()
        return digests, starts, ends


def _find_word_spans(text: str) -> np.ndarray:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = _IS_SPACE.take(code_points, mode="clip")
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def remove_repeats(
    docs: DataFrame, rule: RepeatRule = RepeatRule(), rank: ColumnOrName | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each unit, keeping every document and its columns.

    Occurrences are ordered by the numeric `rank` (nulls last), then `doc_id`, then offset; repeats
    within a single text are removed too. `removed_spans` lists the removed ranges as zero-based
    `start` and exclusive `end` character offsets in the original text, and `removed_chars` is their
    total length; both overwrite existing columns of those names. A null text stays null and a fully
    duplicated text becomes empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the one whose text sorts first.
    """
    docs = deduplicate_by_id(docs)
    rank = lit(0) if rank is None else as_column(rank)
    duplicates = _find_duplicate_units(
        texts(docs, rank.cast("double").alias("rank")), rule
    )
    joined = join_doc_results(
        docs.drop("removed_spans", "removed_chars"),
        _merge_overlapping_spans(duplicates),
    )

    @arrow_udf("string")
    def remove_spans_udf(originals: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(originals, span_lists.to_pylist(), strict=True)
        cleaned = (
            spans and _remove_spans(text.as_py(), spans) for text, spans in pairs
        )
        return pa.array(cleaned, pa.string())

    # Only texts with spans to remove are sent to Python. Marking the UDF nondeterministic prevents
    # a downstream filter on the text from evaluating it again in a second worker.
    affected_text = when(isnotnull("spans"), make_valid_utf8(col("row.text")))
    text = coalesce(
        remove_spans_udf.asNondeterministic()(affected_text, "spans"), "row.text"
    )
    return joined.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        coalesce("spans", array()).alias("removed_spans"),
        zeroifnull("chars").alias("removed_chars"),
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))


def _find_duplicate_units(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return `doc_id`, `start` and `end` of each unit that is not the first with its digest."""

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_units(batch, rule) for batch in split_batches(batches, 8 << 20)
        )

    # Sort so that earlier occurrences come first in a batch and task retries form the same batches.
    sort_keys = [asc_nulls_last("rank"), col("doc_id")]
    units = docs.sortWithinPartitions(sort_keys).mapInArrow(
        hash_units,
        "high bigint, low bigint, is_later boolean, rank double, doc_id bigint, start int, end int",
    )
    # Units already flagged as duplicates within their batch need no ranking, so salt their keys to
    # avoid skew. However often a line repeats, its window partition gets only one row per batch.
    salted_key = when(col("is_later"), xxhash64("doc_id", "start")).otherwise(
        col("high")
    )
    digest_window = Window.partitionBy("high", "low").orderBy(*sort_keys, "start")
    ranked = units.withColumn("high", salted_key).withColumn(
        "n", row_number().over(digest_window)
    )
    return ranked.filter("is_later OR n > 1").select("doc_id", "start", "end")


def _extract_units(batch: pa.RecordBatch, rule: RepeatRule) -> pa.RecordBatch:
    """Extract a batch's units, flagging those whose digest appears earlier in the batch."""
    digests, starts, ends = zip(
        *map(rule.units, batch["text"].to_pylist()), strict=True
    )
    doc_indices = np.repeat(
        np.arange(len(batch)), [len(doc_digests) for doc_digests in digests]
    )
    digest_bytes = b"".join(b"".join(doc_digests) for doc_digests in digests)
    high, low = np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T
    is_duplicate = np.ones(len(doc_indices), bool)
    is_duplicate[
        np.unique(np.frombuffer(digest_bytes, "V16"), return_index=True)[1]
    ] = False
    return pa.record_batch(
        {
            "high": high,
            "low": low,
            "is_later": is_duplicate,
            "rank": batch["rank"].take(doc_indices),
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": pa.array(starts, pa.list_(pa.int32())).flatten(),
            "end": pa.array(ends, pa.list_(pa.int32())).flatten(),
        }
    )


def _merge_overlapping_spans(units: DataFrame) -> DataFrame:
    """Merge each document's overlapping units into sorted `spans` with total length `chars`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = units.withColumn("after_gap", col("start") > prev_max_end)
    spans = (
        with_gap_flag.withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("chars"),
    )
