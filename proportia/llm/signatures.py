"""b-bit MinHash signatures (Li and König, 2010) and their multi-index Hamming join."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    lpad,
    posexplode,
    transform,
    unhex,
    xxhash64,
)

from proportia.functions.columns import nested_literal
from proportia.llm.linking import link_groups
from proportia.llm.words import run_offsets, mix64
from proportia.runtime import materialize

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout: `chunks` chunks of `symbols` symbols, each `bits` bits of one MinHash.

    The Hamming distance between two signatures is the number of differing symbols; the expected
    fraction that differ is 1 - Jaccard similarity. By the pigeonhole principle, two signatures
    within `radius` have a chunk that differs in at most `errors` symbols. The default radius is 63
    of 160 symbols, which is exceeded with probability about 2e-5 at similarity 0.75 and about 5e-9
    at similarity 0.8.
    """

    chunks: int = 32
    symbols: int = 5
    errors: int = 1
    bits: int = 12

    def __post_init__(self):
        if not (0 <= self.errors < self.symbols and 0 < self.symbols * self.bits < 64):
            raise ValueError(
                "a chunk has under 64 bits, and more symbols than allowed errors"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def masks(self) -> list[int]:
        """Return one chunk bitmask for each combination of symbols that is allowed to differ."""
        symbol_masks = [
            (2**self.bits - 1) << self.bits * i for i in range(self.symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(symbol_masks, self.symbols - self.errors)
        ]

    def sign(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the signature of each set of 64-bit hashes, as one row of chunks per set."""
        seeds = mix64(
            mix64(np.arange(1, self.chunks * self.symbols + 1, dtype=np.uint64))
        )
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full((len(hash_sets), len(seeds)), 2**32 - 1, np.uint32)
        for row, hashes in zip(min_hashes, hash_sets, strict=True):
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                batch = (
                    hashes[start : start + _SHINGLES_PER_BATCH].astype(np.uint32) | 1
                )
                np.minimum(row, (multipliers * batch).min(axis=1), out=row)
        symbols = mix64(mix64(min_hashes + seeds)) >> np.uint64(64 - self.bits)
        symbols = symbols.astype(np.int64).reshape(
            len(hash_sets), self.chunks, self.symbols
        )
        return (symbols << self.bits * np.arange(self.symbols)).sum(axis=2)

    def distances(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the Hamming distance, in symbols, from `signature` to each row of `candidates`."""
        low_bits = (2 ** (self.bits * self.symbols) - 1) // (2**self.bits - 1)
        high_bits = low_bits << self.bits - 1
        diff = candidates ^ signature
        # Adding the mask of a symbol's lower bits carries into its top bit if any of them is set.
        mismatches = (
            (diff & high_bits - low_bits) + (high_bits - low_bits) | diff
        ) & high_bits
        return np.bitwise_count(mismatches).sum(axis=1)


def hamming_components(
    signatures: DataFrame, scheme: SignatureScheme, tile_rows: int = 2048
) -> DataFrame:
    """Return the connected components of all `signature` pairs within the scheme's radius.

    Each `node` gets one bucket key per chunk and error mask. Nodes that share a key are candidates
    and are compared on their full signatures. `signatures` is scanned several times.
    """
    chunks = signatures.select(
        "node", posexplode("signature").alias("chunk_no", "chunk")
    )
    masked = chunks.withColumn(
        "mask", explode(nested_literal(scheme.masks(), "array<bigint>"))
    )
    key = xxhash64("chunk_no", "mask", col("chunk").bitwiseAND(col("mask")))
    # Range partitioning on node as well splits skewed keys, even one shared by a third of all nodes.
    bucketed = masked.select(key.alias("key"), "node").repartitionByRange("key", "node")
    candidate_groups = bucketed.sortWithinPartitions("key", "node").mapInArrow(
        _emit_candidate_groups, "group bigint, node bigint"
    )
    members = materialize(candidate_groups.distinct()).withColumn("weight", lit(1))

    def build_matcher(payloads: Sequence[bytes]):
        matrix = (
            np.frombuffer(b"".join(payloads), ">i8")
            .astype(np.int64)
            .reshape(-1, scheme.chunks)
        )
        return (
            lambda index, candidates: scheme.distances(
                matrix[index], matrix[candidates]
            )
            <= scheme.radius
        )

    signature_hex = array_join(
        transform("signature", lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )
    payloads = signatures.select("node", unhex(signature_hex).alias("payload"))
    return link_groups(members, payloads, build_matcher, tile_rows)


def _emit_candidate_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the groups of nodes that share a key, given rows sorted by key.

    Near-duplicates collide on most of their keys, so the group id is a hash of the members, which
    lets repeated groups be deduplicated. A group at a batch boundary may continue in another batch,
    so it uses its key as the group id.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        nodes = batch["node"].to_numpy()
        group_offsets = run_offsets(keys)
        sizes = np.diff(group_offsets)
        node_hashes = mix64(mix64(~nodes.view(np.uint64)) + np.uint64(1))
        group_ids = np.add.reduceat(node_hashes, group_offsets[:-1]).view(np.int64)
        is_candidate = sizes > 1
        group_ids[[0, -1]], is_candidate[[0, -1]] = keys[[0, -1]], True
        row_mask = np.repeat(is_candidate, sizes)
        yield pa.record_batch(
            {"group": np.repeat(group_ids, sizes)[row_mask], "node": nodes[row_mask]}
        )
