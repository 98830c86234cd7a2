"""Reproducible, exact-size train/test splits and folds that need no sort or shuffle of the rows.

Rows are ordered pseudo-randomly by the MD5 hash of the seed and key. Splitting that order after
exactly m rows only requires the hash at the cutoff, which is found in a few scans that count hashes
by prefix. Each row is then assigned by comparing its hash to the cutoff, so the result does not
depend on partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    get,
    lit,
    md5,
    substring,
    when,
)

from proportia.functions.columns import nested_literal
from proportia.runtime import collect_small

TRAIN, TEST = "train", "test"

Share = Fraction | float
GroupSizes = Mapping[Hashable, int]

_HASH_DIGITS = 32
_INITIAL_PREFIX_DIGITS = 2
_PREFIXES_PER_SCAN = 65_536
_HASH_UPPER_BOUND = "g"


def draw(key: str, seed: int) -> Column:
    """Return a row's pseudo-random sort key: the hexadecimal MD5 hash of `<seed>:<key>`."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return col("data_split") == TRAIN


def split_name(in_training: Column) -> Column:
    """Return `train` where the condition is true, otherwise `test`."""
    return when(in_training, TRAIN).otherwise(TEST)


def train_test_split(
    df: DataFrame,
    key: str,
    test_share: Share,
    seed: int,
    stratify: str | None = None,
    folds: int | None = None,
) -> DataFrame:
    """Add `data_split`, which is `test` for the first `ceil(n * test_share)` rows in hash order.

    With `stratify`, test rows are allocated to that column's classes by largest remainder.
    With `folds`, each class's training rows are also split into that many contiguous folds,
    numbered in a `fold` column. `key` must be unique.
    """

    def get_cutoff_offsets(sizes: GroupSizes) -> dict[Hashable, list[int]]:
        test_sizes = allocate_by_largest_remainder(sizes, test_share)
        return {
            stratum: _fold_start_offsets(
                test_sizes[stratum], sizes[stratum], folds or 1
            )
            for stratum in sizes
        }

    in_training, *fold_conditions = _build_cutoff_conditions(
        df, key, seed, stratify, folds or 1, get_cutoff_offsets
    )
    split_df = df.withColumn("data_split", split_name(in_training))
    return (
        split_df.withColumn("fold", when(in_training, _count_true(fold_conditions)))
        if folds
        else split_df
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: Share,
    seed: int,
    folds: int | None = None,
) -> DataFrame:
    """Run `train_test_split` stratified by `label`, preserving class proportions."""
    return train_test_split(df, key, test_share, seed, label, folds)


def assign_folds(
    df: DataFrame,
    key: str,
    folds: int,
    seed: int,
    stratify: str | None = None,
    output: str = "fold",
) -> DataFrame:
    """Assign contiguous folds in hash order, larger folds first, per class if stratified."""

    def get_cutoff_offsets(sizes: GroupSizes) -> dict[Hashable, list[int]]:
        return {
            stratum: _fold_start_offsets(0, size, folds)[1:]
            for stratum, size in sizes.items()
        }

    return df.withColumn(
        output,
        _count_true(
            _build_cutoff_conditions(
                df, key, seed, stratify, folds - 1, get_cutoff_offsets
            )
        ),
    )


def stable_split(df: DataFrame, key: str, test_share: Share, seed: int) -> DataFrame:
    """Add a `data_split` that approximates `test_share` using only each row's own key hash."""
    cutoff = math.floor(_to_fraction(test_share) * 16**_HASH_DIGITS)
    return df.withColumn(
        "data_split", split_name(draw(key, seed) >= f"{cutoff:0{_HASH_DIGITS}x}")
    )


def allocate_by_largest_remainder(
    sizes: GroupSizes, share: Share
) -> dict[Hashable, int]:
    """Allocate `ceil(share * n)` rows to classes by largest remainder; the lower class wins ties."""
    total = sum(sizes.values())
    sample_size = math.ceil(_to_fraction(share) * total)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (
            -(sample_size * sizes[stratum] % total),
            stratum is None,
            stratum,
        ),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _to_fraction(share: Share) -> Fraction:
    if not 0 < share < 1:
        raise ValueError(f"a test share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def _fold_start_offsets(start: int, end: int, num_folds: int) -> list[int]:
    fold_size, remainder = divmod(end - start, num_folds)
    return [
        start + fold * fold_size + min(fold, remainder) for fold in range(num_folds)
    ]


def _count_true(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _build_cutoff_conditions(
    df: DataFrame,
    key: str,
    seed: int,
    stratify: str | None,
    num_cutoffs: int,
    get_cutoff_offsets: Callable[[GroupSizes], dict[Hashable, list[int]]],
) -> list[Column]:
    """Build one predicate per cutoff that matches the rows at or after it in hash order.

    `get_cutoff_offsets` returns, for each stratum, the number of rows before each cutoff.
    """
    stratum = col(stratify) if stratify else lit(0)
    row_hash = draw(key, seed)
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("draw"))
    stratum_cutoffs = _lookup_by_stratum(
        stratum, _find_hash_cutoffs(hashes_df, get_cutoff_offsets)
    )
    return [row_hash >= get(stratum_cutoffs, i) for i in range(num_cutoffs)]


def _find_hash_cutoffs(
    hashes_df: DataFrame,
    get_cutoff_offsets: Callable[[GroupSizes], dict[Hashable, list[int]]],
) -> dict[Hashable, list[str]]:
    """Find each stratum's cutoff strings, with exactly the target number of hashes below each."""
    prefix_length = _INITIAL_PREFIX_DIGITS
    prefix_counts = _count_hash_prefixes(hashes_df, prefix_length)
    target_offsets = get_cutoff_offsets(
        {
            stratum: sum(size for _, size in counts)
            for stratum, counts in prefix_counts.items()
        }
    )
    cutoffs = {
        stratum: [""] * len(offsets) for stratum, offsets in target_offsets.items()
    }
    pending = [
        (stratum, *target)
        for stratum, offsets in target_offsets.items()
        for target in enumerate(offsets)
    ]
    while True:
        unresolved, candidate_prefixes = [], {}
        for stratum, index, offset in pending:
            prefix, offset, size = _find_prefix_at_offset(
                prefix_counts[stratum], cutoffs[stratum][index], offset
            )
            cutoffs[stratum][index] = prefix
            if offset and prefix_length < _HASH_DIGITS:
                unresolved.append((stratum, index, offset))
                candidate_prefixes[stratum, prefix] = size
        if not unresolved:
            return cutoffs
        pending = unresolved
        candidates_df = _filter_by_hash_prefixes(
            hashes_df, candidate_prefixes, prefix_length
        )
        if sum(candidate_prefixes.values()) <= _PREFIXES_PER_SCAN:
            prefix_length = _HASH_DIGITS
        else:
            prefix_length += max(
                1, int(math.log2(_PREFIXES_PER_SCAN / len(candidate_prefixes))) // 4
            )
        prefix_counts = _count_hash_prefixes(candidates_df, prefix_length)


def _filter_by_hash_prefixes(
    hashes_df: DataFrame, prefixes: Iterable[tuple[Hashable, str]], prefix_length: int
) -> DataFrame:
    prefixes_by_stratum = defaultdict(list)
    for stratum, prefix in prefixes:
        prefixes_by_stratum[stratum].append(prefix)
    stratum_prefixes = _lookup_by_stratum(col("stratum"), prefixes_by_stratum)
    return hashes_df.filter(
        array_contains(stratum_prefixes, substring("draw", 1, prefix_length))
    )


def _lookup_by_stratum(
    stratum: Column, values_by_stratum: Mapping[Hashable, list[str]]
) -> Column:
    """Look up the string array for a row's stratum, defaulting to an empty array."""
    lookup = array().cast("array<string>")
    for stratum_value, values in values_by_stratum.items():
        lookup = when(
            stratum.eqNullSafe(stratum_value), nested_literal(values, "array<string>")
        ).otherwise(lookup)
    return lookup


def _find_prefix_at_offset(
    prefix_counts: list[tuple[str, int]], parent_prefix: str, offset: int
) -> tuple[str, int, int]:
    """Find the prefix under `parent_prefix` that contains the hash at `offset`.

    Returns the prefix, the offset within it and its row count.
    """
    for prefix, size in prefix_counts:
        if prefix.startswith(parent_prefix):
            if offset < size:
                return prefix, offset, size
            offset -= size
    return _HASH_UPPER_BOUND, 0, 0


def _count_hash_prefixes(
    hashes_df: DataFrame, prefix_length: int
) -> dict[Hashable, list[tuple[str, int]]]:
    counts_df = hashes_df.groupBy(
        "stratum", substring("draw", 1, prefix_length)
    ).count()
    prefix_counts = defaultdict(list)
    for stratum, prefix, size in collect_small(
        counts_df, "draw prefixes", _PREFIXES_PER_SCAN
    ):
        prefix_counts[stratum].append((prefix, size))
    return {stratum: sorted(counts) for stratum, counts in prefix_counts.items()}
