"""Test near-duplicate groups, the Hamming join and connected components against brute force."""

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np

from proportia.llm import jobs_sql
from proportia.llm.components import LINKS_SCHEMA, connected_components
from proportia.llm.jobs import near_duplicates
from proportia.llm.linking import spanning_links
from proportia.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from proportia.llm.signatures import SignatureScheme, hamming_components
from proportia.runtime import create_small_df
from tests.helpers import assert_matches_sql, assert_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_data_dir,
    make_documents_df,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)


def get_component_roots(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_near_duplicates_match_reference_sql(spark, medium_data):
    result_df = near_duplicates(spark, medium_data)
    assert_matches_sql(result_df, medium_data, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_large_groups_chains_and_threshold_pairs_with_small_tiles(spark, tmp_path):
    rng = random.Random(0)
    base_text = generate_text("base", 100)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, range(0, 30_000, 200)),
    ]
    texts += [
        replace_words(base_text, rng.sample(range(100), 1 + n % 4), n)
        for n in range(90)
    ]
    texts += [generate_text("copied", 50).upper()] * 60 + [
        generate_text("copied", 50).replace(" ", "\n")
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Each full text has 40 shingles: sharing 30 meets the threshold exactly, and 29 falls short.
    for seed, num_words in enumerate([34, 33] * 10):
        texts += [generate_text(seed, 44), generate_text(seed, num_words)]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)
    result_df = near_duplicate_groups(with_clashing_columns(docs_df), tile_rows=24)
    data_dir = make_data_dir(tmp_path, documents=docs_df)
    assert_matches_sql(result_df, data_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    pairs = [
        (7, text),
        (3, replace_words(text, [50])),
        (3, replace_words(text, [50])),
        (None, text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*pairs, (9, "b"), (9, "a"), (10, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text") == {
        3: replace_words(text, [50]),
        9: "a",
        10: None,
    }
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_hamming_join_finds_all_pairs_within_radius(spark):
    scheme = SignatureScheme(chunks=6, symbols=4, errors=1, bits=8)
    rng = np.random.default_rng(0)
    symbols = np.repeat(rng.integers(0, 256, (60, 6, 4)), 2, axis=0)
    # Worst case: all chunks, or all but one, exceed the per-chunk error limit by one.
    for i, duplicate in enumerate(symbols[1::2]):
        for chunk, num_errors in zip(
            duplicate, rng.permutation([1 + i % 2] + [2] * 5), strict=True
        ):
            chunk[rng.choice(4, num_errors, replace=False)] ^= rng.integers(1, 256)
    signatures = (symbols << 8 * np.arange(4)).sum(axis=2).tolist()
    signatures_df = create_small_df(
        spark, enumerate(signatures), "node bigint, signature array<bigint>"
    )
    pairs = combinations(range(len(symbols)), 2)
    matching_pairs = [
        (a, b) for a, b in pairs if (symbols[a] != symbols[b]).sum() <= scheme.radius
    ]
    assert len(matching_pairs) == 30
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows(
            hamming_components(signatures_df, scheme),
            get_component_roots(matching_pairs),
        )


def test_signature_distance_estimates_jaccard_distance():
    scheme = SignatureScheme()
    rng = np.random.default_rng(1)
    shingle_hashes = rng.integers(0, 2**64, (400, 80), np.uint64)
    left = scheme.sign(list(shingle_hashes[:, :70]))
    right = scheme.sign(list(shingle_hashes[:, 10:]))
    distances = scheme.distances(left, right)
    assert abs(distances.mean() - 40) < 1 and abs(distances.std() - 30**0.5) < 0.6


def test_exact_duplicates_need_one_round_of_comparisons():
    compared = []

    def matches(_, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert set(spanning_links(np.arange(1000), matches)) == {
        (n, 0) for n in range(1, 1000)
    }
    assert len(compared) == 999


def test_components_of_long_path_and_large_star_across_partitions(spark):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *pairwise(path),
        *((n, 500) for n in range(400, 700)),
        (900, 901),
        (901, 900),
    ]
    with settings(spark, {"spark.proportia.tileRows": 8}):
        edges_df = create_small_df(spark, edges, LINKS_SCHEMA).repartition(8)
        assert_rows(connected_components(edges_df), get_component_roots(edges))


def test_hubs_connected_in_many_partitions_produce_no_duplicate_rows(spark):
    edges = [(leaf, hub) for leaf in range(10, 200) for hub in (0, 1)]
    with settings(spark, {"spark.proportia.tileRows": 4}):
        edges_df = create_small_df(spark, edges, LINKS_SCHEMA).repartition(8)
        assert_rows(connected_components(edges_df), get_component_roots(edges))
