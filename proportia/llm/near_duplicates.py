"""Near-duplicate document detection.

1. Convert each text to a set of word shingles, and pick one representative per distinct set.
2. Cluster the representatives into candidate groups with a Hamming join on MinHash signatures.
3. Fetch each candidate group's texts once and link them by exact Jaccard similarity.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from proportia.llm.components import with_component_root
from proportia.llm.corpus import (
    deduplicate_by_id,
    texts,
    sanitized_text,
    exclude_documents,
)
from proportia.llm.linking import Matcher, link_groups
from proportia.llm.signatures import SignatureScheme, hamming_components
from proportia.llm.words import (
    as_bytes,
    offsets,
    shingle_set,
    split_batches,
    hash_words,
)
from proportia.operators.joins import Lookup
from proportia.runtime import materialize

# Text budget per row: a tile is limited to roughly `tile_rows` times this many bytes.
_BYTES_PER_TILE_ROW = 8192


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    scheme: SignatureScheme = SignatureScheme(),
    tile_rows: int = 2048,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked
    if the Jaccard similarity of their shingle sets is at least `similarity`, and the groups are the
    connected components. Every pair within the Hamming radius of `scheme` is considered, so a lower
    `similarity` needs a scheme with a larger radius.

    A text with fewer than `shingle_words` words forms a single shingle. A null text or one without
    words is never linked. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the one whose text sorts first.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    signatures = materialize(_compute_signatures(texts(docs), shingle_words, scheme))
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    signatures = Lookup(duplicate_sets.drop("n")).join(signatures, ["digest"], "left")
    signatures = signatures.withColumn("node", coalesce("first", "doc_id"))
    representatives = signatures.filter("n_shingles > 0 AND node = doc_id")

    candidate_links = hamming_components(
        representatives.select("node", "signature"), scheme, tile_rows
    )
    candidates = candidate_links.union(
        candidate_links.select("root", "root").distinct()
    )
    weight = greatest("n_bytes", lit(_BYTES_PER_TILE_ROW)).alias("weight")
    members = candidates.join(representatives, "node").select(
        col("root").alias("group"), "node", weight
    )
    components = link_groups(
        materialize(members),
        docs.select(
            col("doc_id").alias("node"),
            sanitized_text().cast("binary").alias("payload"),
        ),
        _make_exact_matcher(Fraction(str(similarity)), shingle_words),
        tile_rows * _BYTES_PER_TILE_ROW,
    )
    return with_component_root(signatures, "node", components).selectExpr(
        "doc_id", "n_shingles", "root AS component_id", "doc_id = root AS kept"
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, near_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _shingles(text: bytes, shingle_words: int) -> np.ndarray:
    return shingle_set(hash_words(text.lower().split()), shingle_words)


def _compute_signatures(
    docs: DataFrame, shingle_words: int, scheme: SignatureScheme
) -> DataFrame:
    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            shingle_sets = [
                _shingles(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": list(scheme.sign(shingle_sets)),
                }
            )

    size_fields = "n_bytes bigint, n_shingles bigint"
    schema = f"doc_id bigint, {size_fields}, digest binary, signature array<bigint>"
    return docs.mapInArrow(compute_minhashes, schema)


def _make_exact_matcher(similarity: Fraction, shingle_words: int) -> Matcher:
    numerator, denominator = similarity.as_integer_ratio()

    def matcher(documents: Sequence[bytes]):
        shingle_sets = [_shingles(text, shingle_words) for text in documents]
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            query_set = shingle_sets[query]
            candidate_shingles = np.concatenate([shingle_sets[i] for i in candidates])
            is_shared = (
                query_set.take(
                    np.searchsorted(query_set, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return denominator * n_shared >= numerator * (
                len(query_set) + sizes[candidates] - n_shared
            )

        return matches

    return matcher
