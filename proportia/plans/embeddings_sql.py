"""Brute-force DuckDB reference query for the nearest-neighbour search in `embeddings`."""

from proportia.plans.common_sql import holdout_split_sql
from proportia.plans.neighbours_sql import knn_sql

_VALID_EMBEDDINGS = """(
    SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""

_SPLIT_EMBEDDINGS = holdout_split_sql(_VALID_EMBEDDINGS, 4, draw="md5('42:' || vec_id)")

WIDE_NEAREST_NEIGHBOURS = knn_sql(f"SELECT * FROM {_SPLIT_EMBEDDINGS}", "vec_id", 5)
