"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BEST_MATCHING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM pairs
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

BACKOFF_SCORES = f"""
WITH lists AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM lists
), grams AS (
    SELECT *, lag(w, 1) OVER along AS v, lag(w, 2) OVER along AS u
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        if(place < 2, 0, count(*) OVER (PARTITION BY v, w)
                         - count(*) OVER (PARTITION BY v, w, doc_id)) AS c2,
        if(place < 3, 0, count(*) OVER (PARTITION BY u, v, w)
                         - count(*) OVER (PARTITION BY u, v, w, doc_id)) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1 = 0 AS unseen, (place > 1 AND c2 = 0) OR (place > 2 AND c3 = 0) AS backed_off,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER along
             WHEN c2 > 0 THEN c2 / lag(c1) OVER along * if(place > 2, 0.4, 1)
             ELSE (c1 + 1) / (c0 + 1) * pow(0.4, least(place - 1, 2)) END AS score
    FROM counted WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unseen) AS n_unseen,
       count(*) FILTER (backed_off) AS n_backed_off, coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

BASE_LICENSE_PHRASES = f"""
WITH lists AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM lists
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS coming
    FROM places
), found AS (
    SELECT doc_id, place, label
    FROM ahead JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
               ('cc by nc ', 'cc-by-nc')
    ) AS phrases(phrase, label) ON starts_with(coming, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM lists LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lists AS (
    SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM lists
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""
