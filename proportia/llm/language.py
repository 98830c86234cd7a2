"""Language identification that combines a document's text, host and declared language.

The posterior of a language is the product of

* the likelihood of the text, from a naive Bayes model of byte trigrams;
* the likelihood of the language that the markup declares, learned from the corpus itself, since a
  template's default "en" is less informative than a rarer declaration;
* a prior from the other documents of the host, smoothed towards those of its domain, of its domain
  suffix and of the whole corpus, with a country-code suffix favouring that country's language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    pmod,
    sign,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from proportia.functions.columns import ColumnOrName, as_column, nested_literal, let
from proportia.llm.corpus import (
    deduplicate_by_id,
    texts,
    sanitized_text,
    join_doc_results,
)
from proportia.llm.web import SUFFIX_LANGUAGES, host_levels
from proportia.llm.words import as_bytes, offsets, split_batches
from proportia.operators.joins import Lookup
from proportia.runtime import collect_small, materialize, ensure_min_partitions

UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
).lower()
_TRIGRAMS_PER_BATCH = 1 << 18

# Probability mass reserved for trigrams not seen in a language's training sample.
_SMOOTHING_WEIGHT = 0.05
# Each byte is in three trigrams, so treating them as independent would triple-count the text.
_TEXT_WEIGHT = 1 / 3
# Pseudo-count: a broader level's estimate counts as this many documents of the narrower one.
_PRIOR_DOCUMENTS = 10.0
# Prior odds for a country-code suffix's language and a declared language, before any corpus data.
_SUFFIX_ODDS = 10.0
_DECLARED_ODDS = 20.0

_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams, one row per language.

    The first language is `UNDETERMINED`, which has a uniform distribution over trigrams. It scores
    highest when a text matches none of the other languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(
        self, documents: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's trigram count and a row of its log likelihoods per language."""
        trigram_counts = np.zeros(len(documents), np.int64)
        totals = np.zeros((len(documents), len(self.languages)))
        for buckets, doc_offsets in _hash_trigrams(documents):
            trigram_counts += np.diff(doc_offsets)
            nonempty = np.flatnonzero(np.diff(doc_offsets))
            for lang_index, log_probs in enumerate(self.log_probabilities):
                totals[nonempty, lang_index] += np.add.reduceat(
                    log_probs[buckets], doc_offsets[nonempty]
                )
        return trigram_counts, totals


def _hash_trigrams(
    documents: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashed trigrams, one centred on each letter, with per-document offsets."""
    codes = np.frombuffer(
        b"\0".join([b"", *documents, b""]).translate(_LETTER_TRANSLATION_TABLE),
        np.uint8,
    )
    doc_offsets = offsets([len(text) + 1 for text in documents])
    for start in range(0, len(codes) - 2, _TRIGRAMS_PER_BATCH):
        chunk = codes[start : start + _TRIGRAMS_PER_BATCH + 2].astype(np.uint32)
        letter_positions = np.flatnonzero(chunk[1:-1] > 0)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[letter_positions]
        buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
        yield buckets.astype(np.intp), np.searchsorted(
            letter_positions, doc_offsets - start
        )


def fit_text_model(
    labelled_docs: DataFrame, rows_per_language: int = 1000
) -> TextModel:
    """Fit a trigram model on whole texts labelled with `lang`.

    The sample is bounded: each language's texts are hashed into `rows_per_language` slots, and the
    text with the smallest hash is taken from each. Rows with a null or empty text or label are
    ignored; if no rows remain, the model contains only `UNDETERMINED`.
    """
    rows = labelled_docs.filter(~col("lang").isin("", UNDETERMINED)).select(
        "lang", sanitized_text()
    )
    rows = rows.filter("text != ''").withColumn("draw", xxhash64("text"))
    slot = pmod("draw", lit(rows_per_language)).alias("slot")
    min_hashes = rows.groupBy("lang", slot).agg(F.min("draw").alias("draw"))
    sample = Lookup(min_hashes).join(rows, ["lang", "draw"], "left_semi").distinct()

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            by_language = pa.table(batch).group_by("lang", use_threads=False)
            groups = by_language.aggregate([("text", "list")])
            for lang, group in zip(groups["lang"], groups["text_list"], strict=True):
                counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
                for buckets, _ in _hash_trigrams(as_bytes(group.values)):
                    counts += np.bincount(buckets, minlength=_NUM_HASH_BUCKETS)
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(seen)),
                        "cell": seen,
                        "n": counts[seen],
                    }
                )

    bucket_counts = ensure_min_partitions(sample).mapInArrow(
        count_trigrams, "lang string, cell bigint, n bigint"
    )
    bucket_counts = bucket_counts.groupBy("lang", "cell").agg(
        array("cell", F.sum("n")).alias("entry")
    )
    profiles = bucket_counts.groupBy("lang").agg(collect_list("entry"))
    profiles = sorted(collect_small(profiles, "languages"))
    probabilities = np.full(
        (len(profiles) + 1, _NUM_HASH_BUCKETS), _SMOOTHING_WEIGHT / _NUM_HASH_BUCKETS
    )
    probabilities[0] = 1 / _NUM_HASH_BUCKETS
    for row, (_, entries) in zip(probabilities[1:], profiles, strict=True):
        bucket, count = np.array(entries).T
        row[bucket] += (1 - _SMOOTHING_WEIGHT) * count / count.sum()
    return TextModel(
        (UNDETERMINED, *(lang for lang, _ in profiles)), np.log(probabilities)
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    host: ColumnOrName | None = None,
    declared_lang: ColumnOrName | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, most likely `lang`, posterior `confidence` and evidence.

    The evidence columns are `text_lang` and `prior_lang` (the most likely language from the text
    alone and from the host alone), `declared_lang` and `n_trigrams`. A text without letters is
    classified from the other evidence, rows without a `host` are grouped as one host, and a
    `declared_lang` that is null or unknown to the model is ignored. Ties go to the language listed
    first in the model. Null and duplicate ids pass through.
    """
    languages = nested_literal(model.languages, "array<string>")
    n_languages = len(model.languages)
    host, declared_lang = (
        lit(None) if c is None else as_column(c) for c in (host, declared_lang)
    )
    rows = texts(
        docs,
        host.cast("string").alias("host"),
        declared_lang.cast("string").alias("declared_lang"),
    )
    evidence = _compute_text_likelihoods(rows, model).withColumns(host_levels("host"))
    declared_index = zeroifnull(array_position(languages, col("declared_lang"))).cast(
        "int"
    )
    evidence = materialize(evidence.withColumn("claim", declared_index))

    declaration_votes = (
        evidence.groupBy("claim").agg(_elementwise_sum("votes", n_languages)).collect()
    )
    corpus_votes = sum(
        (np.array(votes) for _, votes in declaration_votes), np.zeros(n_languages)
    )
    likelihood_table = _declaration_likelihoods(
        dict(declaration_votes), n_languages
    ).tolist()
    markup_likelihood = nested_literal(likelihood_table, "array<array<double>>")[
        col("claim")
    ]
    joined = Lookup(_aggregate_host_votes(evidence, n_languages)).join(
        evidence, ["host"]
    )
    scored = joined.withColumn(
        "prior", _host_prior(corpus_votes, model.languages)
    ).withColumn(
        "posterior",
        _normalize(
            _elementwise_product(
                _elementwise_product("prior", "likelihood"), markup_likelihood
            )
        ),
    )

    def argmax_language(weights: str) -> Column:
        return element_at(
            languages, array_position(weights, array_max(weights)).cast("int")
        )

    return scored.select(
        "doc_id",
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        argmax_language("likelihood").alias("text_lang"),
        argmax_language("prior").alias("prior_lang"),
        "declared_lang",
        "n_trigrams",
    )


def is_accepted(
    min_confidence: float = 0.65, allowed_languages: Sequence[str] | None = None
) -> Column:
    """Check that an `identify_languages` row has letters, an allowed language and enough confidence."""
    is_allowed = (
        col("lang") != UNDETERMINED
        if allowed_languages is None
        else col("lang").isin(*allowed_languages)
    )
    return is_allowed & (col("n_trigrams") > 0) & (col("confidence") >= min_confidence)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    host: ColumnOrName | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return the documents that satisfy `condition`, with `lang` set to the detected language.

    The condition defaults to `is_accepted()`. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the row whose text sorts first.
    """
    docs = deduplicate_by_id(docs)
    accepted_lang = when(is_accepted() if condition is None else condition, col("lang"))
    predictions = identify_languages(docs, model, host).select(
        "doc_id", accepted_lang.alias("verdict")
    )
    # Most documents are unchanged. Joining only the changes usually avoids shuffling the texts.
    changes = predictions.join(docs.select("doc_id", "lang"), "doc_id").filter(
        "verdict IS NULL OR verdict IS DISTINCT FROM lang"
    )
    joined = join_doc_results(
        docs, changes.select("doc_id", struct("verdict").alias("change"))
    )
    accepted_docs = joined.filter("change IS NULL OR change.verdict IS NOT NULL")
    relabelled = col("row").withField("lang", coalesce("change.verdict", "row.lang"))
    return accepted_docs.select(relabelled.alias("row")).select("row.*")


def _compute_text_likelihoods(rows: DataFrame, model: TextModel) -> DataFrame:
    """Replace `text` with `n_trigrams`, a `likelihood` vector that sums to 1, and `votes`.

    `votes` equals `likelihood`, except that it is all zeros for a text without letters.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 20):
            trigram_counts, log_scores = model.log_likelihoods(as_bytes(batch["text"]))
            weights = np.exp(
                _TEXT_WEIGHT * (log_scores - log_scores.max(axis=1, keepdims=True))
            )
            likelihoods = pa.array(list(weights / weights.sum(axis=1, keepdims=True)))
            output = batch.drop_columns("text").append_column(
                "n_trigrams", pa.array(trigram_counts)
            )
            yield output.append_column("likelihood", likelihoods)

    schema = "doc_id bigint, host string, declared_lang string, n_trigrams bigint"
    evidence = rows.mapInArrow(score_batches, f"{schema}, likelihood array<double>")
    votes = transform("likelihood", lambda p: p * sign("n_trigrams"))
    return evidence.withColumn("votes", votes)


def _declaration_likelihoods(
    votes_by_declaration: dict[int, list], n_languages: int
) -> np.ndarray:
    """Return P(declaration | language): row 0 for missing or unknown, then a row per language."""
    counts = 1 + (_DECLARED_ODDS - 1) * np.eye(n_languages)
    for declared_index, votes in votes_by_declaration.items():
        if declared_index:
            counts[declared_index - 1] += votes
    return np.vstack([np.ones(n_languages), counts / counts.sum(axis=0)])


def _aggregate_host_votes(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host, with document votes summed at host, domain and suffix level."""
    hosts = materialize(
        evidence.groupBy(*_HOST_LEVELS).agg(
            _elementwise_sum("votes", n_languages).alias("host_votes")
        )
    )
    joined = hosts
    for level in _HOST_LEVELS[:-1]:
        votes = hosts.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes")
        )
        joined = Lookup(votes).join(joined, [level])
    return joined.drop(*_HOST_LEVELS[:-1])


def _host_prior(corpus_votes: np.ndarray, languages: Sequence[str]) -> Column:
    """Build a hierarchical prior by refining the corpus language distribution level by level.

    Each level excludes the votes of the next narrower one, the last of which is the document
    itself. Every other document therefore counts exactly once, and none affects its own prior.
    """
    total_votes = nested_literal(corpus_votes.tolist(), "array<double>")
    votes = [
        total_votes,
        *(col(f"{level}_votes") for level in _HOST_LEVELS),
        col("votes"),
    ]
    corpus_counts, *level_counts = (
        zip_with(parent, child, lambda a, b: greatest(a - b, lit(0.0)))
        for parent, child in pairwise(votes)
    )
    tld = substring_index("suffix", ".", -1)
    tld_language = nested_literal(SUFFIX_LANGUAGES, "map<string, string>")[tld]
    odds = array(
        [when(tld_language == lang, _SUFFIX_ODDS).otherwise(1.0) for lang in languages]
    )
    prior = _normalize(
        zip_with(corpus_counts, odds, lambda count, factor: (count + 1) * factor)
    )
    for counts in level_counts:
        prior = _normalize(
            zip_with(counts, prior, lambda count, p: count + _PRIOR_DOCUMENTS * p)
        )
    return prior


def _elementwise_sum(array_col: str, length: int) -> Column:
    return array([F.sum(col(array_col)[i]) for i in range(length)])


def _elementwise_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def scale_to_unit_sum(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(values, lambda value: value / total)

        return aggregate(
            values, lit(0.0), lambda total, value: total + value, divide_by_total
        )

    return let(weights, scale_to_unit_sum)
