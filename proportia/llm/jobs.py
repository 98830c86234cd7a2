"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from proportia.llm import web
from proportia.llm.backoff import score_documents
from proportia.llm.corpus import read_corpus
from proportia.llm.decontamination import find_leaks
from proportia.llm.language import fit_text_model, identify_languages, is_accepted
from proportia.llm.licenses import scan_licenses
from proportia.llm.near_duplicates import near_duplicate_groups
from proportia.llm.piece_model import PieceModel
from proportia.llm.pieces import encode_pieces
from proportia.llm.records import read_records, write_token_records
from proportia.llm.repeats import remove_repeats
from proportia.llm.sharding import read_shards, stored_size, write_shards
from proportia.llm.threshold_search import quantize_vectors, top_k
from proportia.runtime import new_scratch_path
from proportia.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / name)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, flagging confident predictions.

    Each row has either a `doc_id` or a `page_id`. The text model is trained on labelled documents.
    Pages also use their URL host and declared language; documents use `source` as the host.
    """
    docs = read_corpus(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages")
    model = fit_text_model(docs)
    pages = pages.withColumns(
        {"doc_id": col("page_id"), "text": web.visible_text("html")}
    )
    doc_langs = identify_languages(docs, model, host="source")
    page_langs = identify_languages(
        pages, model, web.url_host("url"), web.declared_language("html")
    )
    combined = doc_langs.unionByName(
        page_langs.withColumnRenamed("doc_id", "page_id"), True
    )
    return combined.select(
        "doc_id", "page_id", *doc_langs.columns[1:], is_accepted().alias("accepted")
    )


def encode_and_verify_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `piece_ids`, a round-trip flag and `n_pieces`."""
    encoded = encode_pieces(docs, model, verify=True)
    return encoded.withColumn("n_pieces", size("piece_ids").cast("bigint"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_verify_pieces(read_corpus(spark, data_dir), model)


def best_matching_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top `k` neighbours by inner product for every 50th embedding, quantized to 1/256."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", scale=256
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each one."""
    path = f"{output_dir}/records" if output_dir else new_scratch_path(spark, "records")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_records(
        read_corpus(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT
    )

    @arrow_udf("bigint")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<u4")
        offsets = token_lists.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return read_records(spark, path).select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"),
    )


def curve_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 8,
) -> DataFrame:
    """Write documents to shards by language, source and length, and return each one's location."""
    path = f"{output_dir}/shards" if output_dir else new_scratch_path(spark, "shards")
    write_shards(
        read_corpus(spark, data_dir), path, SHARD_DIMENSIONS, num_shards, balance="rows"
    )
    return read_shards(spark, path).select(
        "doc_id",
        stored_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_documents(read_corpus(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the highest detection confidence."""

    def join_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections["label"])), ",")

    base = F.filter("detections", lambda d: d.kind == "base")
    reported = F.filter("detections", lambda d: (d.kind == "base") | ~d.suppressed)
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base).cast("bigint").alias("n_base"),
        array_min(base["first_word"]).alias("first_word"),
        array_max(base["first_word"]).alias("last_word"),
        join_labels(base).alias("base_labels"),
        join_labels(reported).alias("labels"),
        zeroifnull(array_max(reported["confidence"])).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    cleaned = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("has_repeats", col("removed_chars") > 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match positions."""
    docs = read_corpus(spark, data_dir)
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    match = struct("item_id", "first_word", "n_words", "similarity")
    doc_matches = leaks.groupBy("doc_id").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return (
        docs.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("matches").alias("contaminated"),
            zeroifnull(array_max("matches.similarity")).alias("similarity"),
            coalesce("matches", array()).alias("matches"),
        )
    )
