"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

    python corpus_pipeline.py /data/corpus /data/prepared

Each stage consumes the output of the previous one. Results are written to Parquet and read back,
so they can be inspected and losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from proportia.llm.corpus import read_corpus
from proportia.llm.decontamination import drop_leaks
from proportia.llm.jobs import (
    PIECE_MODEL,
    encode_and_verify_pieces,
    resolve_tokenizer_path,
)
from proportia.llm.language import fit_text_model, filter_by_language
from proportia.llm.near_duplicates import drop_near_duplicates
from proportia.llm.piece_model import PieceModel
from proportia.llm.repeats import remove_repeats
from proportia.session import get_session
from proportia.sources.store import Outputs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tag documents by language, keeping confident matches to a language in the labelled data."""
    return filter_by_language(
        docs, fit_text_model(read_corpus(spark, sf_dir)), host="source"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents left blank as a result."""
    deduped_df = remove_repeats(docs)
    is_modified = col("removed_chars") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"(?U)\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(
        "removed_spans", "removed_chars"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the decode round trip."""
    return encode_and_verify_pieces(
        docs, PieceModel(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing one output table per stage."""
    outputs = Outputs(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.data, arguments.output)
