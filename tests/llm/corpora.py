"""Small test corpora. All words, languages and documents are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from proportia.llm.corpus import TABLE_SCHEMAS
from proportia.runtime import create_small_df

SYLLABLES = {
    "en": "th he an re ing on st wh ly ed ou ble".split(),
    "de": "sch ein ung ge ü keit ver ch ie tz pf au".split(),
    "fr": "eau é que oi ment è elle aux ç ier le ê".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row block packed bucket word words start end rank spans chars node root group weight payload"
    " digest first signature host suffix domain votes claim verdict change key value draw tie"
    " file_name row_index first_slot item_id similarity lane _salt _slice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Word",
    "two  words",
    "\x00 nul \x00",
    "  leading and trailing  \n\n",
    "no break em　space  x   y \x85 z",
    "İstanbul STRASSE straße ǅ ﬁ é",
    "日本語のテキスト、句読点。 한국어 текст 🙂👩‍👩‍👧",
    "don't we'll 'quoted' 3.14 1,000 a_b-c <s> </s> x <|endoftext|>\n <|endoftext|> y",
    "a" * 5000,
    " " * 300 + "x" + "\n" * 300,
    "ab " * 3000,
]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate random words. Texts with different seeds rarely share a bigram."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: object = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}edit{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str]
) -> DataFrame:
    """Build a DataFrame of English documents, with IDs from 0 unless `texts` is keyed by ID."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df(spark, pairs)


def make_documents_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMN_NAMES})


def make_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect rows, or a single column, into a dict keyed by `doc_id`, asserting unique IDs."""
    rows = df.collect()
    by_doc_id = {row.doc_id: row[column] if column else row for row in rows}
    assert len(by_doc_id) == len(rows)
    return by_doc_id
