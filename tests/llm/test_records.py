"""Tests for token records: tokenizer parity, lossless round trips and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from proportia.llm.jobs import BYTE_TOKENIZER, token_records, resolve_tokenizer_path
from proportia.llm.record_format import (
    INDEX_ENTRY_DTYPE,
    CorruptRecord,
    from_frame,
    encode_frame,
)
from proportia.llm.records import read_records, write_token_records
from proportia.llm.token_ids import BatchEncoder
from tests.helpers import assert_rows, read_table_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BatchEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_records_match_reference_tokenizer(spark, small_data, tokenizer):
    rows = sorted(
        read_table_records(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    sequences = [
        np.array([*encode_token_ids(tokenizer, row["text"]), 0], "<u4") for row in rows
    ]
    starts = accumulate(map(len, sequences), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, ids, start in zip(rows, sequences, starts, strict=False)
    ]
    assert_rows(token_records(spark, small_data), expected)


@pytest.mark.parametrize("vocabulary", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_are_written_in_order_and_support_shuffled_reads(
    spark, tmp_path, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 40_000),
        *(generate_text(n, 30) for n in range(60)),
    ]
    pairs = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(texts)]
    docs_df = with_clashing_columns(make_documents_df(spark, reversed(pairs)))
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    output_dir = tmp_path / "with space"
    manifest = write_token_records(
        docs_df, str(output_dir), tokenizer_path, end_id=70_000, file_bytes=9000
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 70_000]) for doc_id, text in pairs
    ]

    decoded_records = []
    for file in sorted(output_dir.glob("*.records")):
        data, offsets = file.read_bytes(), [0]
        while offsets[-1] < len(data):
            offsets.append(
                offsets[-1] + 16 + struct.unpack_from("<Q", data, offsets[-1])[0]
            )
            doc_id, tokens = from_frame(data[offsets[-2] : offsets[-1]])
            decoded_records.append((doc_id, tokens.tolist()))
        index = np.fromfile(file.with_suffix(".index"), INDEX_ENTRY_DTYPE)
        assert index["offset"].tolist() == offsets[:-1]
    assert decoded_records == expected and manifest.count() > 3

    shuffled = read_records(spark, str(output_dir), shuffle_seed=1).collect()
    assert shuffled != read_records(spark, str(output_dir), shuffle_seed=2).collect()
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted((row.start, (row.doc_id, row.token_ids)) for row in shuffled) == list(
        zip(starts, expected, strict=False)
    )


def test_empty_input_existing_output_and_truncated_file(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    write_token_records(documents(spark, []), str(tmp_path / "none"), tokenizer_path, 0)
    assert not read_records(spark, str(tmp_path / "none")).collect()
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, []), str(tmp_path / "none"), tokenizer_path, 0
        )

    write_token_records(
        documents(spark, ["some text"]), str(tmp_path / "one"), tokenizer_path, 0
    )
    (file,) = (tmp_path / "one").glob("*.records")
    # Simulate corruption by truncating the last byte.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_records(spark, str(tmp_path / "one")).collect()


def test_detects_every_single_bit_flip_in_a_frame():
    frame = encode_frame(5, np.array([1, 2, 3]))
    for bit in range(8 * len(frame)):
        corrupted = bytearray(frame)
        corrupted[bit // 8] ^= 1 << bit % 8
        with pytest.raises(CorruptRecord):
            from_frame(bytes(corrupted))


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\xa0",
    " ",
    "'s",
    "a",
    "é",
    "1",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_by_word_equals_encoding_whole_texts(encoder, tokenizer, texts):
    assert encoder.by_word
    actual = encoder.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]
