"""Test lattice encoding and decoding against the sentencepiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from proportia.llm.jobs import PIECE_MODEL, document_pieces, resolve_tokenizer_path
from proportia.llm.lattice import segment_words
from proportia.llm.piece_model import PieceModel
from proportia.llm.pieces import decode_pieces, encode_pieces
from proportia.runtime import create_small_df
from tests.helpers import assert_rows, physical_plan, read_table_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def write_sentencepiece_model(
    model_dir, pieces: dict[str, float], **piece_types: int
) -> str:
    proto = ModelProto()
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in pieces.items():
        proto.pieces.add(piece=piece, score=score, type=piece_types.get(piece, 1))
    (model_dir / "made.model").write_bytes(proto.SerializeToString())
    return str(model_dir / "made.model")


def test_sample_data_matches_sentencepiece_and_round_trips(spark, small_data, library):
    results = collect_by_doc_id(document_pieces(spark, small_data))
    source_records = read_table_records(small_data, "documents")
    assert {i: row.piece_ids for i, row in results.items()} == {
        row["doc_id"]: library.encode(row["text"]) for row in source_records
    }
    assert all(
        row.round_trips and row.n_pieces == len(row.piece_ids)
        for row in results.values()
    )


def test_encodes_edge_case_and_random_texts_across_blocks(spark, model, library):
    rng, pieces = random.Random(1), list(model.ids)
    texts = [*EDGE_CASE_TEXTS, "a▁b", "long text, " * 30_000]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(1500)]
    texts += [
        "x" + character * n + "y" for character in " -=.*ae" for n in range(1, 70)
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    encoded_df = encode_pieces(docs_df, model, keep=["source"], block_bytes=40_000)
    results = collect_by_doc_id(
        encoded_df.withColumn("decoded", decode_pieces("piece_ids", model))
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id].piece_ids == library.encode(text or ""), repr(text)
        assert results[doc_id].decoded == (text or "").replace("▁", " ")
        assert results[doc_id].source == "web"


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["▁", *"abc"] + [
        "".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(30)
    ]
    pieces += [f"▁{piece}" for piece in pieces[1:12]]
    path = write_sentencepiece_model(
        tmp_path, {piece: -rng.randint(8, 64) / 8 for piece in pieces}
    )
    texts = ["".join(rng.choices("aaabbbccc  éz", k=60)) for _ in range(200)] + [
        "abc" * 100
    ]
    processor = SentencePieceProcessor(model_file=path)
    results = collect_by_doc_id(
        encode_pieces(documents(spark, texts), PieceModel(path)), "piece_ids"
    )
    assert results == dict(enumerate(map(processor.encode, texts)))


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(
    spark, model, library
):
    pairs = [(None, "one"), (1, "two"), (1, "two"), (1, "three")]
    result_df = encode_pieces(make_documents_df(spark, pairs), model)
    assert_rows(result_df, [(doc_id, library.encode(text)) for doc_id, text in pairs])
    assert not encode_pieces(documents(spark, []), model).collect()


def test_decodes_arbitrary_ids(spark, model, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([300, 32_000])) for _ in range(6)] for _ in range(300)
    ]
    id_lists += [[1, 272, 2], [], [0]]
    invalid_cases = {(): None, (0, 272): [None, 272], (0, 0): [-1, 10**6]}
    rows = [(ids, library.decode(ids)) for ids in id_lists]
    rows += [
        (ids, library.decode(list(equivalent_ids)))
        for equivalent_ids, ids in invalid_cases.items()
    ]
    df = create_small_df(spark, rows, "ids array<int>, expected string")
    for row in df.withColumn("decoded", decode_pieces("ids", model)).collect():
        assert row.decoded == row.expected, row.ids


def test_segmentation_uses_broadcast_join_and_no_python_udfs(spark, model):
    plan = physical_plan(
        segment_words(create_small_df(spark, [(" word",)], "word string"), model)
    )
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_rejects_model_with_user_defined_pieces(tmp_path):
    path = write_sentencepiece_model(
        tmp_path, {"a": -1, "b": 0}, b=ModelProto.SentencePiece.USER_DEFINED
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(path)
