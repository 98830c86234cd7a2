"""SentencePiece encoding and decoding of whole documents.

Encoding solves one lattice per distinct word rather than per occurrence. The distinct words of
each block of documents are shuffled into hash buckets, `lattice.segment_words` segments the words
in each bucket, and each block assembles its documents' piece ids from the results.
"""

import codecs
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    flatten,
    inline,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from proportia.functions.columns import ColumnOrName, as_column
from proportia.llm.corpus import block_count, pack_blocks, unpack_block, task_count
from proportia.llm.lattice import segment_words
from proportia.llm.piece_model import MAX_LATTICE_BYTES, SPACE_MARK, PieceModel
from proportia.llm.words import (
    WordSequences,
    offsets,
    slices_by_size,
    release_memory,
    run_offsets,
    hash_words,
)

# Number of blocks that share one set of buckets. Salting limits skew from common words: a word gets
# at most this many requests per bucket, and bucket size does not grow with the corpus.
_BLOCKS_PER_SALT = 512
_BUCKETS_PER_SALT = 256


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = (),
    verify: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, the `keep` columns and the SentencePiece `piece_ids` of every row.

    With `verify`, the ids are also decoded, and `round_trips` indicates whether the result equals
    the original text. Rows are encoded independently, so null and duplicate ids pass through. A
    null or empty text has no pieces. A run of more than `MAX_LATTICE_BYTES` bytes with no guaranteed
    piece boundary is too large for a lattice and falls back to the `sentencepiece` library, which
    gives the same result.
    """
    num_blocks = block_count(docs, block_bytes)
    blocks = pack_blocks(docs, num_blocks, keep)
    splitter = _WordSplitter(model)
    decoder = _Decoder(model) if verify else None

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _BlockWords(block, splitter).questions()
        release_memory()
        return requests

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _BlockWords(block, splitter).encoded(responses["answers"], decoder)
        release_memory()
        return encoded

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "bucket int, block int, first_slot int, words string"
    )
    exploded_words = posexplode(F.split("words", SPACE_MARK)).alias("place", "word")
    word_requests = requests.repartition(task_count(4 * num_blocks), "bucket").select(
        "*", exploded_words
    )
    requester = struct("block", (col("first_slot") + col("place")).alias("slot"))
    words = word_requests.groupBy("word", "bucket").agg(
        collect_list(requester).alias("askers")
    )
    segmented = segment_words(words, model, keys=["bucket"], carry=["askers"])
    # A response is the word's slot in its block, made negative to act as a delimiter, then its ids.
    response = array_prepend("ids", -1 - col("slot"))
    responses = (
        segmented.select("bucket", "ids", inline("askers"))
        .groupBy("block", "bucket")
        .agg(flatten(collect_list(response)).alias("answers"))
        .select(col("block").alias("asker"), "answers")
        .repartitionById(task_count(num_blocks), "asker")
    )
    added_fields = StructType.fromDDL(
        "piece_ids array<int>" + ", round_trips boolean" * verify
    )
    schema = StructType([*blocks.drop("block", "packed").schema, *added_fields])
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(encode_block, schema)
    )


def decode_pieces(piece_ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    Control pieces and null arrays decode to an empty string, each invalid UTF-8 byte becomes
    U+FFFD, and a null or out-of-vocabulary id is treated as the unknown piece.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        row_slices = slices_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), 1 << 18
        )
        texts = (
            data
            for row_slice in row_slices
            for data in decoder.spelled(id_lists[row_slice])
        )
        return pa.array(map(_decode_utf8, texts), pa.string())

    return decode_ids(as_column(piece_ids).cast("array<int>"))


class _WordSplitter:
    """Splits texts into words, holding only model state that can be serialized to executors."""

    def __init__(self, model: "PieceModel"):
        self.unknown_id = model.unknown_id
        self._bare = model.without_normalizer()
        self._normalizer = model.serialized if model.rewrites_text else None
        self._prefix = b" " * model.adds_space
        self._may_cut = ~model.inseparable_bytes().ravel()

    def split(self, texts: list[bytes]) -> WordSequences:
        """Normalize the texts and split them at every byte pair that no piece can span."""
        normalize, space_mark = self._prefix.__add__, SPACE_MARK.encode()
        if self._normalizer is not None:
            normalize = SentencePieceProcessor(model_proto=self._normalizer).normalize
        normalized = [
            text and normalize(text).replace(space_mark, b" ") for text in texts
        ]
        return WordSequences(normalized, self._cuts)

    def encode(self, words: np.ndarray) -> pa.ListArray:
        """Encode words that have no lattice using the `sentencepiece` library."""
        processor = SentencePieceProcessor(model_proto=self._bare)
        return pa.array(map(processor.encode, words), pa.list_(pa.int32()))

    def _cuts(self, byte_values: np.ndarray) -> np.ndarray:
        pairs = byte_values.astype(np.uint16)
        pairs[1:] |= pairs[:-1] << 8
        return self._may_cut.take(pairs)


class _BlockWords:
    """A block's words, indexed in bucket order so that slots are the same on every read."""

    def __init__(self, block: pa.Table, splitter: _WordSplitter):
        self.number = block["block"][0].as_py()
        self.splitter = splitter
        self.rows, self.texts = unpack_block(block)
        self.sequences = splitter.split(self.texts)
        release_memory()
        word_lengths = pc.binary_length(self.sequences.words).to_numpy()
        has_lattice = (word_lengths > 0) & (word_lengths <= MAX_LATTICE_BYTES)
        self.words = self.sequences.words.to_numpy(zero_copy_only=False)
        buckets = (hash_words(self.words[has_lattice]) % _BUCKETS_PER_SALT).astype(
            np.int16
        )
        order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[order].astype(np.int32)
        self.asked = np.flatnonzero(has_lattice)[order]
        self.others = np.flatnonzero(~has_lattice)

    def questions(self) -> pa.Table:
        """Return one request row per bucket, delimited by `SPACE_MARK` as no word contains it."""
        bucket_offsets = run_offsets(self.buckets)
        delimiter = SPACE_MARK.encode()
        words = [
            delimiter.join(self.words[self.asked[a:b]])
            for a, b in pairwise(bucket_offsets)
        ]
        salt = self.number // _BLOCKS_PER_SALT
        return pa.table(
            {
                "bucket": self.buckets[bucket_offsets[:-1]] + salt * _BUCKETS_PER_SALT,
                "block": np.full(len(words), self.number, np.int32),
                "first_slot": bucket_offsets[:-1].astype(np.int32),
                "words": pa.array(words, pa.string()),
            }
        )

    def encoded(
        self, responses: pa.ChunkedArray, decoder: "_Decoder | None"
    ) -> pa.Table:
        """Return the block's rows with `piece_ids`, plus `round_trips` if a decoder is given."""
        ids = self._piece_ids(responses)
        rows = self.rows.append_column("piece_ids", ids)
        if decoder is None:
            return rows
        decoded = (text for chunk in ids.chunks for text in decoder.spelled(chunk))
        return rows.append_column(
            "round_trips", [list(map(bytes.__eq__, decoded, self.texts))]
        )

    def _piece_ids(self, responses: pa.ChunkedArray) -> pa.ChunkedArray:
        values = pc.list_flatten(responses).to_numpy()
        slot_positions = np.flatnonzero(values < 0)
        lengths = np.diff(slot_positions, append=len(values)) - 1
        lattice_ids = pa.ListArray.from_arrays(
            offsets(lengths).astype(np.int32), values[values >= 0]
        )
        ids_by_word = pa.concat_arrays(
            [lattice_ids, self.splitter.encode(self.words[self.others])]
        )
        word_indices = np.concatenate(
            [self.asked[-1 - values[slot_positions]], self.others]
        )
        ids = self.sequences.spelled(ids_by_word.take(np.argsort(word_indices)))
        return pa.chunked_array(
            [self._with_unknowns_joined(chunk) for chunk in ids.chunks]
        )

    def _with_unknowns_joined(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each list into a single piece."""
        values = ids.values.to_numpy()
        list_offsets = ids.offsets.to_numpy()
        is_unknown = values == self.splitter.unknown_id
        drop_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, list_offsets
        )
        if not len(drop_indices):
            return ids
        list_offsets = (
            list_offsets - np.searchsorted(drop_indices, list_offsets)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, np.delete(values, drop_indices))


class _Decoder:
    """Decodes piece ids to bytes, holding only the model state needed to do so."""

    def __init__(self, model: "PieceModel"):
        (self._surfaces, is_word_start), self._unknown_id = (
            model.surfaces(),
            model.unknown_id,
        )
        self._loses_space = is_word_start & model.adds_space
        self._is_silent = pc.binary_length(self._surfaces).to_numpy() == 0

    def spelled(self, id_lists: pa.ListArray) -> Iterator[bytes]:
        """Yield the decoded bytes of each list, without the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where(ids.view(np.uint32) < len(self._surfaces), ids, self._unknown_id)
        list_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        piece_bytes = pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), self._surfaces.take(ids)
        )
        texts = pc.binary_join(piece_bytes, b"").to_pylist()
        for data, (start, end) in zip(texts, pairwise(list_offsets), strict=True):
            nonempty_ids = (
                piece_id for piece_id in ids[start:end] if not self._is_silent[piece_id]
            )
            yield data[1:] if data and self._loses_space[next(nonempty_ids)] else data


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
        return data.decode(errors="each_byte")
