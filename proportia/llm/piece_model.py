"""Load the vocabulary and settings needed for encoding and decoding from a SentencePiece model."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"

# Maximum word length in bytes for lattice segmentation, so that positions fit in one bitmask.
MAX_LATTICE_BYTES = 62
NUM_POSITIONS = 64

# Extra cost of an unknown character in a unigram model, on top of the cost of the rarest piece.
_UNKNOWN_PENALTY = 10.0

_PieceType = ModelProto.SentencePiece


class PieceModel:
    """A unigram or BPE model, represented as a table of pieces and their costs.

    In a unigram model, a piece's cost is its negative log probability, and costs are additive. A
    BPE model has no such costs: it repeatedly applies the best-ranked merge, leftmost first. This
    yields the segmentation whose merges, sorted by rank and position, are lexicographically
    smallest. The cost of a BPE piece is therefore the list of merges that build it.

    Pieces and words use a plain space in place of the model's whitespace marker.
    """

    def __init__(self, path: str):
        self.serialized = Path(path).read_bytes()
        self._proto = proto = ModelProto.FromString(self.serialized)
        trainer_spec = proto.trainer_spec
        piece_types = {piece.type for piece in proto.pieces}
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or not proto.normalizer_spec.escape_whitespaces
            or piece_types & {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        ):
            raise ValueError(
                f"{path} must be a unigram or BPE model that marks spaces before words"
                " and has no user-defined or unused pieces"
            )
        self.is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        normalizer_spec = proto.normalizer_spec
        self.adds_space = normalizer_spec.add_dummy_prefix
        self.rewrites_text = (
            bool(normalizer_spec.precompiled_charsmap)
            or normalizer_spec.remove_extra_whitespaces
        )
        self.ids = self._ids_of(_PieceType.NORMAL)
        (self.unknown_id,) = self._ids_of(_PieceType.UNKNOWN).values()
        self.first_byte_id = self._ids_of(_PieceType.BYTE).get("<0x00>")
        self._scores = {
            text: proto.pieces[piece_id].score for text, piece_id in self.ids.items()
        }
        self.unknown_cost = _UNKNOWN_PENALTY - min(self._scores.values())

    def _ids_of(self, piece_type: int) -> dict[str, int]:
        pieces = enumerate(self._proto.pieces)
        return {
            p.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, p in pieces
            if p.type == piece_type
        }

    def costs(self) -> Iterator[tuple[str, int, float | list[int]]]:
        """Return the text, id and cost of every piece that can appear in an encoding."""
        if not self.is_bpe:
            return (
                (text, self.ids[text], -score) for text, score in self._scores.items()
            )
        sorted_scores = sorted(set(self._scores.values()), reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(sorted_scores)}
        ranks = {text: rank_by_score[score] for text, score in self._scores.items()}
        rows = (
            (text, piece_id, _compute_bpe_merges(text, ranks))
            for text, piece_id in self.ids.items()
        )
        return (row for row in rows if len(row[2]) == len(row[0]) - 1)

    def inseparable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that can be adjacent within a piece or character.

        No piece spans any other pair, so text can be split into independent words at those pairs.
        """
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for pair in {pair for text in self.ids for pair in pairwise(text.encode())}:
            inseparable[pair] = True
        return inseparable

    def surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """Return each id's decoded bytes and whether it starts with the whitespace marker."""
        decoders = {
            _PieceType.NORMAL: lambda text: text.replace(SPACE_MARK, " ").encode(),
            _PieceType.BYTE: lambda text: bytes.fromhex(text[3:5]),
            _PieceType.UNKNOWN: lambda _: self._proto.trainer_spec.unk_surface.encode(),
            _PieceType.CONTROL: lambda _: b"",
        }
        pieces = self._proto.pieces
        is_word_start = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in pieces]
        )
        return (
            pa.array([decoders[piece.type](piece.piece) for piece in pieces]),
            is_word_start,
        )

    def without_normalizer(self) -> bytes:
        """Return the serialized model with normalization disabled, for already normalized text."""
        proto = ModelProto.FromString(self.serialized)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        return proto.SerializeToString()


def _compute_bpe_merges(text: str, ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges for `text`, each encoding its rank and the boundary it removes."""
    boundaries = list(range(len(text) + 1))
    merges = []
    while True:
        spans = enumerate(zip(boundaries, boundaries[2:], strict=False))
        candidates = [
            (ranks[text[a:b]], index) for index, (a, b) in spans if text[a:b] in ranks
        ]
        if not candidates:
            return merges
        rank, index = min(candidates)
        merges.append(rank * NUM_POSITIONS + boundaries[index + 1])
        del boundaries[index + 1]
