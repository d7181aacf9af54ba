"""SentencePiece model wrapper that provides per-piece costs and pre-tokenization."""

import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from citydesk.llm.arrays import Words, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# Lattice size grows with word length, so longer words are split; see ``PieceModel.words``.
POSITION_BITS = 7
MAX_WORD_LENGTH = 2**POSITION_BITS - 1

# Each merge is packed into one integer. From high to low bits: the rank and position of its
# lowest-priority dependency, the number of steps since that dependency, and its own rank and side.
POSITION_SHIFT = 29
_WAIT_SHIFT, _STEP_SHIFT, _RANK_SHIFT = 36, 22, 1

_SPACE = "▁"
_PAIR_SLOTS = 2**20

# Unigram scores are quantized to this unit and summed as integers.
_SCORE_UNIT = 2**-24
_UNKNOWN_PENALTY = 10.0

# Appending this normalizer spec to a model proto disables all normalization except space escaping.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Pieces and words use plain spaces instead of U+2581."""

    processor: SentencePieceProcessor
    is_unigram: bool
    keeps_text: bool  # whether normalization only escapes spaces and adds the prefix
    costs: dict[str, list[int]]  # lattice search costs for each piece
    joinable: (
        np.ndarray
    )  # indexed by character bigram hash: whether it occurs in any piece

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a model from any Spark-readable path, or from ``TOKENIZER_DIR`` by default."""
        if path is not None:
            return cls.from_bytes(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls.from_bytes(file.read())

    @classmethod
    def from_bytes(cls, model_proto: bytes) -> Self:
        processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(_SPACE, " "): processor.get_score(
                piece_id
            )
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        }
        joinable = np.zeros(_PAIR_SLOTS, bool)
        joinable[_pair_slots(code_points("\0".join(scores)))] = True
        if is_unigram := _is_unigram(processor):
            costs = {
                piece: [round(-score / _SCORE_UNIT)] for piece, score in scores.items()
            }
        else:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted({*scores.values()})[::-1])
            }
            ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
            costs = {
                piece: merges
                for piece in ranks
                if (merges := _bpe_merges(piece, ranks))
            }
        return cls(processor, is_unigram, _preserves_text(processor), costs, joinable)

    @property
    def prefix(self) -> str:
        """The dummy prefix that normalization prepends to a text."""
        return " " if self.processor.normalize("a").startswith(_SPACE) else ""

    @property
    def unknown_cost(self) -> int:
        """The unigram cost of an out-of-vocabulary character."""
        return max(self.costs.values())[0] + round(_UNKNOWN_PENALTY / _SCORE_UNIT)

    def id_of(self, piece: str) -> int:
        return self.processor.piece_to_id(piece.replace(" ", _SPACE))

    def character_ids(self, character: str) -> list[int]:
        """Encode one character as its piece id, falling back to byte ids, then the unknown id."""
        unk_id = self.processor.unk_id()
        if (piece_id := self.id_of(character)) != unk_id:
            return [piece_id]
        byte_ids = [self.id_of(f"<0x{byte:02X}>") for byte in character.encode()]
        return [unk_id] if unk_id in byte_ids else byte_ids

    def surfaces(self) -> pa.Array:
        """Return the surface form of each piece id as bytes."""
        processor = self.processor

        def decode_piece(piece_id: int) -> bytes:
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace(_SPACE, " ").encode()

        return pa.array(map(decode_piece, range(processor.vocab_size())), pa.binary())

    def words(self, texts: pa.Array) -> Words:
        """Normalize the texts and split them at boundaries that no piece can span.

        Each word can then be encoded independently. Runs of more than :data:`MAX_WORD_LENGTH`
        characters without such a boundary are split at the piece boundaries chosen by the
        sentencepiece library, which also leaves the token ids unchanged.
        """
        prefix = self.prefix
        normalize = self.processor.normalize
        normalized = [
            text and prefix + text if self.keeps_text else normalize(text)
            for text in texts.to_pylist()
        ]
        joined = "".join(normalized).replace(_SPACE, " ")
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(_pair_slots(code_points(joined)))
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        is_char_start = data & 0xC0 != 0x80
        byte_offsets = np.flatnonzero(is_char_start)
        too_long = np.flatnonzero(np.diff(bounds) > MAX_WORD_LENGTH)
        bounds = byte_offsets[bounds]
        if len(too_long):
            ends = self._piece_ends(data, bounds[too_long], bounds[too_long + 1])
            bounds = np.union1d(bounds, ends[is_char_start[ends]])

        offsets = pa.py_buffer(bounds.astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, offsets, pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(bounds.searchsorted(byte_offsets[text_starts])),
        )
        return Words(encoded.dictionary, encoded.indices.to_numpy(), rows)

    def _piece_ends(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        model_proto = self.processor.serialized_model_proto() + _NO_NORMALIZATION
        raw_processor = SentencePieceProcessor(model_proto=model_proto)

        def byte_length(piece: str) -> int:
            is_byte = raw_processor.is_byte(raw_processor.piece_to_id(piece))
            return 1 if is_byte else len(piece.replace(_SPACE, " ").encode())

        piece_ends = []
        for start, end in zip(starts, ends):
            pieces = raw_processor.encode(
                data[start:end].tobytes().decode(), out_type=str
            )
            piece_ends.append(
                start + np.cumsum([byte_length(piece) for piece in pieces])
            )
        return np.concatenate(piece_ends)


def _preserves_text(processor: SentencePieceProcessor) -> bool:
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    probe = "  e\N{COMBINING ACUTE ACCENT}  " + "".join(characters) + " "
    return processor.normalize(probe).endswith(probe.replace(" ", _SPACE))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) & np.uint32(_PAIR_SLOTS - 1)


def _bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the packed merges that build a piece, or an empty list if BPE cannot produce it.

    The packed values sort in the order BPE would apply the merges in any word. A merge with higher
    priority than one of its dependencies sorts immediately after that dependency.
    """
    bounds = list(range(len(piece) + 1))
    merges = []
    dependency = (-1, 0)
    step = 0
    while len(bounds) > 2:
        pairs = [(piece[start:end], start) for start, end in zip(bounds, bounds[2:])]
        candidates = [(ranks[pair], start) for pair, start in pairs if pair in ranks]
        if not candidates:
            return []
        rank, start = best = min(candidates)
        dependency, step = (best, 0) if best > dependency else (dependency, step + 1)
        middle = bounds.pop(bounds.index(start) + 1)
        order_bits = (
            dependency[0] << _WAIT_SHIFT
            | dependency[1] << POSITION_SHIFT
            | step << _STEP_SHIFT
        )
        merges.append(order_bits | rank << _RANK_SHIFT | (middle > dependency[1]))
    return merges
