"""Lattice weights derived from a SentencePiece model: piece scores and allowed transitions.

A unigram model scores each piece and allows all transitions. A BPE model is defined by its merge order, but can also be
expressed as a lattice: a piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text. Disallowing all other transitions leaves a single path, which gives the standard BPE ids.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wickline.llm.support.text import from_code_points

SPACE_MARK = "▁"

# Field numbers and enum values from the model protobuf, and SentencePiece's score penalty for unknown characters.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_UNKNOWN_PENALTY = 10.0

_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_LINK_SLOTS, _SLOT_MULTIPLIER = 1 << 21, 0x2545F4914F6CDD1D


class Vocabulary:
    """A model's vocabulary. The SentencePiece library is used only to load the model and normalise text.

    Pieces are identified by their index in `pieces`, which also includes characters that only occur inside longer
    pieces. Index 0 is the empty string, which represents both out-of-vocabulary characters and the start of a text.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        trainer_spec = b"".join(
            value
            for field_number, value in _fields(model)
            if field_number == _TRAINER_SPEC
        )
        model_type = dict(_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.has_one_path = model_type == _BPE
        self.normalise = processor.normalize
        self._adds_leading_space = self.normalise("a").startswith(SPACE_MARK)
        self._unknown_id = processor.unk_id()
        self._piece_ids: dict[str, int] = {}
        self._model_scores: dict[str, float] = {}
        self._byte_ids = np.full(256, -1, np.int32)
        surfaces = [
            self._register(processor, piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

        self.pieces = list(
            dict.fromkeys(["", *self._piece_ids, *"".join(self._piece_ids)])
        )
        self._ids = np.array(
            [self._piece_ids.get(piece, -1) for piece in self.pieces], np.int32
        )
        unknown_score = min(self._model_scores.values()) - _UNKNOWN_PENALTY
        scores = np.array(
            [self._model_scores.get(piece, unknown_score) for piece in self.pieces]
        )
        self.scores = np.full_like(scores, -1) if self.has_one_path else scores
        self._known_links = np.full(_LINK_SLOTS, -1, np.int64)
        self._link = lru_cache(maxsize=50_000)(self._stay_apart)

    def may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Check whether each piece may follow its predecessor. Results are cached in a fixed-size hash table."""
        if not self.has_one_path:
            return np.ones(len(pieces), bool)
        pair_keys = prev_pieces.astype(np.int64) * len(self.pieces) + pieces
        slots = pair_keys * _SLOT_MULTIPLIER >> 32 & _LINK_SLOTS - 1
        entries = self._known_links.take(slots)
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            entries[cache_misses] = np.array(
                [key << 1 | self._link(key) for key in new_keys.tolist()]
            )[inverse]
            self._known_links[slots[cache_misses]] = entries[cache_misses]
        return entries & 1 == 1

    def token_ids(
        self, pieces: np.ndarray, last_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the number of ids per piece, given the pieces and their final code points.

        Unknown characters map to the ids of their UTF-8 bytes, or to the unknown id if the model has no byte fallback.
        """
        ids = self._ids.take(pieces)
        counts = np.ones(len(pieces), np.int64)
        if self._byte_ids[0] < 0:
            return np.where(ids < 0, np.int32(self._unknown_id), ids), counts
        unknown_codes = last_codes[ids < 0]
        counts[ids < 0] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, unknown_codes, "right"
        )
        ids = np.repeat(ids, counts)
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(from_code_points(unknown_codes).encode(), np.uint8)
        ]
        return ids, counts

    def decode(self, token_ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, skipping control ids and treating null or out-of-range ids as unknown."""
        ids = token_ids.values.fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(token_ids.offsets, surfaces),
            pa.scalar(b"", surfaces.type),
        )
        prefix = " " if self._adds_leading_space else ""
        texts = (
            text.decode(errors="replace").removeprefix(prefix)
            for text in joined.to_pylist()
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, token_ids.is_valid().to_pylist())
        ]

    def _register(self, processor: SentencePieceProcessor, piece_id: int) -> bytes:
        """Add a piece to the encoding lookup tables, if applicable, and return its decoded bytes."""
        piece = processor.id_to_piece(piece_id)
        if processor.is_control(piece_id):
            return b""
        if processor.is_unknown(piece_id):
            return " ⁇ ".encode()
        if processor.is_byte(piece_id):
            self._byte_ids[int(piece[1:-1], 16)] = piece_id
            return bytes.fromhex(piece[3:-1])
        if not processor.is_unused(piece_id):
            self._piece_ids[piece] = piece_id
            self._model_scores[piece] = processor.get_score(piece_id)
        return piece.replace(SPACE_MARK, " ").encode()

    def _stay_apart(self, pair_key: int) -> bool:
        """Check whether BPE-encoding two concatenated pieces reproduces them.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        prev_piece, piece = (
            self.pieces[index] for index in divmod(pair_key, len(self.pieces))
        )
        symbols = list(prev_piece + piece)
        scores = self._model_scores
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == [symbol for symbol in (prev_piece, piece) if symbol]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        byte, position = message[position], position + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
