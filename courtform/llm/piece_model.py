"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import os
import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Regex, Tokenizer, models, normalizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """Model fields needed for encoding and decoding. ``source`` holds the raw model file."""

    source: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_marker: bool
    trims_spaces: bool

    @classmethod
    def load(cls, filename: str, model_dir: str | None = None) -> "PieceModel":
        """Load from ``model_dir`` (default ``TOKENIZER_DIR``). Only the driver needs the file."""
        return cls.parse(
            Path(
                model_dir or os.environ.get("TOKENIZER_DIR", ""), filename
            ).read_bytes()
        )

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised unigram or BPE model. Numeric indices are protobuf field numbers."""
        model = _fields(model_proto)
        entries = [_fields(entry) for entry in model[1]]
        trainer, normaliser, denormaliser = (
            _fields(b"".join(model[n])) for n in (2, 3, 5)
        )
        parsed = cls(
            model_proto,
            pieces=[_last_or_default(entry[1], b"").decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
                for entry in entries
            ],
            kinds=[_last_or_default(entry[3], NORMAL) for entry in entries],
            algorithm=_last_or_default(trainer[3], UNIGRAM),
            byte_fallback=bool(_last_or_default(trainer[35], False)),
            unknown_surface=_last_or_default(trainer[44], " ⁇ ".encode()).decode(),
            character_map=_last_or_default(normaliser[2], b""),
            adds_marker=bool(_last_or_default(normaliser[3], True)),
            trims_spaces=bool(_last_or_default(normaliser[4], True)),
        )
        unsupported = {
            "no unknown piece": UNKNOWN not in parsed.kinds,
            "a word or character model": parsed.algorithm not in (UNIGRAM, BPE),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(parsed.kinds),
            "markers that follow words": _last_or_default(trainer[24], False),
            "spaces without a marker": not _last_or_default(normaliser[5], True),
            "a denormaliser": _last_or_default(denormaliser[2], b""),
        }
        if found := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"cannot rebuild this model: it has {', '.join(found)}")
        return parsed

    @property
    def ids(self) -> dict[str, int]:
        """Mapping from each ``NORMAL`` piece to its id."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    @property
    def is_lossless(self) -> bool:
        """Whether normalisation only adds space markers, with no character map or trimming."""
        return not self.character_map and not self.trims_spaces

    @property
    def encodes_by_word(self) -> bool:
        """Whether a word and its leading spaces encode to the same ids in any context."""
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        pieces = self.ids
        return SPACE_MARKER in pieces and not any(map(spans_words, pieces))

    def normaliser(self) -> normalizers.Normalizer:
        """Build the normaliser that runs before tokenization and replaces spaces with markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.adds_marker:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the original ids. It treats control piece names as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self.normaliser()
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each id.

        Control pieces produce no output but terminate a run of byte pieces. They map to the
        sentinel 0xFF, which never occurs in UTF-8, and the 0xFF byte piece maps to U+FFFD.
        """

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5]).replace(b"\xff", "\ufffd".encode())
            special = {UNKNOWN: self.unknown_surface.encode(), CONTROL: b"\xff"}
            return special.get(kind, piece.replace(SPACE_MARKER, " ").encode())

        return list(map(decode_piece, self.pieces, self.kinds))

    def _unigram(self) -> models.Model:
        # Stop the library from matching special pieces by prefixing a space, which normalised text
        # never contains. Byte pieces must keep their names, so they only get the minimum score.
        min_score = min(self.scores[piece_id] for piece_id in self.ids.values())
        vocabulary = [
            (
                (piece, score)
                if kind == NORMAL
                else (piece if kind == BYTE else f" {piece}", min_score)
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.Model:
        # The file has no merge list: any two pieces that form a third can merge, ranked by its
        # score. Ties go to the leftmost pair, which in a run of spaces has the longest left piece.
        ids = self.ids
        ranked_merges = sorted(
            (-self.scores[piece_id], -split, piece_id, (piece[:split], piece[split:]))
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        return models.BPE(
            {piece: piece_id for piece_id, piece in enumerate(self.pieces)},
            [merge for *_, merge in ranked_merges],
            cache_capacity=0,
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}.get(tag & 7), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError(
                    "this is not a SentencePiece model, or it is cut short"
                )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("this is not a SentencePiece model, or it is cut short")


def _last_or_default(values: list, default):
    return values[-1] if values else default
