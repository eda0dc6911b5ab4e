"""Parse a SentencePiece model file and rebuild its tokenizer from ``tokenizers`` library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

SPACE_MARKER = "▁"

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

_OUTER_SPACES = (
    rf"\A |(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]++\z|\G[ {SPACE_MARKER}]++\z"
)


class Piece(NamedTuple):
    text: str
    score: float
    type: int


@dataclass(frozen=True)
class PieceModel:
    """The model file fields that determine how text is encoded. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model protobuf, using the schema defaults for missing fields."""
        try:
            fields = list(_fields(content))
            pieces = [dict(_fields(value)) for number, value in fields if number == 1]
            trainer, normalizer = (
                dict(_fields(b"".join(v for n, v in fields if n == number)))
                for number in (2, 3)
            )
            model = cls(
                [
                    Piece(
                        p[1].decode(),
                        *struct.unpack("<f", p.get(2, bytes(4))),
                        p.get(3, NORMAL),
                    )
                    for p in pieces
                ],
                type=trainer.get(3, UNIGRAM),
                byte_fallback=bool(trainer.get(35)),
                unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
                character_map=normalizer.get(2, b""),
                add_dummy_prefix=bool(normalizer.get(3, True)),
                remove_extra_whitespaces=bool(normalizer.get(4, True)),
            )
        except (IndexError, KeyError, TypeError, AttributeError, struct.error) as error:
            raise ValueError("this is not a SentencePiece model") from error
        marks_word_starts = normalizer.get(5, True) and not trainer.get(24)
        if (
            model.type not in (UNIGRAM, BPE)
            or not marks_word_starts
            or UNKNOWN not in (p.type for p in model.pieces)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        return model

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.type == UNKNOWN
        )

    @property
    def encodes_words_apart(self) -> bool:
        """Whether encoding each word separately, with its leading spaces, matches encoding the whole text."""
        is_plain = (
            self.type == BPE
            and self.byte_fallback
            and not (self.character_map or self.remove_extra_whitespaces)
        )
        return is_plain and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the whole text before tokenization."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(_OUTER_SPACES), ""),
            ]
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer for normalized text. Control piece strings are treated as ordinary text."""
        tokenizer = Tokenizer(
            self._unigram() if self.type == UNIGRAM else self._merges()
        )
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.add_tokens(
            [
                AddedToken(p.text, normalized=True)
                for p in self.pieces
                if p.type == USER_DEFINED
            ]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece."""

        def get_surface(piece: Piece) -> bytes:
            if piece.type == BYTE:
                return bytes.fromhex(piece.text[3:5])
            reserved = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return reserved.get(
                piece.type, piece.text.replace(SPACE_MARKER, " ")
            ).encode()

        return list(map(get_surface, self.pieces))

    def _unigram(self) -> models.Unigram:
        min_score = min(
            [-1.0, *(piece.score for piece in self.pieces if piece.type == NORMAL)]
        )

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            # Input text must never match a reserved piece. A leading space cannot match once spaces are replaced
            # with the marker, and a byte piece scores lower than the six characters of its name encoded separately.
            if piece.type in (NORMAL, USER_DEFINED):
                return piece.text, piece.score
            return (
                (piece.text, 7 * min_score)
                if piece.type == BYTE
                else (f" {piece.text}", min_score)
            )

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _merges(self) -> models.BPE:
        """Build the BPE model, deriving the merge rules because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.type == NORMAL
        }
        merges = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
        merges = [
            (left, right)
            for left, right in merges
            if left in scores and right in scores
        ]
        # On tied scores the leftmost pair merges first, which is the pair with the longest left part.
        merges.sort(
            key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0]), -len(pair[1]))
        )
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self.unknown_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Varints are decoded; other values are raw bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
            if len(value) < size:
                raise IndexError("the message is cut off")
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
