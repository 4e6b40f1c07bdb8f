"""The pieces of a SentencePiece model file, and how its texts fall into words."""

from __future__ import annotations

import re
from dataclasses import dataclass


SPACE = "▁"  # stands for a space inside pieces
#: No piece spans a line end, or a space that follows another character.
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


@dataclass(frozen=True)
class Piece:
    id: int
    text: str
    score: float


def load_pieces(model_file: str) -> tuple[list[Piece], int]:
    """Pieces that stand for text, and the id of the byte piece <0x00>; bytes 1 to 255 follow it.

    The model has to split at white space, leave texts as they are and fall
    back to bytes for characters without a piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [Piece(i, model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()) if not special(i)]
    return pieces, model.piece_to_id("<0x00>")
