"""A unigram vocabulary and what token counting and n-best encoding share.

Pieces and scores come from a SentencePiece model file.  A text gets a space
in front, and spaces are written as the piece separator.  No piece has a
separator behind another character, so a text falls into words that are
encoded independently of each other.
"""

from __future__ import annotations

import re

import numpy as np

SEPARATOR = "▁"
WORDS = re.compile(f"{SEPARATOR}*[^{SEPARATOR}]+|{SEPARATOR}+")
UNKNOWN_PENALTY = 10.0
# Odd numbers that spread the hashes of pieces, and the size of their table.
HASH_FACTOR, SLOT_FACTOR, TABLE_BITS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 20


class Vocabulary:
    """Pieces with their ids and scores, and an automaton that finds them in a word."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        sizes = range(self.processor.get_piece_size())
        is_text = [
            not (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i)) for i in sizes
        ]
        self.pieces = [self.processor.id_to_piece(i) for i in sizes]
        self.bytes = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.finder = ahocorasick.Automaton()
        scores = []
        for i, piece in enumerate(self.pieces):
            if is_text[i]:
                scores.append(self.processor.get_score(i))
                self.finder.add_word(piece, (len(piece), scores[-1], i))
        self.finder.make_automaton()
        self.characters = {piece for i, piece in enumerate(self.pieces) if is_text[i] and len(piece) == 1}
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self.scores = np.array([self.processor.get_score(i) for i in sizes])
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.longest = max(len(piece) for i, piece in enumerate(self.pieces) if is_text[i])
        self.numbers_by_hash = self.hash_table([i for i in sizes if is_text[i]])
        # What each piece adds to a text that has one more space in front.
        texts = [piece.replace(SEPARATOR, " ").encode() for piece in self.pieces]
        for byte, piece in enumerate(self.bytes):
            texts[piece] = bytes([byte])
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_starts = np.cumsum([0, *map(len, texts)])

    def hash_table(self, pieces: list[int]) -> np.ndarray:
        """Table in which a piece stands at the slot of its hash, or at the next free one."""
        self.hashes = np.zeros(len(self.pieces), "u8")
        table = np.full(1 << TABLE_BITS, -1, np.int32)
        for i in pieces:
            value = 0
            for character in self.pieces[i]:
                value = (value * HASH_FACTOR + ord(character)) % (1 << 64)
            self.hashes[i] = value
            slot = value * SLOT_FACTOR % (1 << 64) >> (64 - TABLE_BITS)
            while table[slot] >= 0:
                slot = (slot + 1) % len(table)
            table[slot] = i
        return table

    def pieces_by_end(self, text: str, longest: int) -> np.ndarray:
        """The piece of each length (first index) that ends at each character (second index), or -1."""
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
        found = np.full((longest + 1, len(characters)), -1, np.int32)
        hashes = np.zeros(len(characters) + 1, "u8")
        for length in range(1, min(longest, len(characters)) + 1):
            # Of the characters from the current length on, the last ``length`` ones.
            hashes = hashes[:-1] * np.uint64(HASH_FACTOR) + characters[length - 1 :]
            slots = (hashes * np.uint64(SLOT_FACTOR) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            pieces = self.numbers_by_hash[slots]
            at = np.flatnonzero(pieces >= 0)
            while len(at):
                same = self.hashes[pieces[at]] == hashes[at]
                found[length, at[same] + length - 1] = pieces[at[same]]
                at = at[~same]
                slots[at] = (slots[at] + 1) % len(self.numbers_by_hash)
                pieces[at] = self.numbers_by_hash[slots[at]]
                at = at[pieces[at] >= 0]
        return found


def words_of(text: str) -> list[str]:
    """Words of a text with the separators before them; an empty text has none."""
    if not text:
        return []
    escaped = f" {text}".replace(" ", SEPARATOR)
    if SEPARATOR * 2 not in escaped:
        return [SEPARATOR + word for word in escaped[1:].split(SEPARATOR)]
    return WORDS.findall(escaped)
