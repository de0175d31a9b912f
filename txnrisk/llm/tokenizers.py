"""Public tokenizers as vocabularies that travel to tasks and are set up once in each worker."""

from __future__ import annotations

import base64
import json
import re

import numpy as np

#: Pattern that splits text before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern counts it: without the four separators U+001C to U+001F.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 0x1C <= ord(c) <= 0x1F)
#: The pattern's engine overflows on runs of a million.
LONG_GAP = re.compile(f"[{WHITE_SPACE}]{{1000,}}")


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for U+0100 and on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary: a ``.tiktoken`` file of ranks, or the ``.json`` file of the same.

    Strings of special tokens count as plain text.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            if path.endswith(".json"):
                letters, model = _printable_bytes(), json.load(file)
                special = {token["id"] for token in model["added_tokens"]}
                self.ranks = {bytes(letters[c] for c in token): rank
                              for token, rank in model["model"]["vocab"].items() if rank not in special}
            else:
                self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = None

    def tokens(self) -> list[bytes]:
        """The bytes of each token id."""
        found = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            found[rank] = token
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        if self._encoding is None:
            import tiktoken

            self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        parts, done = [], 0
        for gap in LONG_GAP.finditer(text):
            # All of a gap but its last character is one piece; the last may start the next word.
            end = gap.end() - (gap.end() < len(text))
            parts += [self._encoding.encode_ordinary(text[done:gap.start()]),
                      self._encoding._encode_single_piece(text[gap.start():end])]
            done = end
        parts.append(self._encoding.encode_ordinary(text[done:]))
        return np.concatenate([np.array(part, np.int32) for part in parts])


class Pieces:
    """A SentencePiece model.  It puts a space before a text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        self._processor = None

    def __getstate__(self) -> dict:
        return {"model": self.model, "_processor": None}

    def _ready(self):
        if self._processor is None:
            import sentencepiece

            self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self._processor

    def tokens(self) -> list[bytes]:
        """The bytes of each token id; a byte token stands for its byte."""
        ready = self._ready()
        pieces = [(i, ready.id_to_piece(i)) for i in range(ready.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if ready.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in pieces]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        return np.array(self._ready().encode(text, num_threads=1), np.int32)
