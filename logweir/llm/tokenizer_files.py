"""A common interface to Hugging Face and SentencePiece tokenizers: token ids, offsets and word boundaries."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logweir.llm.arrays import find_runs

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class WordTokenizer(Protocol):
    """A tokenizer that encodes each word independently, without adding special tokens, truncating or padding."""

    special_strings: list[str]

    def ids(self, text: str) -> list[int]: ...

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return an (id, start, end) row per token, with character offsets, and each word's first token index."""


def tokenizer_loader(path: str | Path) -> Callable[[], WordTokenizer]:
    """Return a tokenizer factory for a SentencePiece ``.model`` or a Hugging Face ``tokenizers`` file.

    The factory captures the file's contents, so executors do not need a copy of the file.
    """
    tokenizer_cls = (
        _SentencePieceTokenizer
        if Path(path).suffix == ".model"
        else _HuggingFaceTokenizer
    )
    return partial(tokenizer_cls, Path(path).read_bytes())


class _HuggingFaceTokenizer:
    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.special_strings = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            _token_rows(encoding.ids, encoding.offsets),
            find_runs(np.array(encoding.word_ids))[0],
        )


class _SentencePieceTokenizer:
    """SentencePiece adapter that infers word boundaries from the vocabulary.

    SentencePiece does not pre-tokenize, but it can only merge characters that are adjacent in some piece. A word
    therefore starts at each space whose preceding character never precedes a space in the vocabulary.
    """

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        before_space = {
            left
            for piece in pieces
            for left, right in zip(piece, piece[1:])
            if right == _SPACE_MARKER
        }
        self._opens_word = np.array(
            [piece.startswith(_SPACE_MARKER) for piece in pieces]
        )
        self._closes_word = np.array(
            [piece[-1] not in before_space for piece in pieces]
        )
        self.special_strings = []

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._model.encode(text, return_type="offset_mapping")
        tokens = _token_rows(encoding["ids"], encoding["offsets"])
        is_word_start = np.ones(len(tokens), bool)
        is_word_start[1:] = (
            self._closes_word[tokens[:-1, 0]] & self._opens_word[tokens[1:, 0]]
        )
        return tokens, np.flatnonzero(is_word_start)


def _token_rows(ids: list[int], offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.column_stack(
        (np.array(ids, np.int32), np.array(offsets, np.int32).reshape(-1, 2))
    )
