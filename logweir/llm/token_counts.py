"""Tokenization and token counting for texts of any length, using overlapping chunks.

A tokenizer needs about 100 times a text's size in memory, so large texts are encoded in overlapping chunks and
spliced where the encodings provably agree. The result is identical to encoding the whole text at once.

Both operators accept a Hugging Face ``tokenizers`` file or a SentencePiece ``.model``. They do not add special
tokens, truncate or pad, and special token strings in the text are handled by the underlying library. They return one
row per input row, including duplicates, and preserve all columns except the one they overwrite. Null text is treated
as empty and has no tokens.
"""

import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.llm.arrays import lengths_to_segment_ids, split_words
from logweir.llm.columns import BatchFunction, sanitized_text, with_batch_columns
from logweir.llm.tokenizer_files import WordTokenizer, tokenizer_loader

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 100
_ASCII_SPACE = " \t\n\v\f\r"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add an ``n_tokens`` column with each document's token count."""
    load_encoder = _encoder_loader(tokenizer_file, chunk_chars, overlap_chars)

    def make_batch_fn() -> BatchFunction:
        counter = _TokenCounter(load_encoder())
        return lambda texts: [counter.count(texts)]

    return with_batch_columns(
        docs, sanitized_text(), "n_tokens bigint", make_batch_fn, slice_bytes=4 << 20
    )


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add a ``token_ids`` column with each document's token ids."""
    load_encoder = _encoder_loader(tokenizer_file, chunk_chars, overlap_chars)

    def make_batch_fn() -> BatchFunction:
        encoder = load_encoder()
        return lambda texts: [
            [
                np.concatenate(list(encoder.stretches(text)))
                for text in texts.to_pylist()
            ]
        ]

    return with_batch_columns(
        docs, sanitized_text(), "token_ids array<int>", make_batch_fn
    )


def _encoder_loader(
    tokenizer_file: str | Path, chunk_chars: int, overlap_chars: int
) -> Callable[[], "ChunkedEncoder"]:
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need a positive length")
    load_tokenizer = tokenizer_loader(tokenizer_file)
    return lambda: ChunkedEncoder(load_tokenizer(), chunk_chars, overlap_chars)


class _Chunk(NamedTuple):
    """Encoding of ``text[start:stop]``: (id, start, end) rows with absolute offsets, and each word's first row."""

    start: int
    stop: int
    tokens: np.ndarray
    word_starts: np.ndarray


class ChunkedEncoder:
    """Encodes a text in chunks that extend ``overlap_chars`` past each chunk boundary.

    A tokenizer normalizes its input, pre-tokenizes it into words from left to right, and encodes each word
    independently. The left chunk is therefore correct until shortly before its end, and the right chunk is correct
    from any position where both chunks start a word. Such a word boundary is used as a splice point only if its
    distance from both chunk edges exceeds the longest special token, normalization cannot cross it, and both chunks
    produce the same ids and offsets for the words on either side. If there is no such boundary, the overlap is widened.
    """

    def __init__(
        self,
        tokenizer: WordTokenizer,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        self.tokenizer = tokenizer
        self.chunk_chars = chunk_chars
        self._overlap = overlap_chars
        self._margin = max([4, *map(len, tokenizer.special_strings)])

    def stretches(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's token ids, one array per segment between splice points."""
        left = self._encode(text, 0, self.chunk_chars + self._overlap)
        start_index = 0
        boundary = self.chunk_chars
        overlap = self._overlap
        while left.stop < len(text):
            next_boundary = boundary + max(self.chunk_chars, overlap)
            right = self._encode(
                text, max(boundary - overlap, left.start), next_boundary + self._overlap
            )
            if splice := self._splice(text, left, start_index, right):
                yield left.tokens[start_index : splice[0], 0]
                left = right
                start_index = splice[1]
                boundary = next_boundary
                overlap = self._overlap
            else:
                overlap *= 4
                left = self._encode(text, left.start, boundary + overlap)
        yield left.tokens[start_index:, 0]

    def _encode(self, text: str, start: int, stop: int) -> _Chunk:
        tokens, word_starts = self.tokenizer.located(text[start:stop])
        tokens[:, 1:] += start
        return _Chunk(start, min(stop, len(text)), tokens, word_starts)

    def _splice(
        self, text: str, left: _Chunk, start_index: int, right: _Chunk
    ) -> tuple[int, int] | None:
        """Return the index in each chunk of the first token after a safe splice point, or None if there is none."""
        low = right.start + self._margin
        high = left.stop - self._margin
        right_boundaries = {
            pos: (index, context)
            for pos, index, context in _iter_word_boundaries(right, low, high)
        }
        for pos, index, context in _iter_word_boundaries(left, low, high):
            if (
                index >= start_index
                and pos in right_boundaries
                and _is_normalization_boundary(text[pos])
            ):
                right_index, right_context = right_boundaries[pos]
                if np.array_equal(context, right_context):
                    return index, right_index
        return None


def _iter_word_boundaries(
    chunk: _Chunk, low: int, high: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (position, next token index, tokens of both adjacent words) for each word boundary in a range."""
    word_offsets = np.append(chunk.word_starts, len(chunk.tokens))
    positions = chunk.tokens[word_offsets[1:-1], 1]
    for word_index in np.flatnonzero((positions >= low) & (positions <= high)):
        context_start, index, context_stop = word_offsets[word_index : word_index + 3]
        if chunk.tokens[index - 1, 2] <= positions[word_index]:
            yield int(positions[word_index]), int(index), chunk.tokens[
                context_start:context_stop
            ]


def _is_normalization_boundary(character: str) -> bool:
    """Return whether normalization never composes this character with preceding ones, unlike marks and Hangul jamo."""
    first = unicodedata.normalize("NFKD", character)[0]
    return not (unicodedata.category(first).startswith("M") or "ᅠ" <= first <= "ᇿ")


class _TokenCounter:
    """Per-task token counter.

    A text that fits in one chunk needs no splicing or offsets. If the tokenizer discards whitespace, the text's token
    count is the sum over its words, so each distinct word is tokenized once and its count is cached.
    """

    def __init__(self, encoder: ChunkedEncoder):
        self._encoder = encoder
        self._ids = encoder.tokenizer.ids
        self._known: dict[str, int] = {}
        self._known_bytes = 0
        special_token_whitespace = set(
            "".join(encoder.tokenizer.special_strings)
        ) & set(_ASCII_SPACE)
        self._by_word = not special_token_whitespace and all(
            self._ids(word + space + word) == 2 * self._ids(word)
            for word in "a1."
            for space in _ASCII_SPACE
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        use_word_cache = (
            pc.utf8_length(texts).to_numpy() <= self._encoder.chunk_chars
        ) & self._by_word
        counts = np.zeros(len(texts), np.int64)
        counts[use_word_cache] = self._sum_over_words(texts.filter(use_word_cache))
        for row in np.flatnonzero(~use_word_cache):
            counts[row] = sum(map(len, self._encoder.stretches(texts[row].as_py())))
        return counts

    def _sum_over_words(self, texts: pa.Array) -> np.ndarray:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words, n_words = split_words(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        for word in set(distinct_words).difference(self._known):
            self._known[word] = len(self._ids(word))
            self._known_bytes += len(word) + _CACHE_ENTRY_BYTES
        tokens_per_word = np.fromiter(
            map(self._known.get, distinct_words), np.int64, len(distinct_words)
        )
        return np.bincount(
            lengths_to_segment_ids(n_words),
            tokens_per_word[encoded.indices.to_numpy()],
            len(texts),
        )
