"""Byte-level BPE encoding and decoding. See ``prefix_tables`` for the algorithm.

The operators take a ranks file in ``tiktoken`` format and produce the same ids as that library, without special
tokens. They need no shuffle, return one row per input row (including duplicates), and preserve all columns except
those they replace. Null text is treated as empty and has no tokens. Texts are never truncated.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from logweir.llm.arrays import to_list_array, lengths_to_offsets
from logweir.llm.columns import sanitized_text, with_batch_columns
from logweir.llm.pieces import PreTokenizer
from logweir.llm.prefix_tables import ParallelTables, PrefixTable, Vocabulary

# Pre-tokenization pattern for GPT-2 style vocabularies. Each resulting piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SLICE_BYTES = 4 << 20
# Longer pieces are too rare to justify a vectorised NumPy step per byte.
_SHORT_PIECE_BYTES = 32


def encode(
    docs: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column. The pattern must not contain capturing groups."""
    codec = _load_codec(Path(ranks_file).read_bytes(), pattern)
    schema = "token_ids array<int>"
    return with_batch_columns(
        docs,
        sanitized_text(),
        schema,
        lambda: lambda texts: [codec.encode(texts)],
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. It is null if the list is null or contains a null or unknown id."""
    token_bytes = _load_codec(Path(ranks_file).read_bytes(), SPLIT_PATTERN).spellings

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(token_ids, token_bytes)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    codec = _load_codec(Path(ranks_file).read_bytes(), pattern)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, _decode_token_ids(token_ids, codec.spellings)]

    schema = "token_ids array<int>, decoded binary"
    return with_batch_columns(
        docs, sanitized_text(), schema, lambda: encode_and_decode, _SLICE_BYTES
    )


class Codec:
    """Encodes batches of texts, processing each distinct piece only once per batch."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.spellings = vocabulary.spellings()
        self._vocabulary = vocabulary
        self._tables = ParallelTables(vocabulary)
        self._splitter = PreTokenizer(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._splitter.split(texts)
        dict_encoded = pieces.combine_chunks().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = lengths_to_offsets([len(chunk) for chunk in pieces.chunks])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # A piece found in the vocabulary maps directly to that token, even if BPE merges would not produce it.
        vocab_ids = pc.index_in(pieces, self.spellings)
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        strategy = np.select(
            [vocab_ids.is_valid().to_numpy(zero_copy_only=False), is_short], [0, 1], 2
        )
        ids_by_strategy = [
            to_list_array(
                vocab_ids.drop_null(),
                np.ones(np.count_nonzero(strategy == 0), np.int64),
            ),
            self._tables.encode(pieces.filter(strategy == 1)),
            pa.array(
                map(self._encode_long, pieces.filter(strategy == 2).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(ids_by_strategy).take(
            strategy.argsort(kind="stable").argsort()
        )

    def _encode_long(self, piece: bytes) -> list[int]:
        table = PrefixTable(self._vocabulary)
        table.append(piece)
        return table.token_ids()


@lru_cache(maxsize=2)
def _load_codec(ranks: bytes, pattern: str) -> Codec:
    return Codec(Vocabulary.parse(ranks), pattern)


def _decode_token_ids(token_ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = token_ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    parts = to_list_array(
        token_bytes.take(valid_ids), token_ids.value_lengths().fill_null(0).to_numpy()
    )
    return pc.if_else(token_ids.is_valid(), pc.binary_join(parts, b""), None)
