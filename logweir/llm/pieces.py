"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from logweir.llm.arrays import find_runs

# A code point that no version of Unicode will ever assign.
_UNASSIGNED = sys.maxunicode


class PreTokenizer:
    """Splits text into regex matches the same way ``tiktoken`` does.

    The ``regex`` package may support a newer Unicode version. A newly assigned letter would then extend a word where
    ``tiktoken`` ends it, changing the token ids. Such characters are matched as if they were still unassigned.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        code_points = np.array([*_newer_code_points(), _UNASSIGNED])
        self._masks = dict.fromkeys(code_points.tolist(), _UNASSIGNED)
        run_starts, run_lengths = find_runs(code_points - np.arange(len(code_points)))
        ranges = zip(
            code_points[run_starts],
            code_points[run_starts + run_lengths - 1],
            strict=True,
        )
        self._any_newer = (
            "["
            + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in ranges)
            + "]"
        )

    def split(self, texts: pa.Array) -> pa.ChunkedArray:
        """Split texts into UTF-8 encoded pieces, returning one chunk per text."""
        needs_masking = pc.match_substring_regex(texts, self._any_newer).to_pylist()
        pieces_per_text = map(self._pieces, texts.to_pylist(), needs_masking)
        return pa.chunked_array(
            [pa.array(pieces, pa.binary()) for pieces in pieces_per_text], pa.binary()
        )

    def _pieces(self, text: str, needs_masking: bool) -> list[str]:
        if not needs_masking:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(text.translate(self._masks))
        ]


@cache
def _newer_code_points() -> list[int]:
    """Return the code points that are assigned in ``regex`` but not in ``tiktoken``, in ascending order.

    Relies on ``tiktoken`` encoding only the text that its pattern matches.
    """
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return list(map(ord, encoding.decode(encoding.encode_ordinary(assigned_chars))))
