import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logweir.llm.token_counts import ChunkedEncoder, count_tokens, tokenize
from logweir.llm.tokenizer_files import tokenizer_loader
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    get_tokenizer_path,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Contractions, special tokens, combining marks and jamo that normalisation composes, and runs longer than the overlap.
TEXT_FRAGMENTS = [
    "a",
    "B ",
    "'s",
    "'re",
    "'",
    " ",
    "\n",
    "é",
    "̣",
    "İ",
    "<|endoftext|>",
    "<|",
    "!",
    "12",
    "漢",
]
TEXT_FRAGMENTS += ["ᄀ", "ᅡ", "😀", "Σ", "x" * 70, " " * 70, "▁", "<s>"]


def build_reference_encoder(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(50, 20), (7, 1)])
def test_chunked_encoding_matches_full_text_encoding(name, chunk_chars, overlap_chars):
    encoder = ChunkedEncoder(
        tokenizer_loader(get_tokenizer_path(name))(), chunk_chars, overlap_chars
    )
    reference_encode = build_reference_encoder(name)

    @settings(max_examples=120, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=120).map(
            "".join
        )
    )
    def assert_matches_reference(text):
        assert np.concatenate(
            list(encoder.stretches(text))
        ).tolist() == reference_encode(text)

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_expands_only_as_needed_for_long_words(monkeypatch, name):
    encoder = ChunkedEncoder(tokenizer_loader(get_tokenizer_path(name))(), 200, 30)
    text = "some words " * 500 + "q" * 1_000 + " more words" * 500
    chunk_lengths = []
    original_encode = encoder._encode

    def encode_spy(full_text: str, start: int, stop: int):
        chunk_lengths.append(stop - start)
        return original_encode(full_text, start, stop)

    monkeypatch.setattr(encoder, "_encode", encode_spy)
    assert np.concatenate(
        list(encoder.stretches(text))
    ).tolist() == build_reference_encoder(name)(text)
    assert (
        np.median(chunk_lengths) == 260 and 1_000 < max(chunk_lengths) < len(text) / 2
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_and_ids_match_reference_tokenizer(spark, name):
    given_rows = [
        *EDGE_CASE_ROWS,
        (1, "It's <|endoftext|><|ENDOFTEXT|> á ́b"),
        (2, "".join(TEXT_FRAGMENTS) * 30),
    ]
    docs = documents(spark, given_rows)
    reference_encode = build_reference_encoder(name)
    counts_df = count_tokens(
        docs.withColumnRenamed("count", "n_tokens"),
        get_tokenizer_path(name),
        chunk_chars=1_000,
    )
    assert rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(reference_encode(text))) for doc_id, text in given_rows
    )
    encoded_df = tokenize(docs, get_tokenizer_path(name), chunk_chars=1_000)
    assert rows(encoded_df, "doc_id", "token_ids") == sort_rows(
        (doc_id, reference_encode(text)) for doc_id, text in given_rows
    )
    assert_extra_columns_preserved(encoded_df)


@pytest.mark.parametrize(("given_rows", "expected"), [([], []), ([(1, None)], [(0,)])])
def test_empty_input_and_null_text(spark, given_rows, expected):
    assert (
        rows(
            count_tokens(
                documents(spark, given_rows), get_tokenizer_path(TOKENIZER_FILES[0])
            ),
            "n_tokens",
        )
        == expected
    )
