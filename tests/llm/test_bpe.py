import random
import sys
from itertools import batched, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from logweir.llm import bpe
from logweir.llm.prefix_tables import PrefixTable, Vocabulary
from logweir.session import create_small_dataframe
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    get_tokenizer_path,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WHOLE_TEXT_PATTERN = r"[\s\S]+"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.parse(get_tokenizer_path(RANKS_FILE).read_bytes())


def build_reference_encoder(vocabulary: Vocabulary, pattern: str = bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encoding_matches_tiktoken_on_random_texts(vocabulary):
    rng = random.Random(1)
    fragments = [
        *"aaeeinst  \n\t\x1c\x85'.!=01éß漢😀 ́",
        "'ll",
        "<|endoftext|>",
        "the",
        "tion",
        "a" * 40,
        " " * 40,
    ]
    texts = [
        "".join(rng.choices(rng.sample(fragments, 6), k=rng.randrange(80)))
        for _ in range(1_000)
    ]
    assert bpe.Codec(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_pretokenization_matches_tiktoken_for_all_characters(vocabulary):
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # After a letter or digit, a contraction is one pre-token. Otherwise its apostrophe joins the preceding character.
    texts = ["'s".join(chunk) + "'s" for chunk in batched(characters, 64)]
    actual = bpe.Codec(vocabulary).encode(pa.array(texts)).to_pylist()
    reference_encode = build_reference_encoder(vocabulary)
    assert [
        text[0]
        for text, token_ids in zip(texts, actual, strict=True)
        if token_ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidates, 35)
    shuffled_vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(100)]
    assert bpe.Codec(shuffled_vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(shuffled_vocabulary), texts)
    )


def test_prefix_table_encodes_every_prefix(vocabulary):
    text = "internationalisation of aaaaaaa"
    table = PrefixTable(vocabulary)
    reference_encode = build_reference_encoder(vocabulary, WHOLE_TEXT_PATTERN)
    for character in text:
        table.append(character.encode())
    assert all(
        table.token_ids(length) == reference_encode(text[:length])
        for length in range(len(text) + 1)
    )


def test_replace_reencodes_only_near_the_edit(vocabulary, monkeypatch):
    rng = random.Random(2)
    table = PrefixTable(vocabulary)
    reference_encode = build_reference_encoder(vocabulary, WHOLE_TEXT_PATTERN)
    table.append(bytes(rng.choices(b"aeinrst ", k=3_000)))
    reencoded_lengths = []
    original_append = table.append
    monkeypatch.setattr(
        table,
        "append",
        lambda chunk: (reencoded_lengths.append(len(chunk)), original_append(chunk)),
    )
    for start in (0, *rng.sample(range(2_500), 30), 2_900):
        previous_data, stop, reencoded_lengths[:] = (
            table.data,
            start + rng.randrange(5),
            [],
        )
        table.replace(start, stop, b"sea")
        assert table.data == previous_data[:start] + b"sea" + previous_data[stop:]
        assert table.token_ids() == reference_encode(table.data.decode())
        assert sum(reencoded_lengths) <= 3 + 2 * vocabulary.longest


def test_round_trip_handles_edge_case_rows(spark, vocabulary):
    given_rows = [*EDGE_CASE_ROWS, (1, "z" * 20_000)]
    reference_encode = build_reference_encoder(vocabulary)
    expected = sort_rows(
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in given_rows
    )
    docs = documents(spark, given_rows)
    ranks_path = get_tokenizer_path(RANKS_FILE)
    for result_df in (
        bpe.round_trip(docs, ranks_path),
        bpe.decode(bpe.encode(docs, ranks_path), ranks_path),
    ):
        assert rows(result_df, "doc_id", "token_ids", "decoded") == expected
    assert_extra_columns_preserved(result_df)


def test_decode_returns_null_for_null_or_unknown_token_ids(spark, vocabulary):
    token_id_lists = [None, [], [0], [0, None], [-1], [10**6]]
    encoded_df = create_small_dataframe(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded_rows = rows(
        bpe.decode(encoded_df, get_tokenizer_path(RANKS_FILE)), "doc_id", "decoded"
    )
    assert [decoded for _, decoded in decoded_rows] == [
        None,
        b"",
        vocabulary.tokens[0],
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("given_rows", "expected"), [([], []), ([(1, None)], [([], b"")])]
)
def test_round_trip_handles_empty_input_and_null_text(spark, given_rows, expected):
    assert (
        rows(
            bpe.round_trip(
                documents(spark, given_rows), get_tokenizer_path(RANKS_FILE)
            ),
            "token_ids",
            "decoded",
        )
        == expected
    )
