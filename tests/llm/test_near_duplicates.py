import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import hyperminhash
from logweir.llm.components import connected_components
from logweir.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from logweir.llm.scratch import ScratchDir
from logweir.session import create_small_dataframe
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    words,
)


def numbered(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def compute_sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = hyperminhash.shingle_sets(pa.array(texts), 1)
    return hyperminhash.sketch(shingles, sizes), sizes


def replace_random_words(seed: int, base_words: list[str], n_edits: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(base_words)), n_edits)
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(base_words)
    )


def brute_force_near_duplicates(
    given_rows: list[tuple], shingle_size: int
) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in given_rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]
    clusters = [{row_index} for row_index in range(len(shingle_sets))]
    for i, j in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            for row_index in (merged := clusters[i] | clusters[j]):
                clusters[row_index] = merged
    doc_ids = [doc_id for doc_id, _ in given_rows]
    min_ids = [
        min(
            (
                doc_ids[row_index]
                for row_index in cluster
                if doc_ids[row_index] is not None
            ),
            default=None,
        )
        for cluster in clusters
    ]
    return sort_rows(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(doc_ids, shingle_sets, min_ids)
    )


def test_register_encodes_leading_zeros_and_mantissa():
    hashes = np.array(
        [(3 << 56) | (0b0001_1000_0000_01 << 42), (3 << 56) | (1 << 55)], np.uint64
    )
    (registers,) = hyperminhash.sketch(hashes, np.array([2]))
    assert np.flatnonzero(registers).tolist() == [3] and divmod(registers[3], 1024) == (
        4,
        0b1000_0000_01,
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = compute_sketches(
        [numbered(2_000 * n, 2_000 * (n + 1)) for n in range(150)]
    )
    collision_counts = [
        np.count_nonzero((left == right) & (left > 0))
        for left, right in combinations(registers, 2)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        hyperminhash.expected_collisions(2_000, sizes[:1])[0], rel=0.2
    )


@pytest.mark.parametrize("union", [10, 100, 3_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(union):
    estimates = []
    for start in range(0, 60 * union, union):
        pair = [
            numbered(start, start + union * 9 // 10),
            numbered(start + union // 10, start + union),
        ]
        registers, sizes = compute_sketches(pair)
        band_keys = hyperminhash.band_keys(
            registers, hyperminhash.registers_per_band(0.8)
        )
        assert (band_keys[0] == band_keys[1]).any()
        assert hyperminhash.may_reach_threshold(
            0.8, registers[0], sizes[0], registers[1:], sizes[1:]
        ).all()
        estimates.append(
            hyperminhash.estimate_jaccard(
                registers[0], sizes[0], registers[1:], sizes[1:]
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


def test_unrelated_short_texts_share_no_lsh_band():
    band_keys = hyperminhash.band_keys(
        compute_sketches([numbered(3 * n, 3 * n + 3) for n in range(200)])[0], 6
    )
    assert len(np.unique(band_keys)) == band_keys.size


def test_clusters_match_brute_force(spark):
    base_words = words(1, 60)
    given_rows = [
        *EDGE_CASE_ROWS,
        # Pairs with Jaccard similarity of exactly 80% and just below.
        *enumerate(
            [numbered(0, 81), numbered(0, 101), numbered(200, 280), numbered(200, 301)]
        ),
        *enumerate(["Alone", "aLONE\n", "É", "é", "other"], start=10),
        # A transitive chain of near-duplicates whose endpoints have low similarity.
        *((30 - n, numbered(1_000 + 8 * n, 1_100 + 8 * n)) for n in range(8)),
        # Large LSH buckets in which most candidate pairs fall just below the threshold.
        *((100 + n, replace_random_words(n, base_words, 2 + n % 3)) for n in range(90)),
    ]
    marked_df = mark_near_duplicates(
        documents(spark, given_rows), shingle_words=2, tile_sets=16
    )
    assert rows(marked_df) == brute_force_near_duplicates(given_rows, 2)


def test_keeps_one_row_per_cluster(spark):
    base_words = words(2, 300)
    near_duplicates = [
        (1_000 + n, replace_random_words(n, base_words, 1)) for n in range(600)
    ]
    exact_duplicates = [(2_000 + n, generate_text(3, 30)) for n in range(600)]
    deduped_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *near_duplicates, *exact_duplicates])
    )
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        {*EDGE_CASE_ROWS, near_duplicates[0], exact_duplicates[0]}
        - {(None, generate_text(905, 40))}
    )
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(12), 12)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    with ScratchDir(spark, "components") as scratch:
        actual = rows(
            connected_components(
                create_small_dataframe(spark, edges, "one bigint, other bigint"),
                scratch,
            )
        )
    assert actual == [
        *((node, 0) for node in range(1, 12)),
        *((node, 100) for node in range(101, 201)),
    ]
