import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from logweir.llm import arrays
from logweir.llm.blocks import Blocks
from logweir.llm.scratch import ScratchDir


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAÉ\x00\x08\t\r\x0e \x1f", "x" * 7, "X" * 16])).map(
            "".join
        ),
        max_size=6,
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, n_words = arrays.hash_lowercased_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in text.encode().lower().split()]
    assert n_words.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_stable_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 3, 1, 2**63, 1, 0, 2**63 + 3], np.uint64)
    assert arrays.stable_argsort(hashes).tolist() == [4, 1, 3, 2, 0, 5]


def test_each_block_gets_its_own_partition_with_identical_texts(spark):
    with ScratchDir(spark, "blocks") as scratch:
        blocks = Blocks.deal(
            spark.range(2_000).selectExpr("id AS doc_id", "repeat('x', 36) AS text"),
            scratch,
            10_000,
        )
        block_sizes = (
            blocks.rows.groupBy("block")
            .count()
            .select("count", spark_partition_id())
            .collect()
        )
    assert len({partition_id for _, partition_id in block_sizes}) == blocks.count >= 20
    assert max(block_sizes)[0] < 150
