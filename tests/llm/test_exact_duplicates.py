import hashlib

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from logweir.llm.bloom import MAX_WORDS, BloomFilter
from logweir.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from logweir.llm.groups import salted_join
from logweir.session import scoped_settings
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(["Same TEXT", "same text", "same text ", "Étude", "étude", "ÉTUDE"]),
    *(
        (1_000 + n, "a third of the rows" if n % 3 == 0 else generate_text(n, 5))
        for n in range(1_500)
    ),
]


def brute_force_exact_duplicates() -> list[tuple]:
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for _, text in ROWS
    ]
    ids_by_digest = {}
    for (doc_id, _), digest in zip(ROWS, digests):
        ids_by_digest.setdefault(digest, []).append(doc_id)
    max_ids = {
        digest: sort_rows(zip(doc_ids))[-1][0]
        for digest, doc_ids in ids_by_digest.items()
    }
    return [
        (
            doc_id,
            max_ids[digest],
            len(ids_by_digest[digest]),
            doc_id == max_ids[digest],
            digest,
        )
        for (doc_id, _), digest in zip(ROWS, digests)
    ]


@pytest.mark.parametrize(
    "max_words", [MAX_WORDS, 1], ids=["roomy filter", "saturated filter"]
)
def test_marks_and_drops_exact_duplicates(spark, max_words, capsys):
    docs = documents(spark, ROWS)
    expected = brute_force_exact_duplicates()
    assert rows(mark_exact_duplicates(docs, max_words)) == sort_rows(expected)
    deduped_df = drop_exact_duplicates(docs, max_words)
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        {row for row, marked_row in zip(ROWS, expected) if marked_row[3]}
    )
    assert_extra_columns_preserved(deduped_df)
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "row_number(), 1, Partial" in plan
        and "Python" not in plan
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    key_col = col("key")
    duplicate_dfs = [
        spark.range(n_copies * 500).select(
            (col("id") % 500 - 500 * n_copies).alias("key")
        )
        for n_copies in (2, 3)
    ]
    keys_df = (
        spark.range(60_000).toDF("key").union(duplicate_dfs[0]).union(duplicate_dfs[1])
    )
    bloom_filter = BloomFilter.of_repeats(keys_df, key_col, 62_500)
    hits = [key for (key,) in rows(bloom_filter.hits(keys_df, key_col))]
    assert sum(key < 0 for key in hits) == 2_500
    assert len(hits) - 2_500 < 0.03 * 60_000
    assert bloom_filter.misses(keys_df, key_col).count() == 62_500 - len(hits)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    group_sizes_df = skewed_df.groupBy("key").agg(count("*").alias("group_size"))
    shuffle_join_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, shuffle_join_settings):
        joined_rows = (
            salted_join(skewed_df, group_sizes_df, "key", col("id"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 9_000
    assert len({row.task for row in joined_rows if row.group_size == 3_000}) == 3


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert rows(mark_exact_duplicates(docs)) == rows(drop_exact_duplicates(docs)) == []
