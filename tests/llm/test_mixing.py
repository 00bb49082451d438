import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, expr, lit

from logweir.llm.mixing import (
    mix_sources,
    poisson_quantile,
    repetition_rates,
    tempered_weights,
)
from logweir.session import create_small_dataframe
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents

WEIGHTS = {"large": 2.0, "small": 1.0, None: 1.0, "absent": 5.0}


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 8000 THEN 'large' WHEN id < 8002 THEN 'small' WHEN id < 9000 THEN 'unweighted' END"
    return spark.range(0, 10_000, 1, 2).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (math.exp(-mean) * mean**k / math.factorial(k) for k in count())
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (probability, mean)
        for probability in (0.0, 0.3, 0.37, 0.9, 1 - 1e-9)
        for mean in (0.0, 0.01, 1.0, 15.9)
    ]
    result_df = create_small_dataframe(spark, cases, "u double, m double").select(
        "*", poisson_quantile(col("u"), col("m"))
    )
    assert rows(result_df) == [(*case, compute_quantile(*case)) for case in cases]


def test_poisson_sampling_matches_source_weights(docs):
    mixed_rows = mix_sources(docs, WEIGHTS, scale=2).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"large": 10_000, "small": 5_000, None: 5_000}, rel=0.05
    )
    repetition_histogram = Counter(
        Counter(row.doc_id for row in mixed_rows if row.source == "large").values()
    )
    expected = [
        8_000 * math.exp(-1.25) * 1.25**k / math.factorial(k) for k in (1, 2, 3)
    ]
    assert [repetition_histogram[k] for k in (1, 2, 3)] == pytest.approx(
        expected, rel=0.1
    )
    # Any contiguous slice of the output should match the overall source distribution.
    assert Counter(row.source for row in mixed_rows[:2_000])["small"] == pytest.approx(
        500, rel=0.15
    )


def test_sampling_and_order_depend_only_on_seed(docs, capsys):
    mixed_df = mix_sources(docs, WEIGHTS)
    assert (
        mixed_df.collect()
        == mix_sources(docs.repartition(5), WEIGHTS, max_broadcast=0).collect()
    )
    assert mixed_df.collect() != mix_sources(docs, WEIGHTS, seed=1).collect()
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_repetition_rates_use_custom_size_column(spark):
    docs = create_small_dataframe(
        spark,
        [("a", 90), ("a", None), ("b", 10), ("c", 0)],
        "source string, n_tokens int",
    )
    size_col = col("n_tokens")
    rates_df = repetition_rates(
        docs, tempered_weights(docs, 0.5, size_col), size=size_col
    )
    assert rows(rates_df) == [("a", pytest.approx(75 / 90)), ("b", pytest.approx(2.5))]


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"source": lit(None).cast("string"), "tags": expr("map(1, 2)")}
    )
    mixed_df = mix_sources(docs, tempered_weights(docs, 1), scale=12)
    assert mixed_df.columns == docs.columns
    assert set(rows(mixed_df, "doc_id", "text")) == set(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(mixed_df)
    assert (
        rows(mix_sources(docs, {})) == rows(mix_sources(docs.limit(0), WEIGHTS)) == []
    )


@pytest.mark.parametrize(("weight", "scale"), [(math.nan, 1), (math.inf, 1), (1.0, -1)])
def test_rejects_invalid_weight_or_scale(docs, weight, scale):
    with pytest.raises(ValueError, match="finite"):
        mix_sources(docs, {"large": weight}, scale)
