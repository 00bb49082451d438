"""Tests for the built-in queries and the pipeline, using the small corpus and a synthetic one with injected cases."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from logweir.llm import bpe, queries
from logweir.llm.scratch import ScratchDir
from logweir.session import create_small_dataframe
from tests.builders import rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_tokenizer_path,
)
from tests.llm.test_repeated_spans import (
    brute_force_repeated_spans as spans_by_brute_force,
)
from tests.llm.test_toxicity import LABEL_SCHEMA
from tests.llm.test_toxicity import text as sometimes_toxic


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def corpus(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(corpus) -> list[tuple[int, str]]:
    return corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicates(spark, folder, corpus):
    assert_same_rows(
        queries.exact_duplicates(spark, folder),
        corpus.sql(queries.EXACT_DUPLICATES_SQL),
    )


def test_quality_report(spark, folder, corpus):
    expected = corpus.sql(queries.TEXT_STATISTICS_SQL)
    assert_same_rows(
        queries.quality_report(spark, folder).select(*expected.columns), expected
    )


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.COUNTING_TOKENIZER)))
    counts = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, folder)) == [
        (*row, row[2] > 2048) for row in counts
    ]


def test_bpe_round_trip(spark, folder, texts):
    encoded_df = bpe.encode(
        queries.read_table(spark, folder, "documents"),
        get_tokenizer_path(queries.ENCODING_RANKS),
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(text.encode()),
        )
        for (doc_id, text), (_, ids) in zip(
            texts, rows(encoded_df, "doc_id", "token_ids"), strict=True
        )
    ]
    assert rows(queries.bpe_round_trip(spark, folder)) == expected


def test_repeated_spans(spark, folder, texts):
    reference = spans_by_brute_force(texts, 50)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in reference
    ]
    assert rows(queries.repeated_spans(spark, folder)) == expected


def test_page_texts(spark, folder, corpus):
    expected = []
    for page_id, url, page_html in corpus.sql(
        "SELECT page_id, url, html FROM pages ORDER BY page_id"
    ).fetchall():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, folder)) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    held_out = queries.language_model_scores(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id, _ in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert sum(row.score - row.base_score for row in held_out) > 0


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    confusion = Counter(
        rows(
            held_out_df.join(queries.read_table(spark, folder, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
        and confusion[1, 1]
    )


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    base_rows = [(n, sometimes_toxic(n)) for n in range(200)]
    injected_rows = [
        (300, base_rows[1][1].upper()),
        (301, base_rows[2][1] + " more"),
        (305, sometimes_toxic(305)),
    ]
    docs = documents(spark, [*base_rows, *injected_rows, *EDGE_CASE_ROWS]).withColumn(
        "source", expr("string(doc_id % 2)")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, input_df, folder):
            assert input_df.columns == docs.columns
            stage_inputs.append(Counter(rows(input_df, "doc_id", "text")))
            return stage(session, input_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs
    assert set(raw - non_toxic) == {*base_rows[::5], injected_rows[2]}
    assert set(non_toxic - exact_deduped) == {
        base_rows[1],
        (901, None),
        (905, generate_text(905, 40)),
        (None, generate_text(905, 40)),
    }
    assert set(exact_deduped - near_deduped) == {injected_rows[1]}
    assert set(mixed) < set(near_deduped) and mixed.total() == pytest.approx(
        near_deduped.total(), rel=0.25
    )
    decoded = rows(
        bpe.decode(result_df, get_tokenizer_path(queries.ENCODING_RANKS)),
        "doc_id",
        "decoded",
    )
    assert Counter((doc_id, data.decode()) for doc_id, data in decoded) == mixed


def test_scratch_tables_are_deleted_when_an_operator_fails(spark):
    with pytest.raises(RuntimeError), ScratchDir(spark, "failing") as scratch:
        table = scratch.table(spark.range(3))
        raise RuntimeError
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        table.collect()
