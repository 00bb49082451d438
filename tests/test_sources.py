import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from logweir.jobs.training import SAMPLE
from logweir.schemas import ACCESS, only
from logweir.session import scoped_settings, create_small_dataframe
from logweir.sources.datasets import JsonDataset
from logweir.sources.dumps import read_dump_lines, read_event_dump
from logweir.sources.logfiles import read_collected_logs, read_log_lines
from logweir.sources.replay import restore_collected_logs, restore_dump_files
from logweir.sources.topics import (
    FolderBroker,
    KafkaBroker,
    register_json_table,
    open_broker,
    preview,
    read_json_topic,
)
from logweir.sources.versions import VersionedFolder
from tests.builders import request, rows, make_samples_df, texts, write_lines


def test_log_lines_are_wrapped_in_envelopes(work):
    write_lines(work, "day-1/access.log", [" first\t", "", "é\r"])
    Path(work.path, "access.log.2.gz").write_bytes(gzip.compress(b"rotated\n"))
    envelopes_df = read_log_lines(work, "access", "web-1", streaming=False)
    assert rows(envelopes_df, "message") == [("",), (" first\t",), ("rotated",), ("é",)]
    envelope = envelopes_df.filter("message = 'é'").first()
    assert (envelope.tags, envelope.host_name, envelope.envelope_version) == (
        ["access"],
        "web-1",
        "1",
    )
    assert envelope.file_path.endswith("/day-1/access.log")


def test_collected_logs_preserve_edge_case_source_metadata(spark, work):
    lines = [
        ("access", "007", r"C:\logs\a b=%2F*.log", "x"),
        ("client", "", "/var/lög/_c", ""),
        ("", "h", "", " "),
    ]
    lines_df = create_small_dataframe(
        spark,
        lines,
        "log_tag string, host_name string, file_path string, line_text string",
    )
    logs_dir = restore_collected_logs(
        lines_df.selectExpr("*", "1 AS line_id"), work / "logs"
    )
    envelopes_df = read_collected_logs(logs_dir, streaming=False)
    assert rows(
        envelopes_df.selectExpr("tags[0]", "host_name", "file_path", "message")
    ) == sorted(lines)


def test_read_collected_logs_returns_no_rows_without_files(work):
    assert rows(read_collected_logs(work, streaming=False)) == []


def test_line_ids_preserve_order_across_file_splits(spark, work):
    write_lines(work, "b.txt", [str(number) for number in range(300, 400)])
    write_lines(work, "a.txt", [str(number) for number in range(300)])
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_dump_lines(work).orderBy("line_id").collect()
    assert [int(line.line_text) for line in lines] == list(range(400))


def test_numbered_dumps_preserve_ids_and_text(spark, work):
    lines = [(-3, ""), (7, "\ta\tb ")]
    dump_dir = restore_dump_files(
        create_small_dataframe(spark, lines, "line_id bigint, line_text string"),
        work / "dump",
    )
    assert rows(read_dump_lines(dump_dir, numbered=True)) == lines


def test_event_dump_skips_notices_and_flags_malformed_records(work):
    write_lines(
        work, "dump.txt", ['% {"user": "hidden"}', '{"user": "r1"}', '{"user": "cut']
    )
    assert rows(read_event_dump(work), "request_id", "reason") == [
        (None, "not_object"),
        ("r1", None),
    ]


@pytest.mark.parametrize("arrays", [False, True])
def test_json_dataset_round_trip(spark, work, arrays):
    edge_cases = [
        request(url_path='{"a}\\\n😀}', referer="", user_agent=None, malicious=1),
        {},
    ]
    samples_df = make_samples_df(spark, edge_cases * 20)
    assert rows(JsonDataset(work, SAMPLE, arrays).save(samples_df).load()) == rows(
        samples_df
    )
    assert (
        rows(JsonDataset(work, SAMPLE, arrays).save(samples_df.limit(0)).load()) == []
    )


def test_each_array_file_is_plain_indented_json_of_bounded_size(spark, work):
    JsonDataset(work, SAMPLE, arrays=True).save(
        make_samples_df(spark, [request()] * 30).coalesce(1), file_bytes=2_000
    )
    documents = [
        path.read_text()
        for path in Path(VersionedFolder(work).current().path).glob("part-*")
    ]
    assert all(
        len(text) < 2_500 and text == json.dumps(json.loads(text), indent=4) + "\n"
        for text in documents
    )
    assert sum(len(json.loads(text)) for text in documents) == 30


def test_write_task_does_not_buffer_entire_array_file(spark, work, held_bytes):
    samples_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS sample_id", "repeat('x', 350) AS url_path"
    )
    JsonDataset(work, only(SAMPLE, samples_df.columns), arrays=True).save(samples_df)
    documents = [
        path.read_text()
        for path in sorted(Path(VersionedFolder(work).current().path).glob("part-*"))
    ]
    assert [
        text == json.dumps(json.loads(text), indent=4) + "\n" for text in documents
    ] == [True, True]
    assert [
        sample["sample_id"] for text in documents for sample in json.loads(text)
    ] == list(range(100_000))
    assert max(held_bytes.value) < 8 << 20


def test_large_rows_are_written_as_one_bounded_array_per_file(spark, work):
    samples_df = spark.range(0, 7, 1, 1).selectExpr(
        "id AS sample_id", "repeat('x', 2500000) AS url_path"
    )
    dataset = JsonDataset(work, only(SAMPLE, samples_df.columns), arrays=True).save(
        samples_df, file_bytes=4 << 20
    )
    documents = [
        path.read_text()
        for path in sorted(Path(VersionedFolder(work).current().path).glob("part-*"))
    ]
    assert [len(json.loads(text)) for text in documents] == [2, 2, 2, 1]
    assert rows(dataset.load()) == rows(samples_df)


def test_load_fails_on_truncated_json_array(work):
    dataset = JsonDataset(
        write_lines(work, "samples.json", ['[{"sample_id": 1}, {"sam']),
        SAMPLE,
        arrays=True,
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        dataset.load().collect()


def test_registered_json_table_is_queryable_by_name(spark):
    records_df = texts(spark, ['{"user": "r1"}', "junk"], "payload")
    register_json_table("requests", records_df, ACCESS, {"request_id": "user_server"})
    assert rows(spark.sql("SELECT user_server, http_code FROM requests")) == [
        ("r1", None)
    ]


def test_preview_prints_rows_without_truncation(spark, capsys):
    assert preview(texts(spark, ["x" * 500, "second"]), 1).count() == 1
    stdout = capsys.readouterr().out
    assert "x" * 500 in stdout and "second" not in stdout


@pytest.mark.parametrize("name", ["", "../escape", "a/b", "_hidden", "a=b"])
def test_rejects_invalid_topic_names(work, name):
    with pytest.raises(ValueError, match="no topic name"):
        FolderBroker(work).sink([name])


def test_kafka_records_are_decoded_like_folder_broker_records(spark):
    assert isinstance(open_broker(spark, "kafka://broker.example:9092"), KafkaBroker)
    # Mock the Kafka connector, which returns binary values.
    reader = Mock()
    reader.format.return_value = reader.options.return_value = reader
    reader.load.return_value = create_small_dataframe(
        spark, [(2, '{"user": "é"}'.encode())], "partition int, value binary"
    )
    broker = KafkaBroker(Mock(readStream=reader), "broker.example:9092")
    assert rows(read_json_topic(broker, "access", only(ACCESS, ["request_id"]))) == [
        ("é",)
    ]
    options = {
        key: value
        for call in reader.options.call_args_list
        for key, value in call.kwargs.items()
    }
    assert (options["subscribe"], options["kafka.bootstrap.servers"]) == (
        "access",
        "broker.example:9092",
    )
