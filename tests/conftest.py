import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.accumulators import Accumulator, AddingAccumulatorParam

from logweir.session import build_session
from logweir.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("logweir-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def work(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def held_bytes(spark, monkeypatch) -> Accumulator:
    """Track the peak bytes buffered in Python (read but not yet emitted) by each ``mapInArrow`` task.

    Rows that are merged and freed are never emitted, so the measurement is capped at Arrow's allocated bytes.
    """
    df_class = type(spark.range(0))
    peak_bytes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_map_in_arrow = df_class.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def track_peak_memory(batches):
            byte_deltas, allocated_bytes = [0], [0]

            def record_batch_sizes(batch_iter, sign):
                for batch in batch_iter:
                    byte_deltas.append(sign * batch.nbytes)
                    allocated_bytes.append(pa.total_allocated_bytes())
                    yield batch

            # Copy the input batches, since they arrive in Python-owned memory that Arrow does not track.
            copied_batches = (
                batch.take(pa.array(range(len(batch)), pa.int64())) for batch in batches
            )
            yield from record_batch_sizes(
                func(record_batch_sizes(copied_batches, 1)), -1
            )
            peak_bytes.add((max(map(min, accumulate(byte_deltas), allocated_bytes)),))

        return original_map_in_arrow(df, track_peak_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    return peak_bytes


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
