"""Tests that the peak memory of geometry UDFs stays close to the size of their input batch."""

import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hedgerow import session
from hedgerow.functions import geometry
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.plans import ingest
from hedgerow.sources.csv_files import POINT_COLUMNS
from tests import brute
from tests.support import assert_same_rows

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def batch(spark, monkeypatch):
    """Return an Arrow batch of detailed polygons, with Arrow UDFs patched to run in-process."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    monkeypatch.setattr(geometry, "BYTES_PER_CALL", 1 << 16, raising=False)
    circle = np.exp(np.linspace(0, 2j * np.pi, 500, endpoint=False))
    rings = (
        [(z.real, z.imag) for z in (400_000 + 300_000j + radius * circle).tolist()]
        for radius in range(900, 1300)
    )
    return pa.array([None, *(brute.to_wkb([[[*ring, ring[0]]]]) for ring in rings)])


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_measure_and_reproject_processes_batch_in_chunks(batch):
    epsg_codes = pa.repeat(EPSG_BRITISH_GRID, len(batch))
    result, peak_bytes = measure_peak_memory(
        lambda: geometry.measure_and_reproject(batch, epsg_codes)
    )
    assert peak_bytes < 2 * batch.nbytes
    areas = result.field("ground").field("area").to_pylist()
    assert areas[0] is None and areas[1:] == pytest.approx(
        np.pi * np.arange(900, 1300) ** 2, rel=1e-4
    )


def test_reproject_processes_batch_in_chunks_with_per_row_crs(batch, monkeypatch):
    source_crs = pa.array(
        [f"EPSG:{(EPSG_BRITISH_GRID, 3857)[i % 2]}" for i in range(len(batch))]
    )

    def reproject_slice(row_slice):
        monkeypatch.setattr(F, "lit", lambda _: source_crs[row_slice])
        return geometry.reproject(
            batch[row_slice], EPSG_BRITISH_GRID, EPSG_WGS84, digits=7
        )

    result, peak_bytes = measure_peak_memory(lambda: reproject_slice(slice(None)))
    assert peak_bytes < batch.nbytes
    assert result[-3:] == reproject_slice(slice(-3, None)) and len(result) == len(batch)
    assert len(reproject_slice(slice(0))) == 0


def test_postcode_lookup_from_files_limits_arrow_batch_size(
    spark, tmp_path, out, monkeypatch
):
    # Synthetic data: 5 MB of circular parishes in a line, with one postcode inside the eighth.
    circle = 400 * np.exp(np.linspace(0, 2j * np.pi, 500, endpoint=False))
    rings = [
        [(z.real, z.imag) for z in (circle + 1000 * i + 300_000j).tolist()]
        for i in range(1, 641)
    ]
    parishes = {
        "code": [f"p{n}" for n in range(1, 641)],
        "geometry": [brute.to_wkb([[[*r, r[0]]]]) for r in rings],
    }
    geo_metadata = {
        "primary_column": "geometry",
        "columns": {"geometry": {"crs": {"id": {"code": EPSG_BRITISH_GRID}}}},
    }
    pq.write_table(
        pa.table(parishes, metadata={"geo": json.dumps(geo_metadata)}),
        buffer := pa.BufferOutputStream(),
    )
    files = {
        "layers/round.parquet": buffer.getvalue().to_pybytes(),
        "points/a/header.csv": ",".join(POINT_COLUMNS).encode(),
        "points/a/csv/a.csv": b"ZZ1 1AA,10,8000,300000,,,,,,",
    }
    source_files = pa.table(
        {"file_path": list(files), "file_bytes": list(files.values())}
    )
    pq.write_table(source_files, tmp_path / "source_files.parquet")

    (sizes_dir := tmp_path / "sizes").mkdir()
    original_arrow_udf = F.arrow_udf

    def arrow_udf_spy(func, return_type):
        def record_batch_size(*columns: pa.Array) -> pa.Array:
            (sizes_dir / str(columns[0].nbytes)).touch()
            return func(*columns)

        return original_arrow_udf(record_batch_size, return_type)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    result_df = ingest.postcode_lookup_from_files(spark, str(tmp_path), out)
    assert_same_rows(result_df, [("ZZ1 1AA", 8000, 300_000, "p8")])
    assert max(int(marker.name) for marker in sizes_dir.iterdir()) < 1_200_000
    assert spark.conf.get(BATCH_LIMIT_KEY, None) is None


def test_small_batches_applies_until_last_context_exits_and_preserves_existing_limit(
    spark,
):
    first = session.small_batches(spark)
    second = session.small_batches(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(BATCH_LIMIT_KEY) == str(session.BATCH_BYTES)
    assert spark.conf.get(BATCH_LIMIT_KEY, None) is None
    with session.setting(spark, BATCH_LIMIT_KEY, 5000):
        with session.small_batches(spark):
            assert spark.conf.get(BATCH_LIMIT_KEY) == "5000"
        assert spark.conf.get(BATCH_LIMIT_KEY) == "5000"
