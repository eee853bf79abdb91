"""Tests that apply to every job."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hedgerow import cli
from tests.support import run

JOBS = cli.jobs()
# These jobs report on a fixed list of items, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "diff_versions": 11,
    "minority_share": 2,
    "profile_table": 10,
    "publish_crosswalk_package": 5,
    "publish_seat_packages": 17,
    "release_change_log": 7,
    "validate_seat_table": 13,
}


@pytest.fixture(scope="module")
def without_input(request, spark, tiny, tmp_path_factory):
    """Run the selected jobs concurrently on empty tables and yield their row-count futures by job name."""
    empty_tables = {path.stem: [] for path in Path(tiny.folder).glob("*.parquet")}
    empty_dataset = tiny.copy_with(tmp_path_factory.mktemp("empty"), **empty_tables)

    def count_output_rows(name, out_dir):
        return len(run(JOBS[name], spark, empty_dataset, str(out_dir)).collect())

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(count_output_rows, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(name, without_input):
    assert without_input[name].result() == FIXED_ROW_COUNTS.get(name, 0)
