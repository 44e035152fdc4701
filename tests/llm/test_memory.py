"""Tests that completed stages release executor memory for the next stage."""

import platform
import subprocess
import sys

import pytest

from quarterline.llm import exact
from tests.llm.samples import as_documents

# Retain every 64th block so the allocator cannot release the rest just by shrinking the heap.
WORKER_SCRIPT = """
import re
import pyarrow as pa
from quarterline.llm.arrays import slices

def resident_mb():
    return int(re.search(r"RssAnon:\\s*(\\d+)", open("/proc/self/status").read())[1]) >> 10

batches = [pa.record_batch({"text": ["one"]})]
before = resident_mb()
for _ in slices(batches):
    kept = [bytearray(b"x") * 32_000 for _ in range(4_096)][::-64]
print(resident_mb() - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc is asked for its memory"
)
def test_worker_returns_freed_memory_to_os_after_batch(pytestconfig):
    rss_growth_mb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=pytestconfig.rootpath
    )
    assert int(rss_growth_mb) < 30


def test_deduplication_closes_state_stores_on_completion(spark, tmp_path):
    source_dir = str(tmp_path / "files")
    dedup_dir = str(tmp_path / "dedup")
    as_documents(spark, [(1, "one"), (2, "ONE")]).write.parquet(source_dir)
    state_store = spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore
    state_store.stop()
    exact.start_deduplication(spark, source_dir, dedup_dir).awaitTermination()
    assert not state_store.isMaintenanceRunning()
    assert [
        row.doc_id
        for row in exact.read_duplicate_groups(spark, dedup_dir)
        .filter("kept")
        .collect()
    ] == [2]
