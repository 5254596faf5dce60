"""Tests that the driver does not retain freed native memory across materialized steps."""

import mmap

from reelfit.llm.corpus import stored

# Small enough that the allocator retains freed chunks in its heap instead of releasing them.
CHUNK_BYTES = 100_000


def count_resident_pages(pid: int, addresses: list[int]) -> int:
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:
        n_resident = 0
        for address in addresses:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            n_resident += int.from_bytes(pagemap.read(8), "little") >> 63
        return n_resident


def test_materializing_releases_freed_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    stored(spark.range(1))
    chunks = [platform.allocateMemory(CHUNK_BYTES) for _ in range(2000)]
    # Keep every other chunk allocated so freed ones can't coalesce and be released automatically.
    live_chunks = chunks[::2]
    freed_chunks = chunks[1::2]
    try:
        for chunk in freed_chunks:
            platform.setMemory(chunk, 1, CHUNK_BYTES)
            platform.freeMemory(chunk)
        midpoints = [chunk + CHUNK_BYTES // 2 for chunk in freed_chunks]
        assert count_resident_pages(pid, midpoints) > 0.9 * len(freed_chunks)
        stored(spark.range(1))
        assert count_resident_pages(pid, midpoints) < 0.5 * len(freed_chunks)
    finally:
        for chunk in live_chunks:
            platform.freeMemory(chunk)
