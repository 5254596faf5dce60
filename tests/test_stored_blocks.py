"""Tests for write-once, read-many storage of array blocks."""

import pytest

from reelfit.storage.arrays import StoredBlocks

MIN_SPLIT_SIZE_KEY = "mapreduce.input.fileinputformat.split.minsize"


@pytest.fixture(scope="module")
def stored(spark):
    """Four files: two larger than the local file system's split size, one empty and one small."""
    block_counts = spark.sparkContext.parallelize(list(enumerate([40, 0, 1, 40])), 4)
    blocks = block_counts.flatMap(lambda pair: [(pair[0], bytes(1 << 20))] * pair[1])
    stored_blocks = StoredBlocks(spark, blocks, "blocks")
    yield stored_blocks
    stored_blocks.close()


def test_read_preserves_written_partitions(stored):
    assert sorted(stored.read().keys().glom().collect()) == [
        [],
        [0] * 40,
        [2],
        [3] * 40,
    ]
    assert stored.read(3).keys().glom().collect() == [[3] * 40]


def test_read_does_not_modify_session_split_size(spark, stored):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_split_size = hadoop_conf.get(MIN_SPLIT_SIZE_KEY)
    stored.read()
    assert hadoop_conf.get(MIN_SPLIT_SIZE_KEY) == original_split_size == "0"
