"""An exactly-once streaming sink for bundle tables.

Each micro-batch appends its increments to a bundle and records its batch id in one atomic commit.
After a restart Spark replays the last batch, and the id shows whether it is already committed.
Upserts to keyed tables are merge-on-read: rows are appended, and the ``merge`` function combines
them per key at read time. Small increments of any table are periodically compacted, so the cost of
a batch scales with its own size rather than the table's, and the number of active directories
stays low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelfit.functions.literals import create_small_df
from reelfit.storage import files
from reelfit.storage.bundles import Bundle, find_bundle, load_bundle, save_bundle

# State that must never expire outgrows the heap, so default to the disk-backed RocksDB state store
# unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamingTableSink:
    """Writes a stream to tables at ``location``; ``increments`` maps a batch to new rows per table.

    ``merge`` must return one row per key with the same columns as its input, and give the same
    result whether or not some rows were already merged. Without it the tables are append-only.
    ``initial`` holds seed rows and is ignored once the tables exist.
    """

    stream: DataFrame
    location: str
    increments: Callable[[DataFrame], Mapping[str, DataFrame]]
    merge: Callable[[DataFrame], DataFrame] | None = None
    initial: Mapping[str, DataFrame] | None = None
    max_increments: int = 16

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Triggers at ``interval`` (e.g. ``1 minute``) if given; otherwise runs until caught up.
        """
        spark = self.stream.sparkSession
        checkpoint_path = f"{self.location}/progress"
        bundle = find_bundle(spark, self._tables)
        if bundle is None:
            empty_df = create_small_df(spark, [], self.stream.schema.toDDL())
            initial_tables = self.initial or self.increments(empty_df)
            save_bundle(spark, self._tables, initial_tables, notes={"batch_id": -1})
        elif bundle.notes["batch_id"] >= 0 and not files.exists(spark, checkpoint_path):
            raise RuntimeError(
                f"{checkpoint_path} is gone, so it is unknown which rows the tables hold"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._absorb)
        with _apply_default_conf(spark, _STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def catch_up(self) -> StreamingTableSink:
        """Process all available data, then stop."""
        self.start().awaitTermination()
        return self

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        df = load_bundle(self.stream.sparkSession, self._tables)[name]
        return self.merge(df) if self.merge else df

    @property
    def _tables(self) -> str:
        return f"{self.location}/tables"

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates the batch exactly once, which commits its state even on a replay.
            has_rows = batch_df.count() > 0
            bundle = find_bundle(self.stream.sparkSession, self._tables)
            if has_rows and batch_id > bundle.notes["batch_id"]:
                self._save(bundle, self.increments(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def _save(
        self, bundle: Bundle, increments: Mapping[str, DataFrame], batch_id: int
    ) -> None:
        retained = bundle
        if len(bundle.versions_in_use()) > self.max_increments:
            # Delete the data superseded by the previous compaction; readers are done with it by now.
            bundle.remove_superseded()
            retained, to_compact = _plan_compaction(
                bundle, (self.max_increments + 1) // 2
            )
            increments = {
                name: to_compact[name].unionByName(df)
                for name, df in increments.items()
            }
        if self.merge:
            increments = {name: self.merge(df) for name, df in increments.items()}
        save_bundle(
            bundle.spark,
            self._tables,
            increments,
            notes={"batch_id": batch_id},
            append_to=retained,
            keep_superseded=True,
        )


def _plan_compaction(bundle: Bundle, max_retained: int) -> tuple[Bundle, Bundle]:
    """Split a bundle into the versions to retain and the versions to compact.

    A version is retained while it is larger than all smaller versions combined, so a row is
    rewritten about once each time the table doubles in size.
    """
    sizes = {
        version: bundle.part({version}).size_in_bytes()
        for version in bundle.versions_in_use()
    }
    retained = []
    to_compact = sorted(sizes, key=sizes.get)
    while (
        len(retained) < max_retained
        and 0 < sum(map(sizes.get, to_compact[:-1])) < sizes[to_compact[-1]]
    ):
        retained.append(to_compact.pop())
    return bundle.part(retained), bundle.part(to_compact)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not set on the session. A streaming query copies them at start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
