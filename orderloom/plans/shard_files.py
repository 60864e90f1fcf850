"""Files of shards, written by Spark tasks at their final keys.

No file is moved once it is complete.  A written file counts only when a shard
record names its folder, so readers never see half a shard.  Every file's name
ends with the run that wrote it: a repeated task replaces its own file, and a
failed build removes its own files only.

Tasks open the output root through Arrow, which knows local paths and ``file``,
``hdfs``, ``s3``, ``gs`` and ``abfs`` links.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WRITTEN = "shard_id string, key string, size_bytes bigint, row_count bigint, start_ts_ms bigint, end_ts_ms bigint, error string"
# Bytes of rows that a task holds for one row group.
GROUP_BYTES = 64 << 20


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of an output root, and the root's path in it."""
    if "://" not in root and not root.startswith("file:"):
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


class ShardFile:
    """One task's part of one shard.  An error of the store is kept and reported, so other shards go on."""

    def __init__(self, store: fs.FileSystem, base: str, shard_id: str, key: str, name: str):
        self.store, self.shard_id, self.key = store, shard_id, key
        self.folder, self.name = f"{base}/{key}", name
        # Object stores show a file when it is complete; elsewhere it gets its name then.
        self.path = f"{self.folder}/{'' if store.type_name in ('s3', 'gcs', 'abfs') else '_'}{name}"
        self.held, self.writer, self.rows, self.times, self.error = [], None, 0, [], None

    def add(self, rows: pa.Table) -> None:
        self.rows += rows.num_rows
        if "ts_ms" in rows.column_names and rows.num_rows:
            self.times += pc.min_max(rows["ts_ms"]).as_py().values()
            self.times = [min(self.times), max(self.times)]
        self.held.append(rows)
        if sum(t.nbytes for t in self.held) > GROUP_BYTES:
            self.flush()

    def flush(self) -> None:
        rows, self.held = pa.concat_tables(self.held), []
        if self.error:
            return
        try:
            if self.writer is None:
                self.store.create_dir(self.folder, recursive=True)
                self.writer = pq.ParquetWriter(self.path, rows.schema, filesystem=self.store, compression="zstd")
            self.writer.write_table(rows)
        except OSError as exc:
            self.error = str(exc).splitlines()[0]

    def close(self) -> tuple:
        size = None
        if self.held:
            self.flush()
        if not self.error:
            try:
                self.writer.close()
                if not self.path.endswith(f"/{self.name}"):
                    self.store.move(self.path, f"{self.folder}/{self.name}")
                size = self.store.get_file_info(f"{self.folder}/{self.name}").size
            except OSError as exc:
                self.error = str(exc).splitlines()[0]
        return self.shard_id, self.key, size, self.rows, *(self.times or (None, None)), self.error


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [field.split()[0] for field in WRITTEN.split(", ")])


class ShardFiles:
    """Writes the files of one build under ``root``."""

    def __init__(self, root: str):
        self.root, self.run = root.rstrip("/"), uuid.uuid4().hex[:12]
        # Ship this module's code with the tasks, so workers need no installed copy.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def claim(self, shards: DataFrame, keys: list[str]) -> DataFrame:
        """``shards`` with the run's id in every key that is taken, so readers of an earlier build keep their files."""
        root, run = self.root, self.run

        def free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = open_store(root)

            def unused(key: str | None) -> str | None:
                if key is None:
                    return None
                found = store.get_file_info(f"{base}/{key}")
                taken = found.type == fs.FileType.File or (
                    found.type == fs.FileType.Directory and store.get_file_info(fs.FileSelector(found.path)))
                stem, dot, ending = key.rpartition(".")
                return f"{stem}-{run}{dot}{ending}" if taken else key

            for batch in batches:
                named = [pa.array([unused(k) for k in batch.column(c).to_pylist()], pa.string()) for c in keys]
                yield pa.RecordBatch.from_arrays([batch.column("shard_id"), *named], ["shard_id", *keys])

        found = shards.select("shard_id", *keys).mapInArrow(free, ", ".join(f"{c} string" for c in ["shard_id", *keys]))
        return materialize(shards.drop(*keys).join(found, "shard_id"), "claimed-shards")

    def write(self, rows: DataFrame, keys: DataFrame, order: list[str]) -> DataFrame:
        """Write each shard's ``rows`` sorted by ``order`` to its key, and return one row per shard (``WRITTEN``).

        ``keys`` has (shard_id, key) for every shard; one without rows gets an
        empty file.  Part files in name order keep the order.  Counts and times
        are taken while writing.
        """
        root, run = self.root, self.run

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = open_store(root)
            name, current = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet", None
            for batch in batches:
                table, at, done = pa.Table.from_batches([batch]), 0, []
                ends = pc.run_end_encode(table["shard_id"].combine_chunks()).run_ends.to_pylist() if len(table) else []
                for end in ends:
                    part, at = table.slice(at, end - at), end
                    shard_id = part["shard_id"][0].as_py()
                    if current is None or current.shard_id != shard_id:
                        if current:
                            done.append(current.close())
                        current = ShardFile(store, base, shard_id, part["key"][0].as_py(), name)
                    current.add(part.filter(part["is_row"]).drop_columns(["shard_id", "key", "is_row"]))
                yield as_batch(done)
            if current:
                yield as_batch([current.close()])

        # A row without values stands for each shard, so shards without rows reach a task too.
        every = (rows.join(keys, "shard_id").withColumn("is_row", F.lit(True))
                 .unionByName(keys.withColumn("is_row", F.lit(False)), allowMissingColumns=True))
        parts = (every.repartitionByRange("shard_id", *order).sortWithinPartitions("shard_id", *order).mapInArrow(write, WRITTEN))
        parts = materialize(parts, "written-parts")
        return parts.groupBy("shard_id").agg(
            F.when(F.max("error").isNull(), F.max("key")).alias("key"), F.sum("size_bytes").alias("size_bytes"),
            F.sum("row_count").alias("row_count"), F.min("start_ts_ms").alias("start_ts_ms"), F.max("end_ts_ms").alias("end_ts_ms"),
            F.max("error").alias("error"))

    def write_texts(self, texts: DataFrame) -> DataFrame:
        """Write each ``value`` of (shard_id, key, value) as one file, and return (shard_id, error)."""
        root = self.root

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = open_store(root)
            for batch in batches:
                errors = []
                for key, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist(), strict=True):
                    try:
                        store.create_dir(f"{base}/{key}".rpartition("/")[0], recursive=True)
                        with store.open_output_stream(f"{base}/{key}") as out:
                            out.write(f"{value}\n".encode())
                        errors.append(None)
                    except OSError as exc:
                        errors.append(str(exc).splitlines()[0])
                yield pa.RecordBatch.from_arrays([batch.column("shard_id"), pa.array(errors, pa.string())], ["shard_id", "error"])

        return materialize(texts.select("shard_id", "key", "value").mapInArrow(write, "shard_id string, error string"), "written-texts")

    def remove(self, keys: DataFrame) -> None:
        """Delete what this run wrote under the keys (``key``)."""
        root, run = self.root, self.run

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = open_store(root)
            for batch in batches:
                for key in batch.column("key").to_pylist():
                    for found in store.get_file_info(fs.FileSelector(f"{base}/{key}", allow_not_found=True)):
                        if found.base_name.endswith(f"-{run}.parquet"):
                            store.delete_file(found.path)
                yield batch

        keys.select("key").where("key is not null").mapInArrow(delete, "key string").count()
