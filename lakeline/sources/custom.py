"""User-defined record sources through Spark's Python data source API.

A source subclasses ``PayloadSource`` and implements ``partitions`` (how the
input splits into independent pieces) and ``payloads`` (the records of one
piece). Spark reads the pieces in parallel on executors; the records come
out in the bronze envelope and go through the same validation and landing
as the built-in readers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ENVELOPE = "data string, source_id string, ingested_at timestamp_ntz, metadata map<string,string>"


class PayloadSource(DataSource):
    """Base class of a user record source; options arrive as ``self.options``."""

    def schema(self) -> str:
        return ENVELOPE

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(0)]

    def payloads(self, partition: InputPartition) -> Iterator[tuple[str, dict[str, str]]]:
        """Yield (payload JSON text, metadata) for one partition."""
        raise NotImplementedError

    def reader(self, schema) -> DataSourceReader:
        return _PayloadReader(self)


class _PayloadReader(DataSourceReader):
    def __init__(self, source: PayloadSource):
        self.source = source
        self.source_id = source.options.get("source_id", source.name())
        self.ingested_at = dt.datetime.fromisoformat(
            source.options.get("ingested_at", dt.datetime(1970, 1, 1).isoformat()))

    def partitions(self):
        return self.source.partitions()

    def read(self, partition):
        for text, meta in self.source.payloads(partition):
            yield (text, self.source_id, self.ingested_at, meta)


class JsonLinesObjects(PayloadSource):
    """Records of ``.jsonl`` objects of a landed-objects table, one per non-empty line.

    The file readers take whole JSON documents only; this source reads the
    line-delimited objects they skip. Options: ``path`` of the objects table
    (Parquet with ``path`` and ``content``), ``source_id``, ``ingested_at``.
    Each Parquet row group is one partition.
    """

    @classmethod
    def name(cls) -> str:
        return "jsonl_objects"

    def _files(self) -> list[str]:
        import glob
        import os
        root = self.options["path"].removeprefix("file:")
        if os.path.isdir(root):
            return sorted(glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True))
        return [root]

    def partitions(self):
        import pyarrow.parquet as pq
        parts = []
        for f in self._files():
            for g in range(pq.ParquetFile(f).num_row_groups):
                parts.append(InputPartition((f, g)))
        return parts

    def payloads(self, partition):
        import pyarrow.parquet as pq
        f, g = partition.value
        table = pq.ParquetFile(f).read_row_group(g, columns=["path", "content"])
        for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
            if not path.endswith(".jsonl") or content is None:
                continue
            for line in content.split("\n"):
                if line.strip():
                    yield line, {"key": path}


def register(spark, source: type[DataSource] = JsonLinesObjects) -> str:
    """Register a user data source with the session; returns its format name."""
    spark.dataSource.register(source)
    return source.name()
