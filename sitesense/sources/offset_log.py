"""A streaming source that reads one topic's log by offsets, as a broker's consumer does.

The log is a folder of parquet files that publishing jobs add to, each job in a folder
of its own with ``partition=<n>`` folders inside. A job's files count once the job is
complete. Spark stores the next offset of every partition in the stream's checkpoint,
and a restarted stream goes on from there; files that hold older offsets only are not opened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sitesense.sources.tables import MESSAGE_SCHEMA

COLUMNS = pa.schema(
    [("topic", pa.string()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("key", pa.binary()), ("value", pa.binary())]
)


class LogFile(InputPartition):
    """The part of one file that a micro-batch reads: offsets from ``start`` up to but without ``end``."""

    def __init__(self, path: str, partition: int, start: int, end: int):
        self.path, self.partition, self.start, self.end = path, partition, start, end


class OffsetReader(DataSourceStreamReader):
    def __init__(self, path: str):
        # Spark's names for an object store that Arrow knows by another.
        self.path = re.sub("^s3[an]://", "s3://", path)
        self.ranges: dict[str, tuple[int, int, int]] = {}

    def _files(self) -> dict[str, tuple[int, int, int]]:
        """Partition, first and last offset of every file of complete jobs; each file's footer is read once."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)) if f.is_file]
        complete = {path.removesuffix("/_SUCCESS") for path in found if path.endswith("/_SUCCESS")}
        for path in found:
            inside = re.search(r"^(.*)/partition=(\d+)/[^/_.][^/]*\.parquet$", path)
            if inside and inside[1] in complete and path not in self.ranges:
                footer = pq.read_metadata(path, filesystem=store)
                at = footer.schema.names.index("offset")
                groups = [footer.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
                if groups:
                    self.ranges[path] = (int(inside[2]), min(g.min for g in groups), max(g.max for g in groups))
        return self.ranges

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for partition, _, last in self._files().values():
            ends[str(partition)] = max(last + 1, ends.get(str(partition), 0))
        return dict(sorted(ends.items()))

    def partitions(self, start: dict, end: dict) -> list[LogFile]:
        pieces = []
        for path, (partition, first, last) in sorted(self._files().items()):
            low, high = start.get(str(partition), 0), end.get(str(partition), 0)
            if first < high and last >= low:
                pieces.append(LogFile(path, partition, low, high))
        return pieces

    def read(self, piece: LogFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(piece.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(columns=COLUMNS.names):
                rows = pa.Table.from_batches([batch]).select(COLUMNS.names).cast(COLUMNS, safe=False)
                rows = rows.filter(pc.and_(pc.greater_equal(rows["offset"], piece.start), pc.less(rows["offset"], piece.end)))
                rows = rows.add_column(1, "partition", pa.repeat(pa.scalar(piece.partition, pa.int32()), len(rows)))
                yield from rows.to_batches()


class OffsetLog(DataSource):
    """``spark.readStream.format("offset_log").load(path)``, after ``spark.dataSource.register(OffsetLog)``."""

    @classmethod
    def name(cls) -> str:
        return "offset_log"

    def schema(self) -> StructType:
        return MESSAGE_SCHEMA

    def streamReader(self, schema: StructType) -> OffsetReader:
        return OffsetReader(self.options["path"])
