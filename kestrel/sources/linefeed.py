"""``linefeed``: a user-defined streaming source of UTF-8 text lines that reconnects on failure.

The source watches a folder (any filesystem pyarrow can open: local, HDFS, S3...)
for files that match a pattern, and looks one level into matching folders. Its offset
names the files changed within ``maxFileAge`` of the newest one, so these may land in any
order, share a modification time or be removed once they are read; all older files count as
read. The offset thus stays as long as that time's files, however many came before. Each micro-batch reads its new files in
parallel on the executors, a whole text file or one row group of a Parquet file per
input partition. A read that fails with an I/O error reconnects with exponential
backoff and resumes after the rows it already produced, so a flaky upstream neither
loses nor repeats lines.

Files must be complete when they appear (write elsewhere, then move into the folder).
The query checkpoint records the offset, so a restarted query continues where it stopped.
A first run reads files of any age; later, a file that lands with a modification time older
than ``maxFileAge`` before the newest file is left out.

Options: ``path`` (folder), ``pattern`` (file-name glob, default ``*``),
``format`` ('text' or 'parquet'), ``column`` (the Parquet column holding the
lines, default ``value``), ``maxFileAge`` (days, default 7), ``retries`` (default 5),
``retryDelay`` (seconds, default 0.5).
"""

from __future__ import annotations

import codecs
import fnmatch
import time
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class LineChunk(InputPartition):
    """One unit of input: a file, or one row group of a Parquet file (``row_group`` >= 0)."""

    def __init__(self, path: str, row_group: int):
        self.path = path
        self.row_group = row_group


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _with_reconnect(produce: Callable[[], Iterator], retries: int, delay: float) -> Iterator:
    """Yield from ``produce()``; on OSError reopen it and skip what was already yielded."""
    done = 0
    attempt = 0
    while True:
        try:
            for i, item in enumerate(produce()):
                if i < done:
                    continue
                done += 1
                yield item
            return
        except OSError:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(delay * (2 ** (attempt - 1)))


def _text_lines(path: str, block_size: int = 1 << 20) -> Iterator[tuple[str]]:
    """Lines of a UTF-8 file (invalid bytes as U+FFFD), read in blocks so memory stays bounded."""
    filesystem, local = _filesystem(path)
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    pending = ""
    with filesystem.open_input_stream(local) as stream:
        while True:
            block = stream.read(block_size)
            final = not block
            pending += decoder.decode(block, final=final)
            *complete, pending = pending.split("\n")
            for line in complete:
                yield (line[:-1] if line.endswith("\r") else line,)
            if final:
                break
    if pending:
        yield (pending[:-1] if pending.endswith("\r") else pending,)


def _parquet_lines(path: str, row_group: int, column: str) -> Iterator:
    import pyarrow.parquet as pq

    filesystem, local = _filesystem(path)
    table = pq.ParquetFile(local, filesystem=filesystem).read_row_group(row_group, columns=[column])
    for batch in table.to_batches():
        yield batch.rename_columns(["value"])


class LineFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.pattern = options.get("pattern", "*")
        self.format = options.get("format", "text")
        self.column = options.get("column", "value")
        self.keep_ns = int(float(options.get("maxFileAge", "7")) * 86400e9)
        self.retries = int(options.get("retries", "5"))
        self.delay = float(options.get("retryDelay", "0.5"))

    def _files(self) -> dict[str, int]:
        """Files in the folder, with their modification times in nanoseconds."""
        from pyarrow import fs

        filesystem, root = _filesystem(self.path)

        def listed(folder: str) -> list[fs.FileInfo]:
            found = filesystem.get_file_info(fs.FileSelector(folder, recursive=False, allow_not_found=True))
            return [i for i in found if not i.base_name.startswith(("_", "."))]

        matching = [i for i in listed(root) if fnmatch.fnmatch(i.base_name, self.pattern)]
        inside = [i for folder in matching if folder.type == fs.FileType.Directory for i in listed(folder.path)]
        files = [i for i in [*matching, *inside] if i.type == fs.FileType.File]
        return {self.path + i.path[len(root) :]: i.mtime_ns or 0 for i in files}

    def _chunks(self, path: str) -> list[LineChunk]:
        if self.format != "parquet":
            return [LineChunk(path, -1)]
        import pyarrow.parquet as pq

        filesystem, local = _filesystem(path)
        return [LineChunk(path, g) for g in range(pq.ParquetFile(local, filesystem=filesystem).num_row_groups)]

    def initialOffset(self) -> dict:
        return {"since": 0, "files": {}}

    def latestOffset(self) -> dict:
        files = self._files()
        since = max(0, max(files.values(), default=0) - self.keep_ns)
        return {"since": since, "files": {path: at for path, at in sorted(files.items()) if at >= since}}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = dict(end["files"])
        if start["since"] < end["since"]:
            # The end names recent files only; those between the two times are still in the folder.
            files.update((path, at) for path, at in self._files().items() if at < end["since"])
        new = sorted(path for path, at in files.items() if at >= start["since"] and path not in start["files"])
        return [chunk for path in new for chunk in self._chunks(path)]

    def read(self, partition: LineChunk) -> Iterator:
        column = self.column

        def produce() -> Iterator:
            if partition.row_group >= 0:
                return _parquet_lines(partition.path, partition.row_group, column)
            return _text_lines(partition.path)

        return _with_reconnect(produce, self.retries, self.delay)

    def commit(self, end: dict) -> None:
        return None


class LineFeedSource(DataSource):
    """Streaming source of text lines; see the module docstring."""

    @classmethod
    def name(cls) -> str:
        return "linefeed"

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineFeedReader(self.options)


def register_linefeed(spark: SparkSession) -> None:
    """Make ``spark.readStream.format("linefeed")`` available in this session."""
    spark.dataSource.register(LineFeedSource)
