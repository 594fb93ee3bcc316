"""JSON-lines files held inside ZIP archives, spread over many archives.

Spark cannot split a ZIP, and ``binaryFile`` would load an archive whole. So
only the archive paths are listed with ``binaryFile`` (its content column is
never selected, hence never read), one archive per task, and ``mapInArrow``
opens each archive through ``pyarrow.fs`` and streams its members line by
line in Arrow batches: a task holds one batch, never a whole archive or
member. The lines then go through the same JVM-side JSON checks as plain
files.

Naming: an archive ``<dir>.zip`` holds the files of folder ``<dir>``, so member
``m`` of ``a/b/c.zip`` has the original path ``a/b/c/m``, relative to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.sources import fs
from cardsieve.sources.json_lines import ScanResult, parse_records

LINE_SCHEMA = "archive string, member string, file_name string, line_no bigint, line string"
_BATCH = 8192


def _archive_lines(root_uri: str, batch_size: int = _BATCH):
    # The returned function runs on executors; it is self-contained so that
    # executors need nothing but pyarrow and the standard library.
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import posixpath
        import zipfile

        import pyarrow as pa
        import pyarrow.fs as pafs

        def arrow_uri(path: str) -> str:
            if path.startswith("file:") and not path.startswith("file://"):
                return "file:///" + path[len("file:") :].lstrip("/")
            return path

        names = ["archive", "member", "file_name", "line_no", "line"]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                rel = path[len(root_uri) + 1 :] if path.startswith(root_uri + "/") else posixpath.basename(path)
                folder = rel[: -len(".zip")] if rel.endswith(".zip") else rel
                cols: dict[str, list] = {n: [] for n in names}
                with filesystem.open_input_file(inner) as handle, zipfile.ZipFile(handle) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        member = posixpath.basename(info.filename)
                        with archive.open(info) as stream:
                            for no, raw in enumerate(stream, start=1):
                                text = raw.decode("utf-8", errors="replace").rstrip("\n").rstrip("\r")
                                cols["archive"].append(rel)
                                cols["member"].append(member)
                                cols["file_name"].append(f"{folder}/{member}")
                                cols["line_no"].append(no)
                                cols["line"].append(text)
                                if len(cols["line"]) >= batch_size:
                                    yield pa.RecordBatch.from_pydict(cols)
                                    cols = {n: [] for n in names}
                if cols["line"]:
                    yield pa.RecordBatch.from_pydict(cols)

    return explode


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """``archive, member, file_name, line_no, line`` for every line of every ``*.zip`` below ``root``."""
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    n = max(1, paths.count())  # one archive per task
    return paths.repartition(n, "path").mapInArrow(_archive_lines(fs.qualify(spark, root)), LINE_SCHEMA)


def scan_zipped_json(spark: SparkSession, root: str) -> ScanResult:
    """Records (``file_name, line_no`` + the 30 fields) and quarantine (with archive and member)."""
    result = parse_records(archive_lines(spark, root), ["archive", "member", "file_name", "line_no"])
    return ScanResult(result.records.drop("archive", "member"), result.quarantine, result.checked)
