"""WARC archives without repeated payloads.

Headers are shuffled by payload digest to find the record that keeps each payload; the
others become revisit records that refer to it. Each record is a gzip member of its own, so a
reader that knows its offset can open it alone. A task writes its files into a hidden folder, which
gets its name once all tasks are done; a task that runs again leaves no record twice.

Defined results: a null payload counts as an empty one; payloads under ``MIN_BYTES`` are always
kept; repeated rows give one record each, and of rows with the same id and payload none
refers to the other; a page without an id keeps its payload; an empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from nowcast.session import reliable_checkpoint, scratch_path

MIN_BYTES = 1000
#: Bytes of records after which a new archive file begins; a reading task holds one file.
FILE_BYTES = 16 << 20
LINE, END = "\r\n", "\r\n\r\n"


def _digest(payload: Column) -> Column:
    return F.sha1(F.encode(payload, "UTF-8"))


def find_revisits(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of records whose payload another record keeps.

    ``pages`` has the columns page_id, url and payload. Only ids and digests are shuffled, and
    each digest is reduced to its largest id before the join, so a payload shared by a third
    of all pages is neither moved nor gathered.
    """
    headers = reliable_checkpoint(
        pages.where(F.octet_length("payload") >= min_bytes).select("page_id", _digest(F.col("payload")).alias("digest"))
    )
    kept = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return headers.join(kept, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def _record_id(page_id: Column, digest: Column) -> Column:
    """A stable urn:uuid for a page's record, so a task that runs again writes the same id."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.concat(
        F.lit("<urn:uuid:"),
        F.concat_ws("-", *[F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
        F.lit(">"),
    )


def records(pages: DataFrame, revisits: DataFrame, written_at: datetime) -> DataFrame:
    """One WARC record per page, as text without its closing blank lines, under fresh headers."""
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), "digest", "refers_to")
    joined = pages.withColumn("own_digest", _digest(F.col("payload"))).join(
        revisits, (F.col("page_id") == F.col("revisit_id")) & (F.col("own_digest") == F.col("digest")), "left"
    )
    again = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size, F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    headers = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("own_digest"))),
        F.lit(f"WARC-Date: {written_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("own_digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"), F.col("own_digest")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("X-Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return joined.select(F.concat(headers, F.lit(END), block).alias("value"))


@dataclass
class _TaskFolder(WriterCommitMessage):
    """What one task wrote: its hidden folder, and the name that the folder gets in the end."""

    hidden: str
    final: str


class ArchiveWriter(DataSourceArrowWriter):
    """Writes records as gzip members, in files of about ``FILE_BYTES`` before compression."""

    def __init__(self, path: str) -> None:
        self.path = path

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskFolder:
        store, root = self._store()
        name = f"part-{TaskContext.get().partitionId():06d}"
        task = _TaskFolder(f"{root}/_{name}-{uuid.uuid4().hex}", f"{root}/{name}")
        store.create_dir(task.hidden)
        files, held, out = 0, 0, None
        for batch in iterator:
            for value in batch.column(0).cast(pa.binary()):
                record = value.as_py() + END.encode()
                if out is None:
                    out = store.open_output_stream(f"{task.hidden}/{files:05d}.warc.gz", compression=None)
                out.write(gzip.compress(record, compresslevel=6, mtime=0))
                held += len(record)
                if held >= FILE_BYTES:
                    out.close()
                    files, held, out = files + 1, 0, None
        if out is not None:
            out.close()
        return task

    def commit(self, messages: list[_TaskFolder]) -> None:
        store, _ = self._store()
        for task in messages:
            store.move(task.hidden, task.final)

    def abort(self, messages: list[_TaskFolder | None]) -> None:
        store, _ = self._store()
        for task in filter(None, messages):
            store.delete_dir(task.hidden)


class ArchiveSource(DataSource):
    """The write format ``warc``: a column of records, saved to a new folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES) -> None:
    """Write pages (page_id, url, payload) as ``.warc.gz`` files, each repeated payload once.

    ``path`` names a new folder; on a cluster it is a full address such as ``hdfs://...``.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit("")))
    store, root = fs.FileSystem.from_uri(path)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already")
    store.create_dir(root)
    pages.sparkSession.dataSource.register(ArchiveSource)
    found = records(pages, find_revisits(pages, min_bytes), datetime.now(timezone.utc))
    found.write.format("warc").mode("append").save(path)


def _parse(content: bytes) -> Iterator[tuple]:
    """Headers and payload facts of each record; block lengths, not blank lines, delimit records."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:head].decode().split(LINE)[1:])
        start = head + 4
        end = start + int(fields["Content-Length"])
        payload = memoryview(content)[content.index(b"\r\n\r\n", start) + 4 : end]
        own = fields["WARC-Type"] == "response"
        yield (
            int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None, fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
            len(payload) if own else None, hashlib.sha1(payload).hexdigest() if own else None,
        )
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files: ids, type, and the measured size and digest of stored payloads."""
    columns = ["page_id", "record_id", "record_type", "refers_to_record", "payload_bytes", "payload_digest"]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                # gzip.decompress copies the rest of the file for each member; a stream does not.
                records = gzip.GzipFile(fileobj=io.BytesIO(content)).read()
                frame = pd.DataFrame(_parse(records), columns=columns)
                yield frame.astype({"page_id": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInPandas(
        parse,
        "page_id long, record_id string, record_type string, refers_to_record string, payload_bytes long, payload_digest string",
    )


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Give every revisit record the payload facts of the response it refers to.

    Both sides of the join are written tables, so Spark can split the revisits of a payload that
    very many pages share over several tasks.
    """
    found = reliable_checkpoint(found)
    responses = reliable_checkpoint(found.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("bytes"), F.max("payload_digest").alias("digest")
    ))
    return found.join(responses, "refers_to_record", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", F.col("html").alias("payload"))
    path = scratch_path(spark, "warc")
    write_archives(pages, path)
    return resolve_revisits(read_archives(spark, path))
