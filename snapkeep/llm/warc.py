"""A Spark data source for WARC archives, and a job that archives web pages without storing a payload twice.

    read_archives(spark, "/data/crawl").where("record_type = 'response'")

The reader takes a file or a folder of .warc and .warc.gz files and plans one
partition per file.  Of each record it first reads the headers; filters on header
columns are pushed down to it.  Files written here are gzip with one member per
record, whose header says how long it is: a record that the filters reject, or
whose payload the requested schema doesn't have, is skipped to the next without
being unpacked.  Files from elsewhere don't say so and are unpacked as they are
read.  payload_bytes is then null unless the payload is read too.
"""

from __future__ import annotations

import base64
import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage
from pyspark.sql.types import StructType

from snapkeep.llm.texts import shared_folder, table
from snapkeep.llm.token_files import _opened

#: Columns and the WARC headers that hold them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Names of archives written here, and of the lists that say which of them are complete.
_OWN, _COMMITTED = "spark-", "_committed-"
#: Tasks over which the copies of one payload are spread.
_SPREAD = 16
_DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# A gzip header with one extra field, "sl": the lengths of the whole member and of its content.
_MEMBER = struct.Struct("<4sIBBH2sHII")


def packed(record: dict) -> bytes:
    """A record as a gzip member."""
    block = b"" if record["payload"] is None else _HTTP + record["payload"]
    lines = ["WARC/1.1", f"WARC-Date: {_DATE}"]
    lines += [f"{name}: {_one_line(record[column])}" for column, name in HEADERS.items() if record[column] is not None]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    content = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    size = _MEMBER.size + len(body) + 8
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(content))
    return head + body + struct.pack("<II", zlib.crc32(content), len(content))


def _one_line(value: object) -> str:
    return " ".join(str(value).split("\r\n")).replace("\n", " ").replace("\r", " ")


def _head(content: bytes) -> tuple[dict[str, str], dict]:
    """The headers of a record by lower-case name, and its columns but for the payload."""
    lines = content.decode("utf-8", "replace").splitlines()[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    record["payload_bytes"] = int(record["payload_bytes"]) if record["payload_bytes"] else None
    return fields, record


def _payload(fields: dict[str, str], block: bytes) -> bytes:
    """What a record is about: of an HTTP message, the part after its own headers."""
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


def _measured_records(file, wanted, payload: bool) -> Iterator[dict]:
    """The wanted records of a file whose members say how long they are; what isn't needed is never unpacked."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        member = _MEMBER.unpack(file.read(_MEMBER.size))
        body = b""
        inflate, left = zlib.decompressobj(-15), member[7] - _MEMBER.size - 8
        while b"\r\n\r\n" not in body and left > 0:
            chunk = file.read(min(left, 1024))
            left -= len(chunk)
            body += inflate.decompress(chunk)
        head, _, block = body.partition(b"\r\n\r\n")
        fields, record = _head(head)
        if wanted(record):
            length = int(fields["content-length"])
            if payload and length:
                block += inflate.decompress(file.read(left)) + inflate.flush()
                record["payload"] = _payload(fields, block[:length])
            yield record
        at += member[7]


def _streamed_records(file, wanted, payload: bool) -> Iterator[dict]:
    """The wanted records of any other file, which is read from start to end."""
    while line := file.readline():
        if not line.strip():
            continue  # empty lines between records
        head = line
        while (line := file.readline()).strip():
            head += line
        fields, record = _head(head)
        left = int(fields.get("content-length", 0))
        if wanted(record):
            if payload and left:
                record["payload"] = _payload(fields, file.read(left))
                record["payload_bytes"] = len(record["payload"])
                left = 0
            yield record
        while left > 0:
            left -= len(file.read(min(left, 1 << 20))) or left


def _records(file, wanted, payload: bool) -> Iterator[dict]:
    """The records that ``wanted`` accepts by their headers."""
    start = file.read(_MEMBER.size)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return _measured_records(file, wanted, payload)
    return _streamed_records(gzip.GzipFile(fileobj=file) if start[:2] == b"\x1f\x8b" else io.BufferedReader(file), wanted, payload)


@dataclass
class _File(InputPartition):
    uri: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.tests = path, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.tests.append((column, None))
            else:
                self.tests.append((column, {f.value} if isinstance(f, EqualTo) else set(f.value)))

    def partitions(self) -> list[InputPartition]:
        system, path = _opened(self.path)
        if system.get_file_info(path).type == FileType.File:
            return [_File(self.path)]
        files = {f.base_name: f.path for f in system.get_file_info(FileSelector(path)) if f.type == FileType.File}
        lists = [system.open_input_stream(place).read().decode() for name, place in files.items() if name.startswith(_COMMITTED)]
        written = {name for names in lists for name in names.split()}
        # Of this writer's files those count that it has committed; archives from elsewhere all do.
        names = [n for n in files if n.endswith((".warc", ".warc.gz")) and (n in written or not n.startswith(_OWN))]
        return [_File(f"{self.path}/{name}") for name in sorted(names)]

    def read(self, partition: _File | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        def wanted(record: dict) -> bool:
            return all(record[c] is not None if values is None else record[c] in values for c, values in self.tests)

        system, path = _opened(partition.uri)
        with system.open_input_file(path) as file:
            for record in _records(file, wanted, "payload" in self.columns):
                yield tuple(record.get(c) for c in self.columns)


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        name, out = None, None
        for batch in iterator:
            for record in (row for i in range(0, batch.num_rows, 100) for row in batch.slice(i, 100).to_pylist()):
                if out is None:
                    name = f"{_OWN}{uuid.uuid4().hex}.warc.gz"
                    system, path = _opened(self.path)
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(packed(record))
        if out is not None:
            out.close()
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Names the files that count; those of failed or repeated tasks are never read."""
        system, path = _opened(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{_COMMITTED}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m and m.name).encode())


class WarcSource(DataSource):
    """Format ``warc``: a folder of archives, with the columns of ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"])


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records under ``path``. Without ``payload`` in the schema, payloads are not unpacked."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


def _base32(digest: Column) -> Column:
    """A hexadecimal digest in base 32, as WARC headers have it."""

    @F.arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array([d and base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()], pa.string())

    return base32(digest)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes page_id, url and html of every page as a WARC record under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is a response; the others are revisits that refer to it
    and carry no payload.  A null html is an empty payload.  Page ids must be
    distinct and not null.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    long_enough = rows.where(F.length("payload") >= min_bytes)
    repeated = long_enough.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Copies of a frequent payload are dealt out over several tasks.
    repeated = repeated.select("sha1", "original", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"))
    rows = rows.withColumn("part", F.pmod(F.hash("page_id"), F.lit(_SPREAD))).join(repeated, ["sha1", "part"], "left")
    revisit = F.col("original") != F.col("page_id")

    identifier = lambda column: F.format_string("<urn:page:%s>", F.col(column).cast("string"))
    rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        identifier("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, identifier("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), _base32(F.col("sha1"))).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def page_records(records: DataFrame) -> DataFrame:
    """One row per record of a page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a response are those of the payload as it was read, so
    a damaged one shows; a revisit has no payload and keeps what its headers say.
    """
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")
    response = F.col("record_type") == "response"
    payload = F.coalesce("payload", F.lit(b""))
    read = records.select(
        "record_id",
        "record_type",
        "refers_to",
        F.when(response, F.length(payload).cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1(payload)).alias("sha1"),
        F.replace("payload_digest", F.lit("sha1:")).alias("stated"),
    )
    return read.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(_base32(F.col("sha1")), "stated").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder and returns what the archives hold of each."""
    path = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path)
    return page_records(read_archives(spark, path))
