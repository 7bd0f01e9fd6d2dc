"""Binary database dumps (BSON files) as document lines, read in parallel.

    lines = read_dump(spark, "/backup/crm/members.bson")
    normalize_documents(document_scan(lines))

A dump holds documents one after another, each beginning with its length, and
nothing marks where one begins.  A file is cut into splits of equal size; each
split looks for the first document that begins in it and reads on from there, up
to the first document of the next split.  If what it has read doesn't end where
the next split begins to read, the file is damaged and the read fails, so no
document is lost or read twice.  Documents become lines of Extended JSON, as an
export writes them, so all that reads exports reads dumps.
"""

from __future__ import annotations

import base64
import datetime
import decimal
import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

SPLIT_BYTES = 32 << 20
#: The largest document that a dump may hold, and the smallest: a length and a closing zero.
LARGEST, SMALLEST = 16 << 20, 5
#: Documents whose values are looked at to confirm where the first of a split begins.
CONFIRMING = 16
#: Bytes of a value by its type, if all values of the type are equally long.
FIXED = {0x01: 8, 0x06: 0, 0x07: 12, 0x08: 1, 0x09: 8, 0x0A: 0, 0x10: 4, 0x11: 8, 0x12: 8, 0x13: 16, 0x7F: 0, 0xFF: 0}
#: For values that begin with a length, the bytes that it doesn't count.
SIZED = {0x02: 4, 0x03: 0, 0x04: 0, 0x05: 5, 0x0C: 16, 0x0D: 4, 0x0E: 4, 0x0F: 0}
PATTERN = 0x0B
_EPOCH = datetime.datetime(1970, 1, 1)
_EXACT = decimal.Context(prec=40)


def _decimal128(data: bytes) -> str:
    """A 128-bit decimal: sign, exponent and up to 34 digits."""
    low, high = struct.unpack("<QQ", data)
    sign = "-" if high >> 63 else ""
    if (high >> 61) & 3 == 3:
        if (high >> 58) & 31 == 30:
            return f"{sign}Infinity"
        if (high >> 58) & 31 == 31:
            return "NaN"
        return f"{sign}0"  # a coefficient beyond 34 digits counts as zero
    digits = ((high & ((1 << 49) - 1)) << 64) | low
    exponent = ((high >> 49) & 0x3FFF) - 6176
    return str(decimal.Decimal(f"{sign}{digits}").scaleb(exponent, _EXACT))


def _date(millis: int) -> object:
    if not 0 <= millis < 253402300800000:
        return {"$numberLong": str(millis)}
    return (_EPOCH + datetime.timedelta(milliseconds=millis)).isoformat(timespec="milliseconds") + "Z"


def _text(data: bytes, at: int) -> tuple[str, int]:
    size = struct.unpack_from("<i", data, at)[0]
    return bytes(data[at + 4:at + 3 + size]).decode("utf-8", "replace"), at + 4 + size


def _value(kind: int, data: bytes, at: int) -> tuple[str, int]:
    """The Extended JSON text of the value at a place, and where it ends."""
    if kind == 0x02:
        text, end = _text(data, at)
        return json.dumps(text, ensure_ascii=False), end
    if kind in (0x03, 0x04):
        return document_text(data, at, kind == 0x04), at + struct.unpack_from("<i", data, at)[0]
    if kind == 0x05:
        size, sub = struct.unpack_from("<iB", data, at)
        content = base64.b64encode(data[at + 5:at + 5 + size]).decode()
        return json.dumps({"$binary": {"base64": content, "subType": f"{sub:02x}"}}), at + 5 + size
    if kind == 0x07:
        return json.dumps({"$oid": bytes(data[at:at + 12]).hex()}), at + 12
    if kind == 0x08:
        return ("true" if data[at] else "false"), at + 1
    if kind in (0x06, 0x0A):
        return "null", at
    if kind == 0x10:
        return str(struct.unpack_from("<i", data, at)[0]), at + 4
    if kind == 0x13:
        return json.dumps({"$numberDecimal": _decimal128(bytes(data[at:at + 16]))}), at + 16
    number = struct.unpack_from("<d" if kind == 0x01 else "<q", data, at)[0]
    if kind == 0x01:
        return (repr(number) if abs(number) < float("inf") else json.dumps({"$numberDouble": str(number)})), at + 8
    if kind == 0x09:
        return json.dumps({"$date": _date(number)}), at + 8
    if kind == 0x12:
        return json.dumps({"$numberLong": str(number)}), at + 8
    raise ValueError(f"value of type {kind:#04x} in a dump")


def document_text(data: bytes, at: int = 0, array: bool = False) -> str:
    """The document that begins at a place, as Extended JSON."""
    end, parts = at + struct.unpack_from("<i", data, at)[0] - 1, []
    at += 4
    while at < end:
        kind, start = data[at], at + 1
        at = data.index(0, start)
        name = bytes(data[start:at]).decode("utf-8", "replace")
        value, at = _value(kind, data, at + 1)
        parts.append(value if array else f"{json.dumps(name, ensure_ascii=False)}: {value}")
    return f"[{', '.join(parts)}]" if array else f"{{{', '.join(parts)}}}"


def _size(data: bytes, at: int) -> int:
    """The length of the document at a place; 0 if none can be there."""
    size = struct.unpack_from("<i", data, at)[0] if at + SMALLEST <= len(data) else 0
    return size if SMALLEST <= size <= LARGEST and at + size <= len(data) and not data[at + size - 1] else 0


def _well_formed(data: bytes, at: int, end: int) -> bool:
    """Whether typed and named values follow each other from a document's length to its closing zero at ``end``."""
    at += 4
    while at < end:
        kind = data[at]
        at += 1
        for _ in range(3 if kind == PATTERN else 1):  # the name; a pattern is two more texts that end with a zero
            at = data.find(0, at, end) + 1
            if not at:
                return False
        if kind in FIXED:
            at += FIXED[kind]
        elif kind in SIZED and at + 4 <= end and (size := struct.unpack_from("<i", data, at)[0]) >= 0:
            at += size + SIZED[kind]
        elif kind != PATTERN:
            return False
    return at == end


def next_document(data: bytes, start: int) -> int:
    """Where the first document at or after ``start`` begins, or where the data end if there is none.

    ``start`` may lie within a document, and values in it can look like
    documents as well.  But it ends within ``LARGEST`` bytes, so the right place
    is the first from which documents follow each other that far, or to the end.
    """
    until = min(start + LARGEST, len(data))
    for first in range(start, until):
        at = first
        seen = 0
        while at < until and (size := _size(data, at)) and (seen >= CONFIRMING or _well_formed(data, at, at + size - 1)):
            at += size
            seen += 1
        if at >= until:
            return first
    return until


@dataclass
class _Split(InputPartition):
    uri: str
    start: int
    end: int


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


class _Reader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes

    def partitions(self) -> list[InputPartition]:
        system, path = _opened(self.path)
        found = system.get_file_info(path)
        files = [found] if found.type == fs.FileType.File else system.get_file_info(fs.FileSelector(path))
        prefix = self.path.removesuffix(path)  # the scheme, if the path has one
        return [
            _Split(prefix + f.path, start, min(start + self.split_bytes, f.size))
            for f in files
            if f.type == fs.FileType.File and f.base_name.endswith(".bson")
            for start in range(0, f.size, self.split_bytes)
        ]

    def read(self, partition: _Split | None) -> Iterator[tuple]:
        if partition is None:  # no files
            return
        system, path = _opened(partition.uri)
        length = partition.end - partition.start
        with system.open_input_file(path) as file:
            last = partition.end == file.size()
            file.seek(partition.start)
            # The last document may go on in the next split, whose first one is looked for as well.
            data = file.read(length + 2 * LARGEST)
        at = next_document(data, 0) if partition.start else 0
        while at < length:
            size = _size(data, at)
            if not size:
                raise ValueError(f"{partition.uri} has no document at byte {partition.start + at}, where one should begin")
            yield (document_text(data, at),)
            at += size
        if not last and at != next_document(data, length):
            raise ValueError(f"{partition.uri} is damaged after byte {partition.start + at}: no documents follow each other from there")


class DumpSource(DataSource):
    """Format ``bson``: a dump file, or a folder of them, as lines of Extended JSON."""

    @classmethod
    def name(cls) -> str:
        return "bson"

    def schema(self) -> str:
        return "doc string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)))


def read_dump(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The documents of a dump, one line of Extended JSON each in column ``doc``."""
    spark.dataSource.register(DumpSource)
    return spark.read.format("bson").option("splitBytes", split_bytes).load(path)
