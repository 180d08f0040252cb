"""Web archives (WARC) in a shared folder, with a two-level index of their captures.

Records go to compressed archive files, each record a member of its own.  The index
sorts captures by address key, the host's parts reversed, and keeps them in compressed
blocks; a sparse directory has the first entry of every block.  A lookup searches the
directory, then one block, and reads only the record's bytes from its archive.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.session import cut_lineage, fresh_folder, ship_package

#: Entries in a block of the index.
BLOCK = 1000

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = "key string, id long, file string, at long, size long"
CAPTURE = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def folder_of(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a shared folder."""
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def address_key(url: str | None) -> str:
    """``http://a.example.com/x?y`` as ``com,example,a)/x?y``; a null address has an empty key."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # no well-formed address
        return url or ""
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def record_id(number: int | None) -> str:
    """A record's name, which holds its id; null has a name of its own."""
    return f"<urn:uuid:{uuid.UUID(int=0 if number is None else 1 << 64 | number % (1 << 64))}>"


def number_of(name: str | None) -> int | None:
    number = uuid.UUID(name.strip("<>")).int if name else 0
    return (number + (1 << 63)) % (1 << 64) - (1 << 63) if number else None


def record(number: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One capture as a WARC record: a response, or a revisit of an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(number),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "Content-Type": "application/http; msgtype=response",
    }
    block = http + payload if refers_to is None else http
    lines = [f"{name}: {value}\r\n" for name, value in head.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """A record as a row of ``CAPTURE``; a revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    return (
        number_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        number_of(fields.get("WARC-Refers-To")), size, digest, payload if response else None,
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str | None = None) -> DataFrame:
    """Write a record per row of ``id, url, payload`` and return the captures' places, unsorted.

    Of equal payloads with at least ``least_bytes``, the one with the largest id is kept
    as a response and the others refer to it.  A null payload is an empty one.  A task
    that runs twice writes two files, of which the returned rows name one.
    """
    ship_package(pages.sparkSession)
    folder_of(folder)[0].create_dir(folder_of(folder)[1])
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha1("payload"))
    repeated = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "original")
    )
    rows = pages.join(repeated, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = folder_of(folder)
        file, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{file}", compression=None)
                data = gzip.compress(record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"], date), 6, mtime=0)
                out.write(data)
                places.append({"key": address_key(row["url"]), "id": row["id"], "file": file, "at": at, "size": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(places, pa.schema({"key": pa.string(), "id": pa.int64(), "file": pa.string(), "at": pa.int64(), "size": pa.int64()}))
        if out:
            out.close()

    return cut_lineage(rows.mapInArrow(write, ENTRY), "captures")


def order_of(key: str, number: int | None) -> tuple[str, int]:
    return key, -(1 << 63) if number is None else number


def write_index(captures: DataFrame, folder: str) -> list[tuple[tuple[str, int], str]]:
    """Sort captures into index files; returns each file's first entry and name, in order."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = folder_of(folder)
        name, directory, at, first = uuid.uuid4().hex, [], 0, None
        with store.open_output_stream(f"{path}/{name}.blocks") as out:
            for batch in batches:
                entries = list(zip(*(batch[c].tolist() for c in ("key", "number", "file", "at", "size"))))
                for i in range(0, len(entries), BLOCK):
                    block = entries[i : i + BLOCK]
                    first = first or block[0][:2]
                    data = zlib.compress(json.dumps(block).encode())
                    out.write(data)
                    directory.append((block[0][:2], at, len(data)))
                    at += len(data)
        if first:
            with store.open_output_stream(f"{path}/{name}.directory") as out:
                out.write(json.dumps(directory).encode())
            yield pd.DataFrame([(*first, name)], columns=["key", "number", "name"])

    # Null ids sort first, as the smallest number.
    rows = captures.withColumn("number", F.coalesce("id", F.lit(-(1 << 63)))).drop("id")
    parts = rows.repartitionByRange("key", "number").sortWithinPartitions("key", "number")
    found = parts.mapInPandas(write, "key string, number long, name string").collect()  # a row per partition
    return sorted(((row["key"], row["number"]), row["name"]) for row in found)


class CaptureIndex:
    """Lookups in the index files of a folder, and reads from its archives."""

    def __init__(self, folder: str, parts: list[tuple[tuple[str, int], str]]):
        self.store, self.path = folder_of(folder)
        self.firsts, self.names = [first for first, _ in parts], [name for _, name in parts]
        # Lookups come in order, so the last few of each suffice.
        self.directory = lru_cache(2)(self.read_directory)
        self.block = lru_cache(2)(self.read_block)
        self.open = lru_cache(64)(lambda file: self.store.open_input_file(f"{self.path}/{file}"))

    def read_directory(self, name: str) -> tuple[list, list]:
        with self.store.open_input_file(f"{self.path}/{name}.directory") as file:
            entries = json.loads(file.read())
        return [tuple(first) for first, _, _ in entries], entries

    def read_block(self, name: str, at: int, size: int) -> tuple[list, list]:
        entries = json.loads(zlib.decompress(self.open(f"{name}.blocks").read_at(size, at)))
        return [tuple(e[:2]) for e in entries], entries

    def lookup(self, wanted: tuple[str, int]) -> Iterator[tuple[str, int, int]]:
        """File, offset and size of every capture with this key and number."""
        part = bisect_right(self.firsts, wanted) - 1
        if part < 0:
            return
        firsts, directory = self.directory(self.names[part])
        for block in range(max(0, bisect_left(firsts, wanted) - 1), bisect_right(firsts, wanted)):
            keys, entries = self.block(self.names[part], *directory[block][1:])
            for i in range(bisect_left(keys, wanted), bisect_right(keys, wanted)):
                yield tuple(entries[i][2:])

    def read(self, file: str, at: int, size: int) -> tuple:
        return parse(gzip.decompress(self.open(file).read_at(size, at)))


def read_captures(wanted: DataFrame, folder: str, parts: list[tuple[tuple[str, int], str]]) -> DataFrame:
    """All captures of each distinct ``id`` and ``url`` in ``wanted``, as rows of ``CAPTURE``."""
    ship_package(wanted.sparkSession)
    key = F.udf(address_key, "string", useArrow=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, parts)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [column.split()[0] for column in CAPTURE.split(", ")]
        for batch in batches:
            places = (p for row in batch.to_pylist() for p in index.lookup(order_of(row["key"], row["id"])))
            rows = []
            for place in places:
                rows.append(index.read(*place))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    requests = wanted.select("id", key("url").alias("key")).distinct()
    return requests.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(read, CAPTURE)


def archive(pages: DataFrame) -> DataFrame:
    """Write ``id, url, payload`` to archives in the shared folder, index them, and read every capture back.

    One row per page, repeated rows included, as ``CAPTURE``: responses have their
    payload, revisits the id of the page that has it.  An empty table gives no rows.
    """
    folder = fresh_folder(pages.sparkSession, "archive")
    parts = write_index(write_archives(pages, folder), folder)
    return read_captures(pages, folder, parts)
