"""Web pages in WARC 1.1 archives: a deterministic sharded writer and its reader.

Pages are put in the order of their payloads' digests, so equal payloads meet:
the first is written in full, the others as ``revisit`` records that refer to
it.  Digests are evenly spread, so fixed ranges of them make even shards, and
the same pages give the same bytes however the table was partitioned.

Each shard is written by one task as one or more files, ``SHARD-NUMBER.warc.gz``,
one gzip member per record.  Tasks write under temporary names.  Once all of
them have ended, the files that Spark accepted are renamed and listed in
``manifest.json``; readers trust that list alone, so files of lost, repeated or
failed tasks never count.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from propensa.sources.workspace import fresh_path

# A file ends with the record that takes it to this compressed size.
FILE_BYTES = 1 << 30

# Payload of one shard at most, so that one task can write it in reasonable time.
SHARD_BYTES = 4 << 30

# Smaller payloads are always written in full: a reference would take as much room.
REVISIT_BYTES = 100

# The share of all pages from which on equal payloads are looked up instead of brought together.
FREQUENT_SHARE = 1 / 1000

MANIFEST = "manifest.json"
COLUMNS = ("page_id long, target_uri string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "payload binary")

# Bytes that the reader asks for at once, and rows and bytes of the batches that it hands to Spark.
READ_BYTES, BATCH_ROWS, BATCH_BYTES = 1 << 20, 2_000, 16 << 20


def write_warc(pages: DataFrame, path: str | None = None, shards: int | None = None, file_bytes: int = FILE_BYTES,
               date: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``path`` and return that path.

    ``path`` is a new folder, by default below the shared checkpoint folder.
    There are as many shards as shuffle partitions unless ``shards`` is given,
    and more where a shard would pass ``SHARD_BYTES``.  The pages have no time
    of their own, so all records carry ``date``.

    A null ``html`` is an empty payload, a null ``url`` becomes about:blank, and
    other columns are left out.  Of equal payloads of ``REVISIT_BYTES`` or more,
    the page with the smallest ``page_id`` (nulls last, then by ``url``) is the
    response.  Rows that are equal throughout stay records of their own.
    """
    spark = pages.sparkSession
    path = path or fresh_path(spark, "corpus", "warc")
    payload = F.coalesce("html", F.lit(""))
    size = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length("html")).alias("bytes")).first()
    shards = max(shards or int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size["bytes"] or 0) // SHARD_BYTES))
    records = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"),
                           F.octet_length(payload).cast("long").alias("bytes"))

    # Payloads that many pages share would crowd one shard.  There are at most 1 / FREQUENT_SHARE of them.
    first = F.min(F.struct(F.col("page_id").isNull().alias("none"), "page_id", "url")).alias("first")
    frequent = records.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(first, F.count("*").alias("n")).filter(
        (F.col("n") > 1) & (F.col("n") >= size["n"] * FREQUENT_SHARE)).select("digest", "first")
    known = records.join(F.broadcast(frequent), "digest", "left")
    again = F.col("first").isNotNull() & ~(F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url")))
    known = known.withColumn("again", again)
    place = F.when(F.col("again"), F.sha2(F.concat_ws(" ", "page_id", "url"), 256)).otherwise(F.col("digest"))
    shard = F.floor(F.conv(F.substring("place", 1, 8), 16, 10).cast("long") * shards / F.lit(1 << 32)).cast("int")
    placed = known.select(
        "page_id", "url", F.when(~F.col("again"), F.col("html")).alias("html"), "digest", "bytes",
        F.when(F.col("again"), F.col("first.page_id")).alias("first_id"), F.when(F.col("again"), F.col("first.url")).alias("first_url"),
        "again", place.alias("place"))
    ordered = placed.withColumn("shard", shard).repartitionById(shards, "shard").sortWithinPartitions(
        "place", F.asc_nulls_last("page_id"), "url")
    spark.dataSource.register(WarcSource)
    ordered.drop("place").write.format("warc").options(fileBytes=file_bytes, date=date).mode("append").save(path)
    return path


def read_warc(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records of the archives below ``path``, except their file headers.

    ``columns`` picks some of ``COLUMNS``.  ``payload_bytes`` and
    ``payload_digest`` are those of the full payload; a revisit's ``payload`` is
    null and ``refers_to`` is the page that has it.  Payloads that don't match
    their digest and files that don't match the manifest are errors.
    """
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``; see ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are never replaced; write to a new folder")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", FILE_BYTES)), self.options["date"])


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: temporary name, final name, records, bytes and digest."""

    files: list[dict] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int, date: str) -> None:
        self.path, self.file_bytes, self.date = path, file_bytes, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        done, out, first, last, copy = Written(), None, None, None, 0
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    same = (row["shard"], row["page_id"], row["url"], row["digest"])
                    copy = copy + 1 if same == last else 0
                    last = same
                    if row["again"]:
                        of = (row["first_id"], row["first_url"])
                    elif first and first[0] == row["digest"] and row["bytes"] >= REVISIT_BYTES:
                        of = first[1:]
                    else:
                        of, first = None, (row["digest"], row["page_id"], row["url"])
                    if out and out.size >= self.file_bytes:
                        out.close()
                        out = None
                    if not out:
                        out = _File(store, folder, f"{row['shard']:06d}-{len(done.files):04d}.warc.gz", self.date)
                        done.files.append(out.entry)
                    out.add(_record(row, of, copy, self.date))
            if out:
                out.close()
        except BaseException:
            if out:
                out.stream.close()
            self.abort([done])
            raise
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f["name"])
        store.create_dir(folder, recursive=True)
        if store.get_file_info(posixpath.join(folder, MANIFEST)).type != fs.FileType.NotFound:
            self.abort(messages)
            raise FileExistsError(f"{self.path} already holds archives")
        for entry in files:
            store.move(posixpath.join(folder, entry.pop("temporary")), posixpath.join(folder, entry["name"]))
        temporary = posixpath.join(folder, f"_{MANIFEST}.{uuid.uuid4().hex}")
        with store.open_output_stream(temporary) as stream:
            stream.write(json.dumps({"files": files}, indent=1).encode())
        store.move(temporary, posixpath.join(folder, MANIFEST))

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this write itself put under temporary names."""
        store, folder = fs.FileSystem.from_uri(self.path)
        for entry in (f for m in messages if m for f in m.files if "temporary" in f):
            name = posixpath.join(folder, entry["temporary"])
            if store.get_file_info(name).type == fs.FileType.File:
                store.delete_file(name)


class _File:
    """An archive that is being written under a temporary name."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, date: str) -> None:
        self.entry = {"name": name, "temporary": f"_{name}.{uuid.uuid4().hex}", "records": -1}
        self.stream = store.open_output_stream(posixpath.join(folder, self.entry["temporary"]), compression=None)
        self.size, self.digest = 0, hashlib.sha256()
        about = b"software: propensa\r\nformat: WARC File Format 1.1\r\n"
        self.add(_written([("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(name, date)), ("WARC-Date", date),
                           ("WARC-Filename", name), ("Content-Type", "application/warc-fields")], about))

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.stream.write(member)
        self.digest.update(member)
        self.size += len(member)
        self.entry["records"] += 1

    def close(self) -> None:
        self.stream.close()
        self.entry |= {"bytes": self.size, "sha256": self.digest.hexdigest()}


def _record_id(*names: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, names)))}>"


def _uri(url: str | None) -> str:
    """The url without characters that would end or split its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else "about:blank"


def _record(row: dict, of: tuple | None, copy: int, date: str) -> bytes:
    """The record of a page: in full, or as a revisit of the page ``of`` (its id and url)."""
    fields = [("WARC-Type", "revisit" if of else "response"),
              ("WARC-Record-ID", _record_id(row["page_id"], row["url"], row["digest"], copy)), ("WARC-Date", date),
              ("WARC-Target-URI", _uri(row["url"])), ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
              ("Content-Type", "application/http;msgtype=response"), ("Page-ID", row["page_id"])]
    if of:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(*of, row["digest"], 0)), ("WARC-Refers-To-Target-URI", _uri(of[1])),
                   ("WARC-Refers-To-Date", date), ("Refers-To-Page-ID", of[0])]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    return _written(fields, head if of else head + row["html"].encode())


def _written(fields: list[tuple[str, object]], block: bytes) -> bytes:
    fields = [*fields, ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    def __init__(self, path: str, names: list[str]) -> None:
        self.path = path
        whole = pa.schema([("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        self.schema = pa.schema([whole.field(name) for name in names])

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(posixpath.join(folder, MANIFEST)) as stream:
            files = json.loads(stream.read())["files"]
        return [InputPartition(f) for f in files] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if not partition.value:
            return
        rows, size, n = [], 0, 0
        for record in _members(self.path, partition.value):
            row = _parsed(record)
            if row["record_type"] == "warcinfo":
                continue
            rows.append(row)
            size += len(record)
            n += 1
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=self.schema)
                rows, size = [], 0
        if n != partition.value["records"]:
            raise ValueError(f"{partition.value['name']} holds {n} records, the manifest lists {partition.value['records']}")
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=self.schema)


def _members(path: str, entry: dict) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one record each."""
    store, folder = fs.FileSystem.from_uri(path)
    digest = hashlib.sha256()
    with store.open_input_stream(posixpath.join(folder, entry["name"]), compression=None) as stream:
        unpacker, parts = zlib.decompressobj(31), []
        while data := stream.read(READ_BYTES):
            digest.update(data)
            while data:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
                if unpacker.eof:
                    yield b"".join(parts)
                    unpacker, parts = zlib.decompressobj(31), []
    if digest.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['name']} differs from its digest in the manifest")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields["WARC-Type"]
    if kind == "warcinfo":
        return {"record_type": kind}
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("Page-ID"), "target_uri": fields["WARC-Target-URI"], "record_type": kind,
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest, "refers_to": number("Refers-To-Page-ID"),
            "payload": payload if kind == "response" else None}
