"""Web archives written and read in parallel.

Every record is a gzip member of its own, so an archive can be read from any
byte.  A read task takes a byte range, looks for the gzip magic number, and
accepts a place where decoding yields a record header.  It owns the records that
start inside its range and reads the last of them to its end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import materialize

MAGIC, VERSION = b"\x1f\x8b\x08", b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, "
          "payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, url: str | None, payload: bytes | None, size: int, sha: str, date: str,
                  refers_to: str | None = None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the record with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:record:{record_id}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{sha}"}
    if url is not None:
        # Characters that would end or break the header line are percent-encoded.
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(VERSION + lines + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple:
    """The values of ``RECORD`` for one decompressed member; a damaged payload raises an error."""
    lines, _, rest = data.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length"))
    name = lambda key: head[key].removeprefix("<urn:record:").removesuffix(">") if key in head else None
    found = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != found):
        raise ValueError(f"record {name('WARC-Record-ID')} is damaged")
    return name("WARC-Record-ID"), head["WARC-Type"], name("WARC-Refers-To"), head.get("WARC-Target-URI"), found, size, payload


class Member:
    """Decompresses one gzip member of an open file, a chunk at a time."""

    def __init__(self, file, size: int, chunk: int = 1 << 16):
        self.file, self.size, self.chunk = file, size, chunk

    def read(self, start: int, only_head: bool = False) -> tuple[bytes, int]:
        """The member's content (or its first bytes) and the place after it; a ``zlib.error`` if none begins here."""
        unpack, parts, at = zlib.decompressobj(31), [], start
        while not unpack.eof and at < self.size:
            data = self.file.read_at(min(256 if only_head else self.chunk, self.size - at), at)
            at += len(data)
            parts.append(unpack.decompress(data))
            if only_head and sum(map(len, parts)) >= len(VERSION):
                break
        if not only_head and not unpack.eof:
            raise zlib.error("the archive ends inside a record")
        return b"".join(parts), at - len(unpack.unused_data)


def first_record(file, start: int, stop: int, size: int, chunk: int = 1 << 20) -> int:
    """The first place from ``start`` on where a record begins, or ``stop`` if none does before it."""
    member, at = Member(file, size), start
    while at < stop:
        data = file.read_at(min(chunk + len(MAGIC) - 1, size - at), at)
        found = data.find(MAGIC)
        while 0 <= found < chunk and at + found < stop:
            try:
                if member.read(at + found, only_head=True)[0].startswith(VERSION):
                    return at + found
            except zlib.error:
                pass  # these bytes only look like the start of a member
            found = data.find(MAGIC, found + 1)
        at += chunk
    return stop


def records_in(path: str, start: int, stop: int, size: int) -> Iterator[tuple]:
    """All records of an archive that start in a byte range."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        member, at = Member(file, size), first_record(file, start, stop, size)
        while at < stop:
            data, at = member.read(at)
            yield decode_record(data)


def now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def response_records(pages: DataFrame) -> DataFrame:
    """Encode record_id, url and payload of each page as a response: its gzip member, payload size and digest."""
    date = now()

    @F.pandas_udf("member binary, size long, sha string")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record_id, url, payload in zip(*batch, strict=True):
                sha = digest(payload)
                rows.append((encode_record(record_id, url, payload, len(payload), sha, date), len(payload), sha))
            yield pd.DataFrame(rows, columns=["member", "size", "sha"])

    return pages.select("*", encode("record_id", "url", "payload").alias("r")).select(*pages.drop("payload").columns, "r.*")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition into ``folder``; return path and size of each.

    ``records`` are encoded responses; one with ``refers_to`` is written as a
    revisit of that record instead.  A file gets its name only when it is
    complete, so a repeated task leaves one whole archive.
    """
    date = now()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        size, draft = 0, f"{base}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    data = row.member
                    if isinstance(row.refers_to, str):
                        data = encode_record(row.record_id, row.url, None, row.size, row.sha, date, row.refers_to)
                    out.write(data)
                    size += len(data)
        store.move(draft, f"{base}/{name}")
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    columns = ["record_id", "url", "member", "size", "sha", "refers_to"]
    return materialize(records.select(*columns).mapInPandas(write, "path string, size long"), "archives")


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20, with_payload: bool = True, rows: int = 256) -> DataFrame:
    """The records of archives (path, size), read in byte ranges of ``split_bytes``."""
    splits = archives.where("size > 0").select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("start"))
    names = [part.split()[0] for part in RECORD.split(", ")][:None if with_payload else -1]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split in batch.itertuples(index=False):
                part = []
                for record in records_in(split.path, split.start, min(split.start + split_bytes, split.size), split.size):
                    part.append(record[:len(names)])
                    if len(part) == rows:
                        yield pd.DataFrame(part, columns=names, dtype=object)
                        part = []
                if part:
                    yield pd.DataFrame(part, columns=names, dtype=object)

    schema = RECORD if with_payload else RECORD.rpartition(", ")[0]
    return splits.repartition(max(1, splits.count())).mapInPandas(read, schema)


def archive_pages(pages: DataFrame, folder: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Write all pages to archives and read them back: size, digest and kind of every record.

    Of pages with the same payload, the one with the largest id is the response
    and the others revisit it; rows that repeat that id are responses too.  A
    null page is an empty payload, a null id sorts before all others.  Other
    columns of ``pages`` are ignored.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    raw = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    groups = (raw.groupBy(F.sha1("payload").alias("payload_sha")).agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Pages are compressed before they move, and only the short list of repeated payloads is hashed.
    encoded = response_records(raw.withColumn("payload_sha", F.sha1("payload")).withColumn("record_id", name("page_id")))
    records = encoded.join(groups.hint("shuffle_hash"), "payload_sha", "left").withColumn(
        "refers_to", F.when(F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id")), name("latest")))
    kind = pages.schema["page_id"].dataType
    back = read_archives(write_archives(records, folder), split_bytes, with_payload=False)
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return back.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       number("refers_to").alias("refers_to"))
