"""Web archives with a shared Zstandard dictionary.

Pages are written as WARC records, each compressed on its own with a
dictionary built from a sample of the records.  Every archive begins with a
skippable frame that holds the dictionary, so it can be read alone and from
any record on.  A page whose payload another record has becomes a revisit
record, which refers to that one instead of repeating it.

Tasks write archives of their own under names that no other attempt uses;
the table of finished archives says which ones count.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.llm.storage import stored
from citysnap.session import run_dir

#: Payloads of fewer bytes are always written in full.
LEAST_REVISIT = 1000
#: Pages that the dictionary is built from, at most, and its size.
SAMPLE_PAGES, DICTIONARY_BYTES = 2000, 64 << 10
#: Bytes of payload after which a task begins another archive.
ARCHIVE_BYTES = 64 << 20

SKIPPABLE = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def marked_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest and ``refers_to``: the largest page_id of the same payload, unless it is the page's own."""
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.octet_length("payload") >= LEAST_REVISIT)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("same"), "latest")
    return pages.join(repeated, F.col("digest") == F.col("same"), "left").select("page_id", "url", "payload", "digest", F.expr("if(page_id = latest, null, latest)").alias("refers_to"))


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the records of a fixed sample of pages; without enough of them, their text itself.

    The sample is drawn from the ids, so that only its own pages reach the driver.
    """
    chosen = pages.where("html is not null and page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    found = pages.where("html is not null").select("page_id", "url", "html").join(F.broadcast(chosen), "page_id").collect()
    sample = sorted(found, key=lambda r: (r.page_id, r.html))
    records = [record(r.page_id, r.url, r.html.encode("utf-8", "surrogatepass"), "0" * 40, None, "1970-01-01T00:00:00Z") for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) and return the table of archives: ``archive``, ``offsets`` of the records.

    A null html is an empty payload.  The archives lie in a new folder of the shared folder.
    """
    folder, dictionary = run_dir(spark, "archives"), build_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size, offsets = None, "", 0, []

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.record_batch({"archive": [f"{folder}/{name}"], "offsets": pa.array([offsets], pa.list_(pa.int64()))})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, size, offsets = store.open_output_stream(f"{root}/{name}", compression=None), 0, []
                    out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                offsets.append(out.tell())
                out.write(compressor.compress(record(*row, date)))
                size += len(row[2])
                if size >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stored(marked_revisits(pages).mapInArrow(write, "archive string, offsets array<long>"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to and, of responses, the payload.

    Length and digest of a response are taken anew from its payload and must agree with its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, offsets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as file:
                    yield from _records(file.read(), offsets)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("archive", "offsets").repartition(max(1, archives.count())).mapInArrow(read, columns)


def _records(archive: bytes, offsets: list[int], at_once: int = 500) -> Iterator[pa.RecordBatch]:
    """The records of one archive, with the dictionary from its first frame."""
    magic, length = struct.unpack_from("<II", archive)
    if magic != SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + length]))
    ends = [*offsets[1:], len(archive)]
    for i in range(0, len(offsets), at_once):
        frames = zip(offsets[i : i + at_once], ends[i : i + at_once], strict=True)
        yield pa.RecordBatch.from_pylist([parse(decompressor.decompress(archive[a:b])) for a, b in frames], _SCHEMA)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def parse(data: bytes) -> dict:
    """The fields of one record."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    length, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, other = (re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    response = fields["WARC-Type"] == "response"
    if response and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"the payload of page {page} is damaged")
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": int(other) if other else None, "payload": payload if response else None}
