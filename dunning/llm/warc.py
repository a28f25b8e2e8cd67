"""Web archives (WARC 1.1) with one Zstandard frame for each record and a shared dictionary.

The dictionary is trained on records of the same pages. Every archive opens
with it in a skippable frame (magic 0x184D2A5D), so a reader can take any
single record with the archive alone. Pages with equal payloads are stored
once; the others become revisit records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import new_folder, numbered, small, stored
from dunning.llm.text import row_slices

DICTIONARY_FRAME = 0x184D2A5D
#: Size of the dictionary, how many records it is trained on, and the largest of them.
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 2_000
SAMPLE_RECORD_BYTES = 1 << 17
ARCHIVE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, row_no: int) -> str:
    """A record's URI; the page's id can be read from it."""
    return f"<urn:x-page:{'' if page_id is None else page_id}:{row_no}>"


def page_of(record: str | None) -> int | None:
    """The page id in a URI of `record_id`."""
    number = record.split(":")[2] if record else ""
    return int(number) if number else None


def make_record(page_id: int | None, row_no: int, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that refers to ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id(page_id, row_no)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {refers_to}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    where, path = fs.FileSystem.from_uri(uri)
    with where.open_input_stream(path, compression=None) as data:
        buffer, dictionary = data.read(8), None
        if len(buffer) == 8 and struct.unpack("<II", buffer)[0] == DICTIONARY_FRAME:
            dictionary, buffer = zstandard.ZstdCompressionDict(data.read(struct.unpack("<II", buffer)[1])), b""
        reader = zstandard.ZstdDecompressor(dict_data=dictionary)
        while buffer := buffer or data.read(1 << 16):
            frame, parts = reader.decompressobj(), []
            while True:
                parts.append(frame.decompress(buffer))
                if frame.eof:
                    buffer = frame.unused_data
                    break
                if not (buffer := data.read(1 << 16)):
                    raise EOFError(f"{uri} ends inside a record")
            yield b"".join(parts)


def stored_pages(pages: DataFrame, least: int = 0) -> DataFrame:
    """``pages`` with ``row_no`` and the row that stores each payload, ``_page`` and ``_row``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    largest ``page_id`` stores it, of repeated ids the last. Payloads are
    compared by SHA-1 and length.
    """
    rows = numbered(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = rows.withColumns({"_sha": F.unhex(F.sha1(payload)), "_size": F.octet_length(payload)})
    groups = marked.filter(F.col("_size") >= least).groupBy("_sha", "_size").agg(F.max(F.struct("page_id", "row_no")).alias("_kept"), F.count("*").alias("n")).filter("n > 1")
    repeated = small(stored(groups.select("_sha", "_size", "_kept"), "repeated-payloads"))
    return marked.join(repeated, ["_sha", "_size"], "left").select("page_id", "url", "html", "row_no", F.col("_kept.page_id").alias("_page"), F.col("_kept.row_no").alias("_row"))


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from about ``SAMPLE_RECORDS`` records, or b"" if there are too few to train on."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [make_record(r["page_id"], 0, r["url"], (r["html"] or "").encode(), None, date) for batch in batches for r in batch.to_pylist()]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            made = b""
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["dictionary"])

    share = min(1.0, SAMPLE_RECORDS / max(1, pages.count()))
    chosen = pages.filter((F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(share * (1 << 20))) & (F.coalesce(F.octet_length("html"), F.lit(0)) < SAMPLE_RECORD_BYTES))
    return bytes(chosen.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").repartition(1).mapInArrow(train, "dictionary binary").first()[0])


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``folder``.

    The payload is the page's html in UTF-8, empty for null. Returns the
    archives' ``uri`` and ``records``. A task that is run again writes the
    same archives again, and an archive has its name only once it is complete.
    """
    dictionary = train_dictionary(pages, date)
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        task, done, out, size, records = TaskContext.get().partitionId(), [], None, 0, 0

        def close() -> None:
            out.close()
            name = f"pages-{task:06d}-{len(done):04d}.warc.zst"
            target.move(temporary, f"{base}/{name}")
            done.append((f"{folder}/{name}", records))

        for batch in batches:
            for part in row_slices(batch, "html"):
                for r in part.to_pylist():
                    if out is None:
                        temporary = f"{base}/{uuid.uuid4().hex}.partial"
                        out, size, records = target.open_output_stream(temporary, compression=None), 0, 0
                        if dictionary:
                            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    stores = r["_row"] is None or r["_row"] == r["row_no"]
                    refers = None if stores else record_id(r["_page"], r["_row"])
                    frame = packer.compress(make_record(r["page_id"], r["row_no"], r["url"], (r["html"] or "").encode("utf-8", "replace"), refers, date))
                    out.write(frame)
                    size, records = size + len(frame), records + 1
                    if size >= ARCHIVE_BYTES:
                        close()
                        out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["uri", "records"])

    return stored(stored_pages(pages, least).mapInArrow(write, "uri string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the records of ``archives`` say: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (a page's id, for revisits) and ``url``.

    The payload of a response is read in full and must have the digest that
    its record states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                rows = []
                for record in read_archive(uri):
                    fields, http, payload = parse_record(record)
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{uri}: the payload of {fields['WARC-Record-ID']} is damaged")
                    rows.append((page_of(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, page_of(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"]))
                    if len(rows) == 10_000:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    listed = archives.select("uri")
    return listed.repartition(max(1, listed.count()), "uri").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, and read those back."""
    return read_archives(write_archives(pages, new_folder(pages, "archives")))
