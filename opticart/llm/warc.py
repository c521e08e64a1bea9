"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames; a skippable frame at the end of each bundle lists their
sizes (the seekable format's table), and an index maps every record to its frame and its place in it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.session import checkpoint_root

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id long, bundle string, frame_offset long, frame_bytes long, place long, length long"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record_bytes(page: int, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``original`` given) holds the HTTP header only."""
    http = HTTP.format(len(payload)).encode()
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{page}>", "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original is not None:
        head |= {"WARC-Refers-To": f"<urn:record:{original}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record: page_id, record_type, refers_to, url, digest, payload_bytes and payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"], "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(http.rpartition(b": ")[2]), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of each frame."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    return [struct.unpack_from("<II", bundle, len(bundle) - 9 - 8 * (count - i)) for i in range(count)]


class _Bundle:
    """One archive file in writing; its name is new in each attempt, so that no index ever points to another's file."""

    def __init__(self, folder: str, level: int):
        import zstandard
        from pyarrow.fs import FileSystem

        system, path = FileSystem.from_uri(folder)
        self.name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path.rstrip('/')}/{self.name.rpartition('/')[2]}", compression=None)
        self.pack = zstandard.ZstdCompressor(level=level, write_content_size=True).compress
        self.at, self.frames, self.open, self.rows = 0, [], bytearray(), []

    def add(self, page: int, record: bytes) -> None:
        self.rows.append((page, len(self.open), len(record)))
        self.open += record

    def close_frame(self) -> Iterator[tuple]:
        if self.rows:
            packed = self.pack(bytes(self.open))
            self.file.write(packed)
            yield from ((page, self.name, self.at, len(packed), place, length) for page, place, length in self.rows)
            self.frames.append((len(packed), len(self.open)))
            self.at += len(packed)
            self.open, self.rows = bytearray(), []

    def close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_shared: int = 100, frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20, level: int = 3,
    date: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page to bundles in ``folder`` (shared by all executors) and return their index.

    Of pages with equal payloads of at least ``least_shared`` bytes, the smallest id becomes a response and the
    others revisit it.  Null html is an empty payload, a null URL ``about:blank``; rows with a null id are left
    out; ids are expected to be unique; other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    records = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = records.where(F.length("payload") >= least_shared).groupBy("digest").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select(F.col("digest").alias("own"), "original").checkpoint()
    records = records.join(shared, (F.col("digest") == F.col("own")) & (F.length("payload") >= least_shared), "left").select(
        "page", "url", "payload", "digest", F.expr("if(original = page, null, original)").alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), *[pa.int64()] * 4)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [x.split()[0] for x in INDEX.split(", ")])

        bundle = None
        for batch in batches:
            for page, url, payload, digest, original in zip(*(c for c in batch.columns)):
                bundle = bundle or _Bundle(folder, level)
                bundle.add(page.as_py(), record_bytes(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), original.as_py(), date))
                if len(bundle.open) >= frame_bytes:
                    yield listed(list(bundle.close_frame()))
                    if bundle.at >= bundle_bytes:
                        bundle.close()
                        bundle = None
        if bundle:
            if rows := list(bundle.close_frame()):
                yield listed(rows)
            bundle.close()

    return records.mapInArrow(run, INDEX).checkpoint()


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each frame once where its records stand together.

    Returns page_id, record_type, refers_to, url, digest, payload_bytes (of the full payload) and payload (null
    for revisits).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow.fs import FileSystem

        unpack, name, file, at, frame = zstandard.ZstdDecompressor().decompress, None, None, None, b""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    if file:
                        file.close()
                    name, at = row["bundle"], None
                    system, path = FileSystem.from_uri(name)
                    file = system.open_input_file(path)
                if row["frame_offset"] != at:
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
                    at = row["frame_offset"]
                    file.seek(at)
                    frame = unpack(file.read(row["frame_bytes"]))
                rows.append(parse_record(frame[row["place"]:row["place"] + row["length"]]))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kind)
        if file:
            file.close()

    kind = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                      ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return index.mapInArrow(run, "page_id long, record_type string, refers_to long, url string, digest string, payload_bytes long, payload binary")
