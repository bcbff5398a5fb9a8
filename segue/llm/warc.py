"""Web archives: write records, turn whole-file gzip streams into indexed members, read them."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.tables import stored
from segue.session import scratch_path

#: Uncompressed bytes after which a task begins a new archive; one task later reads a whole one.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
GZIP = 31  # window bits that make zlib read and write gzip members
LEVEL = 3
#: Payloads from this size on are stored once; further records with them refer to the first.
REVISIT_BYTES = 1000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "2020-01-01T00:00:00Z"
FILES = "archive string, records long, bytes long"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a uri, as executors see it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _record(page_id: int, url: str | None, payload: bytes | None, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without."""
    payload = payload or b""
    block = HTTP + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": DATE, "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
            "WARC-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """(id, sha1, refers_to) of records whose payload a record with a larger id has too."""
    sums = pages.select(F.col(id_col).alias("id"), F.octet_length(payload_col).alias("size"), F.sha1(F.col(payload_col).cast("binary")).alias("sha1"))
    large = stored(sums.where(F.col("size") >= REVISIT_BYTES), "payload-digests")
    last = large.groupBy("sha1", "size").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(last, ["sha1", "size"]).where("id < refers_to").select("id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for each page to archives in ``folder``, each one gzip stream as a whole.

    A null payload is an empty one.  Returns (archive, records, bytes).  Each attempt of a task
    writes files of its own, and only those of the attempt that succeeded are in the result.
    """
    refers = revisits(pages, id_col, payload_col)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).cast("binary").alias("payload"))
    # Rows with the same id can have different payloads.
    rows = rows.withColumn("sha1", F.sha1("payload")).join(refers, ["id", "sha1"], "left").select("id", "url", "payload", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        out, done = None, []

        def close() -> None:
            out[0].write(out[1].flush())
            out[0].close()
            done.append((out[2], out[3], out[4]))

        for batch in batches:
            for page in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = [system.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), f"{folder}/{name}", 0, 0]
                record = _record(*(x.as_py() for x in page))
                out[0].write(out[1].compress(record))
                out[3:] = out[3] + 1, out[4] + len(record)
                if out[4] >= ARCHIVE_BYTES:
                    close()
                    out = None
        if out:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate(
            (pa.string(), pa.int64(), pa.int64()))], ["archive", "records", "bytes"])

    return stored(rows.mapInArrow(run, FILES), "archives")


class _Inflated:
    """A gzip file, of one member or many, read as one stream of bytes."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.gzip, self.held = file, zlib.decompressobj(GZIP), bytearray()

    def more(self) -> bool:
        data = self.gzip.unconsumed_tail or self.gzip.unused_data or self.file.read(CHUNK)
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(GZIP)
        if data:
            self.held += self.gzip.decompress(data, CHUNK)
        return bool(data)

    def line_block(self) -> bytes:
        """A record's head up to and with the empty line; nothing at the end of the file."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's head")
                return b""
        return self.take(end + 4)

    def take(self, size: int) -> bytes:
        part = bytes(self.held[:size])
        del self.held[:size]
        return part

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.more():
                raise ValueError("the archive ends within a record")
            if part := self.take(min(size, len(self.held))):
                size -= len(part)
                yield part


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive so that every record is a gzip member of its own, with an index.

    The archive is inflated once, as a stream; no record is held as a whole.  Beside each new
    archive there is a text file with one JSON line for a record: its id, type, offset and
    length, by which it can be read alone.  Returns (archive, records, bytes) of the new files.
    """
    def rewrite(uri: str) -> tuple[str, int, int]:
        (source, path), (target, to) = _place(uri), _place(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset, index = 0, []
        with source.open_input_stream(path, compression=None) as file, target.open_output_stream(f"{to}/{name}", compression=None) as out:
            stream = _Inflated(file)
            while head := stream.line_block():
                fields = header_fields(head)
                member, start = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), offset
                parts = [member.compress(head)]
                for piece in stream.pieces(int(fields["content-length"]) + 4):
                    parts.append(member.compress(piece))
                    offset += sum(map(out.write, parts))
                    parts = []
                offset += out.write(member.flush())
                index.append({"id": fields["warc-record-id"], "type": fields["warc-type"], "offset": start, "length": offset - start})
        with target.open_output_stream(f"{to}/{name}.index", compression=None) as out:
            out.write("".join(json.dumps(x) + "\n" for x in index).encode())
        return f"{folder}/{name}", len(index), offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in rewrite(uri)], ["archive", "records", "bytes"])

    return stored(_spread(archives).mapInArrow(run, FILES), "members")


def _spread(archives: DataFrame) -> DataFrame:
    """Deal the archives out evenly: there are few rows, and each stands for much work."""
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, min(archives.count(), 10_000))
    return archives.select("archive").repartition(tasks)


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines) if value}


def read_records(archives: DataFrame, payload: bool = True) -> DataFrame:
    """One row per record of indexed archives, each member read by its place in the index.

    ``payload_bytes`` and ``payload_digest`` are of the full payload: measured for a response,
    from the head for a revisit, whose own ``payload`` is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = _place(uri)
                with system.open_input_stream(f"{path}.index", compression=None) as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for entry in index:
                        rows.append(_parse(zlib.decompress(file.read_at(entry["length"], entry["offset"]), GZIP), payload))
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held >= CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    return _spread(archives).mapInArrow(run, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def _parse(record: bytes, payload: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    body = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]

    def number(name: str) -> int | None:
        digits = re.sub("[^0-9-]", "", fields.get(name, ""))
        return int(digits) if digits else None

    out = {"id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
           "refers_to": number("warc-refers-to"), "payload": None}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": number("warc-payload-length"), "payload_digest": fields["warc-payload-digest"].partition(":")[2]}
    return out | {"payload_bytes": len(body), "payload_digest": hashlib.sha1(body).hexdigest(), "payload": body if payload else None}


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for archives in the shared folder of the cluster."""
    folder = scratch_path(spark, name)
    system, path = _place(folder)
    system.create_dir(path, recursive=True)
    return folder
