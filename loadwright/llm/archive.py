"""Write pages as WARC archives in deterministic shards, and read them back.

Records are sorted by page id into shards of about equal size.  Each shard is
written as one or more files, a new one begun when the compressed size reaches
a limit.  A file is written under a temporary name and renamed when complete;
the manifest, written last, lists the files that belong to the archive.  The
same pages give the same bytes, so a task that runs twice does no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace

SHARD_BYTES = 32 << 20
MAX_SHARDS = 8192
FILE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000

_MANIFEST = "path string, records long, bytes long, sha256 string, first_id long, last_id long"
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP head; a revisit has the head alone, which still tells the size of the payload."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if page_id is not None:
        fields.append(("X-Page-ID", str(page_id)))
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(refers_to, digest)),
            ("X-Refers-To-Page-ID", str(refers_to)),
        ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class _RollingFile:
    """The files of one shard, one after the other."""

    def __init__(self, store: fs.FileSystem, folder: str, limit: int):
        self.store, self.folder, self.limit = store, folder, limit
        self.shard, self.number, self.stream = -1, 0, None

    def add(self, shard: int, page_id: int | None, content: bytes) -> dict | None:
        """Append a record; returns the manifest row of the file that this closes, if any."""
        closed = self.close() if self.stream and (shard != self.shard or self.written >= self.limit) else None
        if self.stream is None:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard = shard
            self.name = f"pages-{shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = posixpath.join(self.folder, f"_{self.name}.{uuid.uuid4().hex}.tmp")
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.written, self.records, self.hash, self.first = 0, 0, hashlib.sha256(), page_id
        packed = gzip.compress(content, 6, mtime=0)
        self.stream.write(packed)
        self.hash.update(packed)
        self.written += len(packed)
        self.records += 1
        self.last = page_id
        return closed

    def close(self) -> dict | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.stream = None
        path = posixpath.join(self.folder, self.name)
        self.store.move(self.temporary, path)
        return {"path": path, "records": self.records, "bytes": self.written, "sha256": self.hash.hexdigest(), "first_id": self.first, "last_id": self.last}


def _writer(folder: str, limit: int, date: str):
    schema = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, done = _RollingFile(store, path, limit), []
        for batch in batches:
            for shard, page_id, url, payload, size, digest, refers_to in zip(*batch.columns, strict=True):
                number = page_id.as_py()
                content = record(number, url.as_py(), (payload.as_py() or "").encode(), size.as_py(), digest.as_py(), refers_to.as_py(), date)
                done.append(out.add(shard.as_py(), number, content))
        done.append(out.close())
        yield pa.RecordBatch.from_pylist([x for x in done if x], schema=schema)

    return run


def shard_cuts(pages: DataFrame, shards: int, id_column: str) -> list[int]:
    """The page ids at which shards begin, from a sample that depends on the ids alone.

    The sample has about 100 ids a shard, however large the table is.
    """
    share = min(1.0, 100 * shards / max(pages.count(), 1))
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("cut")), F.lit(1 << 30))
    ids = sorted(r[0] for r in pages.where(F.col(id_column).isNotNull() & (place < int(share * (1 << 30)))).select(id_column).distinct().collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)} if ids else set())


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: str = "2025-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row into ``folder``, a URI that all executors reach; returns the manifest.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one
    with the largest page id is the response and the others revisit it.  Rows
    that repeat that page are responses too.  A null payload is empty; rows
    without a page id stand at the front of the first shard.  The number of
    shards follows from the total size alone, so equal pages give equal files
    however they are partitioned; beyond ``MAX_SHARDS`` the shards grow.
    """
    space = Workspace(pages.sparkSession, "archive")
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1(F.col("payload").cast("binary"))})
    facts = space.keep(rows.select("id", "size", "digest"))
    large = facts.where(F.col("size") >= MIN_REVISIT_BYTES)
    shared = space.keep(large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    revisits = space.keep(large.join(shared, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct())
    total = facts.agg(F.sum("size")).first()[0] or 0
    shards = min(max(1, -(-total // shard_bytes)), MAX_SHARDS)
    cuts = F.array(*(F.lit(c).cast("long") for c in shard_cuts(facts, shards, "id"))) if shards > 1 else F.array().cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(shards.bit_length()))))
    # The number of cuts at or below the id, by halving.
    shard = F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= F.size(cuts)) & (F.get(cuts, at + step - 1) <= F.col("id")), at + step).otherwise(at))
    sorted_rows = (
        rows.join(revisits, ["id", "digest"], "left")
        .select(shard.alias("shard"), "id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("id", "digest", "url")
    )
    manifest = sorted_rows.mapInArrow(_writer(folder, file_bytes, date), _MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream: io.RawIOBase | io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and blocks of the records in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        yield fields, block


def _reader(folder: str, with_payload: bool):
    names = [x.split()[0] for x in _READ.split(", ")]
    types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()], strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in read_records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
                        number = lambda name: int(fields[name]) if name in fields else None
                        text = payload.decode() if with_payload and not revisit else None
                        rows.append((number("X-Page-ID"), size, digest, fields["WARC-Type"], number("X-Refers-To-Page-ID"), fields["WARC-Target-URI"], text))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=types)
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=types)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the files that the manifest in ``folder`` lists; payloads are checked against their digests."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("path")
    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(_reader(folder, with_payload), _READ)


def crc_of_files(manifest: DataFrame) -> int:
    """One number for the content of a whole archive, equal for equal archives."""
    return zlib.crc32("".join(sorted(r.sha256 for r in manifest.select("sha256").collect())).encode())
