"""Web archives that are written with an index and read through it.

Every task writes one archive of gzipped WARC records and returns an index
row per record: file, offset, length, url and payload digest.  Readers choose
records from the index, sort them by place, and fetch neighbours together in
one byte-range read.

Archives are written under a name of their own per attempt, and the index is
stored as a table whose rows come from finished tasks only.  What a lost
executor had begun is therefore never read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import open_store, read_table, run_folder

INDEX_SCHEMA = ("page_id long, url string, record_type string, payload_digest string, "
                "file string, offset long, length long")
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Selected records with at most so many bytes between them are read together,
#: up to so many bytes at once (a longer record is read alone).
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of records that a reading task gets, about.
TASK_BYTES = 16 << 20


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(kind: str, fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{name}: {value}" for name, value in fields],
             f"Content-Length: {len(block)}"]
    return _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    page = record_id.strip("<>").rpartition(":")[2] if record_id else "none"
    return None if page == "none" else int(page)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """(fields by name, block) of one gzipped record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _header_safe(url: str | None) -> str:
    """A url without the line breaks that would end its header field."""
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``folder``; return the index.

    The payload of a record is the html in UTF-8; null counts as empty.  Of
    pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the least id is written in full and the others as revisits of it, without
    their payload.  ``date`` is the capture time written to every record.
    Rows with a null id are written in full.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    digest = F.sha1(payload).alias("digest")
    digests = pages.select("page_id", digest).where(
        (F.octet_length(payload) >= min_revisit_bytes) & F.col("page_id").isNotNull())
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    revisits = digests.join(first.where("n > 1"), "digest").where("page_id != first_id").select(
        "page_id", "digest", "first_id").distinct()
    records = pages.select("page_id", "url", payload.alias("payload"), digest).join(
        revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:


        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        store, path = open_store(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        offset = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                index = []
                for row in zip(*[batch[c] for c in ("page_id", "url", "payload", "first_id")]):
                    page_id, url, payload, first_id = [value.as_py() for value in row]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    fields = [("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
                              ("WARC-Target-URI", _header_safe(url)),
                              ("WARC-Payload-Digest", f"sha1:{digest}"),
                              ("WARC-Payload-Length", len(payload)),
                              ("Content-Type", "application/http; msgtype=response")]
                    kind, block = "response", HTTP_HEAD + payload
                    if first_id is not None:
                        kind, block = "revisit", HTTP_HEAD
                        fields += [("WARC-Refers-To", _record_id(first_id)),
                                   ("WARC-Profile", SAME_PAYLOAD)]
                    data = record(kind, fields, block)
                    out.write(data)
                    index.append((page_id, url, kind, digest, name, offset, len(data)))
                    offset += len(data)
                if index:
                    types = [pa.int64(), *[pa.string()] * 4, *[pa.int64()] * 2]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*index), types)],
                        ["page_id", "url", "record_type", "payload_digest", "file", "offset", "length"])

    table = f"{folder}/index.parquet"
    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(table)
    return pages.sparkSession.read.parquet(table)


def coalesced_reads(places: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted (file, offset, length) places in groups to be read at once."""
    group, start, end = [], 0, 0
    for file, offset, length in places:
        if group and (file != group[-1][0] or offset - end > GAP_BYTES
                      or offset + length - start > READ_BYTES):
            yield group
            group = []
        if not group:
            start = offset
        group.append((file, offset, length))
        end = offset + length
    if group:
        yield group


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that index rows point to.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload`` per record.  Size and digest are those of the full payload: of
    a response as read, of a revisit as its header says.  A revisit has no
    payload, and without ``with_payload`` no record has.
    """
    # Index rows are short, so the number of tasks follows from the bytes they point to.
    size = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    places = selected.select("file", "offset", "length").repartitionByRange(
        1 + size // TASK_BYTES, "file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:


        stores: dict = {}
        sorted_places = (tuple(place) for batch in batches
                         for place in zip(*[column.to_pylist() for column in batch.columns]))
        for group in coalesced_reads(sorted_places):
            if group[0][0] not in stores:
                for _, old in stores.items():
                    old.close()
                store, path = open_store(group[0][0])
                stores = {group[0][0]: store.open_input_file(path)}
            start = group[0][1]
            data = stores[group[0][0]].read_at(group[-1][1] + group[-1][2] - start, start)
            rows = []
            for _, offset, length in group:
                fields, block = parse_record(data[offset - start:offset - start + length])
                kind, payload = fields["WARC-Type"], block.partition(b"\r\n\r\n")[2]
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if kind == "revisit":
                    size = int(fields["WARC-Payload-Length"])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    payload = None
                rows.append((_page_id(fields["WARC-Record-ID"]), size, digest, kind,
                             _page_id(fields.get("WARC-Refers-To")), payload if with_payload else None))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(),
                     pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to archives and read back, one row per page."""
    index = write_archives(read_table(spark, root, "pages"), run_folder(spark, "archives"))
    return read_records(index, with_payload=False).drop("payload")
