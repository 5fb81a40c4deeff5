"""WARC archives with dictionary-compressed records.

Every archive begins with a skippable Zstandard frame that holds a dictionary built from its own
records; each record follows as a frame of its own, compressed with that dictionary, so small pages compress
well and single records can be read alone. A page whose payload is archived elsewhere becomes a revisit record
that refers to it.

Archives are written by the tasks to shared storage. A task that runs again writes new files; the
index, a Parquet table, names those of the attempts that count, and readers follow the index.

A null page counts as empty. Pages with a null id are archived as responses of their own; nothing
refers to them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import open_folder
from tillroll.llm.text_block import blocks

#: Uncompressed bytes of records in one archive, and of those that its dictionary is built from.
ARCHIVE_BYTES = 24 << 20
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

PAGE_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """One WARC record: the page, or a revisit that names the page with the same payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    named = _PAGE + str(page_id) if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{named}>"), ("WARC-Date", written_at),
        ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", "sha1:" + digest(payload)),
    ]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{_PAGE}{refers_to}>")]
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread evenly over the archive. Too few of them serve as they are."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[:DICTIONARY_BYTES] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(target: io.IOBase, records: list[bytes]) -> None:
    dictionary = build_dictionary(records)
    packed = zstandard.compress(dictionary.as_bytes())
    target.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for one in records:
        target.write(compressor.compress(one))


def read_archive(source: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the block of every record of an archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    data = zstandard.decompress(source.read(size))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
    with decompressor.stream_reader(source, read_across_frames=True) as frames:
        lines = io.BufferedReader(frames, 1 << 16)
        while version := lines.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError("a record does not begin where it should")
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def _page_id(field: str | None) -> int | None:
    name = (field or "").strip("<>")
    return int(name.removeprefix(_PAGE)) if name.startswith(_PAGE) else None


def describe(fields: dict[str, str], block: bytes) -> dict:
    """What a record says about its page, with the payload's size and digest taken from the payload if it is there."""
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(head.rpartition(b"Content-Length: ")[2])
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or digest(payload) != named):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": named,
        "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archive all pages under ``folder``, and write the index of archives to ``folder``/index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest id is
    archived in full and the others refer to it.
    """
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    payload = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    key = F.sha1("payload")
    full = (payload.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(key.alias("key"))
            .agg(F.max("page_id").alias("kept"), F.count("page_id").alias("n")).where("n > 1").select("key", "kept"))
    marked = (payload.join(full, key == F.col("key"), "left")
              .select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("kept"), F.col("kept")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        records: list[bytes] = []

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as target:
                write_archive(target, records)
            written = pa.record_batch({"archive": [name], "n_records": pa.array([len(records)], pa.int64())})
            records.clear()
            return written

        size = 0
        for batch in blocks(batches, "payload"):
            for row in batch.to_pylist():
                records.append(record(row["page_id"], row["url"], row["payload"], row["refers_to"], written_at))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    size = 0
                    yield close()
        if records:
            yield close()

    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    marked.mapInArrow(run, "archive string, n_records long").write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page, read from the archives that the index names."""
    index = spark.read.schema("archive string, n_records long").parquet(f"{folder}/index")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name, n in zip(batch.column("archive").to_pylist(), batch.column("n_records").to_pylist(), strict=True):
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    rows = [describe(*found) for found in read_archive(source)]
                if len(rows) != n:
                    raise ValueError(f"{name} holds {len(rows)} records instead of {n}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    # as many tasks as archives: the index alone is too small for Spark to keep them apart
    return index.repartition(max(1, index.count()), "archive").mapInArrow(run, PAGE_FIELDS)
