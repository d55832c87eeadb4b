"""WARC archives compressed with Zstandard: one frame per record, and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each record is a frame of its
own, compressed with it. Spark's text writer stores one archive per file, and its committer
leaves whole files only. That writer ends a file with a separator; here it is an empty skippable
frame, which readers pass over.

Of pages with equal payloads, the one with the smallest page_id is written as a response and the
others as revisits that refer to it. A null payload counts as empty; pages whose payload is shorter
than ``least_revisit`` bytes are all responses. Rows with the smallest id of a payload are all
responses, and so is a page without an id. An empty table gives no archives and no rows.

The reader also takes records of other writers. What such a record doesn't say is null, or taken from its
payload; digests are checked where there are any.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
ARCHIVE_BYTES = 16 << 20  # of records before compression
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
PAGE_ID = re.compile(r"<urn:page:(-?[0-9]+)>")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def sha1_label(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page ``refers_to``."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1_label(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEAD
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(refers_to),
        }
    fields |= {"WARC-Block-Digest": f"sha1:{sha1_label(block)}", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """One archive; its dictionary is trained on records from all over it."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = records[::step]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too little to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)
    writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    content = dictionary.as_bytes()
    head = DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    return b"".join([head, *map(writer.compress, records)])


def frames(data: memoryview) -> Iterator[bytes]:
    """The content of each frame after the leading dictionary; skippable ones are passed over."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic in SKIPPABLE:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if end > len(data):
                raise ValueError(f"skippable frame at {at} is cut off")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(data[8:end])
                if content[:4] == b"\x28\xb5\x2f\xfd":  # a dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at = end
            continue
        frame, parts, start = reader.decompressobj(), [], at
        while not frame.eof:
            if at >= len(data):
                raise ValueError(f"frame at {start} is cut off")
            piece = data[at : at + (64 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parsed(content: bytes) -> dict:
    """Fields of a record after checks of its version, lengths and digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    block = rest[:length]
    if not version.startswith("WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if http else block
    revisit = fields["warc-type"] == "revisit"
    size = fields.get("payload-length", None if revisit else len(payload))
    digest = fields.get("warc-payload-digest", None if revisit else f"sha1:{sha1_label(payload)}")
    if not revisit and len(payload) != int(size):
        raise ValueError(f"wrong payload length in {fields['warc-record-id']}")
    for label, data in ((fields.get("warc-block-digest"), block), (None if revisit else digest, payload)):
        if label and label.startswith("sha1:") and label != f"sha1:{sha1_label(data)}":
            raise ValueError(f"wrong digest in {fields['warc-record-id']}")
    number = lambda name: PAGE_ID.fullmatch(fields.get(name, ""))
    page = lambda name: int(number(name)[1]) if number(name) else None
    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": None if size is None else int(size),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "record_id": fields.get("warc-record-id"),
    }


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0) -> None:
    """Write every row of ``pages`` (page_id, url, html) into archives under ``path``."""
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    firsts = pages.where(F.octet_length("html") >= least_revisit).groupBy("digest")
    firsts = firsts.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda: pa.RecordBatch.from_pydict({"archive": [archive(records)]})
        records, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                records.append(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py()))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield whole()
                    records, size = [], 0
        if records:
            yield whole()

    archives = pages.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; a damaged record is an error."""
    kinds = {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string",
             "refers_to": "bigint", "url": "string", "record_id": "string"} | ({"payload": "binary"} if payload else {})
    arrow = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, arrow[kind]) for name, kind in kinds.items()])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for frame in frames(memoryview(content.as_buffer())):
                    rows.append({name: value for name, value in parsed(frame).items() if name in kinds})
                    size += len(frame) if payload else 0
                    if size > ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write ``pages`` to archives and read every record back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path, payload=False)
