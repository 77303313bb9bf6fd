"""Build WARC records (ISO 28500) from pages and read them from possibly corrupt files."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.unions import union_all

_END = b"\r\n\r\n"
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
_MAX_HEADER_BYTES = _INFLATE_BYTES = 1 << 16
_BATCH_BYTES = 16 << 20


def resource_record(
    record_key: Column, url: Column, date: Column, html: Column
) -> Column:
    """Serialize a WARC ``resource`` record to bytes. Its id derives from ``record_key``; null fields are left empty."""
    body = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    digest = F.md5(F.coalesce(record_key.cast("string"), F.lit("")))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": F.translate(url, "\r\n", ""),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("")))
        for name, value in headers.items()
    )
    return F.concat(
        F.encode(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), "UTF-8"),
        F.lit(_END),
        body,
        F.lit(_END),
    )


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read each replica's ``.warc`` and ``.warc.gz`` files as ``(replica, file, offset, record)`` rows.

    Records hold the raw stored bytes and together cover the entire file, so audits cannot miss corrupt data.
    Each task holds one file in memory at a time; WARC files are conventionally about 1 GB.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, file, content in zip(
                batch["replica"], batch["file"], batch["content"]
            ):
                for offsets, records in _batch_records(
                    split_records(content.as_py(), file.as_py().endswith(".gz"))
                ):
                    source_cols = {
                        "replica": pa.repeat(replica, len(offsets)),
                        "file": pa.repeat(file, len(offsets)),
                    }
                    yield pa.record_batch(
                        {
                            **source_cols,
                            "offset": pa.array(offsets),
                            "record": pa.array(records),
                        }
                    )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    file = F.substring_index("path", "/", -1).alias("file")
    dfs = [
        reader.load(path).select(F.lit(name).alias("replica"), file, "content")
        for name, path in replica_dirs.items()
    ]
    return union_all(dfs).mapInArrow(
        split_files, "replica string, file string, offset long, record binary"
    )


def split_records(content: bytes, gzipped: bool) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record. A malformed record extends to the next start marker or end of file."""
    marker, find_end = (
        (_GZIP_START, _member_end) if gzipped else (_PLAIN_START, _record_end)
    )
    start = 0
    while start < len(content):
        end = find_end(content, start) or content.find(marker, start + 1)
        end = end if end > start else len(content)
        yield start, content[start:end]
        start = end


def _record_end(content: bytes, start: int) -> int | None:
    header_end = content.find(_END, start, start + _MAX_HEADER_BYTES)
    length_match = _CONTENT_LENGTH.search(content, start, max(header_end, start))
    if not length_match or not content.startswith(_PLAIN_START, start):
        return None
    body_end = header_end + len(_END) + int(length_match[1])
    return body_end + len(_END) if content.startswith(_END, body_end) else None


def _member_end(content: bytes, start: int) -> int | None:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    position = start
    try:
        while not decompressor.eof and position < len(content):
            decompressor.decompress(content[position : position + _INFLATE_BYTES])
            position = min(position + _INFLATE_BYTES, len(content))
    except zlib.error:
        return None
    return position - len(decompressor.unused_data) if decompressor.eof else None


def _batch_records(
    records: Iterator[tuple[int, bytes]],
) -> Iterator[tuple[list[int], list[bytes]]]:
    offsets, batch = [], []
    for offset, record in records:
        if offsets and offset - offsets[0] > _BATCH_BYTES:
            yield offsets, batch
            offsets, batch = [], []
        offsets.append(offset)
        batch.append(record)
    if offsets:
        yield offsets, batch
