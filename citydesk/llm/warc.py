"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index for random access.

An archive is a directory. ``bundles/*.warc.zst`` contain the records, grouped into independent
frames followed by a seek table. ``index`` is a Parquet table that maps each record id to its
bundle, frame and offset within the frame.

Tasks write bundles directly, using new file names on each attempt. Spark commits the index rows of
only one attempt, and readers use the index, so files orphaned by failed tasks are never read. The
directory must also be accessible to PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citydesk.llm.rows import null_to_empty, shuffle_partitions, text_digest
from citydesk.llm.seekable import SeekableReader, SeekableWriter
from citydesk.operators.joins import LookupTable, skew_join
from citydesk.sources.filesystem import make_directory, qualify_path

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 256

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcSettings:
    min_revisit_bytes: int = 0  # smaller payloads are not deduplicated
    frame_bytes: int = 2**18  # uncompressed size
    bundle_bytes: int = 2**30  # compressed size


class WarcArchive:
    def __init__(self, spark: SparkSession, archive_dir: str):
        self._spark = spark
        self._bundles = f"{qualify_path(spark, archive_dir)}/bundles"
        self._index = f"{qualify_path(spark, archive_dir)}/index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        settings: WarcSettings = WarcSettings(),
    ) -> None:
        """Write the archive, with one record per row of ``pages`` (page_id, url, html).

        Payloads are deduplicated: the page with the largest page_id is stored as a response and the
        others as revisits of it. Null html is treated as an empty payload, a null url is written as
        ``about:blank``, and a null page_id sorts lowest. Duplicate rows produce duplicate records.
        A payload larger than a frame is not split, empty input gives an empty archive, and other
        columns are ignored. An existing archive is never overwritten.
        """
        keyed = pages.select(
            F.col("page_id").cast("long"),
            "url",
            null_to_empty("html").cast("binary").alias("payload"),
            text_digest("html").alias("payload_key"),
        )
        originals = (
            keyed.filter(F.length("payload") >= settings.min_revisit_bytes)
            .groupBy("payload_key")
            .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        bundles_dir = self._bundles
        warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (_format_record(page, warc_date) for page in _rows(batches))
            yield from _write_bundles(
                _iter_frames(records, settings.frame_bytes), bundles_dir, settings
            )

        make_directory(self._spark, bundles_dir)
        joined = LookupTable(originals, ["payload_key"], measure=True).join(keyed)
        joined.mapInArrow(
            write_bundles, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` entries, or all records by default.

        Only the frames containing them are read, distributed across all tasks. Revisits have a null
        payload. Raises an error if a record's payload does not match its digest.
        """
        bundles_dir = self._bundles

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bundle, frames in groupby(_rows(batches), itemgetter("bundle")):
                file_system, path = _resolve_bundle_path(bundles_dir, bundle)
                with file_system.open_input_file(path) as source:
                    reader = SeekableReader(source)
                    for frame in frames:
                        content = reader.frame(frame["frame"])
                        records = [
                            _parse_record(content, offset)
                            for offset in frame["offsets"]
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        return (
            (self.index() if entries is None else entries)
            .repartition(shuffle_partitions(self._spark), "bundle", "frame")
            .groupBy("bundle", "frame")
            .agg(F.collect_list("offset").alias("offsets"))
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Read the records whose ``record_id`` appears in ``record_ids``."""
        return self.read(
            self.index().join(record_ids.select("record_id"), "record_id", "left_semi")
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page_id is added as ``refers_to``."""
    responses = records.filter(F.col("record_type") == RESPONSE)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_record"])
    revisits = records.filter(F.col("record_type") == REVISIT).drop(*columns)
    resolved = skew_join(revisits, originals, ["refers_to_record"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _resolve_bundle_path(bundles_dir: str, bundle: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = bundles_dir.partition(":")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}/{bundle}")


def _record_id(page_id: int | None, payload_key: bytes) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{payload_key.hex()}").urn


def _labelled_digest(payload: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"


def _format_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's partial index entry and its serialized WARC record."""
    page_id = page["page_id"]
    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page_id)
    record_id = _record_id(page_id, page["payload_key"])
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = page_id
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = (
            f"<{_record_id(page['original_id'], page['payload_key'])}>"
        )
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    entry = {"record_id": record_id, "page_id": page_id}
    return entry, b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(frame: bytes, offset: int) -> dict:
    header_end = frame.index(_BLANK_LINE, offset)
    version, *lines = frame[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"No WARC record starts at offset {offset} of its frame.")
    fields = dict(line.split(": ", 1) for line in lines)
    payload = None
    if fields["WARC-Type"] == RESPONSE:
        start = header_end + len(_BLANK_LINE)
        payload = frame[start : start + int(fields["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if _labelled_digest(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest."
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }


def _iter_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[list, bytes]]:
    """Yield (index entries, content) frames of whole records, flushing on reaching ``frame_bytes``."""
    entries, content = [], bytearray()
    for entry, record in records:
        entries.append({**entry, "offset": len(content)})
        content += record
        if len(content) >= frame_bytes:
            yield entries, content
            entries, content = [], bytearray()
    if entries:
        yield entries, content


def _write_bundles(
    frames: Iterator, bundles_dir: str, settings: WarcSettings
) -> Iterator[pa.RecordBatch]:
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        file_system, path = _resolve_bundle_path(bundles_dir, bundle)
        with file_system.open_output_stream(path, compression=None) as sink:
            writer = SeekableWriter(sink)
            for entries, content in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": writer.add_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if sink.tell() >= settings.bundle_bytes:
                    break
            writer.finish()
