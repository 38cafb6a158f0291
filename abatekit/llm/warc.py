"""Web archives (WARC) compressed with Zstandard and a dictionary, written and read by tasks."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import BATCH_BYTES, bound_batches
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the leading skippable frame
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ARCHIVE_BYTES = 32 << 20  # payload in one archive, about
RECORDS = ("archive string, offset long, record_type string, page_id long, url string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary, error string")


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``page_id, url, payload, refers_to``: which pages repeat the payload of another.

    Of equal payloads of at least ``least`` bytes, the page with the largest id holds the
    content and the others refer to it. Only ids and digests are grouped, and the pages
    are joined by id, so a payload that very many pages share stays spread out.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    marks = (pages.where(F.octet_length("payload") >= least)
             .select("page_id", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest")))
    holders = (marks.groupBy("size", "digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
               .where("refers_to != least").drop("least"))
    revisits = marks.join(holders, ["size", "digest"]).where("page_id != refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: "%%%02X" % ord(m[0]), url))
    head.append("WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def build_archive(records: list[bytes], dictionary_bytes: int = 64 << 10, sample_bytes: int = 1 << 20) -> bytes:
    """One archive: the dictionary in a skippable frame, then a frame for each record.

    The dictionary is trained on the first ``sample_bytes`` of records; where these are
    too few or too alike to train on, their content itself serves as dictionary.
    """
    samples, total = [], 0
    for record in records:
        samples.append(record)
        total += len(record)
        if total >= sample_bytes:
            break
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, samples)
    except zstandard.ZstdError:
        trained = zstandard.ZstdCompressionDict(b"".join(samples)[-dictionary_bytes:].ljust(8),
                                                dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packed = zstandard.ZstdCompressor(level=9).compress(trained.as_bytes())
    frames = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    return b"".join([DICTIONARY_FRAME.to_bytes(4, "little"), len(packed).to_bytes(4, "little"), packed,
                     *map(frames.compress, records)])


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives of all ``page_id, url, payload, refers_to`` rows, as ``path, content`` like Spark's
    ``binaryFile`` source gives them. Each task closes an archive after about 32 MB of payload."""
    bound_batches(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size, made = [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"pages-{TaskContext.get().partitionId():05d}-{made:05d}.warc.zst"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([build_archive(records)], pa.binary())],
                                              ["path", "content"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                records.append(_record(*row, date))
                size += len(row[2])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size, made = [], 0, made + 1
        if records:
            yield close()

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string, content binary")


def _frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every frame, decoded with the archive's own dictionary."""
    at, dictionary, view = 0, None, memoryview(content)
    while at < len(content):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_FRAME:
                held = bytes(view[8:8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        start, parts = at, []
        while not decoder.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut off")
            chunk = view[at:at + (64 << 10)]
            parts.append(decoder.decompress(chunk))
            at += len(chunk)
        at -= len(decoder.unused_data)
        yield start, b"".join(parts)


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> dict:
    """Fields of one record; ``error`` tells the first check of headers, lengths or digest that failed."""
    head, cut, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_type": fields.get("warc-type"), "page_id": _number(fields.get("warc-record-id")),
           "url": fields.get("warc-target-uri"), "refers_to": _number(fields.get("warc-refers-to"))}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if not cut or not version.startswith("WARC/") or missing:
        return out | {"error": "bad record header" + (f", without {missing[0]}" if missing else "")}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": "the record's length differs from its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    digest = re.fullmatch(r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    whole = out["record_type"] != "revisit"
    out |= {"payload": payload if whole else None,
            "payload_bytes": int(size[1]) if size else len(payload) if whole else None,
            "payload_digest": base64.b32decode(digest[1]).hex() if digest else None}
    if whole and out["payload_bytes"] != len(payload):
        return out | {"error": "the payload's length differs from its header"}
    if whole and digest and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        return out | {"error": "the payload's digest differs from its header"}
    return out


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of archives given as ``path, content`` (for instance by the ``binaryFile`` source).

    One row per record with its place, type, page, digest and lengths; ``payload`` stays null
    for revisits, or for all records unless ``payloads``. A record that fails a check keeps
    what could be read and tells why in ``error``. Where a frame can't be decoded, a row
    with ``error`` stands for the rest of that archive. Null or empty files have no records.
    """
    bound_batches(files.sparkSession)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[f.split()[1]]) for n, f in zip(names, RECORDS.split(", "))])

    def records(path: str, content: bytes) -> Iterator[dict]:
        at = 0
        try:
            for at, data in _frames(content):
                yield {"archive": path, "offset": at} | parse_record(data)
        except (zstandard.ZstdError, ValueError) as error:
            yield {"archive": path, "offset": at, "error": f"after this offset: {error}"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in records(path.as_py(), content.as_py() or b""):
                    size += len(row.get("payload") or b"") if payloads else 200
                    rows.append(row if payloads else row | {"payload": None})
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``pages`` to archives in the shared folder and list the records read back from them."""
    archives = materialize(write_archives(with_revisits(read_table(spark, root, "pages"))))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "offset", "error")
