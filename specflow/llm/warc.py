"""WARC archives written and read by Spark tasks.

Records are put in order of their ids, in shards of about equal size whose limits depend on the data
alone, so that writing the same pages again gives the same files. Each task compresses its records
one by one, starts a new file when one is full, and writes under a temporary name that it changes
when the file is complete. A repeated task thus replaces a file by an equal one. A manifest lists
the files; it is written last, and readers take only the files it names.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specflow.sources.scratch import materialize

ID_URI = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, first_id long, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "html string")


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shards: int | None = None,
               file_bytes: int = 1 << 30, min_revisit_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html") -> DataFrame:
    """Write one WARC 1.1 record per row to the new folder ``folder`` and return the manifest.

    Payloads are text in UTF-8; null is an empty payload. Among equal payloads of at least
    ``min_revisit_bytes`` bytes, that of the smallest id is a ``response`` and the others are ``revisit``
    records that refer to it. Rows with a null url get their record id as target. Rows that repeat an id,
    or have none, share one record id; each payload among them is written or referred to on its own.
    ``folder`` is a path or a URI that pyarrow's file systems know, ``s3a://`` included. ``shards`` is the session's number of shuffle partitions unless given;
    a file ends at the end of its shard or once it holds ``file_bytes`` compressed bytes.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("html"))
    facts = materialize(pages.select("page_id", F.octet_length("html").cast("long").alias("bytes"), F.sha2("html", 256).alias("digest")), "payloads")

    groups = (facts.where((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").select("digest", "refers_to"))
    revisits = facts.join(groups, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    # a revisit's reference travels to the writer as a row of its own, just before the pages of that id and payload
    rows = (pages.select("page_id", F.sha2("html", 256).alias("digest"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits, allowMissingColumns=True))
    placed = (rows.withColumn("shard", _shard(_cuts(facts, shards))).repartitionById(shards, "shard")
              .sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url"))
    placed.mapInArrow(partial(_write, folder=folder, date=date, file_bytes=file_bytes), MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive folder, checked against their digests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (hexadecimal SHA-256; both are of the full payload) and ``html`` (null for revisits).
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(partial(_read, folder=folder), RECORDS)


#: Where rows without an id are placed.
NO_ID = -(1 << 63)


def _cuts(facts: DataFrame, shards: int) -> list[int]:
    """The ``shards - 1`` ids, in order, at which the payloads up to there fill another shard.

    An id whose payloads fill several shards occurs several times.
    """
    sizes = facts.groupBy(F.coalesce("page_id", F.lit(NO_ID)).alias("id")).agg(F.sum(F.col("bytes") + 500).alias("size"))
    ranged = materialize(sizes.repartitionByRange(shards, "id").withColumn("range", F.spark_partition_id()), "id-ranges")
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("of_range"))
    total = ranges.agg(F.sum("of_range")).first()[0]
    if not total:
        return []
    before = ranges.select("range", (F.sum("of_range").over(Window.orderBy("range")) - F.col("of_range")).alias("before"))  # a row for each range
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("range").orderBy("id"))
    filled = lambda size: F.least(F.lit(shards - 1), F.floor(size / F.lit(total / shards)))
    crossed = (ranged.join(before, "range").withColumn("upto", upto)
               .select("id", (filled(F.col("upto")) - filled(F.col("upto") - F.col("size"))).alias("n")).where("n > 0"))
    return sorted(id for id, n in crossed.collect() for _ in range(n))


def _shard(cuts: list[int]) -> Column:
    """The shard of a row: by its id, and by its payload where an id has several shards."""
    @F.pandas_udf("int")
    def shard(ids: pd.Series, spread: pd.Series) -> pd.Series:
        first, last = (np.searchsorted(np.array(cuts, np.int64), ids.to_numpy(), side) for side in ("left", "right"))
        return pd.Series(first + spread.to_numpy() % (last - first + 1))

    return shard(F.coalesce("page_id", F.lit(NO_ID)), F.crc32("digest"))


# --- per task ---

def _filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(_uri(folder))


def _uri(folder: str) -> str:
    """The folder's URI as pyarrow spells it."""
    return re.sub("^s3[an]:", "s3:", folder) if re.match("[a-z0-9]+:", folder) else f"file://{folder}"


class _File:
    """An archive file under a temporary name."""

    def __init__(self, fs: pyarrow.fs.FileSystem, path: str, name: str, first_id: int | None):
        self.fs, self.path, self.name, self.first_id = fs, path, name, first_id
        self.temporary = f"{path}/_temporary-{name}-{uuid.uuid4().hex}"
        self.out, self.digest, self.records, self.bytes = fs.open_output_stream(self.temporary, compression=None), hashlib.sha256(), 0, 0

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, wbits=31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.bytes += len(member)

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.fs.move(self.temporary, f"{self.path}/{self.name}")
        return pa.RecordBatch.from_pylist(
            [{"file": self.name, "first_id": self.first_id, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}],
            pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    fs, path = _filesystem(folder)
    fs.create_dir(path)
    file, shard, number, refers = None, None, 0, (None, None, None)
    for batch in batches:
        for at, page_id, digest, url, html, refers_to in zip(
                *(batch[c].to_pylist() for c in ("shard", "page_id", "digest", "url", "html", "refers_to"))):
            if html is None:
                refers = (page_id, digest, refers_to)
                continue
            if file and (at != shard or file.bytes >= file_bytes):
                yield file.commit()
                file = None
            if not file:
                number = number + 1 if at == shard else 0
                shard = at
                file = _File(fs, path, f"pages-{shard:06d}-{number:05d}.warc.gz", page_id)
            file.add(warc_record(page_id, url, html.encode(), refers[2] if refers[:2] == (page_id, digest) else None, date))
    if file:
        yield file.commit()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    if refers_to is None:
        block += payload
    uri = f"{ID_URI}{page_id}"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uri}>", "WARC-Date": date,
        "WARC-Target-URI": uri if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{ID_URI}{refers_to}>", "WARC-Profile": PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from a record that ``warc_record`` made; raises ``ValueError`` if it is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, uri = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Record-ID"].strip("<>")
    response = fields["WARC-Type"] == "response"
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or (
            response and hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {uri} doesn't match its digest")
    number = lambda text: None if text.endswith(":None") else int(text.strip("<>").removeprefix(ID_URI))
    return {"page_id": number(uri), "url": None if fields["WARC-Target-URI"] == uri else fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": None if response else number(fields["WARC-Refers-To"]),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "html": payload.decode() if response else None}


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = _filesystem(folder)
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in RECORDS.split(", "))])
    for batch in batches:
        for name in batch["file"].to_pylist():
            rows, size = [], 0
            for record in _members(fs, f"{path}/{name}"):
                rows.append(parse_record(record))
                size += len(record)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _members(fs: pyarrow.fs.FileSystem, path: str) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, read in pieces."""
    with fs.open_input_stream(path, compression=None) as stream:
        unpacker, parts, data = zlib.decompressobj(31), [], b""
        while data := data or stream.read(1 << 20):
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
        if any(parts):
            raise ValueError(f"{path} ends within a record")
