"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Records are sorted by page id and payload and cut into shards of even size, so the same pages always make the same
files. Each shard has a task of its own, which writes gzip members to a temporary name and starts a new file when one has
reached its compressed size. A manifest lists the files of the attempts that succeeded; only those get
their final names. A lost or repeated task leaves nothing but an unlisted temporary file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.workspace import new_folder, written

#: Text bytes of a shard and compressed bytes of a file, about.
SHARD_BYTES, FILE_BYTES = 64 << 20, 32 << 20
#: Beyond this number shards grow instead, so every task can hold their borders (about 1 MB).
MOST_SHARDS = 1 << 14
#: Bytes that a record takes besides its page.
RECORD_BYTES = 300
DATE = "2000-01-01T00:00:00Z"
FILES = "name string, temporary string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(text: str | None) -> str:
    """Text for a header line: line breaks would end the line early."""
    return " ".join((text or "").split())


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, which tells the payload's length, only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, extra = "response", ""
    if refers_to is not None:
        kind = "revisit"
        extra = (f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    else:
        block += payload
    name = "" if page_id is None else page_id
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nWARC-Date: {DATE}\r\n"
            f"WARC-Target-URI: {_header_value(url)}\r\nWARC-Payload-Digest: sha1:{_digest(payload)}\r\n"
            f"WARC-Block-Digest: sha1:{_digest(block)}\r\n{extra}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one; the first line goes under the empty name."""
    found = {"": stream.readline().decode().rstrip("\r\n")}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of each record of an archive.

    Both digests of a record are computed anew; a difference raises ValueError.
    """
    page = lambda value: int(value[10:-1]) if value and value != "<urn:page:>" else None
    with gzip.GzipFile(fileobj=stream) as archive:
        reader = io.BufferedReader(archive, 1 << 20)
        while reader.peek(1):
            head = _headers(reader)
            block = reader.read(int(head["content-length"]))
            reader.read(4)
            http = io.BytesIO(block)
            size = int(_headers(http)["content-length"])
            payload, told = http.read(), head["warc-payload-digest"].removeprefix("sha1:")
            kind = head["warc-type"]
            if _digest(block) != head["warc-block-digest"].removeprefix("sha1:") or (
                    kind == "response" and (_digest(payload) != told or len(payload) != size)):
                raise ValueError(f"damaged record {head['warc-record-id']}")
            yield page(head["warc-record-id"]), head["warc-target-uri"], size, told, kind, page(head.get("warc-refers-to"))


def _place() -> Column:
    """Text that sorts as page_id (NULL first), then payload."""
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-1 << 63))), 16, "0")
    return F.concat(F.coalesce(F.concat(F.lit("1"), number), F.lit("0")), "payload")


def _borders(sizes: DataFrame, folder: str, shard_bytes: int) -> list[str]:
    """The first place of each shard but the first. `sizes` has place and size.

    Places are sorted over many tasks, and each one's running sum continues those of the tasks before.
    """
    places = sizes.groupBy("place").agg(F.sum("size").alias("size")).repartitionByRange("place")
    places = written(places.withColumn("part", F.spark_partition_id()), folder, "places")
    parts, total = [], 0
    for part, size in sorted(places.groupBy("part").agg(F.sum("size")).collect()):
        parts.append((part, total))
        total += size
    if not parts:
        return []
    shard_bytes = max(shard_bytes, -(-total // MOST_SHARDS))
    places = places.join(F.broadcast(places.sparkSession.createDataFrame(parts, "part int, before long")), "part")
    within = F.sum("size").over(Window.partitionBy("part").orderBy("place")) - F.col("size")
    shards = places.select("place", F.floor((F.col("before") + within) / shard_bytes).alias("shard"))
    return sorted(r[1] for r in shards.groupBy("shard").agg(F.min("place")).collect())[1:]


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files under `folder` and return the manifest.

    Of equal payloads of at least `least_bytes` bytes, the one with the smallest page_id is stored as a
    response and the others as revisits to it; shorter payloads are all stored. A NULL html is an empty payload; a
    NULL page_id is stored without a number; repeated page_ids each make a record. A task writes about
    `shard_bytes` of pages, more only if one page or copies with the same page_id and payload do. `folder` must be new,
    and a path or URI that pyarrow can open on every executor. The manifest, also kept there as
    Parquet, has name, temporary, records, bytes and sha256 of each file.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    pages = pages.withColumn("payload", F.sha1(F.col("html").cast("binary")))
    work = new_folder(pages.sparkSession, "warc-revisits")
    keys = written(pages.select("page_id", "payload", F.octet_length("html").cast("long").alias("size")), work, "keys")
    repeated = written(keys.where(F.col("size") >= least_bytes).groupBy("payload")
                       .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), work, "repeated")
    revisits = written(keys.select("page_id", "payload").join(repeated, "payload").where("refers_to < page_id").distinct(),
                       work, "revisits")
    borders = np.array(_borders(keys.select(_place().alias("place"), (F.col("size") + RECORD_BYTES).alias("size")), work, shard_bytes), "S")

    @F.pandas_udf("int")
    def shard_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, place.to_numpy().astype("S"), "right"))

    # A revisit is announced by a row without html just before its page, so that pages are shuffled only once.
    rows = pages.unionByName(revisits, allowMissingColumns=True).select(
        shard_of(_place()).alias("shard"), "page_id", "payload", "refers_to", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/temporary", recursive=True)
        out, files, part, shard, revisit = None, [], 0, None, None

        def close() -> None:
            out.close()
            files[-1][4] = files[-1][4].hexdigest()

        for batch in batches:
            for at, page_id, payload, refers_to, url, text in zip(*(batch.column(k) for k in range(6))):
                if refers_to.is_valid:
                    revisit = (page_id, payload, refers_to.as_py())
                    continue
                stored = revisit[2] if revisit and revisit[:2] == (page_id, payload) else None
                if out is None or at.as_py() != shard or files[-1][3] >= file_bytes:
                    if out is not None:
                        close()
                    part, shard = part + 1 if at.as_py() == shard else 0, at.as_py()
                    temporary = f"temporary/{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                    files.append([f"pages-{shard:06d}-{part:04d}.warc.gz", temporary, 0, 0, hashlib.sha256()])
                member = _record(page_id.as_py(), url.as_py(), text.as_py().encode(), stored)
                out.write(member)
                files[-1][4].update(member)
                files[-1][2] += 1
                files[-1][3] += len(member)
        if out is not None:
            close()
        yield _table(files, FILES)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("name").to_pylist(), batch.column("temporary").to_pylist()):
                # A repeated attempt finds the file already renamed.
                if store.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch

    sorted_rows = rows.repartitionById(len(borders) + 1, "shard").sortWithinPartitions(
        "shard", F.col("page_id").asc_nulls_first(), "payload", F.col("refers_to").asc_nulls_last(), "url")
    attempted = written(sorted_rows.mapInArrow(write, FILES), folder, "attempts")
    return written(attempted.mapInArrow(commit, FILES), folder, "manifest")


def _table(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(columns)], [c for c, _ in columns])


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in a manifest, digests verified. One task reads a file as a stream."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 5000:
                            yield _table(rows, RECORDS)
                            rows = []
                    yield _table(rows, RECORDS)

    n_tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("name").repartition(n_tasks, "name").mapInArrow(read, RECORDS)
