"""Web archives in WARC format: writing captures, reading records back and joining them into captures.

A capture is a request, the response to it and metadata about it, each a record of its own. Records name
the others of their capture by WARC-Concurrent-To, in either direction. A response whose payload is there
already becomes a revisit record, which only refers to the one that holds it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent.llm.workers import ship_package
from tripintent.sources.storage import materialize, new_folder

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
           "payload_bytes long, payload_digest string, http_headers string, payload binary")
MAIN = ("response", "revisit")


def record_id(page: str, kind: str) -> str:
    return f"urn:capture:{quote(page, safe='')}:{kind}"


def page_of(record: Column) -> Column:
    """The page's id in the name of a record that ``write_archives`` wrote; null for other records."""
    name = F.regexp_extract(record, r"^urn:capture:([^:]*):\w+$", 1)
    return F.when(name != "", F.url_decode(name))


def record(kind: str, name: str, block: bytes, headers: dict[str, str | None]) -> bytes:
    """A record in a gzip member of its own, so that it can be read from its offset alone."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **headers, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return gzip.compress(b"".join([f"WARC/1.1\r\n{head}\r\n".encode(), block, b"\r\n\r\n"]), 6, mtime=0)


def capture(page: str, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """Request, response (or revisit, if ``original`` names another page) and metadata of a page."""
    uri = quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")
    parts = re.match(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)", uri)
    kind = "response" if original is None else "revisit"
    main = record_id(page, kind)
    shared = {"WARC-Date": date, "WARC-Target-URI": uri}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    asked = f"GET {parts[2] or '/'} HTTP/1.1\r\nHost: {parts[1] or ''}\r\n\r\n".encode()
    return b"".join([
        record("request", record_id(page, "request"), asked,
               {**shared, "WARC-Concurrent-To": f"<{main}>", "Content-Type": "application/http;msgtype=request"}),
        record(kind, main, http if original is not None else http + payload,
               {**shared, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                "WARC-Profile": None if original is None else _SAME_PAYLOAD,
                "WARC-Refers-To": None if original is None else f"<{record_id(original, 'response')}>",
                "Content-Type": "application/http;msgtype=response"}),
        record("metadata", record_id(page, "metadata"), f"page: {quote(page, safe='')}\r\n".encode(),
               {**shared, "WARC-Concurrent-To": f"<{main}>", "Content-Type": "application/warc-fields"})])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: datetime | None = None) -> DataFrame:
    """Writes page_id, url and html to ``folder``, a new shared folder, and returns path and captures of each file.

    Of pages with the same html of at least ``least_bytes`` bytes, that with the largest page_id is a response and
    the others revisit it. Null html is empty, a null url is about:blank, and other columns are ignored. Repeated
    rows are captures of one page that share their record ids; null ids likewise. ``folder`` may be any address
    that Arrow's file systems open. A task that runs again writes under a new name; only files returned count.
    """
    ship_package(pages.sparkSession)
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    long = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    # Written first: only joins with stored rows can split a payload that very many pages share.
    firsts = materialize(long.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
                         .where("copies > 1").select("digest", "first"))
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    copy = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    planned = rows.join(firsts, "digest", "left").select(
        name("page_id").alias("page"), "url", "html", "digest", F.when(copy, name("first")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, captures, sink = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if sink is None and len(batch):
                store.create_dir(root)
                sink = store.open_output_stream(f"{root}/{name}")
            for row in zip(*(batch[c].to_pylist() for c in ("page", "url", "html", "digest", "original"))):
                page, url, text, digest, original = row
                sink.write(capture(page, url, text.encode("utf-8", "surrogatepass"), digest, original, when))
                captures += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "captures": [captures]})

    return materialize(planned.mapInArrow(run, "path string, captures long"))


def _names(value: str) -> str:
    return value.strip().removeprefix("<").removesuffix(">")


def _fields(head: bytes) -> list[tuple[str, str]]:
    """Names (in lower case) and values of header lines; a line that begins with a space goes on with the last one."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    return [(k.strip().lower(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon]


def _hex_digest(value: str) -> str | None:
    """SHA-1 in lower-case hex from a labelled digest in hex or base 32."""
    label, _, text = value.partition(":")
    if label.lower() != "sha1":
        return None
    return text.lower() if len(text) == 40 else base64.b32decode(text.upper()).hex()


def parse_records(data: io.BufferedIOBase, payloads: bool) -> Iterator[tuple]:
    """The records of an archive, one after another, in the order of the record table's columns."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := data.readline()).strip():
            lines.append(line)
        fields = _fields(b"".join(lines))
        first = dict(reversed(fields))
        block = data.read(int(first.get("content-length", 0)))
        kind, http = first.get("warc-type"), None
        if first.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
        size, digest = len(block), hashlib.sha1(block).hexdigest()
        if kind == "revisit":  # the payload is elsewhere, its size and digest are here
            size = dict(_fields(http or b"")).get("content-length")
            size, digest = int(size) if size else None, _hex_digest(first.get("warc-payload-digest", ""))
        keep = payloads or kind not in MAIN
        yield (_names(first.get("warc-record-id", "")), kind, [_names(v) for k, v in fields if k == "warc-concurrent-to"],
               _names(first["warc-refers-to"]) if "warc-refers-to" in first else None, first.get("warc-target-uri"), first.get("warc-date"),
               size, digest, None if http is None else http.decode("utf-8", "replace"), block if keep else None)


def read_records(spark: SparkSession, files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives whose ``path`` is in ``files``, stored once as a table.

    Sizes and SHA-1 digests (lower-case hex) are those of the payload as read, for revisits those they state.
    ``payloads=False`` leaves out the payloads of responses. Each archive streams through one task.
    """
    ship_package(spark)
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("http_headers", pa.string()), ("payload", pa.binary())])

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            held, size = [], 0
            with store.open_input_stream(place) as raw, gzip.open(raw) as data:
                for row in parse_records(data, payloads):
                    held.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > 1 << 24:
                        yield pack(held)
                        held, size = [], 0
            if held:
                yield pack(held)

    table = new_folder(spark, "records")
    # As many ranges of paths as there are archives: a lost task costs one archive.
    apart = files.select("path").repartitionByRange(max(1, files.count()), "path")
    apart.mapInArrow(run, _RECORD).write.option("compression", "zstd").parquet(table)
    return spark.read.parquet(table)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: the columns of its record, and the structs request and metadata.

    Both come by WARC-Concurrent-To, whichever record names the other; null if there is none. If several records
    of a kind belong to one capture, that with the smallest id counts. Requests without an answer are left out.
    """
    main = records.where(F.col("type").isin(*MAIN))
    near = materialize(records.select("record_id", F.explode("concurrent_to").alias("other")))
    both = near.unionByName(near.select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))).distinct()
    for kind in ("request", "metadata"):
        parts = records.where(F.col("type") == kind).select(
            "record_id", F.struct("record_id", F.col("http_headers").alias("headers"), F.col("payload").cast("string").alias("text")).alias(kind))
        found = parts.join(both, "record_id").groupBy("other").agg(F.min(kind).alias(kind)).withColumnRenamed("other", "record_id")
        main = main.join(found, "record_id", "left")
    return main.drop("concurrent_to")
