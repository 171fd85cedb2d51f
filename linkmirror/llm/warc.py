"""Derives metadata and plain-text records from captured web responses.

Crawl archives keep what was fetched (``response`` records) and what was made
of it: ``metadata`` records describe a capture and ``conversion`` records hold
its content in another form, here as plain text.  Both name the response in
``WARC-Refers-To`` and repeat its target, date and payload digest, so a
derivative can be traced and checked without the archive it came from.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|head|body"
                    r"|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
_ROOT, _LANGUAGE = re.compile(r"<html\b[^>]*>", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK, _TARGET = re.compile(r"<a\s[^>]*>", re.I), re.compile(r"\bhref\s*=", re.I)

_SCHEMA = ("record_id string, type string, refers_to string, target_uri string, date string, "
           "content_type string, payload_digest string, block_digest string, "
           "source_headers map<string,string>, block string")
_ARROW = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                    ("target_uri", pa.string()), ("date", pa.string()), ("content_type", pa.string()),
                    ("payload_digest", pa.string()), ("block_digest", pa.string()),
                    ("source_headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _closed(page: str) -> str:
    """The page with what follows its last ``>`` as plain text: no tag ends there, so none is looked for.

    This keeps every pattern above from searching the rest of the page again at each open tag.
    """
    end = page.rfind(">") + 1
    return page[:end] + page[end:].split("<!--")[0].replace("<", "&lt;")


def plain_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block, without empty lines."""
    page = _closed(page)
    text = _TAG.sub("", _closed(_BREAK.sub("\n", _DROPPED.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _named(kind: str, refers_to: str) -> str:
    """The same identifier for the same derivative in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"


def derive(response: dict) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    payload = response["payload"] or ""
    headers = dict(response["http_headers"] or [])
    text, page = plain_text(payload), _closed(payload)
    title, root = _TITLE.search(page), _ROOT.search(page)
    title_end = title and _TITLE_END.search(page, title.end())
    language = root and _LANGUAGE.search(root[0])
    fields = {
        "title": " ".join(html.unescape(_TAG.sub("", page[title.end():title_end.start()])).split()) if title_end else "",
        "language": language[1] if language else "",
        "text-length": str(len(text)),
        "outlinks": str(sum(1 for link in _LINK.finditer(page) if _TARGET.search(link[0]))),
    } | {f"http-{name.lower()}": value or "" for name, value in headers.items()}
    blocks = [("metadata", "application/warc-fields",
               "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields.items() if value)),
              ("conversion", "text/plain; charset=UTF-8", text)]
    return [{"record_id": _named(kind, response["record_id"]), "type": kind,
             "refers_to": response["record_id"], "target_uri": response["target_uri"], "date": response["date"],
             "content_type": content, "payload_digest": response["payload_digest"] or digest(payload.encode()),
             "block_digest": digest(block.encode()), "source_headers": list(headers.items()), "block": block}
            for kind, content, block in blocks]


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            rows = [r for response in batch.slice(first, 200).to_pylist() for r in derive(response)]
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two linked records for every response: its metadata and its plain text.

    ``responses`` has ``record_id, payload`` and, where known, ``target_uri,
    date, http_headers`` (a map) and ``payload_digest``; a missing digest is
    taken from the payload.  Returns ``record_id, type, refers_to, target_uri,
    date, content_type, payload_digest, block_digest, source_headers, block``.

    A null payload counts as empty and still gives both records, with an empty
    text.  Rows without a ``record_id`` cannot be referred to and are left out.
    Repeated rows give repeated records with the same identifiers.
    """
    kinds = {"record_id": "string", "payload": "string", "target_uri": "string", "date": "string",
             "http_headers": "map<string,string>", "payload_digest": "string"}
    return (responses.select(*[(F.col(n) if n in responses.columns else F.lit(None)).cast(k).alias(n)
                               for n, k in kinds.items()])
            .where("record_id is not null").mapInArrow(_derive, _SCHEMA))


def page_responses(pages: DataFrame) -> DataFrame:
    """Captured pages (``page_id, url, html``) as responses that derivatives can refer to."""
    name = F.sha2(F.concat_ws(" ", F.col("page_id").cast("string"), "url"), 256)
    groups = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.where("page_id is not null").select(
        "page_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"), F.col("html").alias("payload"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=UTF-8")).alias("http_headers"))


_HEADERS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
            "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Payload-Digest": "payload_digest",
            "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
#: Headers of the source response stand in a derived record under their own names after this.
_SOURCE = "Source-"


def to_warc(record: dict) -> bytes:
    """One record as it stands in a WARC 1.1 file."""
    block = (record["block"] or "").encode()
    named = [(name, record[field]) for name, field in _HEADERS.items()]
    named += [(f"{_SOURCE}{name}", value) for name, value in dict(record["source_headers"] or {}).items()]
    head = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in named if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write records as WARC files below ``folder``, one for each task: ``file, records``.

    Every record is compressed on its own, as readers of such files expect.
    The list of files is stored as ``folder/files.parquet``.  Only files on it
    count; a lost task may leave others behind.  ``folder`` must be storage
    that every executor shares.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count = None, "", 0
        for batch in batches:
            for record in batch.to_pylist():
                if out is None:  # a retried task writes a file of its own
                    task = TaskContext.get()
                    path = f"{folder}/{task.partitionId():08d}-{task.taskAttemptId()}.warc.gz"
                    store, place = _open(path)
                    store.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                out.write(gzip.compress(to_warc(record), 3, mtime=0))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": [count]})

    records.mapInArrow(run, "file string, records long").write.parquet(f"{folder}/files.parquet")
    return records.sparkSession.read.parquet(f"{folder}/files.parquet")


def _records(source) -> Iterator[dict]:
    """Records of an open WARC file, one after the other."""
    fields = {name.lower(): field for name, field in _HEADERS.items()}
    while source.readline():
        record, size = dict.fromkeys(_ARROW.names) | {"source_headers": []}, 0
        while line := source.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            if name.lower() in fields:
                record[fields[name.lower()]] = value
            elif name.startswith(_SOURCE):
                record["source_headers"].append((name[len(_SOURCE):], value))
            elif name.lower() == "content-length":
                size = int(value)
        record["block"] = source.read(size).decode()
        source.read(4)
        yield record


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files that :func:`write_warc_files` finished below ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                store, place = _open(path)
                with gzip.open(store.open_input_file(place)) as source:
                    records = _records(source)
                    while some := list(islice(records, 200)):
                        yield pa.RecordBatch.from_pylist(some, _ARROW)

    files = spark.read.parquet(f"{folder}/files.parquet")
    return files.repartition(max(1, files.count())).mapInArrow(run, _SCHEMA)
