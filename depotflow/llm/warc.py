"""Web archives: writing pages, normalising whole-file gzip, reading by index.

An archive compressed as one gzip stream can only be read from its start.
``normalise`` inflates such a stream once, writes every record as a gzip member of
its own and lists the members' offsets in a sidecar file.  After that any record
can be read alone, and one large archive by many tasks.

Tasks name their files after their own attempt and report them as rows.  Spark
keeps the rows of one successful attempt, so files of lost or repeated attempts
are never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.files import reading, writing
from depotflow.operators.lineage import stored

# Payloads under this size are stored again rather than referred to.
LEAST_SHARED = 100
# Bytes of an archive that one task reads.
READ_SPAN = 64 << 20
_CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (UTF-8), its ``digest`` and ``refers_to``: of pages with equal
    payloads, all but the one with the smallest id refer to that one.  Where several
    rows have that id, all but one of them refer to it too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("rows"))
    by_id = F.struct(F.col("page_id").isNull(), "page_id", "rows")
    first = large.groupBy("digest").agg(F.min(by_id).alias("least"), F.sum("rows").alias("n")).where("n > 1")
    # As a table of known size it is broadcast while small; pages then don't move.
    first = stored(first.select("digest", F.col("least.page_id").alias("first"), F.col("least.rows").alias("copies")), "repeated-payloads")
    pages = pages.join(first, "digest", "left")
    is_first = F.col("page_id").eqNullSafe(F.col("first"))
    found = pages.withColumn("refers_to", F.when(~is_first, F.col("first")))
    if not first.where("copies > 1").isEmpty():
        # Only the rows that share the first id are numbered, so only they move.
        shared = is_first & F.coalesce(F.col("copies") > 1, F.lit(False))
        place = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
        found = found.where(~shared).unionByName(pages.where(shared).withColumn("refers_to", F.when(place > 1, F.col("first"))))
    return found.drop("first", "copies")


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit has the HTTP head only, which tells the full size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _IDENTICAL}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``), one gzip
    stream per partition.  Returns the ``archive`` names.  NULL html is an empty
    payload; other columns are left out."""

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        pack = zlib.compressobj(wbits=_GZIP)
        with writing(name) as out:
            for batch in batches:
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    out.write(pack.compress(record(*row, date)))
            out.write(pack.flush())
        yield pd.DataFrame({"archive": [name]})

    # Ids go as text, as pandas holds a column of numbers and NULLs as floats.
    page_id, refers_to = F.col("page_id").cast("string"), F.col("refers_to").cast("string")
    rows = with_revisits(pages).select(page_id, "url", "payload", "digest", refers_to)
    return stored(rows.mapInPandas(write, "archive string"), "archives")


class Inflated:
    """The plain bytes of a gzip file of one or more members, read in chunks."""

    def __init__(self, stream):
        self._stream, self._inflate, self._held = stream, zlib.decompressobj(_GZIP), b""

    def _more(self) -> bool:
        while True:
            if self._inflate.eof:
                rest, self._inflate = self._inflate.unused_data, zlib.decompressobj(_GZIP)
            else:
                rest = self._inflate.unconsumed_tail
            data = rest or self._stream.read(_CHUNK)
            if not data:
                return False
            if plain := self._inflate.decompress(data, _CHUNK):
                self._held += plain
                return True

    def head(self) -> bytes:
        """Up to and with the next empty line; empty at the end of the file."""
        while (end := self._held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self._held.strip():
                    raise ValueError("the archive ends within a record")
                return b""
        head, self._held = self._held[: end + 4], self._held[end + 4 :]
        return head

    def body(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self._held and not self._more():
                raise ValueError("the archive ends within a record")
            part, self._held = self._held[:size], self._held[size:]
            size -= len(part)
            yield part


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:]) if value}


def normalise_file(archive: str, to: str) -> int:
    """Rewrite one archive to ``to``, a member per record, beside its index
    (``to`` + ``.index``: offset and length of each member).  Holds one chunk at a
    time, however long a record is.  Returns the number of records."""
    offset = records = 0
    with reading(archive) as source, writing(to) as out, writing(f"{to}.index") as index:
        plain = Inflated(source)
        while head := plain.head().lstrip(b"\r\n"):
            pack, start = zlib.compressobj(wbits=_GZIP), offset
            for part in chain([head], plain.body(int(fields_of(head)["content-length"]) + 4)):
                offset += out.write(pack.compress(part))
            offset += out.write(pack.flush())
            index.write(f"{start}\t{offset - start}\n".encode())
            records += 1
    return records


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file of ``archives`` (column ``archive``) into ``folder``;
    each is one task's work.  Returns ``archive``, the new names, and ``records``."""

    def rewrite(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                yield pd.DataFrame({"archive": [name], "records": [normalise_file(archive, name)]})

    spread = archives.repartition(max(1, archives.count()))
    return stored(spread.mapInPandas(rewrite, "archive string, records bigint"), "normalised")


def members(archives: DataFrame) -> DataFrame:
    """The index of normalised archives: ``archive``, ``offset``, ``length``."""

    def listed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                with reading(f"{archive}.index") as index:
                    rows = [tuple(map(int, line.split(b"\t"))) for line in index.read().splitlines()]
                yield pd.DataFrame(rows, columns=["offset", "length"]).assign(archive=archive)

    return archives.select("archive").mapInPandas(listed, "offset bigint, length bigint, archive string")


def parse(member: bytes, payloads: bool) -> tuple:
    """The values of ``read_records`` for one compressed record.  The digest of a
    response is taken from its payload and must match its header."""
    plain = zlib.decompress(member, _GZIP)
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = fields_of(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    number = lambda name: int(n[1]) if (n := re.search(r"(-?\d+)>", fields.get(name, ""))) else None
    size = int(fields_of(http)["content-length"])
    row = number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], size, digest, number("warc-refers-to")
    return (*row, payload) if payloads else row


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of normalised archives: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and, unless off, ``payload``
    (empty for revisits).  Long archives are read by several tasks."""
    schema = (
        "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
        + ", payload binary" * payloads
    )
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, part in batch.groupby("archive"):
                with reading(archive, seekable=True) as source:
                    rows = []
                    for offset, length in zip(part["offset"], part["length"]):
                        source.seek(offset)
                        rows.append(parse(source.read(length), payloads))
                yield pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    span = F.floor(F.col("offset") / READ_SPAN).alias("span")
    dealt = members(archives).select("archive", "offset", "length", span).repartition("archive", "span")
    return dealt.sortWithinPartitions("archive", "offset").mapInPandas(read, schema)
