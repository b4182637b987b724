"""Web pages as WARC records in ZIP packages, and reading any record without unpacking.

A package is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz``, in which each record
is a gzip member of its own, and ``indexes/index.cdxj``, which tells where each record lies. A reader finds both
by the central directory at the end of the file (the ZIP64 one, where sizes or counts need it) and then reads
just the byte ranges of the records that it wants.

Pages with equal payloads are stored once, as a ``response``. The others become ``revisit`` records, which
name it and keep its size and digest. Task attempts write packages of their own names, and only those whose
task ended well are in the table of packages.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.text_batches import quoted
from tallystream.llm.token_shards import file_system
from tallystream.session import materialize

ARCHIVE, INDEX, PACKAGES = "archive/data.warc.gz", "indexes/index.cdxj", "packages"
#: A package is closed beyond so many bytes of records; a task reads so many bytes of records at once.
PACKAGE_BYTES, RANGE_BYTES = 512 << 20, 4 << 20
RANGES_PER_TASK = 8
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
KEY_URN = "urn:page:"


def payload_digest(data: bytes) -> str:
    """The SHA-1 digest of a payload as WARC writes it, without the name of the method."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(key: object) -> str:
    """The id of the record of a page, from which its key can be read again; null keys get an id by chance."""
    return f"<{uuid.uuid4().urn}>" if key is None else f"<{KEY_URN}{quote(str(key), safe='')}>"


def record_key(uri: str | None) -> str | None:
    """The key in a record's id as text, or None if it has none."""
    return unquote(uri[len(KEY_URN) + 1 : -1]) if uri and uri.startswith(f"<{KEY_URN}") else None


def sort_key(url: str) -> str:
    """The URL with its host's parts in reverse, so that an index keeps the pages of a domain together."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    return f"{','.join(reversed((parts.hostname or '').split('.')))}){parts.path}{'?' if parts.query else ''}{parts.query}"


def warc_record(key: object, url: str | None, data: bytes | None, size: int, digest: str, refers_to: object, date: str) -> bytes:
    """One record, compressed. Without ``data`` it revisits the record of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (data or b"")
    headers = {"WARC-Type": "response", "WARC-Record-ID": record_uri(key), "WARC-Date": date}
    if data is None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_uri(refers_to)}
    if url is not None:
        headers["WARC-Target-URI"] = url
    headers |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class PackageWriter:
    """Writes one package, record by record; the index follows when it is closed."""

    def __init__(self, path: str) -> None:
        system, place = file_system(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(place)
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.package.open(ARCHIVE, "w", force_zip64=True)
        self.size, self.lines = 0, []

    def add(self, record: bytes, url: str, digest: str, date: str) -> None:
        self.member.write(record)
        place = {"url": url, "digest": f"sha1:{digest}", "offset": self.size, "length": len(record), "filename": ARCHIVE.split("/")[1]}
        self.lines.append(f"{sort_key(url)} {''.join(c for c in date if c.isdigit())} {json.dumps(place)}\n")
        self.size += len(record)

    def close(self) -> int:
        """Finish the package; returns its number of records."""
        self.member.close()
        self.package.writestr(INDEX, "".join(sorted(self.lines)))
        self.package.close()
        self.stream.close()
        return len(self.lines)


class Package:
    """Finds the stored members of a ZIP file by its directories, and reads ranges of them."""

    def __init__(self, path: str) -> None:
        system, place = file_system(path)
        self.file = system.open_input_file(place)
        self.members = self._directory()

    def _read(self, at: int, size: int) -> bytes:
        return self.file.read_at(size, at)

    def _directory(self) -> dict[str, tuple[int, int, int]]:
        """Method, size and place of each member."""
        size = self.file.size()
        start = max(0, size - 22 - 0xFFFF)  # a comment of up to 65,535 bytes may follow
        tail = self._read(start, size - start)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        length, at = struct.unpack_from("<LL", tail, end + 12)
        if start + end >= 20 and (locator := self._read(start + end - 20, 20)).startswith(b"PK\6\7"):
            length, at = struct.unpack_from("<QQ", self._read(struct.unpack_from("<Q", locator, 8)[0], 56), 40)
        directory, members, i = self._read(at, length), {}, 0
        while i < length:
            if directory[i : i + 4] != b"PK\1\2":
                raise ValueError("the central directory is damaged")
            method, = struct.unpack_from("<H", directory, i + 10)
            packed, full, name, extra, comment = struct.unpack_from("<LLHHH", directory, i + 20)
            place, = struct.unpack_from("<L", directory, i + 42)
            fields = directory[i + 46 + name : i + 46 + name + extra]
            members[directory[i + 46 : i + 46 + name].decode()] = method, *self._wide(fields, full, packed, place)[1:]
            i += 46 + name + extra + comment
        return members

    @staticmethod
    def _wide(extra: bytes, *values: int) -> list[int]:
        """The values, those that do not fit 32 bits taken from the ZIP64 field, which holds just them in order."""
        i = 0
        while i + 4 <= len(extra):
            kind, size = struct.unpack_from("<HH", extra, i)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, i + 4))
                return [next(wide) if v == 0xFFFFFFFF else v for v in values]
            i += 4 + size
        return list(values)

    def place(self, name: str) -> tuple[int, int]:
        """Where the bytes of a stored member begin in the file, and how many they are."""
        method, size, header = self.members[name]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so its records have no place of their own")
        name_size, extra = struct.unpack_from("<HH", self._read(header, 30), 26)
        return header + 30 + name_size + extra, size

    def records(self) -> list[tuple[int, int]]:
        """Place in the file and size of every record that the package's indexes list, in order."""
        archives = {name.rpartition("/")[2]: self.place(name)[0] for name in self.members if name.startswith("archive/")}
        found = []
        for name in self.members:
            if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj")):
                for line in self._read(*self.place(name)).splitlines():
                    entry = json.loads(line[line.index(b"{") :])
                    found.append((archives[entry["filename"]] + int(entry["offset"]), int(entry["length"])))
        return sorted(found)


def parse_record(data: bytes) -> dict[str, object]:
    """Headers, size and digest of a compressed record, and its payload if it holds one."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        payload, size = None, int(lengths[0])
    elif payload_digest(payload) != digest:
        raise ValueError(f"record {headers['WARC-Record-ID']} does not have the payload that its digest tells")
    else:
        size = len(payload)
    return {"key": record_key(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
            "refers_to": record_key(headers.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record for every page into packages in ``folder``, which must be new.

    Of pages with equal payloads, the one with the largest key is the response; pages that repeat that key
    are responses, too. Null payloads are empty. A page without a key revisits one that has a key, and is a
    response where there is none. Characters that a URL cannot hold are percent-encoded; a page may have no URL.
    An empty table gives no package.
    """
    data = F.coalesce(F.encode(quoted(payload).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(quoted(key).alias("key"), quoted(url).cast("string").alias("url"), data.alias("data")).withColumn("digest", F.sha1("data"))
    newest = rows.groupBy("digest").agg(F.max("key").alias("newest"))
    # Only responses need their payload from here on. Adaptive execution splits the pages of a common payload.
    own = F.when(F.col("key").eqNullSafe(F.col("newest")), F.col("data"))
    marked = rows.join(newest, "digest").select("key", "url", own.alias("own"), F.length("data").alias("size"), F.unhex("digest").alias("digest"), "newest")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name = None, ""

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [writer.close()]})

        for batch in batches:
            for row in range(batch.num_rows):
                own_key, link, page, size, sha, other = (column[row].as_py() for column in batch.columns)
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.wacz"
                    writer = PackageWriter(f"{folder}/{name}")
                link = None if link is None else quote(link, safe="%/:?#[]@!$&'()*+,;=~")
                digest = base64.b32encode(sha).decode()
                writer.add(warc_record(own_key, link, page, size, digest, other, date), link or "", digest, date)
                if writer.size > PACKAGE_BYTES:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()

    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/{PACKAGES}")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the packages that ``write_archives`` listed in ``folder``; see ``read_packages``."""
    return read_packages(spark.read.parquet(f"{folder}/{PACKAGES}"), with_payload)


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record that the indexes of the packages at ``path`` list, read by its byte range.

    Gives key and refers_to (as text; null in records of other writers), url, record_type, payload_bytes,
    payload_digest and, if asked for, the payload, which revisits do not have. Neighbouring records are read
    together, and the ranges of a package are spread over tasks.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                ranges = [[]]
                for at, size in Package(path).records():
                    if ranges[-1] and at + size - ranges[-1][0][0] > RANGE_BYTES:
                        ranges.append([])
                    ranges[-1].append((at, size))
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(ranges), "places": pa.array([[at for at, _ in r] for r in ranges], pa.list_(pa.int64())),
                    "sizes": pa.array([[size for _, size in r] for r in ranges], pa.list_(pa.int64()))})

    fields = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    schema = pa.schema([pa.field(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in [f.split()[0] for f in fields.split(", ")] + ["payload"] * with_payload])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, package = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                wanted, places, sizes = (column[row].as_py() for column in batch.columns)
                if not places:
                    continue
                if wanted != path:
                    path, package = wanted, file_system(wanted)
                    package = package[0].open_input_file(package[1])
                data = package.read_at(places[-1] + sizes[-1] - places[0], places[0])
                records = (parse_record(data[at - places[0] : at - places[0] + size]) for at, size in zip(places, sizes))
                yield pa.RecordBatch.from_pylist(list(records), schema=schema)

    ranges = materialize(packages.select("path").mapInArrow(locate, "path string, places array<long>, sizes array<long>"))
    # The ranges are small rows with much to read behind them, so their number decides on that of the tasks.
    spread = ranges.repartition(1 + ranges.count() // RANGES_PER_TASK, "path", F.element_at("places", 1))
    return spread.mapInArrow(read, fields + ", payload binary" * with_payload)
