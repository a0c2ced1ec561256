"""Daily radar archives: gzip tar files holding hourly text rasters.

A gzip stream cannot be split, so one archive is the unit of work.  Archives
are expanded on the executors with the standard ``tarfile`` module inside
Arrow-batched pandas functions; everything after that (member names, raster
headers, pixels) is plain Spark expressions.

An archive is *readable* when its whole gzip stream and tar listing decode;
a truncated archive yields no members at all, never a partial set.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = (
    "archive_id bigint, readable boolean, error string, member string, size bigint, text string, digest string, place int"
)


def read_tar_members(content: bytes) -> list[tuple[str, int, str, str]]:
    """All regular files of a gzip tar as ``(path, size, utf-8 text, sha-256 of the bytes)``.

    Bytes of a path or text that aren't UTF-8 are replaced.  Raises when the
    archive does not decode completely.
    """
    out = []
    # Unpacked as a whole first: a tar reader stops before the checksum at the end of the stream.
    with tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:") as tar:
        for info in tar.getmembers():
            if not info.isfile():
                continue
            handle = tar.extractfile(info)
            data = handle.read() if handle is not None else b""
            name = info.name.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
            out.append((name, int(info.size), data.decode("utf-8", "replace"), hashlib.sha256(data).hexdigest()))
    return out


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive_id", "readable", "error", "member", "size", "text", "digest", "place"]
    for pdf in batches:
        for archive_id, content in zip(pdf["id"], pdf["content"]):
            if content is None:
                rows = [(archive_id, False, "no content", None, None, None, None, None)]
            else:
                try:
                    members = read_tar_members(bytes(content))
                except Exception as exc:  # any decoding failure makes the archive unreadable
                    rows = [(archive_id, False, f"{type(exc).__name__}: {exc}", None, None, None, None, None)]
                else:
                    rows = [(archive_id, True, None, None, None, None, None, None)]
                    rows.extend((archive_id, True, None, *member, place) for place, member in enumerate(members))
            # One archive per output batch keeps memory bounded by the largest archive.
            yield pd.DataFrame(rows, columns=columns).astype({"size": "Int64", "place": "Int32"})


def expand_archives(archives: DataFrame) -> DataFrame:
    """Expand every archive row (``id``, ``content``) into its member files.

    Each archive yields one status row (``member`` NULL) telling whether it
    is readable and why not, followed, when readable, by one row per regular
    file at any folder depth, with its ``place`` in the archive (from 0).  Only ``id`` and ``content`` cross into Python.
    """
    return archives.select("id", "content").mapInPandas(_expand_batches, MEMBER_SCHEMA)


def archive_tile(path: str = "path") -> F.Column:
    """The folder part of an archive path: one radar tile."""
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def base_name(member: str = "member") -> F.Column:
    """The file name of a member path, without folders."""
    return F.regexp_extract(F.col(member), r"[^/]*$", 0)


def _readable_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        flags = []
        for content in pdf["content"]:
            try:
                read_tar_members(bytes(content))
                flags.append(True)
            except Exception:  # any decoding failure makes the archive unusable
                flags.append(False)
        yield pd.DataFrame({"id": pdf["id"], "readable": flags})


def archive_readable(archives: DataFrame) -> DataFrame:
    """``id, readable`` for every archive with status 200 and content.

    The check decodes each archive where it is stored; no content moves.
    """
    candidates = archives.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    return candidates.select("id", "content").mapInPandas(_readable_batches, "id bigint, readable boolean")


def choose_usable_archives(archives: DataFrame) -> DataFrame:
    """Per radar tile and day, the latest fetched archive that is usable.

    Usable: HTTP status 200 and content that decodes completely; among those
    the newest fetch wins (ties: highest id).  Returns ``tile, archive_day,
    archive_id, fetched_at, n_fetches, n_failed``, with ``archive_id`` and
    ``fetched_at`` NULL when no fetch was usable.  Each archive is checked where it is stored; only ids and
    flags are shuffled.  Write the choice to a table before using it more than
    once, or with :func:`chosen_members`: its size then decides the join.
    """
    meta = archives.select(archive_tile().alias("tile"), "archive_day", "id", "fetched_at")
    usable = F.coalesce(F.col("readable"), F.lit(False))
    tagged = meta.join(archive_readable(archives), "id", "left").withColumn("_ok", usable)
    return tagged.groupBy("tile", "archive_day").agg(
        F.max(F.when(F.col("_ok"), F.struct("fetched_at", "id"))).alias("_best"),
        F.count("*").cast("int").alias("n_fetches"),
        F.count(F.when(~F.col("_ok"), 1)).cast("int").alias("n_failed"),
    ).select("tile", "archive_day", F.col("_best.id").alias("archive_id"), "_best.fetched_at", "n_fetches", "n_failed")


def chosen_members(archives: DataFrame, choice: DataFrame) -> DataFrame:
    """The member files of the archives in ``choice``: ``archive_id, archive_day,
    fetched_at, member, size, text``."""
    chosen = choice.where(F.col("archive_id").isNotNull()).select("archive_id", "archive_day", "fetched_at")
    picked = archives.join(chosen, archives["id"] == chosen["archive_id"], "left_semi")
    members = expand_archives(picked).where(F.col("member").isNotNull())
    return members.join(chosen, "archive_id").select(
        "archive_id", "archive_day", "fetched_at", "member", "size", "text"
    )


def latest_archives(archives: DataFrame) -> DataFrame:
    """The latest fetched usable archive of every path (ties: highest id): ``path, archive_id, fetched_at``.

    Usable as in :func:`choose_usable_archives`.
    """
    usable = archives.select("id", "path", "fetched_at").join(archive_readable(archives).where("readable"), "id")
    best = usable.groupBy("path").agg(F.max(F.struct("fetched_at", "id")).alias("best"))
    return best.select("path", F.col("best.id").alias("archive_id"), "best.fetched_at")


def one_member_an_hour(members: DataFrame) -> DataFrame:
    """Of the rasters of an archive that stamp the same hour, the last in path order.

    ``members`` carries ``archive_id, member, place, measured_at`` and should be a
    written table, as it is read twice.  A path that occurs again is one member
    with its last content.
    """
    last = members.groupBy("archive_id", "measured_at").agg(F.max(F.struct("member", "place")).alias("last"))
    return members.join(last.select("archive_id", "last.member", "last.place"), ["archive_id", "member", "place"], "left_semi")
