"""Downloads into the archive folder, and the folder as a table filtered by day."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile

import pytest
from raincanopy.sources.landing import land_archives, landed_archives, save_file

NIGHT = dt.datetime(2024, 2, 1, 0, 1)
REQUEST = "path string, day date, url string"


def archive(*members: tuple[str, str]) -> bytes:
    """A gzip tar of made-up members (path, text)."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, text in members:
            info = tarfile.TarInfo(name)
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    return out.getvalue()


def raster(*lines: str, west: int = 0) -> str:
    """A made-up raster whose first row is the lattice's first, ``west`` columns from its edge."""
    head = f"NCOLS {len(lines[0].split())}\nnrows {len(lines)}\nxllcorner {-523462.2 + 1000 * west}\n"
    return head + f"yllcorner {-3758644.7 - 1000 * len(lines)}\ncellsize 1000\nNODATA_value -1\n" + "\n".join(lines) + "\n"


def test_failed_days_are_asked_for_again_and_landed_once(spark, scratch):
    day = dt.date(2024, 1, 30)
    requests = spark.createDataFrame(
        [(f"a/{name}", day, f"file://{scratch}/source/a/{name}") for name in ("good", "late", "good", "never")]
        + [("../out", day, f"file://{scratch}/source/a/good"), (None, day, "file:///x"), ("a/none", day, None)],
        REQUEST,
    )

    def night(n: int) -> dict:
        rows = land_archives(requests, f"{scratch}/landed", f"{scratch}/state", NIGHT + dt.timedelta(days=n)).collect()
        assert len(rows) == len({row.path for row in rows})
        return {row.path: row for row in rows}

    good, late = archive(("x", "first")), archive(("x", "late"))
    save_file(f"{scratch}/source", "a/good", good)
    save_file(f"{scratch}/source", "a/late", late[:-9])  # cut short
    first = night(0)
    assert set(first) == {"a/good", "a/late", "a/never", "../out"}
    assert first["a/good"].landed and first["a/good"].next_try is None
    assert not first["a/late"].landed and first["a/late"].next_try == NIGHT + dt.timedelta(hours=1)
    assert not first["../out"].landed and not os.path.exists(f"{scratch}/out")
    assert os.listdir(f"{scratch}/landed/a") == ["good"]

    # Nothing is due yet a minute later.
    assert {p: r.attempts for p, r in night(0).items()} == dict.fromkeys(first, 1)
    assert night(1)["a/late"].attempts == 2
    save_file(f"{scratch}/source", "a/late", late)
    save_file(f"{scratch}/source", "a/good", archive(("x", "corrected")))
    third = night(2)
    assert (third["a/late"].attempts, third["a/late"].landed, third["a/good"].attempts) == (3, True, 1)
    assert night(3)["a/never"].attempts == 4 and night(4)["a/late"].attempts == 3
    for name, content in (("good", good), ("late", late)):
        with open(f"{scratch}/landed/a/{name}", "rb") as file:
            assert file.read() == content


def test_files_landed_by_a_stopped_run_are_not_fetched_again(spark, scratch):
    save_file(f"{scratch}/landed", "a/b", archive(("x", "kept")))
    requests = spark.createDataFrame([("a/b", None, f"file://{scratch}/gone")], REQUEST)
    row = land_archives(requests, f"{scratch}/landed", f"{scratch}/state", NIGHT).first()
    assert row.landed and row.attempts == 1


@pytest.fixture()
def folder(scratch):
    days = ("20240111", "20240112", "20240113", "20241399")
    for day in days:
        save_file(f"{scratch}/landed", f"one/RW-{day}.tar.gz", archive(("x", day)))
    save_file(f"{scratch}/landed", "RW-20240112.tar.gz", b"broken")
    save_file(f"{scratch}/landed", "one/RW-20240112.tar.gz.txt", b"no archive")
    return f"{scratch}/landed"


def test_day_filters_choose_the_files(spark, folder):
    table = landed_archives(spark, folder)
    assert sorted(r.path for r in table.select("path").collect()) == [
        "RW-20240112.tar.gz", "one/RW-20240111.tar.gz", "one/RW-20240112.tar.gz", "one/RW-20240113.tar.gz",
    ]
    for condition, count in {
        "day = date'2024-01-12'": 2, "day > date'2024-01-12'": 1, "day >= date'2024-01-12'": 3, "day < date'2024-01-12'": 1,
        "day <= date'2024-01-12'": 3, "day in (date'2024-01-11', date'2024-01-13')": 2, "day <> date'2024-01-12'": 2,
        "day is null": 0, "day = date'2023-01-01'": 0, "day = date'2024-01-12' and path like 'one%'": 1,
    }.items():
        assert table.where(condition).count() == count, condition


def test_only_chosen_files_are_read(spark, folder):
    # One partition for each file that is opened.
    assert landed_archives(spark, folder).where("day = date'2024-01-12'").rdd.getNumPartitions() == 2
    assert landed_archives(spark, folder).rdd.getNumPartitions() == 4
