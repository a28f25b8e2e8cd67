"""Reading files from storage and fingerprinting their bytes."""

from __future__ import annotations

import hashlib
import os
import tempfile

import datetime as dt

from dunning.plans.files import fingerprint_files
from dunning.sources.files import PIECE_BYTES, fingerprints, fingerprints_from_storage, read_file_contents, with_empty_files
from dunning.sources.tables import LISTING_SCHEMA


def test_binary_files_fingerprints_match_hashlib(spark):
    folder = tempfile.mkdtemp(prefix="watched-")
    os.makedirs(os.path.join(folder, "sub dir"))
    # made-up workbook bytes for the test
    files = {"a.xlsx": b"PK\x03\x04 first", "sub dir/b.xlsx": b"PK\x03\x04 first", "empty.xlsx": b""}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    contents = read_file_contents(spark, folder)
    assert contents.count() == 2  # the binary-file source leaves the empty file out
    now = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame(
        [(os.path.join(folder, name), False, len(data), now, True, now) for name, data in files.items()],
        LISTING_SCHEMA)
    got = {os.path.relpath(r["path"], folder): (r["hash"], r["length"])
           for r in fingerprints(with_empty_files(contents, listing)).collect()}
    want = {name: (hashlib.sha256(data).hexdigest(), len(data)) for name, data in files.items()}
    assert got == want


def test_files_of_any_size_are_hashed_in_pieces(spark):
    folder = tempfile.mkdtemp(prefix="watched-")
    # made up for the test: files around the piece size, and one of zeros that no row could hold
    sizes = {"none.xlsx": 0, "piece.xlsx": PIECE_BYTES, "more é.xlsx": PIECE_BYTES + 1, "huge.xlsx": (2 << 30) + 5}
    want = {}
    for name, size in sizes.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.truncate(size)
        with open(os.path.join(folder, name), "rb") as f:
            want[os.path.join(folder, name)] = (hashlib.file_digest(f, "sha256").hexdigest(), size)
    absent = [folder, os.path.join(folder, "gone.xlsx"), "no place", ""]
    paths = spark.createDataFrame([(p,) for p in [*want, *want, *absent, None]], "path string")
    got = {r["path"]: (r["hash"], r["length"]) for r in fingerprints_from_storage(paths, tasks=4).collect()}
    assert got == want | dict.fromkeys(absent, (None, None))


def test_watched_files_are_read_from_storage(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    file = os.path.join(folder, "a.xlsx")
    with open(file, "wb") as f:
        f.write(b"made up for the test")
    spark.createDataFrame([(1, 0, file), (1, 1, f"{file}.gone"), (2, 0, file)], "watch_group long, position int, path string").write.parquet(f"{folder}/watch_list.parquet")
    got = {(r["watch_group"], r["position"]): r["hash"] for r in fingerprint_files(spark, folder, from_storage=True).collect()}
    digest = hashlib.sha256(b"made up for the test").hexdigest()
    assert got == {(1, 0): digest, (1, 1): None, (2, 0): digest}
