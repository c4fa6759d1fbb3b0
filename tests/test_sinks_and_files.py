"""Dump files on disk (plain, gzip, CRLF) and the JDBC export round trip."""

from __future__ import annotations

import datetime as dt
import re
import gzip
import os
import tempfile
import threading

import pytest

from reelmerge.plans import jobs, reports
from reelmerge.plans.catalogue import Catalogue
from reelmerge.sinks import tables as written_tables
from reelmerge.sources.dump_files import (
    dump_directory_rows,
    load_dump_directory,
    read_downloads,
    read_dump_files,
    split_dump_files,
)


def _write(folder, name, lines, compress=False, newline="\n"):
    data = "".join(line + newline for line in lines).encode("utf-8")
    path = os.path.join(folder, name + (".gz" if compress else ""))
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as out:
        out.write(data)


def test_plain_gzip_and_crlf_files_read_alike(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    lines = ["titleId\taverageRating\tnumVotes", "tt1\t7.0\t3", "", "tt2\t\\N\t5", "tt3\t1.5\t\\N"]
    _write(folder, "title.ratings.20261102T0300.p000.tsv", lines)
    _write(folder, "title.ratings.20261102T0300.p001.tsv", lines, compress=True)
    _write(folder, "title.ratings.20261102T0900.p000.tsv", lines, newline="\r\n")
    rows = read_dump_files(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    assert set(by_file) == {"title.ratings.20261102T0300.p000.tsv", "title.ratings.20261102T0300.p001.tsv",
                            "title.ratings.20261102T0900.p000.tsv"}
    assert by_file["title.ratings.20261102T0300.p000.tsv"] == dict(enumerate(lines, 1))
    assert by_file["title.ratings.20261102T0300.p001.tsv"] == dict(enumerate(lines, 1))
    assert by_file["title.ratings.20261102T0900.p000.tsv"] == {i: t + "\r" for i, t in enumerate(lines, 1)}
    split = split_dump_files(spark, folder).orderBy("ord").collect()
    assert [r["ord"] for r in split] == list(range(1, 13))
    assert split[1]["fields"] == [""] and split[2]["fields"] == ["tt2", "\\N", "5"]


def test_dump_directory_names_columns_from_header(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    _write(folder, "title.episode.20261102T0000.p000.tsv",
           ["tconst\tparentTconst\tseasonNumber", "tt1\ttt0\t\\N", "short", "tt2\t\t1\tsurplus"], newline="\r\n")
    _write(folder, "title.crew.20261102T0000.p000.tsv", ["tconst\tdirectors", "tt1\tnm1"], compress=True)
    tables = load_dump_directory(spark, folder)
    rows = sorted(tuple(r) for r in tables["title.episode"].select("tconst", "parentTconst", "seasonNumber").collect())
    assert rows == [("tt1", "tt0", None), ("tt2", "", "1")]
    assert sorted((r["kind"], r["fields"][0]["value"]) for r in dump_directory_rows(tables).collect()) == [
        ("crew", "tt1"), ("episodes", "tt1"), ("episodes", "tt2")]


def test_tables_of_a_dump_directory_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    _write(tmp_path, "title.episode.20261102T0000.p000.tsv", ["tconst\tparentTconst", "tt1\ttt0"])
    _write(tmp_path, "title.crew.20261102T0000.p000.tsv", ["tconst\tdirectors", "tt1\tnm1"])
    both, write, met = threading.Barrier(2, timeout=60), written_tables.write_table, []

    def write_with_the_other(df, name):
        both.wait()  # fails if the other table is not being written too
        met.append(name)
        return write(df, name)

    monkeypatch.setattr(written_tables, "write_table", write_with_the_other)
    tables = load_dump_directory(spark, str(tmp_path))
    assert sorted(met) == ["title.crew", "title.episode"]
    assert {name: table.count() for name, table in tables.items()} == {"title.crew": 1, "title.episode": 1}


def test_downloads_share_names_and_get_their_times_by_path(spark):
    """Two downloads a week apart, one of them unpacked; titles, people and ratings are made up."""
    title = "{}\tmovie\t{}\t{}\t0\t1990\t\\N\t90\tDrama"
    downloads = {
        dt.datetime(2026, 11, 2): {"title.basics": [title.format("tt1", "Old", "Old"), "short"],
                                   "name.basics": ["nm1\tAda\t\\N\t\\N\t\\N\ttt1"], "title.principals": ["tt1\tnm1"]},
        dt.datetime(2026, 11, 9): {"title.basics": [title.format("tt1", "New", "New"), title.format("tt2", "Two", "Two")],
                                   "name.basics": ["nm1\tAda\t\\N\t\\N\t\\N\ttt1"], "title.principals": ["tt1\tnm1"],
                                   "title.ratings": ["tt1\t5.0\t1", "tt1\t6.0\t2"]},
        dt.datetime(2026, 11, 16): {"title.ratings": ["tt1\t7.0\t3", "tt2\t1.0\t4"]},
    }
    files = {}
    for i, (time, parts) in enumerate(downloads.items()):
        folder = tempfile.mkdtemp(prefix="download ")
        for name, lines in parts.items():
            _write(folder, f"{name}.tsv", ["header\tof\tthe file", *lines], compress=i != 1)
            files[os.path.join(folder, f"{name}.tsv" + ("" if i == 1 else ".gz"))] = time
    rows = {tuple(v for v in r if v is not None) for r in jobs.load_downloads(spark, files).collect()}
    film = ("movie", {"tt1": "Old", "tt2": "Two"})
    assert rows == {
        *(("titles", key, "movie", name, name, False, 1990, 90, "Drama") for key, name in film[1].items()),
        ("names", "nm1", "Ada"), ("ratings", "tt1", 7.0, 3), ("ratings", "tt2", 1.0, 4),
        ("links", "tt1", "nm1", 1), ("links", "tt1", "nm1", 2)}
    cat = Catalogue(spark, feeds=read_downloads(spark, files))
    assert [(r["title_id"], r["dump_at"].day) for r in reports.title_revisions_refused(cat).collect()] == [("tt1", 9)]
    assert sorted(r["ord"] for r in cat.split_lines("ratings").collect()) == [1, 2, 3, 4]
    assert reports.feed_file_report(cat).filter("feed = 'ratings'").count() == 2

    known = next(iter(files))
    for wrong in ({known: None}, {"/x/title.other.tsv": dt.datetime(2026, 11, 2)}, {**files, "/x/title.basics.tsv": files[known]}):
        with pytest.raises(ValueError):
            read_downloads(spark, wrong)
    with pytest.raises(Exception, match="no dump time"):
        read_dump_files(spark, list(files), {known: files[known]}).collect()


def test_names_and_times_are_worked_out_per_file_and_not_per_line(spark, tmp_path):
    (tmp_path / "title.ratings.20261102T0300.p000.tsv").write_text("titleId\taverageRating\tnumVotes\ntt1\t5.0\t7\n")
    lines = read_dump_files(spark, str(tmp_path)).filter("line_no > 1 and dump_at is not null and file_name is not null")
    assert lines.count() == 1
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"regexp_extract\((\w+)#", plan)) <= {"_file", "file_name"}
    assert "regexp_extract(_metadata" not in plan
