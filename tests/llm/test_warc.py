"""Archives: an exact round trip, whatever the byte ranges (pages are made up for the tests)."""

import gzip
import hashlib
import io
import random

from reelmerge.llm import warc


def test_round_trip(spark):
    rng = random.Random(2)
    rows = [(i, f"http://a.example/{i}?ü=\n", "".join(rng.choices("abc é<p>\r\n", k=rng.choice([0, 10, 999, 1500, 9000]))), 1)
            for i in range(120)]
    rows += [(200 + i, None, rows[k][2], 2) for i, k in enumerate(range(0, 60, 3))] + [rows[3], rows[3]]
    rows += [(400, "u", None, 1), (None, "u", "y" * 2000, 1), (None, "u", "y" * 2000, 1), (401, "u", "y" * 2000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    files = warc.write_archives(pages, warc.archive_folder(spark), file_bytes=20_000)
    assert files.count() > 3
    best = {}
    for page_id, _, html, _ in rows:
        best[html] = max(best.get(html, -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and page_id != best[html]
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     best[html] if revisit else None, None if revisit else data))
    for size in (700, 1 << 20):
        got = warc.read_archives(files, range_bytes=size).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
        assert sorted((tuple(r[:5]) + (None if r[5] is None else bytes(r[5]),) for r in got), key=str) == sorted(want, key=str)


def test_false_starts_are_passed_over():
    record = warc._record(7, "u", warc.MAGIC * 50 + b"x", hashlib.sha1(warc.MAGIC * 50 + b"x").hexdigest(), None, False, "d")
    stored = gzip.compress(record, 0)  # not deflated, so the magic number stands in the data
    file = io.BytesIO(stored + gzip.compress(b"other") + stored)
    assert list(warc.records_in_range(file, 0, len(file.getvalue()))) == [record, record]
    assert list(warc.records_in_range(file, 1, len(stored) + 1)) == []
    assert warc._parse(record)[0] == 7


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, warc.archive_folder(spark))).count() == 0
