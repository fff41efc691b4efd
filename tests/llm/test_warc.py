"""WARC archives: round trip against a plain computation, equal bytes for any partitioning, damage noticed."""

import gzip
import hashlib
import json
import os
import random

import pytest
from pyspark.errors import PySparkException

from propensa.llm.warc import MANIFEST, read_warc, write_warc

SCHEMA = "html string, page_id long, url string, digest string, shard int"


def _expected(pages):
    first = {}
    for html, page_id, url, *_ in sorted(pages, key=lambda p: (p[1] is None, p[1] or 0, p[2] is not None, p[2] or "")):
        first.setdefault((html or "").encode(), (page_id, url))
    out, seen = [], set()
    for html, page_id, url, *_ in pages:
        data = (html or "").encode()
        again = len(data) >= 100 and (first[data] != (page_id, url) or data in seen)
        seen |= {data} if first[data] == (page_id, url) else set()
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                    first[data][0] if again else None, None if again else data))
    return out


def _order(rows):
    return sorted(rows, key=repr)


def _read(spark, path):
    return [tuple(r) for r in read_warc(
        spark, path, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary").collect()]


@pytest.fixture(scope="module")
def pages():
    """Pages made up for the test: copies in small and large groups, odd urls, empty, long and repeated rows."""
    draw = random.Random(3)
    bodies = [f"<p>{'wörd ' * draw.randrange(60)}{i}</p>" for i in range(60)] + ["", None, "x" * 99, "y" * 100, "\r\n\r\nWARC/1.1\r\n" * 20]
    rows = [(draw.choice(bodies), i, f"http://a.example/{i % 7}", "own", 5) for i in range(2500)]
    rows += [("<p>the same page everywhere</p>" * 9, i, None, None, None) for i in range(2500, 3500)]
    rows += [("z" * 3_000_000, 4000, "http://a.example/a b\r\nPage-ID: 7", None, None), ("w" * 200, None, None, None, None)]
    return rows + [("v" * 200, 5000, "u", None, None)] * 3


def test_round_trip(spark, pages):
    df = spark.createDataFrame(pages, SCHEMA)
    got = _read(spark, write_warc(df.repartition(5), file_bytes=20_000))
    assert _order((*r[:5], bytes(r[5]) if r[5] is not None else None) for r in got) == _order(_expected(pages))


def test_same_bytes_for_any_partitioning(spark, pages):
    df = spark.createDataFrame(pages, SCHEMA)
    paths = [write_warc(df.repartition(n), shards=3, file_bytes=30_000) for n in (2, 7)]
    lists = [json.load(open(os.path.join(p, MANIFEST))) for p in paths]
    assert lists[0] == lists[1] and len(lists[0]["files"]) > 3
    # all but the last file of a shard have reached the size, and no temporary file is left
    files = lists[0]["files"]
    assert all(f["bytes"] >= 30_000 for f, after in zip(files, files[1:]) if after["name"][:6] == f["name"][:6])
    assert sorted(n for n in os.listdir(paths[0]) if not n.startswith(".")) == sorted([MANIFEST, *(f["name"] for f in files)])
    whole = gzip.open(os.path.join(paths[0], files[0]["name"])).read()
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and whole.count(b"WARC-Record-ID: ") == files[0]["records"] + 1


def test_empty_table_and_damage(spark, pages):
    assert _read(spark, write_warc(spark.createDataFrame([], SCHEMA))) == []
    path = write_warc(spark.createDataFrame(pages[:50], SCHEMA), shards=1)
    with pytest.raises(PySparkException, match="already holds archives"):
        write_warc(spark.createDataFrame(pages[:50], SCHEMA), path)
    assert len(_read(spark, path)) == 50
    name = os.path.join(path, json.load(open(os.path.join(path, MANIFEST)))["files"][0]["name"])
    with gzip.open(name, "ab") as f:
        f.write(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n")
    with pytest.raises(PySparkException, match="differs from its digest"):
        _read(spark, path)
