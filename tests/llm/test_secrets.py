"""Credential spans against plain regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from propensa.llm import secrets

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return sorted(out)


def texts():
    rng = random.Random(5)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "passwd", ":", "=", " ", '"', "'", "\n", "é", "😀", "AKIA",
             "ABCDEFGHIJ12", "deadbeef01234567", "a1b2c3", "x", "hunter2hunter2", "The end.", "ſ"]
    return [None, "", "AKIA" + "Q" * 11, "AKIA" + "Q" * 12, "f" * 31, "f" * 32, "secret=token :abcdefgh12"] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_base_spans_equal_plain_search(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "start int, text string")
    for r in rows.withColumn("spans", secrets.base_spans(F.col("text"))).collect():
        assert [(s.start, s.rank, s.end) for s in r.spans] == expected(r.text), r.text


def test_entropy_equals_count_of_every_window(spark):
    rng = random.Random(1)
    strings = ["".join(rng.choice(a) for _ in range(n)) for a in ("ab", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFG0123")
               for n in (20, 21, 45, 90)]

    def bits(s):
        return max(-sum(c / 20 * math.log2(c / 20) for c in Counter(s[i : i + 20]).values()) for i in range(len(s) - 19))

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets._entropy(F.col("s")).alias("e"))
    for r in rows.collect():
        assert abs(r.e - bits(r.s)) < 1e-9


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    text = ("é key kJ8s+Qz1LmX9vB3nT7wR5yUp0aG2 then Donaudampfschifffahrtsgesellschaft and "
            "123e4567-e89b-12d3-a456-426614174000 ---------------------------- 9F8E7D6C5B4A39281706F5 password=correct1horse")
    row = spark.createDataFrame([(text,), (None,)], "text string")
    row = row.withColumn("base", secrets.base_spans(F.col("text")))
    row = row.withColumn("more", secrets.random_spans(F.col("text"), F.col("base")))
    row = row.withColumn("clean", secrets.without_spans(F.col("text"), F.array_sort(F.concat("base", "more")), "#"))
    found, none = row.collect()
    assert [text[s.start : s.end] for s in found.more] == ["9F8E7D6C5B4A39281706F5", "kJ8s+Qz1LmX9vB3nT7wR5yUp0aG2"]
    assert found.clean == ("é key # then Donaudampfschifffahrtsgesellschaft and 123e4567-e89b-12d3-a456-426614174000 "
                           "---------------------------- # #")
    assert none.more == [] and none.clean is None


def test_joined_strings_are_cut_before_they_are_judged(spark):
    rng = random.Random(3)
    draw = lambda letters, n: "".join(rng.sample(letters * 2, n))
    upper, lower = (lambda: draw("0123456789ABCDEF", 32)), (lambda: draw("0123456789abcdef", 24))
    mixed = lambda n: draw("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", n)
    key = "AKIA" + "Q7" * 8
    cases = [(before, value, after) for before, value, after in [
        ("id=", upper(), ""), ("SESSION=", upper(), ""), ("hash=", lower(), ""), ("v/", upper(), "/raw"), ("a-", lower(), "_b"),
        (key + "/", mixed(40), ""), ("EXAMPLE_KEY=", mixed(32), ""), ("example/", mixed(32), ""), ("EXAMPLE_ID=", upper(), ""),
        ("k=", mixed(10) + "+" + mixed(12) + "==", ""), ("", "sessid=" + mixed(16), ""), ("", mixed(18) + "==", "")]]
    harmless = ["id=123e4567-e89b-12d3-a456-426614174000", "max_connections_v2_x9=100", "key=changeme-kJ8sQz1L-mX9v", "a/b/c=" + "word/" * 9]
    rows = spark.createDataFrame([("é " + "".join(c) + " end",) for c in cases] + [(h,) for h in harmless], "text string")
    rows = rows.withColumn("base", secrets.base_spans(F.col("text")))
    rows = rows.withColumn("more", secrets.random_spans(F.col("text"), F.col("base")))
    rows = rows.withColumn("clean", secrets.without_spans(F.col("text"), F.array_sort(F.concat("base", "more")), "#")).collect()
    for row, (before, value, after) in zip(rows, cases, strict=False):
        assert value not in row.clean and row.clean.endswith("#" + after + " end"), row.clean
        assert value in [text.lstrip("/") for text in (row.text[s.start : s.end] for s in row.more)], (before, row.more)
    assert [r.clean for r in rows[len(cases) :]] == harmless


def test_addresses_paths_and_names_in_programs_stay(spark):
    harmless = ["see https://example.org/2021/03/how-to-build-a-query-engine-in-7-days today", "org/apache/spark/sql/execution/Exchange2",
                "config_file_path_v2=/usr/lib64", "AbstractSingletonProxyFactoryBean2Impl", "new HTTPServerConnectionPool4Tests()",
                "MAX_RETRY_COUNT_PER_HOST_2", "/var/log/nginx/access-2024-03-01-part3", "x" * 200 + "1A"]
    key = "Zk3vQ9sLm2XcT8bN4rW7yHd5"  # made up, like all others here
    rows = spark.createDataFrame([(t,) for t in [*harmless, f"org/apache/{key}/sql", f"https://a.org/{key}"]], "text string")
    rows = rows.withColumn("more", secrets.random_spans(F.col("text"), secrets.base_spans(F.col("text")))).collect()
    assert [r.text for r in rows if r.more] == [r.text for r in rows[len(harmless) :]]


def test_random_keys_are_not_taken_for_words():
    rng, words = random.Random(9), re.compile(secrets._WORDS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in (letters + letters.lower() + "0123456789", letters + letters.lower() + "0123456789+/", letters + "234567", "0123456789abcdef"):
        keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 40))) for _ in range(20_000)]
        assert sum(bool(words.match(k)) for k in keys if not k.isalpha()) <= 4  # letters alone always count as words
