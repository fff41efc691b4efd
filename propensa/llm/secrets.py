"""Credentials in texts, found and cut out with column expressions only.

Three fixed patterns come first: assignments to a secret-sounding name, access
key ids and long hexadecimal strings.  Other strings count by how random they
look.  A window slides over each candidate string; the Shannon entropy of its
characters is kept up to date from the counts of the character that enters and
the one that leaves.  The limit depends on the class of characters, as sixteen
digits can hold less than 64.  An allow-list suppresses strings that look random
but are harmless.  Names, paths and other credentials that a string is joined to
are cut off first, so that they change neither its class nor the verdict.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """``kind`` of a span, the expression to find it and the length that its ``group`` must have."""

    kind: str
    regex: str
    group: int
    least: int


BASE_PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # a shorter run has no match at all, so these need no look at their length afterwards
    Pattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Pattern("hex", r"[0-9a-f]{32,}", 0, 32),
)

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one class of characters, and the bits a character from which they count."""

    kind: str
    regex: str
    bits: float


# In this order; what one has found is cut out before the next one looks.
CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", 3.0),
    CharacterClass("random_text", r"[A-Za-z0-9+/_-]{20,}=*", 3.85),
    # next to a harmless word that suppressed the whole string
    CharacterClass("random_text", r"[A-Za-z0-9]{20,}", 3.85),
    # too short without the name before it
    CharacterClass("random_text", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?:[A-Za-z0-9+/_-]{0,19}+=++)++"
                                  r"[A-Za-z0-9+/_-]{0,19}+(?![A-Za-z0-9+/_-])", 3.85),
)
_ANY_CLASS = r"[A-Za-z0-9+/_=-]{20}"
_NAME = r"^[A-Za-z0-9+/_-]*+=++(?=.)"

# Words and short numbers as paths, addresses and names in programs have them, with or without separators: of three
# small letters or more, in capitals, of one or two letters that stand alone, of up to four digits.  In a random string
# hardly ever every run of small letters is that long.
_WORDS = (r"^(?:[/_=+-]|[A-Z]?[a-z]{3,}+|(?<![A-Za-z0-9])(?:[A-Za-z]{1,2}+(?![A-Za-z])|[A-Z]{3,}+(?![A-Za-z0-9]))"
          r"|(?<![0-9])[A-Z]{2,5}(?=[A-Z][a-z]{3}|[/_-]|$)|(?<![0-9])[0-9]{1,4}+(?![0-9]))++$")

# Harmless strings: plain words, numbers and rulers, UUIDs, placeholders, and whatever is made of words.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|dummy|changeme|abcdefgh|12345678",
    r"^[A-Za-z]*([/_=-][A-Za-z]*)+$",
    _WORDS,
)


def _matches(text: Column, regex: str) -> Column:
    """Every match from the left as (start, end, found), in code points."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    gaps = F.transform(F.split(text, regex, -1), F.char_length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("list"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.char_length(pair["hit"])
        return F.struct(end.alias("at"), F.array_append(
            state["list"], F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("found"))).alias("list"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("hit"))
    return F.when(text.rlike(regex), F.aggregate(pairs, start, add, lambda state: state["list"])).otherwise(start["list"])


def _entropy(found: Column) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``WINDOW`` neighbouring characters."""
    letters = F.split(found, "")
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, at: Column) -> Column:
        old = F.greatest(at - WINDOW, F.lit(1))
        enters, leaves = F.element_at(letters, at), F.element_at(letters, old)
        held = F.slice(letters, old, F.least(at - 1, F.lit(WINDOW)))

        def count(letter: Column) -> Column:
            return F.size(F.filter(held, lambda x: x == letter)).cast("double")

        full = at > WINDOW
        gone = F.when(full, weight(count(leaves) - 1) - weight(count(leaves))).otherwise(0.0)
        before = count(enters) - F.when(full & (enters == leaves), 1.0).otherwise(0.0)
        total = state["total"] + gone + weight(before + 1) - weight(before)
        bits = F.when(at >= WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["most"], bits).alias("most"))

    none = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(found)), none, slide, lambda state: state["most"])


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns as (start, rank, end, kind), ascending; a null text has none."""

    def spans(rank: int, pattern: Pattern) -> Column:
        found = F.filter(_matches(F.coalesce(text, F.lit("")), pattern.regex), lambda x: F.char_length(
            F.regexp_extract(x["found"], pattern.regex, pattern.group)) >= pattern.least)
        return F.transform(found, lambda x: _span(x, rank, pattern.kind))

    return F.array_sort(F.concat(*(spans(rank, pattern) for rank, pattern in enumerate(BASE_PATTERNS))))


def random_spans(text: Column, base: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of strings that look random and are not ``allowed``, in what the ``base`` spans leave of the text."""

    def spans(left: Column, rank: int, kind: CharacterClass) -> Column:
        def counts(x: Column) -> Column:
            value, harmful = F.regexp_replace(x["found"], _NAME, ""), F.lit(True)
            for harmless in allowed:
                harmful &= ~value.rlike(harmless)
            return F.when(harmful, _entropy(x["found"]) >= kind.bits).otherwise(F.lit(False))

        return F.transform(F.filter(_matches(left, kind.regex), counts), lambda x: _span(x, rank, kind.kind))

    def search(left: Column, at: int) -> Column:
        found = spans(left, len(BASE_PATTERNS) + at, CLASSES[at])
        if at == len(CLASSES) - 1:
            return found
        return _once(found, lambda x: F.concat(x, _once(_blanked(left, x), lambda rest: search(rest, at + 1))))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(text.rlike(_ANY_CLASS), _once(_blanked(text, base), lambda left: search(left, 0))).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces instead of the ascending ``spans``, which may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def blank(state: Column, x: Column) -> Column:
        begin, end = F.greatest(state["at"], x["start"]), F.greatest(state["at"], x["end"])
        return F.struct(end.alias("at"), F.concat(
            state["kept"], F.substring(text, state["at"] + 1, begin - state["at"]), F.repeat(F.lit(" "), end - begin)).alias("kept"))

    rest = lambda state: F.concat(state["kept"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, blank, rest)).otherwise(text)


def _span(x: Column, rank: int, kind: str) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"))


def without_spans(text: Column, spans: Column, instead: str = "[removed]") -> Column:
    """``text`` with each of the ascending ``spans`` replaced; a null text stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def cut(state: Column, x: Column) -> Column:
        piece = F.concat(state["kept"], F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(instead))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= state["at"], piece).otherwise(state["kept"]).alias("kept"))

    rest = lambda state: F.concat(state["kept"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
