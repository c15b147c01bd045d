"""Credentials in texts: known forms, and strings too random to be words.

Known forms are an assignment to a name such as ``password``, a cloud access key
id, and a long run of hex digits. Beside them, every long unbroken string is a
candidate: a window slides over it while the counts of its characters are kept up
to date, which gives the Shannon entropy of each window. A candidate is reported
if a window exceeds the limit of its character class and no allow-list pattern
matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: A run of the class is matched whole, so a minimum length here equals dropping short runs later.
ACCESS, HEX = r"AKIA[A-Z0-9]{12,}", r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")
MIN_VALUE = 8

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes of candidates, narrowest first, with the entropy in bits that a window must reach.
CLASSES = ((r"^[0-9]+$", 3.2), (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.2), (r"^[a-z_-]+$|^[A-Z_-]+$", 4.25), (r"^[A-Za-z_/-]+$", 4.15), (r"", 3.85))
#: A string that starts like a path is searched by its long segments, each by itself.
PATH, SEGMENT = r"^/?([A-Za-z0-9_-]{1,12}/){3,}", rf"[A-Za-z0-9+_=-]{{{WINDOW},}}"
#: Harmless strings that look random: UUIDs, and alphabets, counting and placeholders within strings.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
ALLOWED_PART = r"(?i)a?bcdefgh[i-z]*|0?123456789[0a-f]*|example|placeholder|changeme|x{5,}"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind_no, end, found) for leftmost matches, in code points.

    Splitting at the same pattern gives the text between matches, whose lengths
    with those of the matches add up to the positions.
    """
    number, found = KINDS.index(kind), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,kind_no:int,end:int,found:string>>")

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern)
        begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.char_length(gaps_of(i))
            end = start + F.char_length(found_of(i))
            span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), found_of(i).alias("found"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        gaps_of, found_of = (lambda i: i["gap"]), (lambda i: i["match"])
        pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        return F.aggregate(pairs, begin, step, lambda acc: acc["spans"])

    return F.when(F.size(found) > 0, place(found)).otherwise(empty)


def _count_log(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))


def window_entropy(value: Column) -> Column:
    """Highest Shannon entropy in bits of any ``WINDOW`` characters in a row of ``value``.

    Of the counts ``c``, the sum of ``c * log2(c)`` is kept: only the characters
    that leave and enter change it. Values shorter than the window have no window
    and give null.
    """
    chars = F.split(value, "")
    count = lambda part, x: F.size(F.filter(part, lambda y: y == x))

    def scan(chars: Column) -> Column:
        head = F.slice(chars, 1, WINDOW)
        first = F.aggregate(F.array_distinct(head), F.lit(0.0), lambda s, x: s + _count_log(count(head, x)))

        def step(acc: Column, i: Column) -> Column:
            stay, gone, new = F.slice(chars, i + 1, WINDOW - 1), chars[i - 1], chars[i + WINDOW - 1]
            a, b = count(stay, gone), count(stay, new)
            now = acc["now"] - _count_log(a + 1) + _count_log(a) + _count_log(b + 1) - _count_log(b)
            return F.struct(now.alias("now"), F.least(acc["least"], now).alias("least"))

        moves = F.when(F.size(chars) > WINDOW, F.sequence(F.lit(1), F.size(chars) - WINDOW)).otherwise(F.array().cast("array<int>"))
        least = F.aggregate(moves, F.struct(first.alias("now"), first.alias("least")), step, lambda acc: acc["least"])
        return F.lit(math.log2(WINDOW)) - least / WINDOW

    return F.when(F.char_length(value) >= WINDOW, F.element_at(F.transform(F.array(chars), scan), 1))


def _is_random(value: Column) -> Column:
    """Whether a window of ``value``, outside its allowed parts, exceeds the limit of its class."""
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    rest = F.split(value, ALLOWED_PART)
    return ~value.rlike(ALLOWED) & F.exists(rest, lambda part: F.coalesce(window_entropy(part) >= limit, F.lit(False)))


def _path_segments(long: Column) -> Column:
    """``long`` with each string that starts like a path replaced by its long segments, if it has any."""

    def inside(m: Column) -> Column:
        moved = lambda s: F.struct((m["start"] + s["start"]).alias("start"), s["kind_no"].alias("kind_no"), (m["start"] + s["end"]).alias("end"), s["found"].alias("found"))
        return F.transform(_matches(m["found"], SEGMENT, "entropy"), moved)

    return F.flatten(F.transform(long, lambda m: F.when(m["found"].rlike(PATH), inside(m)).otherwise(F.array(m))))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)`` for each row of ``docs(doc_id, text)``.

    Both are arrays of structs (start, kind_no, end, kind), ordered by start and
    kind: ``base`` the known forms, ``spans`` these and random strings outside
    them. Positions count code points, the end excluded. Null and empty texts have
    none; repeated rows are scanned one by one; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low = F.lower(text)
    named = F.lit(False)
    for name in NAMES:
        named = named | low.contains(name)
    rows = docs.select("doc_id", text.alias("text"), named.alias("named"))
    rows = rows.select(
        "doc_id", "text",
        F.when(F.col("named"), _matches(F.col("text"), ASSIGN, "assign")).alias("assign"),
        F.when(F.col("text").contains("AKIA"), _matches(F.col("text"), ACCESS, "access")).alias("access"),
        _matches(F.col("text"), CANDIDATE, "entropy").alias("long"),
    )
    # A run of hex digits lies inside a long string, so only texts that have one are searched.
    rows = rows.select(
        "doc_id", "assign", "access", "long",
        F.when(F.size("long") > 0, _matches(F.col("text"), HEX, "hex")).alias("hex"),
    )
    long_enough = lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGN, 2)) >= MIN_VALUE
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,found:string>>")
    base = F.concat(*(F.coalesce(c, none) for c in (F.filter("assign", long_enough), F.col("access"), F.col("hex"))))
    rows = rows.select("doc_id", _path_segments(F.col("long")).alias("long"), F.sort_array(base).alias("base"))
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    added = F.filter("long", lambda m: apart(m) & _is_random(m["found"]))
    return rows.select("doc_id", "base", F.sort_array(F.concat("base", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind_no"]], s["start"], s["end"])), ",")
