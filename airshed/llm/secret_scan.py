"""Secrets in texts: assigned passwords and keys, access keys, long hexadecimal runs, and strings
that look random.

The last kind is found by entropy. A window slides over each long string of letters, digits and
base64 marks. The counts of its characters change by one on each side per step, and the Shannon
entropy follows from them. How much entropy is suspicious depends on the characters that the
string is made of. Words, identifiers made of words, and UUIDs are on an allow list. A string is cut into
short stretches that overlap by a window, so the time grows with its length alone, and the search ends
with the first suspicious one.

A span is (start, rank of its kind, kind, end), in characters, end exclusive. A null text is empty.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Characters of a window. Strings shorter than that are left to the other kinds.
WINDOW = 20
_CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Characters by which a stretch moves on; it is one window longer, less one.
STRETCH = 256
#: Words of two letters that a name in camel case often holds.
_SHORT = "An|As|At|Be|By|Do|Go|Id|If|In|Io|Is|It|Mc|My|No|Of|On|Or|To|Ui|Up|Us|We"
#: Capitals and small letters in an order that words, and names in camel case, don't have.
_NO_WORDS = rf"[A-Z]{{2}}[a-z]|[a-z][A-Z]{{2}}|(?!{_SHORT})[A-Z][a-z](?![a-z])"
#: Strings that are never a find: words and identifiers made of words, and UUIDs. A string of letters in
#: one case counts as a word.
ALLOWED = (rf"^(?!.*(?:{_NO_WORDS}))[A-Za-z+/_=-]+$",)
_UUID = r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
#: What a string may be made of, and from how many bits a character its most random window is a find.
#: Of random strings that fill just one window, one in a thousand stays below. Paths and titles of words
#: and whole numbers reach as many bits as those, so they have a higher limit.
SUSPICIOUS = ((r"^[0-9]+$", 9.0), (rf"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|{_NO_WORDS}))", 3.8), (r"^[0-9a-fA-F+/_=-]+$", 2.7),
              (r"^[a-z0-9+/_=-]+$|^[A-Z0-9+/_=-]+$", 3.14), (r"", 3.4))


def _spans(text: Column, pattern: str, kind: str, shortest: int = 0, group: int = 0) -> Column:
    """Matches of ``pattern`` from left to right whose ``group`` has at least ``shortest`` characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(measured, F.length).alias("measured"))
    span = lambda a, s: F.struct((a.at + s.gap).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                                 (a.at + s.gap + s["size"]).alias("end"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, s: F.struct((a.at + s.gap + F.coalesce(s["size"], F.lit(0))).alias("at"),
                              F.when(s.measured >= shortest, F.concat(a.found, F.array(span(a, s)))).otherwise(a.found).alias("found")),
        lambda a: a.found)
    return F.when(text.rlike(pattern), found).otherwise(none)


def entropy(string: Column, window: int = WINDOW) -> Column:
    """Bits a character of the most random window of ``string``; 0 if it is shorter than the window.

    These follow from the sum of k * log2(k) over the counts k of a window's characters. A character that
    comes in or goes out changes it by a step that depends on how often it stands in the rest of the window.
    """
    log = lambda k: k * log2(k) if k else 0.0
    steps = F.array(*[F.lit(log(k + 1) - log(k)) for k in range(window)])

    def step(at: Column, start: Column, size: Column) -> Column:
        rest = F.substring(string, start, size)
        return F.get(steps, F.length(rest) - F.length(F.replace(rest, F.substring(string, at, F.lit(1)), F.lit(""))))

    # characters i - window + 1 to i - 1 stay, i comes in, i - window goes out
    first = F.transform(F.sequence(F.lit(1), F.lit(window)), lambda i: step(i, F.lit(1), i - 1))
    later = F.transform(F.sequence(F.lit(window + 1), F.length(string)), lambda i: (
        step(i, i - window + 1, F.lit(window - 1)) - step(i - window, i - window + 1, F.lit(window - 1))))
    begin = F.aggregate(first, F.lit(0.0), lambda a, x: a + x)
    least = F.aggregate(F.when(F.length(string) > window, later).otherwise(F.array().cast("array<double>")),
                        F.struct(begin.alias("total"), begin.alias("least")),
                        lambda a, x: F.struct((a.total + x).alias("total"), F.least(a.least, a.total + x).alias("least")), lambda a: a.least)
    return F.when(F.length(string) >= window, log2(window) - least / window).otherwise(F.lit(0.0))


def _limit(string: Column) -> Column:
    """Bits a character from which a window of ``string`` is a find; null if the string is on the allow list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= string.rlike(pattern)
    least = F.lit(SUSPICIOUS[-1][1])
    for pattern, bits in reversed(SUSPICIOUS[:-1]):
        least = F.when(string.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(~allowed, least)


def _random(string: Column, limit: Column) -> Column:
    """Whether any window of ``string`` reaches ``limit``."""
    stretches = F.regexp_extract_all(string, F.lit(rf"(?=(.{{1,{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"), F.lit(1))
    # a window can't have more bits than there are different characters
    various = lambda x: F.log2(F.size(F.array_distinct(F.split(x, ""))).cast("double")) >= limit
    return F.when(limit.isNull(), F.lit(False)).otherwise(
        F.exists(stretches, lambda x: F.when(various(x), entropy(x) >= limit).otherwise(F.lit(False))))


def _uncovered(strings: Column, base: Column) -> Column:
    """The parts of ``strings`` (span, string) that no base span covers, if they fill a window.

    All spans are passed once, in order: ``at`` to ``end`` is what is left of the last string.
    """
    event = lambda span, text: F.struct(span.start.alias("start"), span["rank"].alias("rank"), span.end.alias("end"), text.alias("text"))
    events = F.sort_array(F.concat(F.transform(base, lambda s: event(s, F.lit(""))), F.transform(strings, lambda s: event(s.span, s.string))))

    def with_part(a: Column, end: Column) -> Column:
        part = F.struct(a["at"].alias("start"), end.alias("end"), F.substring(a.text, a["at"] - a.start + 1, end - a["at"]).alias("string"))
        return F.when(end - a["at"] >= WINDOW, F.concat(a.parts, F.array(part))).otherwise(a.parts).alias("parts")

    def step(a: Column, s: Column) -> Column:
        begins = F.struct(s.start.alias("start"), F.greatest(s.start, a.covered).alias("at"), s.end.alias("end"), s.text.alias("text"), a.covered.alias("covered"),
                          with_part(a, a.end))
        covers = F.struct(a.start.alias("start"), F.greatest(a["at"], s.end).alias("at"), a.end.alias("end"), a.text.alias("text"),
                          F.greatest(a.covered, s.end).alias("covered"), with_part(a, F.least(s.start, a.end)))
        return F.when(s["rank"] == KINDS.index("entropy"), begins).otherwise(covers)

    zero, none = F.lit(0), F.array().cast("array<struct<start:int,end:int,string:string>>")
    start = F.struct(zero.alias("start"), zero.alias("at"), zero.alias("end"), F.lit("").alias("text"), zero.alias("covered"), none.alias("parts"))
    return F.aggregate(events, start, step, lambda a: F.when(a.end - a["at"] >= WINDOW, F.concat(a.parts, F.array(F.struct(
        a["at"].alias("start"), a.end.alias("end"), F.substring(a.text, a["at"] - a.start + 1, a.end - a["at"]).alias("string"))))).otherwise(a.parts))


def find(documents: DataFrame) -> DataFrame:
    """All columns and ``spans``, in order: base spans, and the random strings before, between and after them."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(_spans(text, _ASSIGNED, "assign", 12, 1), _spans(text, "AKIA[A-Z0-9]+", "access", 18),
                    _spans(text, "[0-9a-f]{16,}", "hex"))
    found = documents.withColumn("_base", F.sort_array(base)).withColumn("_long", _spans(text, _CANDIDATE, "entropy"))
    strings = F.zip_with("_long", F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0)), lambda span, x: F.struct(span.alias("span"), x.alias("string")))
    found = found.withColumn("_parts", F.when(F.size("_long") > 0, _uncovered(strings, F.col("_base"))))
    limited = F.transform("_parts", lambda p: F.struct(p.start.alias("start"), p.end.alias("end"), F.regexp_replace(p.string, _UUID, "-").alias("string")))
    limited = F.transform(limited, lambda p: F.struct(p.start.alias("start"), p.end.alias("end"), p.string.alias("string"), _limit(p.string).alias("limit")))
    random = F.transform(F.filter(limited, lambda p: _random(p.string, p.limit)), lambda p: F.struct(
        p.start.alias("start"), F.lit(KINDS.index("entropy")).alias("rank"), F.lit("entropy").alias("kind"), p.end.alias("end")))
    spans = F.when(F.size("_parts") > 0, F.sort_array(F.concat("_base", random))).otherwise(F.col("_base"))
    return found.withColumn("spans", spans).drop("_base", "_long", "_parts")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span; spans that overlap become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda a, s: F.when(s.start < a.at, F.struct(F.greatest(a.at, s.end).alias("at"), a.out.alias("out"))).otherwise(
        F.struct(s.end.alias("at"), F.concat(a.out, F.substring(text, a.at + 1, s.start - a.at), F.lit(mark)).alias("out")))
    redacted = F.aggregate(spans, start, step, lambda a: F.concat(a.out, F.substring(text, a.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """All rows, with secrets replaced by a mark and ``n_chars``, if there, counted anew for changed texts."""
    found = find(documents.select(F.struct("*").alias("row"), F.col("text")))
    text = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length(text).cast(kind)).otherwise(F.col("row.n_chars"))
    return found.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns))
