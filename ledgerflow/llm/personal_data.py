"""Finding personal data, also where it is disguised.

Email addresses, IP addresses, payment cards and phone numbers are first found
in the text as it stands.  Texts that hold signs of a disguise are then
normalised by a chain of rewriting steps - look-alike letters, spelled digits,
written-out "at" and "dot" - that carry the source position of every character,
so that what is found in the normalised text maps back to the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType()), T.StructField("plain", T.BooleanType())]))
Span = tuple[str, int, int]

# The lookbehinds and possessive repeats only save retries; what is found is
# the leftmost match of the plain pattern.
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")  # a part may be longer than what int() takes
    return len(digits) < 4 and int(digits or "0") <= 255


def plain_spans(text: str) -> list[Span]:
    """What is found in ``text`` as it stands, by kind, then start.  A match that fails its check is dropped."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Traced:
    """A text in which each character knows its source span."""

    text: str
    starts: list[int]
    ends: list[int]

    def rewrite(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> Traced:
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            put = new(m)
            parts += [self.text[at:m.start()], put]
            starts += self.starts[at:m.start()] + [self.starts[m.start()]] * len(put)
            ends += self.ends[at:m.start()] + [self.ends[m.end() - 1]] * len(put)
            at = m.end()
        return Traced("".join(parts) + self.text[at:], starts + self.starts[at:], ends + self.ends[at:])


# Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKES = str.maketrans(
    "авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαοεικνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abekmhopctyxijsdqwABEKMHOPCTYXIJSaoeiknptuxABEZHIKMNOPTYX")
_LOOK_ALIKES |= {0xFF01 + i: chr(0x21 + i) for i in range(94)}  # full-width forms
_LOOK_ALIKES |= {c: "-" for c in (*range(0x2010, 0x2013), 0x2212)} | {c: " " for c in (0xA0, 0x202F, 0x3000, *range(0x2000, 0x200B))}
_LOOK_ALIKES |= {c: str(unicodedata.digit(chr(c))) for c in range(0x660, 0x2000) if unicodedata.category(chr(c)) == "Nd"}

# Zero to nine in English, German, French and Spanish.
_SPELLED = {w: str(i) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for i, w in enumerate(words.split())}
_WORD = "(?:" + "|".join(sorted(_SPELLED, key=len, reverse=True)) + ")"

# Longer dashes also part sentences, so they are hyphens only beside digits and spaces.
_DASH = re.compile("(?<=[0-9 )])[\u2013-\u2015](?=[0-9 (])")
_HIDDEN = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
_NUMBER_WORD = re.compile(rf"(?i)\b({_WORD})\b(?:[\s,\u2013-\u2015-]+(?={_WORD}\b))?")
_PLUS_WORD = re.compile(rf"(?i)\bplus[\s-]+(?={_WORD}\b|[0-9])")
# Without brackets, "at" and "dot" count only before a top-level domain: those of countries, and generic ones.
_HOST_END = "(?:" + "|".join((
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co "
    "cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn "
    "hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml "
    "mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw "
    "sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg "
    "vi vn vu wf ws ye yt za zm zw com org net edu gov mil int info biz name pro mobi aero coop museum jobs travel asia cat tel app dev online "
    "site website shop store tech xyz cloud club blog live email agency company digital media network systems solutions services academy "
    "berlin london paris wien nyc example test").split()) + r")\b"
_NO_HOST = r"(?!(?:the|an?|this|that|each|every|one|its|his|her|my|our|your|their|any|some)\s)"
# White space before a bracket is matched from its first character only, and a host has at most 127 labels; both keep the time in
# proportion to the text.
_AT = re.compile(rf"(?i)(?<!\s)\s*[\[({{<]\s*(?:at|@|arroba)\s*[\])}}>]\s*|(?<=[\w-])\s+at\s+{_NO_HOST}(?=[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+){{0,126}}\s+dot\s+{_HOST_END})")
_DOT = re.compile(rf"(?i)(?<!\s)\s*[\[({{<]\s*(?:dot|punkt|point|punto|\.)\s*[\])}}>]\s*|(?<=[\w-])\s+dot\s+(?=(?:[\w-]+\s+dot\s+){{0,126}}{_HOST_END})")
_DOT_NUMBER = re.compile(r"(?i)(?:(?<=\b[0-9])|(?<=\b[0-9]{2})|(?<=\b[0-9]{3}))\s+dot\s+(?=[0-9]{1,3}\b)")
# "jane at example.com" is an address, "available at example.com" is a site: these words and endings come before sites.
_BEFORE_SITE = (r"(?:\w+(?:ed|ing|ly|able|ible|tion|tions|ment|ments)|us|me|you|him|them|it|he|she|we|they|this|that|these|those|one|all|more|look|"
                r"looks|visit|see|read|find|found|buy|get|go|sold|bought|seen|read|shown|begin|start|stop|be|is|are|was|were|been|not|now|new|free|"
                r"here|there|only|also|even|and|or|but|out|up|on|off|in|over|back|home|today|online|live|work|works|worked|stay|join|shop|store|site|"
                r"website|web|page|pages|blog|article|articles|post|posts|book|books|list|version|copy|code|data|details|story|news|report|reports|"
                r"team|people|staff|editor|writer|engineer|developer|manager|time|tickets|prices|products|video|videos|everyone|anyone|friends|"
                r"resources|guide|docs|www|http|https)")
_AT_HOST = re.compile(rf"(?i)(?<![\w.%+-])(?!{_BEFORE_SITE}\s)([\w.%+-]++)\s+at\s+(?=(?:[\w-]++\.)+{_HOST_END}(?![/\w-]))")

# Any of these shows that a text may hold a disguise; each step of the normalising that can reveal something has one.
_BETWEEN = r"[\s,().\u2013-\u2015-]"
_SIGNS = (
    re.compile("[" + re.escape("".join(map(chr, sorted(c for c in _LOOK_ALIKES if c != 0xA0)))) + r"\u00ad\u200b-\u200f\u2013-\u2015\u2060\ufeff]"
               r"|[0-9().+-]\s*\u00a0|\u00a0[^\S\u00a0]*[0-9().+-]"),
    re.compile(r"(?i)[\[({<]\s*(?:at|@|arroba|dot|punkt|point|punto|\.)\s*[\])}>]|\sdot\s|\sat\s+[\w-]++\."),
    _PLUS_WORD,
    re.compile(rf"(?i)\b{_WORD}\b{_BETWEEN}*+(?:[0-9]|{_WORD}\b)"),
    re.compile(rf"(?i)[0-9]{_BETWEEN}++{_WORD}\b"),
)


def normalised(text: str) -> Traced:
    traced = Traced(text.translate(_LOOK_ALIKES), list(range(len(text))), list(range(1, len(text) + 1)))
    traced = traced.rewrite(_HIDDEN, lambda m: "").rewrite(_DASH, lambda m: "-").rewrite(_AT, lambda m: "@").rewrite(_DOT, lambda m: ".")
    traced = traced.rewrite(_AT_HOST, lambda m: m[1] + "@")
    return traced.rewrite(_PLUS_WORD, lambda m: "+").rewrite(_NUMBER_WORD, lambda m: _SPELLED[m[1].lower()]).rewrite(_DOT_NUMBER, lambda m: ".")


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """What only the normalised text shows, as spans of ``text`` that lie in no plain span."""
    if text.isascii():
        if not any(sign.search(text) for sign in _SIGNS[1:]):
            return []
    elif not any(sign.search(text) for sign in _SIGNS):
        return []
    traced = normalised(text)
    found = []
    for kind, start, end in plain_spans(traced.text):
        start, end = traced.starts[start], traced.ends[end - 1]
        if not any(s <= start and end <= e for _, s, e in plain):
            found.append((kind, start, end))
    return found


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans by kind, then start; the last value tells whether the text shows it undisguised."""
    plain = plain_spans(text)
    found = [(*s, True) for s in plain] + [(*s, False) for s in disguised_spans(text, plain)]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


@F.arrow_udf(SPANS)
def personal_spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The spans of each text, in code points with the end exclusive; none for null."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
    names = ("kind", "start", "end", "plain")
    for batch in texts:
        yield pa.array([[dict(zip(names, s)) for s in find(text.as_py() or "")] for text in batch], kind)


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``text_col`` replaced by its kind in brackets."""
    @F.arrow_udf("string")
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([None if t is None else _redact(t) for t in batch.to_pylist()], pa.string())

    return docs.withColumn(text_col, redact(text_col))


def _redact(text: str) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what stands undisguised, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", personal_spans("text").alias("found"))
    plain = docs.withColumn("plain", F.filter("found", lambda s: s["plain"]))
    return plain.select("doc_id", *(_count("plain", kind) for kind in KINDS), F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
