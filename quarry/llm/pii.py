"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

The kinds ``email``, ``ip``, ``card`` and ``phone`` are certain once their form
and checks hold.  ``iban`` needs its mod-97 check.  ``local_phone`` and
``tax_id`` have too plain a form to count alone: they need a word such as
"call" or "ssn" close before them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "tax_id")
#: Kinds that need no context.
BASE_KINDS = KINDS[:4]
#: Spans with a lower score are dropped.
LEAST_SCORE = 0.5
#: Characters before a span in which its cue words count.
CONTEXT = 40

# Words that make a kind likelier when they stand before it.
CUES = {
    "email": r"e-?mail|write to|contact",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel|fax|mobile",
    "iban": r"iban|account|bank|transfer",
    "local_phone": r"phone|call|\btel\b|fax|mobile|telefon|teléfono|téléphone",
    "tax_id": r"\bssn\b|social security|tax id",
}
_CUES = {kind: re.compile(words, re.I) for kind, words in CUES.items()}

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Characters of an account number by country, without spaces.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_TAX_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the check of ISO 13616."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    while m := _IBAN.search(text, at):
        start, end = m.span()
        # What follows an account number may look like a part of it.
        places = [i for i in range(start, end) if text[i] != " "]
        end = places[:IBAN_LENGTHS.get(text[start:start + 2])][-1] + 1
        if not text[end:end + 1].isalnum() and mod97(text[start:end]):
            found.append((start, end))
            at = end
        else:
            at = start + 1
    return found


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Spans ``(start, end, kind, score)`` of personal data, by start, then by kind."""
    found = [(a, b, "email", 0.9) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            found.append((*m.span(), "ip", 0.7))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card", 0.8))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone", 0.8))
    found += [(a, b, "iban", 0.8) for a, b in _ibans(text)]
    found += [(*m.span(), "local_phone", 0.3) for m in _LOCAL_PHONE.finditer(text)]
    found += [(*m.span(), "tax_id", 0.3) for m in _TAX_ID.finditer(text)]
    weighed = []
    for start, end, kind, score in found:
        if _CUES[kind].search(text, max(0, start - CONTEXT), start):
            score = min(1.0, score + 0.3)
        if score >= LEAST_SCORE:
            weighed.append((start, end, kind, score))
    return sorted(weighed, key=lambda s: (s[0], KINDS.index(s[2])))


def pii_spans(text: Column) -> Column:
    """Spans of a text column as an array of ``(start, end, kind, score)``.

    Offsets count code points and the end is exclusive.  Whole texts are read;
    a null or empty text has no spans.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<start:long,end:long,kind:string,score:double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind", "score"), s)) for s in find_spans(t.as_py() or "")]
                         for t in texts], kind)

    return find(text)


def redact_text(text: str) -> str:
    """Replace each span by its kind in square brackets; of spans that overlap, the first stays."""
    out, at = [], 0
    for start, end, kind, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def documents_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document.

    ``base_sha256`` is the digest of the email, ip, card and phone spans,
    written ``kind:start:end`` and joined by commas; ``spans`` lists all spans so.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", pii_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text; all rows and columns stay, and ``n_chars`` follows the new text."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact_text(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", redact("text")).withColumn("n_chars", F.length("text").cast("long"))
