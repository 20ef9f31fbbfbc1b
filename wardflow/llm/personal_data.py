"""Personal data and secrets in texts: patterns propose spans, checksums confirm them, nearby words score them.

E-mail addresses, IP addresses, card and phone numbers are certain once their form and checksum hold. Account
numbers need a checksum, and keys and passwords need a word beside them that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices
from wardflow.llm.tables import read_corpus_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
BASE_KINDS = KINDS[:4]
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40

_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_HERE, EMAIL_NEXT = re.compile(_EMAIL), re.compile(rf"(?<!{_LOCAL}){_EMAIL}")
#: Matches begin where a run of digits begins: a later start in a run fails where the first one does.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_LENGTH = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
SECRET = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{16,128}(?![A-Za-z0-9])")

#: Words within CONTEXT_CHARS before a span that raise or lower the score of its kind.
CONTEXT = {
    "iban": {"iban": 0.3, "account": 0.2, "konto": 0.2, "compte": 0.2, "cuenta": 0.2},
    "secret": {"password": 0.4, "passwd": 0.4, "secret": 0.4, "token": 0.4, "api_key": 0.4, "apikey": 0.4, "commit": -0.4, "sha256": -0.4, "checksum": -0.4},
}
#: Scores before context: a confirmed account number stands alone, a random-looking word does not.
START_SCORE = {"iban": 0.5, "secret": 0.2}


@dataclass(frozen=True)
class Span:
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float = 1.0


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number hold."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    at = 0
    while m := (EMAIL_HERE.match(text, at) if at else None) or EMAIL_NEXT.search(text, at):
        yield Span("email", m.start(), m.end())
        at = m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each account number whose check digits hold; words after it are not part of it."""
    at = 0
    while m := IBAN.search(text, at):
        at = m.start() + 1
        places = [i for i in range(*m.span()) if text[i] != " "][: IBAN_LENGTH.get(m[0][:2])]
        end = places[-1] + 1
        whole = len(places) == IBAN_LENGTH.get(m[0][:2], len(places)) and not re.match("[A-Za-z0-9]", text[end : end + 1])
        if whole and mod97("".join(text[i] for i in places)):
            yield m.start(), end
            at = end


def _in_context(kind: str, text: str, start: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start].lower()
    return START_SCORE[kind] + sum(weight for word, weight in CONTEXT[kind].items() if word in near)


def find_spans(text: str) -> list[Span]:
    """All confirmed spans of a text by start, then by kind; spans of different kinds may overlap."""
    found: list[Span] = list(_emails(text)) if "@" in text else []
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-9:]) <= 255 for x in m[0].split(".")):
            found.append(Span("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(Span("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(Span("phone", m.start(), m.end()))
    for start, end in _accounts(text):
        if (score := _in_context("iban", text, start)) >= LEAST_SCORE:
            found.append(Span("iban", start, end, min(score, 1.0)))
    for m in SECRET.finditer(text):
        # A key mixes digits and letters; words and plain numbers don't.
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and (score := _in_context("secret", text, m.start())) >= LEAST_SCORE:
            found.append(Span("secret", m.start(), m.end(), min(score, 1.0)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def with_personal_data(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of every row with ``found``, the spans of its whole text. Null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            found = [[vars(s) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, found {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place of personal data in every document."""
    found = with_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
