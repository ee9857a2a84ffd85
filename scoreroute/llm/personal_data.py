"""Find personal data by expanding anchors.

An Aho-Corasick automaton runs over each text once and reports anchors: at-signs, digits, URL
schemes, and words that announce an account or an address. Small deterministic parsers expand an
anchor to the boundaries of an e-mail address, IP address, card, phone number, account, street
address or credential-bearing URL, and check what they find (Luhn, IBAN check digits, ranges).

``email``, ``ip``, ``card`` and ``phone`` follow fixed patterns, leftmost first and without
overlaps. Where such a pattern runs several numbers together and so fails, the numbers are parsed one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.texts import free_of, slices

KINDS = ("email", "ip", "card", "phone", "account", "address", "url")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match can only begin where its digits do; said so, a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_GROUP = re.compile(r"[0-9]+(?:-[0-9]+)*")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
ACCOUNT = re.compile(r"(?:[Nn]umber|[Nn]o\.?|#)?[ :#]{1,3}([0-9]{6,17})\b")
ADDRESS = re.compile(r"[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|Avenue|Road|Boulevard|Lane)\b")
LOGIN_URL = re.compile(r"://[^\s/:@]+:[^\s/@]+@[^\s/]+")

#: Each anchor with the parser it starts.
ANCHORS = {
    **{"@": "email", "://": "url", "IBAN": "iban", "iban": "iban", "Iban": "iban"},
    **{word: "account" for word in ("account", "Account", "ACCOUNT", "acct", "Acct")},
    **{word: "address" for word in (" Street", " Avenue", " Road", " Boulevard", " Lane")},
    **{digit: "digit" for digit in "0123456789"},
}


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def cards_within(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Cards among the digit groups of a span, as runs of whole groups without overlaps; evenly grouped ones come first."""
    groups = [g.span() for g in DIGIT_GROUP.finditer(text, start, end)]
    digits = [digits_of(text[a:b]) for a, b in groups]
    at = list(accumulate(map(len, digits), initial=0))
    # Luhn sums up to each digit, with every second one doubled: those at even places, or those at odd ones.
    every = [int(d) for d in "".join(digits)]
    sums = [list(accumulate((sum(divmod(2 * d, 10)) if i % 2 == odd else d for i, d in enumerate(every)), initial=0)) for odd in (0, 1)]
    runs = []
    for i in range(len(groups)):
        for j in range(i, len(groups)):
            total = at[j + 1] - at[i]
            if total > 19:
                break
            luhn = sums[at[j + 1] % 2]
            if total >= 13 and (luhn[at[j + 1]] - luhn[at[i]]) % 10 == 0:
                runs.append((len({len(d) for d in digits[i : j + 1]}), j - i, i, j))
    taken, found = set(), []
    for _, _, i, j in sorted(runs):
        if taken.isdisjoint(range(i, j + 1)):
            taken.update(range(i, j + 1))
            found.append((groups[i][0], groups[j][1]))
    return found


def numbers(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """IP addresses, cards and phone numbers; False marks one parsed out of a longer run of digits."""
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.group().split("."))):
            yield "ip", *m.span(), True
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m.group())) <= 15:
            yield "phone", *m.span(), True
            continue
        end, digits = 0, 0
        for group in DIGIT_GROUP.finditer(text, *m.span()):
            digits += len(digits_of(group.group()))
            if digits > 15:
                break
            end = group.end() if digits >= 9 else end
        if end:
            yield "phone", m.start(), end, False
    for m in CARD.finditer(text):
        if is_card(m.group()):
            yield "card", *m.span(), True
            continue
        for start, end in cards_within(text, *m.span()):
            yield "card", start, end, False


class Finder:
    """The automaton and its parsers; :meth:`spans` gives a text's ``(kind, start, end, base)``."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for word, parser in ANCHORS.items():
            self.anchors.add_word(word, (parser, len(word)))
        self.anchors.make_automaton()

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        found, free, digits = set(), 0, False
        for last, (parser, length) in self.anchors.iter(text or ""):
            start = last + 1 - length
            if parser == "digit":
                digits = True
            elif parser == "email":
                host, name = EMAIL_HOST.match(text, start), start
                while name > free and text[name - 1] in EMAIL_NAME:
                    name -= 1
                if host and name < start:
                    found.add(("email", name, host.end(), True))
                    free = host.end()
            elif parser == "url":
                if login := LOGIN_URL.match(text, start):
                    found.add(("url", start, login.end(), False))
            elif parser == "iban":
                if (m := IBAN.search(text, last + 1, last + 60)) and passes_iban(m.group()):
                    found.add(("account", *m.span(), False))
            elif parser == "account":
                if m := ACCOUNT.match(text, last + 2, last + 40) or ACCOUNT.match(text, last + 1, last + 40):
                    found.add(("account", *m.span(1), False))
            elif parser == "address":
                for m in ADDRESS.finditer(text, max(0, start - 60), last + 2):
                    found.add(("address", *m.span(), False))
        found.update(numbers(text) if digits else ())
        return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """``docs`` with ``out_col``: spans ``kind, start, end, base`` in code points, end exclusive.

    Spans come by kind in the order of ``KINDS``, then by start. ``base`` is True where a fixed pattern
    matched in full. A null or empty text has no spans. An ``out_col`` in ``docs`` is replaced.
    """
    docs = free_of(docs, out_col)
    names = [*docs.columns, out_col]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            for a, b, _, _ in slices(batch.column(text_col)):
                part = batch.slice(a, b - a)
                spans = [[dict(zip(("kind", "start", "end", "base"), s)) for s in finder.spans(t)] for t in part.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind)], names)

    return docs.mapInArrow(find, f"{docs.schema.toDDL()}, {out_col} {SPAN_TYPE}".lstrip(", "))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed pattern, their digest, and every span found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found, base = find_personal_data(docs), F.filter("personal_data", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("personal_data")).alias("spans"))
