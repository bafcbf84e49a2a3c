"""Replace personal data by surrogates that keep a text natural.

A keyed hash gives each detected value a replacement of its own type, in the
same format; names also keep gender and script. The same value has the same
surrogate throughout the corpus, so mentions still refer to one person. The
distinct values are checked against each other: where two would share a
surrogate, or one would be another's real value, the later draws again.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.operators.graph import cut_lineage

#: Forms of address by the gender they tell, with the abbreviation's point where it has one.
TITLES = {"female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа", "male": "Mr|Herr|Monsieur|Señor|Sr|Г-н|Господин"}
#: A capitalised word, without an English possessive ending.
NAME = r"[^\W\d_a-zа-яß-öø-ÿ](?:\w|['’-](?=\w)(?!s\b))+"
CAPITALISED = re.compile(rf"(?<!\w){NAME}")
WORD_PART = re.compile(r"\w+")
#: A phone number shows itself by a country code, an area code in brackets or after a 0, or groups of 3, 3 and 4 digits.
#: Grouped amounts, decimals and other long numbers have none of these.
PHONE = (
    r"(?<![\w+])(?<!\d[.,])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?|\d{1,4}[ .-])|\(\d{2,4}\)[ .-]?|0\d{1,3}[ .-])\d{3,4}[ .-]?\d{3,4}(?![.,]?\w)"
    r"|(?<![\w+])(?<!\d[.,])\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}(?![.,]?\w)"
    r"|(?<!\w)\+\d{8,15}(?!\w)"
)
#: One that ends in groups of two digits, with one separator throughout: after a country code, or nine or ten digits from a 0.
PAIRED_PHONE = (
    r"(?<![\w+])(?<!\d\d[ .-])(?:(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(0\)[ .-]?)?[1-9]\d{0,2}|(?=0(?:[ .-]?\d){8,9}(?!\d))0[1-9]\d{0,2})"
    r"(?P<pair>[ .-])\d{2,3}(?:(?P=pair)\d\d){2,3}(?!\w|(?P=pair)\d\d(?!\w))"
)
#: What is personal data, by type. Of overlapping finds the first type counts.
PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
    "card": re.compile(r"(?<![\w+])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}[ -]?\d{6}[ -]?\d{5}|\d{14,19})(?!\w)"),
    "social": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "phone": re.compile(f"{PHONE}|{PAIRED_PHONE}"),
    **{gender: re.compile(rf"\b(?:{titles})\.? ({NAME})(?: ({NAME}))?") for gender, titles in TITLES.items()},
}
#: A text without any of this holds no personal data; read by Spark.
HINT = "[0-9@]|" + "|".join(TITLES.values())

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("latin", "male"): ["Adam", "Daniel", "Felix", "Jonas", "Lukas", "Martin", "Oscar", "Simon"],
    ("cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"],
}
SYLLABLES = {
    "latin": ["ba", "del", "fen", "gar", "hol", "kin", "lem", "mar", "nor", "pel", "ros", "san", "tor", "vel", "win", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зор", "кал", "лев", "мир", "нов", "пол", "рад", "сев", "тар", "фед", "хол", "чер"],
}


def find_private(text: str) -> list[tuple[str, int, int]]:
    """(type, start, end) of personal data, without overlaps. Names are split into given name and surname.

    A card number has 16 digits, or another length and a valid check digit;
    numbers typed wrong are personal too.
    """
    found: list[tuple[int, int, list[tuple[str, int, int]]]] = []
    for kind, pattern in PATTERNS.items():
        found = merged(found, [(*match.span(), parts) for match in pattern.finditer(text) if (parts := parts_of(kind, match))])
    return with_mentions(text, [part for _, _, parts in found for part in parts])


def parts_of(kind: str, match: re.Match) -> list[tuple[str, int, int]]:
    """What a match is to be replaced: nothing, the whole, or the names after a form of address."""
    if kind == "card" and len(digits := re.sub(r"\D", "", match[0])) != 16 and not passes_luhn(digits):
        return []
    if kind not in TITLES:
        return [(kind, *match.span())]
    if match[2]:
        return [(f"{kind} given name", *match.span(1)), (f"{kind} surname", *match.span(2))]
    return [(f"{kind} surname", *match.span(1))]


def merged(first: list[tuple], more: list[tuple]) -> list[tuple]:
    """Two lists of (start, end, ...) in ascending order as one, without what overlaps the first, in one pass."""
    found, i = [], 0
    for span in more:
        while i < len(first) and first[i][1] <= span[0]:
            found.append(first[i])
            i += 1
        if i == len(first) or span[1] <= first[i][0]:
            found.append(span)
    return found + first[i:]


def with_mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The finds, and every mention of their names without a form of address.

    A mention is of the person last addressed by that name, or else of the
    first who is later.
    """
    people: dict[str, str] = {}
    for kind, start, end in found:
        if kind.endswith("name"):
            people.setdefault(text[start:end], kind)
    if not people:
        return found
    every, at = [], 0
    for kind, start, end in [*found, ("", len(text), len(text))]:
        for word in CAPITALISED.finditer(text, at, start):
            parts = [word.span()] if word[0] in people else [p.span() for p in WORD_PART.finditer(text, *word.span())]
            every += [(people[text[a:b]], a, b) for a, b in parts if text[a:b] in people]
        if kind:
            every.append((kind, start, end))
        if kind.endswith("name"):
            people[text[start:end]] = kind
        at = end
    return every


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def surrogate(kind: str, value: str, key: bytes, draw: int) -> str:
    """The replacement of a value at its ``draw``-th attempt."""
    number = int.from_bytes(blake2b(f"{kind}\n{value}\n{draw}".encode(), key=key, digest_size=64).digest())

    def pick(options: str | list[str]) -> str:
        nonlocal number
        number, at = divmod(number, len(options))
        return options[at]

    def alike(text: str) -> str:
        kinds = ((str.isdigit, string.digits), (str.isupper, string.ascii_uppercase), (str.isalpha, string.ascii_lowercase))
        return "".join(next((pick(options) for test, options in kinds if test(c)), c) for c in text)

    if kind.endswith("name"):
        gender, part = kind.split(" ", 1)
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        if part == "given name" and not draw:
            return pick(GIVEN_NAMES[script, gender])
        ending = "а" if script == "cyrillic" and gender == "female" and value.endswith("а") else ""
        return "".join(pick(SYLLABLES[script]) for _ in range(3 + draw // 4)).capitalize() + ending
    if kind == "email":
        return f"{alike(value.partition('@')[0])}@{alike(value.partition('@')[2].partition('.')[0])}.example.com"
    if kind == "ip":
        return ".".join(str(1 + int(pick([str(i) for i in range(254)]))) for _ in range(4))
    if kind == "iban":
        return value[:2] + alike(value[2:])
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        return country + alike(value[len(country) :])
    if kind == "card":
        drawn = alike(value)
        last = next(i for i in string.digits if passes_luhn(re.sub(r"\D", "", drawn[:-1] + i)))
        return drawn[:-1] + (last if passes_luhn(re.sub(r"\D", "", value)) else str((int(last) + 1) % 10))
    return alike(value)


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value); no two values of a name part or other type share a surrogate."""

    def draw_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["kind"], batch["value"], batch["draw"], strict=True)
            yield batch.assign(surrogate=[surrogate(k, v, key, n) for k, v, n in rows])

    def drawn(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.select("kind", "value", "draw").mapInPandas(draw_all, "kind string, value string, draw int, surrogate string"))

    real = values.select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    state = drawn(values.withColumn("draw", F.lit(0)))
    while True:
        first = state.groupBy("surrogate").agg(F.min(F.struct("draw", "kind", "value")).alias("first"))
        checked = state.join(first, "surrogate").join(real, "surrogate", "left")
        wins = F.col("real").isNull() & (F.struct("draw", "kind", "value") == F.col("first"))
        checked = cut_lineage(checked.withColumn("settled", wins))
        if checked.where("not settled").isEmpty():
            return state.select("kind", "value", "surrogate")
        again = drawn(checked.where("not settled").withColumn("draw", F.col("draw") + 1))
        state = checked.where("settled").select(*state.columns).unionByName(again)


def find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row_key, start, end, kind, value) for the personal data of each text."""
    for batch in batches:
        rows = []
        for row_key, text in zip(batch.column("row_key").to_pylist(), batch.column("text"), strict=True):
            text = text.as_py()
            rows += [(row_key, start, end, kind, text[start:end]) for kind, start, end in find_private(text)]
        names = ["row_key", "start", "end", "kind", "value"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, row, strict=True)) for row in rows],
            pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()], strict=True))),
        )


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents with surrogates in their texts, and ``n_replaced``.

    Null and empty texts stay as they are. Texts that can't hold personal data
    pass through; only the others meet their surrogates in a join. An input
    column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    suspect = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    suspects = docs.where(suspect).withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = suspects.select("row_key", "text").mapInArrow(find_all, "row_key long, start int, end int, kind string, value string")
    spans = cut_lineage(spans)
    given = assign_surrogates(spans.select("kind", "value").distinct(), key)
    by_row = spans.join(given, ["kind", "value"]).groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "surrogate"))).alias("spans"))

    changed = suspects.join(by_row, "row_key", "left").withColumn("n_replaced", F.coalesce(F.size("spans"), F.lit(0)))
    columns = [*docs.columns, "n_replaced"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [replaced(text.as_py(), spans.as_py() or []) for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], names=columns)

    schema = docs.withColumn("n_replaced", F.lit(0)).schema
    return docs.where(~suspect).withColumn("n_replaced", F.lit(0)).unionByName(changed.select(*columns, "spans").mapInArrow(rewrite, schema))


def replaced(text: str, spans: list[dict]) -> str:
    """The text with each span's surrogate in its place."""
    pieces, at = [], 0
    for span in spans:
        pieces += [text[at : span["start"]], span["surrogate"]]
        at = span["end"]
    return "".join([*pieces, text[at:]])


def private_documents(spark: SparkSession, data_dir: str, key: bytes = b"railgrid surrogates") -> DataFrame:
    """All documents with their personal data replaced. Give a secret key of your own to publish the result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_private(docs, key)
