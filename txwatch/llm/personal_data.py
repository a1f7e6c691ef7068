"""Personal data by fixed forms, and by the contexts in which such data stand.

Fixed forms find e-mail and IP addresses, card and phone numbers. The words around these finds become lexical patterns
("call me at _"), and all that looks like an identifier and stands in a pattern becomes an instance. Patterns and
instances lend each other confidence over the corpus, round by round (in the manner of Riloff and Jones, 1999). An
identifier of unknown form is reported where a pattern of high confidence stands around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.session import materialize

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_INSTANCES = 5  # different known identifiers that a pattern must have
CONFIDENCE = 0.8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HANDLE = re.compile(r"[^\s@]*@[^\s@]+")
_NUMBER = re.compile(r"[0-9+(][0-9 ().+-]*")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        name = text[last:at]
        start = last + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all finds, the kind as its place in ``KINDS``; sorted, in code points."""
    found = [(0, start, end) for start, end in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def identifiers(text: str) -> Iterator[tuple[int, int]]:
    """Ranges that may be identifiers of any form: words with an ``@``, and numbers of seven digits or more."""
    if "@" in text:
        yield from (m.span() for m in _HANDLE.finditer(text))
    for m in _NUMBER.finditer(text):
        value = m[0].rstrip(" ().+-")
        if len(_NOT_DIGIT.sub("", value)) >= 7:
            yield m.start(), m.start() + len(value)


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a range: the two words before it, and the words on both sides."""
    before, after = text[max(0, start - 60) : start].lower().split()[-2:], text[end : end + 60].lower().split()[:1]
    return [f"{before[0]} {before[1]} _", *(f"{before[1]} _ {word}" for word in after)] if len(before) == 2 else []


def _value(text: str) -> str:
    return text.lower() if "@" in text else "".join(re.findall(r"[0-9]+", text))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its finds, and as mentions these and all other possible identifiers with their patterns."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    mention = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        bases, mentions = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = fixed_forms(text)
            taken = sorted((start, end) for _, start, end in base)
            others, i = [], 0
            for start, end in sorted(identifiers(text)):
                while i < len(taken) and taken[i][1] <= start:
                    i += 1
                if i == len(taken) or taken[i][0] >= end:
                    others.append((None, start, end))
            bases.append([dict(zip(("kind", "start", "end"), x)) for x in base])
            mentions.append([{"kind": k, "start": a, "end": b, "value": _value(text[a:b]), "patterns": contexts(text, a, b)} for k, a, b in [*base, *others]])
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(bases, pa.list_(span)), pa.array(mentions, pa.list_(mention))], ["row", "doc_id", "base", "mentions"])


def confident_patterns(mentions: DataFrame) -> DataFrame:
    """``(pattern, handle, kind)`` of patterns whose instances are nearly all of one kind.

    ``mentions`` has ``value``, ``pattern``, ``handle`` (whether the value has an ``@``) and ``kind``, null where unknown. Known values have a
    confidence of 1 in their kind. In each round a pattern's confidence is the mean of its different
    values', and an unknown value takes the best of its patterns'. Copies of a document change nothing.
    """
    edges = materialize(mentions.groupBy("pattern", "handle", "value").agg(F.max("kind").alias("kind")))
    known = edges.where("kind is not null").select("value", "handle", "kind").distinct().withColumn("confidence", F.lit(1.0))
    sizes = edges.groupBy("pattern", "handle").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= LEAST_INSTANCES)
    scores, patterns = known, None
    for _ in range(ROUNDS):
        weighed = edges.drop("kind").join(scores, ["value", "handle"]).groupBy("pattern", "handle", "kind").agg(F.sum("confidence").alias("sum"))
        patterns = weighed.where(F.col("sum") >= LEAST_INSTANCES).join(sizes, ["pattern", "handle"]).withColumn("confidence", F.col("sum") / F.col("size"))
        patterns = materialize(patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern", "handle", "kind", "confidence"))
        learned = edges.where("kind is null").drop("kind").join(patterns, ["pattern", "handle"]).groupBy("value", "handle", "kind").agg(F.max("confidence").alias("confidence"))
        scores = known.union(learned.join(known, ["value", "handle", "kind"], "left_anti").select(known.columns))
    return patterns.select("pattern", "handle", "kind")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every whole ``text``: ``doc_id``, ``base`` and ``learned``, lists of ``(kind, start, end)``.

    ``kind`` is a place in ``KINDS``; offsets count code points, and ``end`` is exclusive. ``base`` has the finds of fixed form,
    ``learned`` those that only their context gives away; they never overlap. There is one row per input row.
    Null and empty texts have none. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:int,start:long,end:long>>"
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = materialize(rows.mapInArrow(_find, f"row long, doc_id {kind}, base {span}, mentions array<struct<kind:int,start:long,end:long,value:string,patterns:array<string>>>"))
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.kind", "m.start", "m.end", "m.value", F.explode("m.patterns").alias("pattern"))
    mentions = mentions.withColumn("handle", F.col("value").contains("@"))
    patterns = confident_patterns(mentions).withColumnRenamed("kind", "learned_kind")
    learned = mentions.where("kind is null").join(patterns, ["pattern", "handle"]).groupBy("row", "start", "end").agg(F.min("learned_kind").alias("kind"))
    learned = learned.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    return found.select("row", "doc_id", "base").join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", F.array().cast(span)).alias("learned"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the finds of fixed form, and all finds as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def counted(kind):
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    counts = [counted(i).alias(f"n_{name}") for i, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.sort_array(F.concat("base", "learned"))).alias("spans"))
