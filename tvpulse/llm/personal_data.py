"""Finds and removes personal data, and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. A term in the same document may reveal them as well: a name that occurs
with one address only. How strongly is counted over the whole corpus. With n
documents, n(e) holding an entity e, n(t) a term t and n(t, e) both, a term discloses

    log2(n * n(t, e) / (n(t) * n(e))) / log2(n / n(e))

of the entity's information. Terms above ``DISCLOSURE`` that occur with the entity
in at least ``SUPPORT`` different texts are spans of kind ``term``. Copies are one
text, so copying a document marks nothing.

Null text is empty. Positions are code points, ends exclusive. Rows with equal
``doc_id`` and text get equal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import broadcast_if_small, let, settle, with_text

DISCLOSURE = 0.9
SUPPORT = 3
MAX_BROADCAST = 100_000

KINDS = ["email", "ip", "card", "phone", "term"]

# Each pattern tries a run of characters only from its start (or where the last
# match ended), so a long run that fails is read once and not once per character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_TERM = r"\p{L}{2,}"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _luhn(number: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(places, F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _luhn(F.left(_digits(m), F.lit(19))),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def spans_of(text: Column, pattern: Column, kind: str) -> Column:
    """All matches as (start, order, end, kind, value), from the text between them."""
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def place(matches: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            value = F.get(matches, i)
            start = state["at"] + F.length(F.get(state["between"], i))
            end = start + F.length(value)
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))
            return F.struct(end.alias("at"), state["between"].alias("between"), F.concat(state["spans"], F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), F.split(text, pattern, -1).alias("between"), empty.alias("spans"))
        found = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, step, lambda state: state["spans"])
        return F.when(F.size(matches) > 0, found).otherwise(empty)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def base_spans(text: Column) -> Column:
    valid = lambda kind: lambda span: VALID[kind](span["value"])
    found = [F.filter(spans_of(text, F.lit(PATTERNS[kind]), kind), valid(kind)) for kind in PATTERNS]
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike("[@0-9]"), F.sort_array(F.concat(*found))).otherwise(none)


def terms_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _outside(text: Column, spans: Column) -> Column:
    """The text between the spans."""

    def between(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, i)["start"], F.length(text))
        return F.substr(text, start + 1, F.greatest(end - start, F.lit(0)))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), " ")


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Terms of the corpus that disclose some entity."""
    n = found.count()
    texts = found.where(F.size("entities") > 0).groupBy("text_hash").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    texts = settle(texts, "personal-data")
    holding = texts.select("copies", F.explode("entities").alias("entity")).groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count("*").alias("texts"))
    holding = holding.where((F.col("texts") >= SUPPORT) & (F.col("with_entity") < n)).drop("texts")
    entities = texts.select("text_hash", F.explode("entities").alias("entity")).join(holding, "entity")
    entities = entities.groupBy("text_hash").agg(F.collect_list(F.struct("entity", "with_entity")).alias("known"))  # at most the entities of one text
    with_term = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")).where(F.col("with_term") >= SUPPORT)
    held = texts.drop("entities").join(entities, "text_hash").select("copies", "known", F.explode("terms").alias("term")).join(with_term, "term")
    # Even a term that occurs in every document of the entity discloses too little when it is this common.
    rare = lambda e: F.col("with_term") <= n * F.pow(e["with_entity"] / n, F.lit(DISCLOSURE)) * (1 + 1e-9)
    pairs = held.select("copies", "term", "with_term", F.inline(F.filter("known", rare)))
    both = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
    told = F.log2(n * F.col("both") / (F.col("with_term") * F.col("with_entity"))) / F.log2(n / F.col("with_entity"))
    return both.where((F.col("texts") >= SUPPORT) & (told >= DISCLOSURE)).select("term").distinct()


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and all ``spans`` of every document, in order."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    text = F.col("text")
    spotted = docs.withColumn("spans", F.explode(F.array(base_spans(text))))  # evaluated once
    entities = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    terms = F.when(F.size("spans") > 0, terms_of(_outside(text, F.col("spans"))))
    found = settle(spotted.select("doc_id", "text_hash", "spans", entities.alias("entities"), terms.alias("terms")), "personal-data")
    revealing = settle(revealing_terms(found, docs), "personal-data")
    words = docs.select("doc_id", "text_hash", F.explode(terms_of(text)).alias("term"))
    small = revealing.count() <= MAX_BROADCAST
    marked = words.join(F.broadcast(revealing) if small else revealing, "term").groupBy("doc_id", "text_hash").agg(F.collect_set("term").alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = docs.join(settle(marked, "personal-data"), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    more = more.select("doc_id", "text_hash", spans_of(text, pattern, "term").alias("more"))
    apart = F.filter("more", lambda t: ~F.exists("spans", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", apart)))
    return found.drop("entities", "terms").join(more, ["doc_id", "text_hash"], "left").select("doc_id", "text_hash", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; ``n_chars`` follows the text."""
    marks = find_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    marks = settle(marks.select(F.struct("doc_id", "text_hash", "spans").alias("mark")), "personal-data")
    marks = broadcast_if_small(marks, F.lit(60) + 80 * F.size("mark.spans") + F.octet_length(F.array_join("mark.spans.value", "")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of the documents can clash
    text = F.col("doc.text")
    same = F.col("doc.doc_id").eqNullSafe(F.col("mark.doc_id")) & (F.xxhash64(text) == F.col("mark.text_hash"))

    def step(state: Column, span: Column) -> Column:
        skipped = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], skipped, tag)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    found = F.col("mark.spans").isNotNull()
    clean = F.aggregate("mark.spans", begin, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
    return with_text(rows.join(marks, same, "left"), docs, F.when(found, clean).otherwise(text), found)
