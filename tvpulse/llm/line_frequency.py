"""Quality rules: text statistics and lines that a host repeats across its documents.

Headers, footers and notices come back in many documents of one host. Each
line is normalised and hashed, and the operator counts in how many different
documents of the host it stands. Lines above the limit are boilerplate: they are
removed, and a document left with little else is rejected.

Copies of one document must not make their own text look like boilerplate, so
documents with equal text count once. Texts that differ at all count each: pages
of one template differ in a line or two, and they are the ones to reject.

Null text counts as text without words. Rows with equal ``doc_id``, host and
text get equal verdicts. Null hosts form one host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import broadcast_if_small, let, settle, total, with_text, words

LINE_LIMIT = 100  #: different documents of one host that may share a line
DEPLETED_SHARE = 0.8  #: share of boilerplate characters above which a document is rejected
MIN_WORDS = 10
WINDOW = 5
_SALTS = 16


def repeated_words(tokens: Column) -> Column:
    """Words inside runs of five words that occur twice or more in the text."""
    count = F.size(tokens)

    def covered(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def twins(pairs: Column) -> Column:
            def twin(pair: Column, at: Column) -> Column:
                same = (F.get(pairs, at - 1)["run"] == pair["run"]) | (F.get(pairs, at + 1)["run"] == pair["run"])
                return F.when(same, pair["at"])

            return F.sort_array(F.array_compact(F.transform(pairs, twin)))

        def spans(starts: Column) -> Column:
            return total(F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))))

        return let(let(ranked, twins), spans)

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), count - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def repeats(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(covered(runs))

    found = let(let(F.transform(tokens, lambda w: F.xxhash64(w)), runs_of), repeats)
    return F.when(count > WINDOW, found).otherwise(F.lit(0).cast("long"))


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row: identity, word and symbol counts, and hashed lines with their lengths."""
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select(
        F.col("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("body"),
        words(text).alias("tokens"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("rows"),
    )
    body = F.col("body")
    line = lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))
    return source.select(
        "doc_id",
        "host",
        "text_hash",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("rows") - F.size(F.array_distinct("rows"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        F.transform("rows", line).alias("lines"),
    )


def boilerplate_lines(stats: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """Lines (host, line) that stand in more than ``limit`` different documents of a host."""
    return (
        stats.select("host", "text_hash", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("text_hash").alias("documents"))
        .where(F.col("documents") > limit)
        .select("host", "line")
    )


def judge(docs: DataFrame, limit: int = LINE_LIMIT, depleted: float = DEPLETED_SHARE) -> DataFrame:
    """One row per document with its statistics, ``common_lines``, ``base_failed`` and ``kept``."""
    stats = settle(text_statistics(docs).withColumn("row", F.monotonically_increasing_id()), "line-frequency")
    common = boilerplate_lines(stats, limit).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    hits = (
        stats.select("row", "host", (F.col("row") % _SALTS).cast("int").alias("salt"), F.inline("lines"))
        .join(common, ["host", "line", "salt"])
        .groupBy("row")
        .agg(F.sum("chars").alias("common_chars"), F.collect_set("line").alias("common_lines"))  # at most the lines of one document
    )
    words_, repeats = F.col("n_words"), F.col("n_repeat_words")
    failed = (words_ < MIN_WORDS) | (100 * repeats > 20 * words_)
    share = F.coalesce("common_chars", F.lit(0)) / F.greatest(total(F.col("lines.chars")), F.lit(1))
    return (
        stats.join(hits, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("common_share", share)
        .withColumn("kept", ~failed & (F.col("common_share") <= depleted))
        .drop("lines", "row", "common_chars")
    )


def keep_good(docs: DataFrame, limit: int = LINE_LIMIT, depleted: float = DEPLETED_SHARE) -> DataFrame:
    """The documents that pass, without their boilerplate lines; ``n_chars`` follows the text.

    Only documents to reject or to change have marks. While these are few, each text is
    cleaned where it is read instead of being shuffled.
    """
    marks = judge(docs, limit, depleted).where(~F.col("kept") | F.col("common_lines").isNotNull())
    marks = marks.dropDuplicates(["doc_id", "text_hash", "host"]).select(F.struct("doc_id", "text_hash", "host", "kept", "common_lines").alias("mark"))
    marks = settle(marks, "line-frequency")
    marks = broadcast_if_small(marks, F.lit(100) + F.octet_length("mark.host") + 8 * F.coalesce(F.array_size("mark.common_lines"), F.lit(0)))

    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of the documents can clash
    text, lines = F.col("doc.text"), F.col("mark.common_lines")
    same = (
        F.col("doc.doc_id").eqNullSafe(F.col("mark.doc_id"))
        & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("mark.text_hash"))
        & (F.coalesce(F.col("doc.source").cast("string"), F.lit("")) == F.col("mark.host"))
    )
    own = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(lines, line_hash(line)))
    text_now = F.when(lines.isNull(), text).otherwise(F.array_join(own, "\n"))
    kept = rows.join(marks, same, "left").where(F.coalesce("mark.kept", F.lit(True)))
    return with_text(kept, docs, text_now, lines.isNotNull())
