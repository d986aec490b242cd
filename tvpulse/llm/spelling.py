"""Groups spelling variants: rare words one edit away from a far more frequent word.

Words are compared by asymmetric q-chunks. Of two words one edit apart, the longer
one (either, at equal length) contributes two disjoint chunks, its halves, and the
other one the grams at the places where such a half can stand. A single edit
leaves one half whole and moves it by one place at most, so equal keys find
every such pair, and Spark's edit distance confirms it.

Chunks that very many words share are dealt over several join keys, so no task
meets all of them. Words of different case or script are different, except that
A-Z count as a-z. Null texts have no words; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import ascii_lower, settle

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10  #: how many times more frequent the accepted form must be
CHUNK_WORDS = 2000  #: words with one chunk that meet in one join key


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` over all whole texts."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    long = runs.where(F.length("word") >= min_length).select(ascii_lower(F.col("word")).alias("word"))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _keys(word: Column, longer: Column, shift: Column) -> Column:
    """Both halves of a word of ``longer`` code points, as they stand in ``word``."""
    half = F.floor(longer / 2).cast("int")
    key = lambda part, start: F.struct(longer.alias("length"), F.lit(part).alias("part"), F.substr(word, start, half).alias("chunk"))
    return F.array(key(0, F.lit(1)), key(1, half + 1 - shift))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words one edit apart, each once, with their counts ``n_a`` and ``n_b``."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(_keys(F.col("word"), size, F.lit(0))))
    grams = F.concat(_keys(F.col("word"), size, F.lit(0)), _keys(F.col("word"), size + 1, F.lit(1)))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(grams))

    key = ["length", "part", "chunk"]
    crowded = chunks.groupBy(*key).count().where(F.col("count") > CHUNK_WORDS)
    crowded = settle(crowded.select(*key, F.ceil(F.col("count") / CHUNK_WORDS).cast("int").alias("deals")), "spelling")
    deals = F.coalesce("deals", F.lit(1))
    chunks = chunks.join(crowded, key, "left").withColumn("deal", F.pmod(F.xxhash64("a"), deals).cast("int")).drop("deals")
    grams = grams.join(crowded, key, "left").withColumn("deal", F.explode(F.sequence(F.lit(0), deals - 1))).drop("deals")

    # Pairs with equal first halves are found by those; words of equal length would be found from both sides.
    half = F.floor(F.col("length") / 2).cast("int")
    new = (F.col("part") == 0) | (F.substr("a", F.lit(1), half) != F.substr("b", F.lit(1), half))
    once = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams, [*key, "deal"]).where(new & once)
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "n_a", "n_b")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from the word ends.

    Each round doubles the steps taken, and a form is ``RATIO`` times more frequent
    than its word, so a few rounds suffice.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(ahead, "root", "left")
        moved = settle(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if not moved.where("moved").limit(1).count():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def group_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Every word of ``docs`` with its accepted form, if it has one.

    ``form`` is the most frequent word one edit away (ties: the smallest), when at
    least ``ratio`` times as frequent; ``root`` is the last form reached from the
    word, itself if none; ``n_near`` counts all words one edit away.
    """
    words = settle(count_words(docs, min_length, min_count), "spelling")
    pairs = settle(near_pairs(words), "spelling")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        F.when(fits, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n"),
    )
    judged = settle(judged, "spelling")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
