"""Quality rules: does a document's make-up resemble its language?

A document is described by two histograms, of character classes and of its
language's commonest words. The few commonest words have a bin each; the others
share bins by their rank, which keeps the histogram of a short text stable. Both
are compared with the histogram of all documents in that language by
Jensen-Shannon distance. Documents too short for a stable
histogram are judged by the plain counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import BLANK, let, read_documents

#: Character classes as regular-expression sets; what none of them holds is the last class.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"\x20\x09-\x0D", r".,;:!?'\"()\-")
SYMBOLS = r"#*$%&|<>"
#: Common words of a language, and the ranks (from 0) at which their bins start.
COMMON_WORDS = 256
BIN_STARTS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 16, 32, 64, 128)
#: A letter for each bin, the last for all other words.
BINS = "abcdefghijklmn"
#: Lists over which the common words are dealt by hash, so that looking up a word compares it with few others.
WORD_LISTS = 256
#: Largest distances at which a document still counts as text of its language. In natural
#: languages, a text without any of the common words is about 0.5 away.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.32
#: Fewer characters or words than these give no stable histogram.
MIN_CHARS, MIN_WORDS = 200, 60


def words_of(text: Column) -> Column:
    """The words of a text, in order: what stands between ASCII white space."""
    return F.array_remove(F.split(text, f"{BLANK}+"), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more in the array."""

    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        same = lambda m, x, j: (F.get(m, j - 1)["w"] == x["w"]) | (F.get(m, j + 1)["w"] == x["w"])
        starts = let(marked, lambda m: F.sort_array(F.transform(F.filter(m, lambda x, j: F.coalesce(same(m, x, j), F.lit(False))), lambda x: x["i"])))
        steps = let(starts, lambda s: F.transform(s, lambda i, k: F.when(k == 0, 5).otherwise(F.least(F.lit(5), i - F.get(s, k - 1)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - 4)
        windows = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, 5)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) <= 5, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def class_counts(text: Column) -> Column:
    """Characters of each class, the rest last."""

    def left(text: Column, classes: tuple[str, ...]) -> Column:
        """Lengths of the text before and after the classes are taken out of it, one after the other."""
        if not classes:
            return F.array(F.char_length(text))
        return let(text, lambda t: F.concat(F.array(F.char_length(t)), left(F.regexp_replace(t, f"[{classes[0]}]+", ""), classes[1:])))

    return let(left(text, CHARACTER_CLASSES), lambda n: F.transform(n, lambda x, i: x - F.coalesce(F.get(n, i + 1), F.lit(0))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length, given as counts or shares."""

    def distance(a: Column, b: Column) -> Column:
        part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
        terms = F.zip_with(a, b, lambda x, y: (part(x, y) + part(y, x)) / 2)
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)))

    def shares(h: Column) -> Column:
        total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, t: s + t)
        return let(h, lambda x: let(total(x), lambda n: F.transform(x, lambda v: F.when(n > 0, v / n).otherwise(0.0))))

    return let(shares(p), lambda a: let(shares(q), lambda b: distance(a, b)))


def language_references(docs: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
    """One row per language: its character classes and its ``common`` commonest words, counted over all documents."""
    base = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    classes = base.select("lang", F.posexplode(class_counts(F.col("text"))).alias("i", "n")).groupBy("lang", "i").agg(F.sum("n").cast("double").alias("n"))
    classes = classes.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "n"))), lambda x: x["n"]).alias("ref_classes"))
    counts = base.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    # The commonest words are ranked within hash groups first, so that no task sorts a language's whole vocabulary.
    first = Window.partitionBy("lang", F.pmod(F.hash("word"), F.lit(64))).orderBy(F.desc("count"), "word")
    last = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("r", F.row_number().over(first)).where(F.col("r") <= common).withColumn("r", F.row_number().over(last)).where(F.col("r") <= common)
    bin_of = F.substring(F.lit(BINS), sum((F.col("r") > start).cast("int") for start in BIN_STARTS), F.lit(1))
    total = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    listed = top.select("lang", "word", "count", bin_of.alias("bin"), word_list(F.col("word")).alias("list"))
    listed = listed.groupBy("lang").agg(F.collect_list(F.struct("word", "count", "bin", "list")).alias("t")).join(total, "lang")
    held = lambda b: F.aggregate(F.filter("t", lambda x: x["bin"] == b), F.lit(0).cast("bigint"), lambda n, x: n + x["count"])
    shares = [held(b) / F.col("total") for b in BINS[:-1]]
    in_list = lambda i: F.filter("t", lambda x: x["list"] == i)
    lists = F.sequence(F.lit(0), F.lit(WORD_LISTS - 1))
    words = listed.select(
        "lang",
        F.transform(lists, lambda i: F.transform(in_list(i), lambda x: x["word"])).alias("ref_words"),
        # Place 0 is for words that the list does not hold.
        F.transform(lists, lambda i: F.concat(F.array(F.lit(BINS[-1])), F.transform(in_list(i), lambda x: x["bin"]))).alias("ref_bins"),
        let(F.array(*shares), lambda s: F.concat(s, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b))))).alias("ref_shares"),
    )
    return classes.join(words, "lang", "left")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, distances and a verdict for each document; ``docs`` has doc_id, text and lang.

    Null texts count as empty and fail the plain rules, null languages form a
    language of their own, repeated rows are judged alike, and an empty table
    gives an empty result.
    """
    references = language_references(docs)
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), words_of(text).alias("words"))
    # One small row per language; sending them to the texts spares a shuffle in which a language is a single key.
    counted = base.join(F.broadcast(references), "lang", "left").select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.char_length("text").alias("n_chars"),
        divergence(class_counts(F.col("text")), F.col("ref_classes")).alias("class_distance"),
        word_distance(F.col("words"), F.col("ref_words"), F.col("ref_bins"), F.col("ref_shares")).alias("word_distance"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    unlike = ((F.col("n_chars") >= MIN_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(unlike, F.lit(False)))


def word_list(word: Column) -> Column:
    """The list in which a common word stands."""
    return F.pmod(F.hash(word), F.lit(WORD_LISTS))


def word_distance(words: Column, common: Column, bins: Column, shares: Column) -> Column:
    """Distance of a document's histogram of common words, all other words in one bin, from the language's."""
    bin_of = lambda w: F.get(F.get(bins, word_list(w)), F.array_position(F.get(common, word_list(w)), w).cast("int"))
    held = lambda t, b: (F.octet_length(t) - F.octet_length(F.replace(t, F.lit(b), F.lit("")))).cast("double")
    seen = let(F.array_join(F.transform(words, bin_of), ""), lambda t: F.array(*[held(t, b) for b in BINS]))
    return F.when(F.size(words) >= MIN_WORDS, divergence(seen, shares))


def run_divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the rules keep it."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"]
    return quality_verdicts(read_documents(spark, data_dir)).select(names)
