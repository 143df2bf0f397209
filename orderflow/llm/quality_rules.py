"""Quality rules with Spark's own functions: counts within each text, and lines that stand
in too many documents of a source.

Lines are compared without case, digits and outer blanks. A line is boilerplate if more
than MAX_TEXTS different texts of its source hold it, and more than MAX_SHARE of them or
more than ALWAYS, so that a line in thousands of texts is boilerplate in a source of any size.
Without its boilerplate, a document must still have MIN_WORDS words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3
MAX_TEXTS = 10
MAX_SHARE = 0.002
ALWAYS = 1000


def words_of(text: Column) -> Column:
    """The runs of characters between blanks."""
    return F.array_remove(F.split(text, BLANK), "")


def symbol_count(text: Column) -> Column:
    left = text
    for symbol in SYMBOLS:
        left = F.replace(left, F.lit(symbol), F.lit(""))
    return (F.length(text) - F.length(left)).cast("long")


def repeated_words(windows: Column) -> Column:
    """The number of words that stand in windows found more than once; `windows` has each
    window's hash, in order of position."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = F.transform(pairs, lambda x, k: F.when(
            (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]), x["i"]))
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, s: a + s)

    return _bind(ordered, lambda pairs: _bind(starts(pairs), covered))


def _bind(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_rules(docs: DataFrame) -> DataFrame:
    """The columns of docs, with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed. Null is empty text: it has no words and fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    n = F.col("n_words")
    hashed = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), n.cast("int") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(F.col("words"), i, WINDOW))))
    return (
        docs.withColumns({"words": words_of(text), "lines": lines, "n_symbols": symbol_count(text)})
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
        .withColumn("windows", hashed)
        .withColumn("n_repeat_words", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows"))).otherwise(F.lit(0)).cast("long"))
        .withColumn("base_failed", (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * n))
        .drop("words", "lines", "windows")
    )


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Rows of (row_key, text_key, boilerplate, places): the words on boilerplate lines and the
    lines' numbers from 0, for documents that have some."""
    line = F.lower(F.trim(F.regexp_replace("line", r"[0-9]+", "0")))
    lines = docs.select("source", "row_key", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(
        F.col("line").rlike(r"[^ \t-\r]"))
    lines = lines.select("source", "row_key", "text_key", "at", F.xxhash64(line).alias("line"),
                         F.size(words_of(F.col("line"))).alias("words"))
    held = lines.select("source", "line", "text_key").distinct().groupBy("source", "line").agg(F.count("*").alias("texts"))
    hosts = docs.select("source", "text_key").distinct().groupBy("source").agg(F.count("*").alias("host_texts"))
    common = held.where(F.col("texts") > MAX_TEXTS).join(hosts, "source").where(
        (F.col("texts") > MAX_SHARE * F.col("host_texts")) | (F.col("texts") > ALWAYS)).select("source", "line")
    found = lines.join(common, ["source", "line"]).dropDuplicates(["row_key", "text_key", "at"])
    return found.groupBy("row_key", "text_key").agg(
        F.sum("words").alias("boilerplate"), F.sort_array(F.collect_list("at")).alias("places"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines of these numbers, which are in order."""

    def between(lines: Column) -> Column:
        last = F.concat(places, F.array(F.size(lines)))
        return _bind(last, lambda ends: F.flatten(F.transform(ends, lambda end, k: _bind(
            F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)), lambda start: F.slice(lines, start + 1, end - start)))))

    return F.array_join(_bind(F.split(text, "\n"), between), "\n")


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts of text_rules(), n_boilerplate, kept, and the
    text without its boilerplate lines.

    Exact copies count as one text when lines are counted, so copying a document does not
    make its lines boilerplate. A null source is a source of its own; repeated rows are judged alike."""
    docs = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    docs = docs.withColumns({"text_key": F.xxhash64("text"), "row_key": F.xxhash64("doc_id", "source")})
    counts = text_rules(docs).drop("source")
    depleted = boilerplate_lines(docs)
    joined = counts.join(depleted, ["row_key", "text_key"], "left")
    left = F.col("n_words") - F.coalesce(F.col("boilerplate"), F.lit(0))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(F.col("boilerplate"), F.lit(0)).cast("long").alias("n_boilerplate"),
        (~F.col("base_failed") & (left >= MIN_WORDS)).alias("kept"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("places"))).alias("text"))
