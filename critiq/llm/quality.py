"""Text quality: whole-text repetition rules, then line-first cleaning.

The base rules reject a text with few words or with much repetition of word
triples.  The rest are judged line by line: a line fails when it is a short
fragment without closing punctuation, a navigation bar, or boilerplate (cookie,
script and legal notices), or when it is mostly symbols.  Failing lines are removed, and a text that loses too large a
share of its characters is rejected as a whole.

Words are maximal runs of characters other than blanks, tabs and line ends.
Everything is built from Spark's own functions and needs no shuffle; repeated
triples are found by sorting their hashes within the row, so the work stays
proportional to a text's length (times its logarithm).

Defined results: NULL, empty and blank texts have no words and are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm.rows import put_back, set_aside

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: share of a text's characters that failing lines may hold
MOST_LOST = 0.3
CLOSED = r"""[.!?…:;,。！？]["'”’»)\]]*\s*$"""
NAVIGATION = r"(?:[|›»•·>][^|›»•·>]{1,40}){3}"
BOILERPLATE = (r"(?i)^\s*(home|menu|log ?in|sign (in|up)|search|next|previous|back to top)\b.{0,40}$|"
               r"\b(cookies?|privacy policy|terms of (use|service)|all rights reserved"
               r"|enable javascript|subscribe to our|lorem ipsum)\b|function\s*\(|[{};]\s*$")
SEVERAL_WORDS = r"^\s*(\S+\s+){3}\S"
#: notices are shorter; a paragraph may well speak of cookies
NOTICE_CHARS = 300


def letters(text: Column, dropped: str) -> Column:
    """Code points of ``text`` outside ``dropped``."""
    return F.length(F.translate(text, dropped, ""))


def repeated_words(ranked: Column) -> Column:
    """Words in triples that occur twice or more, from (hash, position) sorted by hash."""
    hashes = F.transform(ranked, lambda t: t["h"])
    gone = F.array(F.lit(None).cast("long"))
    neighbours = F.arrays_zip(ranked.alias("t"), F.concat(gone, hashes).alias("before"),
                              F.concat(F.slice(hashes, 2, F.size(ranked)), gone).alias("after"))
    repeated = F.filter(neighbours, lambda z: (z["t"]["h"] == z["before"])
                        | (z["t"]["h"] == z["after"]))
    places = F.sort_array(F.transform(repeated, lambda z: z["t"]["i"]))
    # each place covers three words, less those that the place before covers too
    state = F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n"))
    return F.aggregate(places, state, lambda s, i: F.struct(
        i.alias("at"), (s["n"] + F.least(F.lit(3), i - s["at"])).alias("n")), lambda s: s["n"])


def failing_line(line: Column) -> Column:
    """Whether a line with a word breaks one of the line rules."""
    filled = letters(line, SPACES)
    short = F.length(line) < NOTICE_CHARS
    return ((~line.rlike(SEVERAL_WORDS) & ~line.rlike(CLOSED))
            | line.rlike(NAVIGATION) | (short & line.rlike(BOILERPLATE))
            | (line.rlike(f"[{SYMBOLS}]")
               & ((filled - letters(line, SPACES + SYMBOLS)) * 3 > filled)))


def with_lines(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with ``_lines``, the text's lines that hold a word."""
    lines = F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n")
    return rows.withColumn("_lines", F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")))


def clean_lines(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` without failing lines in ``text``, and without rows that lose too much."""
    kept = F.filter("_lines", lambda x: ~failing_line(x))
    size = F.aggregate("_lines", F.lit(0), lambda n, x: n + F.length(x))
    left = F.aggregate(kept, F.lit(0), lambda n, x: n + F.length(x))
    return (with_lines(set_aside(rows, source=F.col(f"`{text}`")), "source")
            .where((size > 0) & (size - left <= MOST_LOST * size))
            .select(*put_back(rows, {text: F.array_join(kept, "\n")})))


def judge(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with word counts, repetition measures, ``base_failed``, ``lost`` and ``kept``.

    Input columns with these names are replaced.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.filter(F.split(source, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    triples = F.transform(F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", 2, F.size("_w")).alias("b"),
                                       F.slice("_w", 3, F.size("_w")).alias("c")),
                          lambda z: F.when(z["c"].isNotNull(), F.xxhash64(z["a"], z["b"], z["c"])))
    measured = (
        with_lines(rows, text)
        .withColumn("word_chars", letters(source, SPACES).cast("long"))
        .withColumn("n_symbols", (F.length(source) - letters(source, SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("lost", F.coalesce(
            F.aggregate(F.filter("_lines", failing_line), F.lit(0), lambda n, x: n + F.length(x))
            / F.nullif(F.aggregate("_lines", F.lit(0), lambda n, x: n + F.length(x)), F.lit(0)),
            F.lit(0.0)))
        .withColumn("_w", hashed)
        .withColumn("n_words", F.size("_w").cast("long"))
        .withColumn("_t", F.filter(triples, lambda h: h.isNotNull()))
        .withColumn("_r", F.when(F.size(F.array_distinct("_t")) < F.size("_t"), F.sort_array(
            F.transform("_t", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("n_repeat_words",
                    F.coalesce(repeated_words(F.col("_r")), F.lit(0)).cast("long")))
    return (measured
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST))
            .drop("_lines", "_w", "_t", "_r"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")
