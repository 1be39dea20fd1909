"""Secrets in texts: keyed assignments, access keys, hex strings and random-looking runs.

Three kinds of span follow fixed patterns.  A fourth, ``random``, comes from the
text's candidate strings (long runs of letters, digits and ``+/_=-``): a window
slides over the candidate, the count of each character in it gives the Shannon
entropy, and entering and leaving characters change the entropy by their own
terms only, so no window is counted anew.  Each character class (digits, hex, one
letter case, mixed) has its own threshold, since its entropy has its own ceiling.
Allow-listed shapes (words of one case, UUIDs, paths and dates) never count.  What a
span of a fixed kind covers is cut out of a candidate first, and each rest that still
holds a window is judged by itself.

Everything is built from Spark's own functions; a text is searched where it lies,
without a shuffle.  Positions are code points, ends exclusive.

Defined results: NULL and empty texts have no spans; equal rows have equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm.rows import put_back, set_aside

#: kind -> pattern of its matches, least length of the value, and the value's group
FIXED_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
WINDOW = 20
#: windows of a long candidate that are slid over together
BLOCK = 128
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: what joins a rest of a candidate to the spans cut out of it; no part of its shape
JOINTS = r"^[+/_=-]+|[+/_=-]+$"
#: shapes that are long and varied without being secret
ALLOWED = (r"^(?:[A-Z]?[a-z]+|[A-Z]+|[A-Za-z]?[a-z]*(?:[-_/=+]+[A-Za-z]?[a-z]*)+"
           r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]+(?:[-/_][0-9]+)*)$")
#: character class -> (pattern of the whole candidate, bits per character that count as random)
CLASS_BITS = [("digits", r"^[0-9]+$", 9.9), ("hex", r"^[0-9a-fA-F]+$", 3.0),
              ("lower", r"^[a-z0-9]+$", 3.7), ("upper", r"^[A-Z0-9]+$", 3.7),
              ("mixed", r"", 3.8)]


def pattern_spans(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind, value).

    Splitting at the matches gives the gaps between them; running lengths of gaps
    and matches give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"),
                          values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(piece["value"]) >= least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])
                  ).otherwise(start["spans"])


def count_in(window: Column, letter: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, letter, F.lit("")))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any window over ``value``.

    Long values are cut into blocks that overlap by all but one character of a window, so
    every window lies in one block and the time grows with the length alone.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.length(value) - window, F.lit(0)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.substring(value, start + 1, F.lit(BLOCK + window - 1)))
    return F.array_max(F.transform(blocks, lambda block: block_entropy(block, window)))


def block_entropy(value: Column, window: int) -> Column:
    """The greatest entropy of any window, sliding one over ``value``."""
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def enter(total: Column, i: Column, begin: Column) -> Column:
        n = count_in(F.substring(value, begin, i - begin), F.substring(value, i, F.lit(1)))
        return total + weight(n + 1) - weight(n)

    first = F.aggregate(F.sequence(F.lit(1), F.lit(window)), F.lit(0.0),
                        lambda total, i: enter(total, i, F.lit(1)))

    def slide(state: Column, i: Column) -> Column:
        old = count_in(F.substring(value, i - window, F.lit(window)),
                       F.substring(value, i - window, F.lit(1)))
        total = enter(state["total"] - weight(old) + weight(old - 1), i, i - window + 1)
        return F.struct(total.alias("total"), F.least(state["best"], total).alias("best"))

    steps = F.when(F.length(value) > window,
                   F.sequence(F.lit(window + 1), F.length(value))).otherwise(
                       F.array().cast("array<int>"))
    seed = F.transform(F.array(first), lambda t: F.struct(t.alias("total"), t.alias("best")))[0]
    best = F.aggregate(steps, seed, slide, lambda s: s["best"])
    return F.log2(F.lit(float(window))) - best / window


def looks_random(value: Column, shape: Column) -> Column:
    """Whether ``value`` reaches the entropy of the class that ``shape`` belongs to."""
    limit = F.lit(CLASS_BITS[-1][2])
    for _, pattern, bits in reversed(CLASS_BITS[:-1]):
        limit = F.when(shape.rlike(pattern), F.lit(bits)).otherwise(limit)
    return ~shape.rlike(ALLOWED) & (highest_entropy(value) >= limit)


def outside(candidate: Column, spans: Column) -> Column:
    """What ``spans`` leave of ``candidate``, as spans of at least a window."""
    def piece(begin: Column, end: Column) -> Column:
        return F.array(F.struct(
            begin.alias("start"), end.alias("end"), candidate["kind"].alias("kind"),
            F.substring(candidate["value"], begin - candidate["start"] + 1, end - begin).alias("value")))

    near = F.sort_array(F.filter(spans, lambda s: (s["start"] < candidate["end"])
                                 & (candidate["start"] < s["end"])))
    state = F.struct(candidate["start"].alias("at"), F.array().cast(SPANS).alias("rests"))
    rests = F.aggregate(near, state, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.concat(done["rests"], piece(done["at"], s["start"])).alias("rests")),
        lambda done: F.concat(done["rests"], piece(done["at"], candidate["end"])))
    return F.filter(rests, lambda r: r["end"] - r["start"] >= WINDOW)


def find_secrets(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with ``secret_spans``: (start, end, kind, value) by start, kinds as listed.

    An input column called ``secret_spans`` is replaced.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    fixed = [pattern_spans(source, kind, *rule) for kind, rule in FIXED_KINDS.items()]
    found = set_aside(rows, fixed=F.concat(*fixed),
                      candidates=pattern_spans(source, "random", CANDIDATE, WINDOW, 0))
    random = F.flatten(F.transform("candidates", lambda c: F.filter(
        outside(c, F.col("fixed")), lambda r: looks_random(r["value"], F.when(
            r["value"] == c["value"], r["value"]).otherwise(F.regexp_replace(r["value"], JOINTS, ""))))))
    order = F.array(*map(F.lit, [*FIXED_KINDS, "random"]))
    ranked = F.transform(F.concat("fixed", random), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span")))
    return found.select(*put_back(rows.drop("secret_spans")),
                        F.transform(F.sort_array(ranked), lambda r: r["span"]).alias("secret_spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with every secret in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced once, under the kind of the first.
    """
    source = F.col("source")
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(source, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(done["parts"], F.array(kept, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        ).otherwise(done["parts"]).alias("parts"))

    cleaned = F.aggregate("secret_spans", state, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(source, s["at"] + 1, F.length(source))))
    return (find_secrets(set_aside(rows, source=F.col(f"`{text}`")), "source")
            .select(*put_back(rows, {text: F.when(F.size("secret_spans") > 0, cleaned).otherwise(source)})))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed kinds, all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    fixed = F.filter(spans, lambda s: s["kind"] != "random")
    return find_secrets(documents).select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in FIXED_KINDS),
        F.sha2(spans_text(fixed).cast("binary"), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"))
