"""Personal data in text: known formats, and numbers that stand where such data stands.

Addresses, card numbers and phone numbers of known formats are the seeds.  The
words before a seed form a lexical pattern.  Other long numbers are instances:
patterns and instances form a graph in which scores are passed back and forth,
a pattern being as good as the instances that follow it, an instance as good as
its best pattern.  Instances that end with a high score are identifiers in
formats that no rule describes.

All of it runs as DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rows import written

KINDS = ("email", "ip", "card", "phone")
FOUND_KIND = "context"

# A match starts where the last one ended or where no character before belongs
# to it, and takes all it can; so a long run of such characters is read once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# Digits of a number that may be an identifier, and characters of context.
INSTANCE_DIGITS = 7
CONTEXT_CHARS = 60

ROUNDS = 3
MIN_SEEDS = 3
MIN_SCORE = 0.8

_NO_SPANS = "array<struct<start: bigint, end: bigint, value: string>>"


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match; positions count code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = lambda done: F.struct(done["at"].alias("at"), done["spans"].alias("spans"))
    return F.aggregate(
        F.arrays_zip(between.alias("gap"), values.alias("value")),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_NO_SPANS).alias("spans")),
        lambda done, part: F.when(part["value"].isNull(), start(done)).otherwise(F.struct(
            (done["at"] + F.length(part["gap"]) + F.length(part["value"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"),
                (done["at"] + F.length(part["gap"]) + F.length(part["value"])).alias("end"),
                part["value"].alias("value")))).alias("spans"))),
        lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of card numbers."""
    def add(total, place):
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """For each kind of known format, the (start, end, value) of its matches."""
    def only(needed: Column, found: Column) -> Column:
        return F.when(needed, found).otherwise(F.array().cast(_NO_SPANS))

    digits_between = lambda m, low, high: F.length(_digits(m["value"])).between(low, high)
    return {
        "email": only(text.contains("@"), matches(text, EMAIL)),
        "ip": only(text.rlike(IP), F.filter(matches(text, IP), lambda m: m["value"].rlike(VALID_IP))),
        "card": only(text.rlike("[0-9](?:[ -]?[0-9]){12}"), F.filter(
            matches(text, CARD), lambda m: F.when(
                digits_between(m, 13, 19), luhn(_digits(m["value"]))).otherwise(False))),
        "phone": only(text.contains("+"), F.filter(
            matches(text, PHONE), lambda m: digits_between(m, 9, 15))),
    }


def _instances(text: Column) -> Column:
    """Every long number with the one and the two words before it."""
    before = lambda m: F.lower(F.substr(
        text, F.greatest(F.lit(1), m["start"] - CONTEXT_CHARS + 1).cast("int"),
        F.least(F.lit(CONTEXT_CHARS), m["start"]).cast("int")))
    words = lambda m, n: F.regexp_extract(before(m), rf"((?:\S++\s++){{0,{n - 1}}}+\S++)\s*+$", 1)
    numbers = F.filter(matches(text, CARD),
                       lambda m: F.length(_digits(m["value"])) >= INSTANCE_DIGITS)
    return F.when(text.rlike(f"[0-9](?:[ -]?[0-9]){{{INSTANCE_DIGITS - 1}}}"), F.transform(
        numbers, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), _digits(m["value"]).alias("number"),
            F.array(words(m, 1), F.regexp_extract(before(m), r"(\S+\s+\S+)\s*$", 1)).alias("patterns"))))


def discovered(instances: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
               min_score: float = MIN_SCORE) -> DataFrame:
    """(row, start, end) of the instances that good patterns introduce.

    ``instances`` has row, start, end, number, seed and patterns.  A pattern
    counts once at least ``min_seeds`` different seeds follow it; one extra
    instance of score 0 keeps rare patterns below frequent ones.
    """
    edges = (instances.select("number", "seed", F.explode(F.array_distinct("patterns")).alias("pattern"))
             .filter("pattern <> ''").groupBy("pattern", "number")
             .agg(F.max(F.col("seed").cast("double")).alias("seed")))
    edges = written(edges, "pattern-edges")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = (scored.groupBy("pattern")
                    .agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("worth"),
                         F.sum("seed").alias("seeds"))
                    .filter(F.col("seeds") >= min_seeds))
        numbers = (edges.join(patterns, "pattern").groupBy("number")
                   .agg(F.max("worth").alias("score")))
        scored = edges.join(numbers, "number", "left").withColumn(
            "score", F.greatest("seed", F.coalesce("score", F.lit(0.0))))
    good = numbers.filter(F.col("score") >= min_score).select("number")
    return (instances.filter("not seed").join(good, "number", "left_semi")
            .select("row", "start", "end"))


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, context): the spans of each kind, one row a document.

    A span has start and end, counted in code points, the end exclusive.  Spans
    of one kind don't overlap.  ``context`` holds numbers found by what stands
    before them; they never overlap a span of another kind.  Null and empty
    texts have no spans; rows with equal ids are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    places = lambda found: F.transform(found, lambda m: F.struct(m["start"], m["end"]))
    found = (documents.select("doc_id", text.alias("text"))
             .select("doc_id", *(places(spans).alias(kind) for kind, spans in
                                 base_spans(F.col("text")).items()),
                     _instances(F.col("text")).alias("instances")))
    rows = written(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    known = F.concat(*KINDS)
    instances = (rows.filter("instances is not null")
                 .select("row", known.alias("known"), F.inline("instances"))
                 .withColumn("seed", F.exists("known", lambda s: (s["start"] < F.col("end"))
                                              & (s["end"] > F.col("start")))).drop("known"))
    extra = (discovered(instances).groupBy("row")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(FOUND_KIND)))
    return (rows.drop("instances").join(extra, "row", "left")
            .withColumn(FOUND_KIND, F.coalesce(FOUND_KIND, F.array().cast(
                "array<struct<start: bigint, end: bigint>>"))).drop("row"))
