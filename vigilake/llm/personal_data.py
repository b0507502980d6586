"""Personal data in texts: fixed patterns, and identifiers that their context gives away.

E-mail and IP addresses, card and phone numbers are found by pattern. They are also the seeds
of a bootstrap: the words before an entity are a lexical pattern, and patterns and the
identifiers seen with them form a graph. Patterns score by how many of their instances are
known, instances by their patterns, in a few rounds. What stands after a pattern that scores
high is an identifier too, although no fixed pattern knows its form.

Everything here is a column expression or a join, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.tables import keep

#: Entities with a form of their own, in order. The patterns start only where a match can start
#: and never go back, so long runs of similar characters cost no more than others.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Letters and digits, six at least, that may be an identifier but are none of the above.
IDENTIFIER = (r"(?<![A-Za-z0-9._%+@-])(?<!\+[0-9][ ().0-9-]{0,40})(?=[A-Za-z-]*+[0-9])(?![0-9](?:[ -]?[0-9]){11})"
              r"[A-Za-z0-9](?:-?[A-Za-z0-9]){5,}+(?![A-Za-z0-9._%+-]*+@)")
#: Identifiers that start like a card number: one word of six or more, or else all groups of digits.
NUMBER = (r"(?=[0-9](?:[ -]?[0-9]){11})(?<![A-Za-z0-9._%+@-])(?<!\+[0-9][ ().0-9-]{0,40})"
          r"(?:[0-9](?:-?[A-Za-z0-9]){5,}+|[0-9](?:[ -]?[0-9]){11,}+(?![A-Za-z0-9]))(?![A-Za-z0-9._%+-]*+@)")
#: Stands for each digit of a card while other numbers are looked for.
TAKEN = "\ue000"
#: A lexical pattern is the last two words before an entity, within so many characters.
CONTEXT_CHARS = 64
ROUNDS = 3


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _totals(numbers: Column) -> Column:
    """Running totals of an array, made in blocks so that long arrays aren't copied for each element."""

    def short(part: Column) -> Column:
        none = F.array().cast("array<long>")
        add = lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))
        return F.aggregate(part, none, add)

    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), width - 1), lambda i: short(F.slice(numbers, i * width + 1, width)))
    ends = short(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0))))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), ends.alias("e")),
                                 lambda z: F.transform(z["b"], lambda x: x + z["e"] - F.element_at(z["b"], -1))))


def _context(before: Column) -> Column:
    """The last two words before a place, in lower case with digits as 0."""
    words = F.regexp_extract(F.right(before, F.lit(CONTEXT_CHARS)), r"(?:\S+\s+)?\S+\s*$", 0)
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(words)), f"[0-9{TAKEN}]", "0"), r"\s+", " ")


def _spans(docs: DataFrame) -> DataFrame:
    """Adds a column of matches (start, end, value, context) for each pattern and ``identifier``."""
    for kind, pattern in {**PATTERNS, "identifier": IDENTIFIER, "number": NUMBER}.items():
        source = "rest" if kind == "number" else "text"
        docs = docs.withColumn("found", F.regexp_extract_all(source, F.lit(pattern), F.lit(0)))
        docs = docs.withColumn("between", F.when(F.size("found") > 0, F.split(source, pattern, -1)))
        if kind == "card":
            rest = F.zip_with("between", "found", lambda before, v: F.concat(
                before, F.when(v.isNull(), "").when(_valid("card", v), F.translate(v, "0123456789", TAKEN * 10)).otherwise(v)))
            docs = docs.withColumn("rest", F.when(F.size("found") > 0, F.array_join(rest, "")).otherwise(F.col("text")))
        steps = F.zip_with(F.slice("between", 1, F.size("found")), F.concat(F.array(F.lit("")), F.col("found")),
                           lambda text, last: F.coalesce(F.length(text) + F.length(last), F.lit(0)).cast("long"))
        docs = docs.withColumn("starts", F.when(F.size("found") > 0, _totals(steps)))
        every = F.sequence(F.lit(0), F.size("found") - 1)
        value = lambda i: F.get("found", i)
        rows = F.transform(every, lambda i: F.struct(
            F.get("starts", i).alias("start"), (F.get("starts", i) + F.length(value(i))).alias("end"), value(i).alias("value"),
            _context(F.get("between", i)).alias("context")))
        valid = F.filter(rows, lambda m: _valid(kind, m["value"]))
        docs = docs.withColumn(kind, F.when(F.size("found") > 0, valid)).drop("found", "between", "starts")
    both = F.when(F.col("number").isNull(), F.col("identifier")).when(F.col("identifier").isNull(), F.col("number"))
    return docs.withColumn("identifier", both.otherwise(F.concat("identifier", "number"))).drop("number", "rest")


def good_contexts(seen: DataFrame, least: float = 0.6, support: int = 3) -> DataFrame:
    """Contexts that announce personal data, from rows (``context``, ``value``, ``known``).

    A known value scores 1. In each round a context scores the mean of its different values,
    and an unknown value the mean of its contexts. A context is good if it scores ``least``
    and stands before at least ``support`` different known values. What stands after a good
    context is known from the next round on, so it can lead to further contexts.
    """
    links = keep(seen.where("context != ''").groupBy("context", "value").agg(F.max("known").alias("known")), "contexts")
    scored = links.withColumn("score", F.col("known").cast("double"))
    good = (F.col("trust") >= least) & (F.col("seeds") >= support)
    for turn in range(ROUNDS):
        contexts = scored.groupBy("context").agg(F.avg("score").alias("trust"), F.count_if("known").alias("seeds"))
        if turn < ROUNDS - 1:
            values = links.where("not known").join(contexts, "context").groupBy("value").agg(F.avg("trust").alias("trust"), F.max(good).alias("found"))
            known = F.col("known") | F.coalesce("found", F.lit(False))
            score = F.when(known, 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
            scored = links.join(values, "value", "left").select("context", "value", known.alias("known"), score.alias("score"))
    return contexts.where(good).select("context")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns ``key``, ``mark`` (a hash of key and text, which tells rows with equal keys apart),
    ``base`` (spans of the fixed patterns) and ``discovered`` (spans found by context): arrays
    of ``start``, ``rank`` (place of the kind in the list), ``end``, ``kind`` and ``value``, in
    order; places are code points, the end is exclusive. Null texts count as empty, and rows
    that repeat stay repeated.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = keep(_spans(texts).withColumn("mark", F.xxhash64("key", "text")).drop("text"), "spans")
    kinds = [*PATTERNS, "identifier"]
    none = F.array().cast(spans.schema["identifier"].dataType)

    def typed(kind: str) -> Column:
        return F.transform(F.coalesce(kind, none), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    seen = [spans.select(F.inline(kind)).select("context", "value", F.lit(kind in PATTERNS).alias("known")) for kind in kinds]
    all_seen = seen[0]
    for more in seen[1:]:
        all_seen = all_seen.union(more)
    unknown = spans.where(F.size("identifier") > 0).select("mark", F.inline("identifier"))
    unknown = unknown.join(good_contexts(all_seen), "context").select("mark", F.struct(
        "start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit("identifier").alias("kind"), "value").alias("span"))
    discovered = unknown.groupBy("mark").agg(F.array_sort(F.collect_set("span")).alias("discovered"))
    base = spans.select("key", "mark", F.array_sort(F.concat(*map(typed, PATTERNS))).alias("base"))
    empty = F.array().cast(base.schema["base"].dataType)
    return base.join(discovered, "mark", "left").select(F.col("key").alias(key), "mark", "base", F.coalesce("discovered", empty).alias("discovered"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind, as ``[email]``.

    Null texts stay null; all other columns stay as they are.
    """
    found = find(docs, key, text).where(F.size("discovered") > 0)
    found = found.select("mark", F.transform("discovered", lambda s: s["value"]).alias("values")).dropDuplicates(["mark"])
    own = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), F.xxhash64(F.col(key), F.coalesce(text, F.lit(""))).alias("mark"))
    own = own.join(found.hint("shuffle_hash"), "mark", "left")
    for kind, pattern in [*PATTERNS.items(), ("identifier", NUMBER), ("identifier", IDENTIFIER)]:
        own = own.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        personal = (lambda v: F.coalesce(F.array_contains("values", v), F.lit(False))) if kind == "identifier" else (lambda v: _valid(kind, v))
        parts = F.zip_with(F.split("text", pattern, -1), F.col("found"), lambda before, v: F.concat(
            before, F.when(v.isNull(), "").when(personal(v), f"[{kind}]").otherwise(v)))
        own = own.withColumn("text", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text"))).drop("found")
    return own.select(*(F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))
