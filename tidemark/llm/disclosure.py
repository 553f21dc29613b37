r"""Personal data: values found by pattern, and the words of the corpus that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Each distinct value is a protected entity.  The words around its
mentions may reveal it, too: a user name that stands beside one address only
tells which address a text is about.

How much a word tells follows from counts over the whole corpus.  Let p(c) be the
share of word positions near entity c.  Its information content is -log2 p(c)
bits, and a word t gives away log2(p(c, t) / (p(c) p(t))) of them.  A word
that leaves ``LEFT_BITS`` or fewer discloses the entity.  It is replaced by a
more general form, its first half, if that leaves more; otherwise it is removed.

Everything is built-in expressions.  Patterns use possessive quantifiers and
look back before a run of characters, so their time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# \G lets a match follow the one before it without a character between them.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text has no match, found much faster than the pattern.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
WORD = r"[\p{L}\p{N}]++"
KINDS = (*PATTERNS, "term")
# Characters on either side of a value in which words count as near it.
NEAR = 80
# A word discloses an entity if it leaves at most so many bits unknown and gives away at least so many.
# An entity that is everywhere has less information than that and needs no protection.
LEFT_BITS = 1.0
LEAST_BITS = 8.0
# In how many different surroundings a word must stand near an entity, so that copies of one text prove nothing.
# Surroundings are told apart by the least hash of their words, which a small edit seldom changes.
LEAST_CONTEXTS = 3
LEAST_LETTERS = 3


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right.

    Each has ``start`` and ``end`` in characters, the text ``found``, and what
    stands ``before`` and ``after`` it up to the next match, ``NEAR`` characters at most.
    """
    # Only the last gap has no match behind it.
    steps = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, found: F.struct((F.length(gap) + F.coalesce(F.length(found), F.lit(0))).alias("end"),
                                                   gap.alias("gap"), found.alias("found")))

    def further(sums: Column, reach: Column) -> Column:
        """Turn sums over the last ``reach`` steps into sums over twice as many."""
        added = F.transform(sums, lambda s, i: F.struct(
            (s["end"] + F.coalesce(F.get(sums, i - reach)["end"], F.lit(0))).alias("end"),
            s["gap"].alias("gap"), s["found"].alias("found")))
        return F.when(F.size(sums) > reach, added).otherwise(sums)

    def finished(sums: Column) -> Column:
        cut = r"^[\p{L}\p{N}]+", r"[\p{L}\p{N}]+$"
        placed = F.transform(sums, lambda s, i: F.struct(
            (s["end"] - F.length(s["found"])).alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            _near(s["gap"], F.right, cut[0]).alias("before"),
            _near(F.get(sums, i + 1)["gap"], F.left, cut[1]).alias("after")))
        return F.filter(placed, lambda s: s["found"].isNotNull())

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), steps, further, finished)


def _near(gap: Column, side: Callable[[Column, Column], Column], cut_word: str) -> Column:
    """The end of a gap next to a match, without a word that was cut in two."""
    near = side(gap, F.lit(NEAR))
    return F.when(F.length(gap) > NEAR, F.regexp_replace(near, cut_word, "")).otherwise(near)


def _passes_luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def protected_values(text: Column) -> Column:
    """The personal data found by pattern, by start and then kind, in the form of ``matches`` with ``kind``'s place.

    Matches of one kind don't overlap.  A match that breaks the rules of its kind
    is dropped, and nothing else is sought within it.
    """
    text = F.coalesce(text, F.lit(""))

    def of_kind(kind: str, pattern: str) -> Column:
        found = F.when(text.contains(NEEDED[kind]), matches(text, pattern)).otherwise(F.array())
        return F.transform(
            F.filter(found, lambda m: _is_valid(kind, m["found"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                               m["found"].alias("found"), m["before"].alias("before"), m["after"].alias("after")))

    return F.array_sort(F.concat(*[of_kind(kind, pattern) for kind, pattern in PATTERNS.items()]))


def _general(word: str | Column) -> Column:
    """A word's first half, the rest masked."""
    kept = F.ceil(F.length(word) / 2).cast("int")
    return F.rpad(F.left(word, kept), F.length(word), "*")


def _words(text: Column) -> Column:
    return F.explode(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def disclosing_words(docs: DataFrame, text: str = "text", values: str = "values") -> DataFrame:
    """Return each ``word`` that discloses a protected value, the ``bits`` it gives away, and its ``replacement``.

    ``values`` holds what ``protected_values`` found.  The replacement is empty
    where the general form of the word discloses the value as well.
    """
    found = docs.select(F.explode(values).alias("v"))
    entity = F.xxhash64("v.kind", F.when(F.col("v.kind") == 0, F.lower("v.found"))
                        .otherwise(F.regexp_replace("v.found", r"[^0-9.]", "")))
    around = F.array_distinct(F.split(F.lower(F.concat_ws(" ", "v.before", "v.after")), r"[^\p{L}\p{N}]+"))
    named = (F.length("word") >= LEAST_LETTERS) & F.col("word").rlike(r"\p{L}")
    near = stored(found.select(entity.alias("entity"), around.alias("words"))
                  .withColumn("context", F.array_min(F.transform("words", lambda word: F.xxhash64(word))))
                  .select("entity", "context", F.explode("words").alias("word")).filter(named)
                  .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("n"),
                                                 F.count_distinct("context").alias("contexts")), "near")
    counts = stored(docs.select(_words(F.col(text)).alias("word")).filter(named)
                    .groupBy("word").agg(F.count(F.lit(1)).alias("total")), "counts")
    every = F.lit(counts.agg(F.sum("total")).first()[0] or 0)
    # Few pairs are left; stored, they have a known size, and the counts of all words need not be moved to join them.
    often = stored(near.filter(F.col("contexts") >= LEAST_CONTEXTS), "often")
    shares = near.groupBy("entity").agg(F.sum("n").alias("mentions"))
    left = F.log2(F.col("total") / F.col("n"))
    disclosing = stored(
        often.join(counts, "word").filter(left <= LEFT_BITS)
        .join(shares, "entity").withColumn("bits", F.log2(every / F.col("mentions")) - left)
        .filter(F.col("bits") >= LEAST_BITS).select("entity", "word", _general("word").alias("general"), "bits"),
        "disclosing")
    general = disclosing.select("entity", "general").distinct()
    near_general = (near.withColumn("general", _general("word")).join(general, ["entity", "general"])
                    .groupBy("entity", "general").agg(F.sum("n").alias("n")))
    all_general = (counts.withColumn("general", _general("word"))
                   .join(general.select("general").distinct(), "general")
                   .groupBy("general").agg(F.sum("total").alias("total")))
    safe = near_general.join(all_general, "general").select("entity", "general", (left > LEFT_BITS).alias("safe"))
    return stored(disclosing.join(safe, ["entity", "general"]).groupBy("word").agg(
        F.max("bits").alias("bits"),
        F.when(F.min("safe"), F.first("general")).otherwise("").alias("replacement")), "words")


def _placed_words(docs: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """Where the words stand, one row for each text that has any: its hash as ``__text`` and ``__terms``."""
    hashed = docs.select(F.xxhash64(text).alias("__text"), F.col(text).alias("text"))
    # Stored, so that Spark knows its size before it chooses the join, and leaves texts where they are if it can.
    holding = stored(hashed.select("__text", _words(F.col("text")).alias("word"))
                     .join(words.select("word"), "word").select("__text").distinct(), "holding")
    each = (hashed.join(holding, "__text", "left_semi").dropDuplicates(["__text"])
            .select("__text", F.explode(matches(F.col("text"), WORD)).alias("m"))
            .withColumn("word", F.lower("m.found")).join(words, "word"))
    span = F.struct(F.col("m.start").alias("start"), F.lit(KINDS.index("term")).alias("kind"),
                    F.col("m.end").alias("end"), F.col("replacement").alias("replacement"))
    return each.groupBy("__text").agg(F.collect_list(span).alias("__terms"))


def sanitise(docs: DataFrame, text: str = "text", spans: str = "spans", out: str = "sanitised") -> DataFrame:
    """Add where personal data stands in each text, and the text without it.

    ``spans`` is an array of ``start, kind, end, replacement`` by start and then
    kind; ``kind`` is a place in ``KINDS``, offsets are in characters, the end
    exclusive.  In ``out`` values found by pattern are replaced by the name of
    their kind in brackets, and words that disclose one by their replacement.
    Null and empty texts have no span; a null text stays null.  Equal texts have
    equal spans.  Columns of the two names are replaced, others kept.
    """
    found = docs.withColumn("__values", protected_values(F.col(text)))
    words = disclosing_words(found, text, "__values")
    kinds = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    own = F.transform("__values", lambda v: F.struct(v["start"].alias("start"), v["kind"].alias("kind"),
                                                     v["end"].alias("end"), F.get(kinds, v["kind"]).alias("replacement")))
    placed = (found.withColumns({"__values": own, "__text": F.xxhash64(text)})
              .join(_placed_words(docs, words, text), "__text", "left"))
    every = F.array_sort(F.concat("__values", F.coalesce("__terms", F.array())))
    return (placed.withColumn(spans, every).withColumn(out, _without(F.col(text), F.col(spans)))
            .select(*[c for c in docs.columns if c not in (spans, out)], spans, out))


def _without(text: Column, spans: Column) -> Column:
    """The text with each span replaced; where spans overlap, the first one's replacement stands for all."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            F.when(s["start"] < done["end"], done["pieces"]).otherwise(F.concat(done["pieces"], F.array(
                F.substring(text, done["end"] + 1, s["start"] - done["end"]), s["replacement"]))).alias("pieces")),
        lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["end"] + 1, F.length(text))))
