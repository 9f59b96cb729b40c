"""Personal data in texts, and words that give it away.

Addresses and numbers are found by their format. A word can reveal them too, if it
hardly occurs without one and the same address or number close by. How strongly it
does is estimated from the whole corpus: the share of the word's texts in which it
stands beside that entity, against the share of texts with the entity at all. Neither a
frequent entity nor a small corpus makes a word that always tells it count for less. Words
above the thresholds are masked like the entity, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import matches
from basketry.llm.cluster import stored
from basketry.session import small_side

# Each format begins where a match can begin at all, and never gives back what it took, so that it takes linear time.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = f"(?:(?<!{LOCAL})|\\G){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?:(?<![0-9])|\\G)[0-9]++(?:\\.[0-9]++){3}"
CARD = "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = "\\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
WORD_BREAK = "[^\\p{L}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def add(total: Column, i: Column) -> Column:  # i counts from the last digit
        digit = F.substring(F.reverse(_digits(value)), i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), add) % 10 == 0


def entities(text: Column) -> Column:
    """Addresses and numbers as ``array<struct<kind, start, end, value>>``, by kind as in ``KINDS``, then start."""
    valid = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: F.forall(F.split(v, "\\."), lambda part: part.rlike("^0*(?:[1-9]?[0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": _passes_luhn,
        "phone": lambda v: F.length(_digits(v)).between(8, 15),
    }

    def of(kind: str, pattern: str) -> Column:
        named = lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))
        return F.transform(F.filter(matches(text, pattern), lambda m: valid[kind](m["value"])), named)

    return F.concat(*map(of, KINDS, (EMAIL, IP, CARD, PHONE)))


def _texts_with_words(rows: DataFrame) -> tuple[DataFrame, int]:
    """``(word, with_word)``, in how many distinct texts each word is, and the number of distinct texts.

    Every row counts, and the surplus of copied texts is taken off again. So no texts are shuffled, but one of
    each group of copies if they are too many to look for by a broadcast list.
    """
    words = lambda texts, weight: texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), WORD_BREAK))).alias("word"), weight.alias("n"))
    groups = stored(rows.groupBy(F.xxhash64("text").alias("copy")).agg(F.count("*").alias("rows"), F.min("_row").alias("_row")), "text-groups")
    copied = groups.where("rows > 1").select("_row", "rows")
    surplus = rows.join(small_side(copied), "_row").dropDuplicates(["_row"])
    seen = words(rows, F.lit(1)).unionByName(words(surplus, 1 - F.col("rows"))).groupBy("word").agg(F.sum("n").alias("with_word"))
    return seen, groups.count()


def revealing_words(rows: DataFrame, found: DataFrame, *, window: int = 100, min_texts: int = 5, min_share: float = 0.5,
                    min_evidence: float = 20.0) -> DataFrame:
    """``(word, kind, evidence)``: words that reveal an entity.

    ``rows`` has all texts (``text``, and ``_row``, equal only where id and text are),
    ``found`` the distinct ones with entities and their ``entities``. Words within ``window`` characters of an entity count as beside it. A
    word reveals the entity if it stands beside it in ``min_texts`` texts, if seeing the
    word removes at least ``min_share`` of the doubt whether the entity is there, and if
    chance alone would bring them together as often in less than one of two to the power of
    ``min_evidence`` cases (Chernoff's bound for the entity's share of all texts).
    """
    near = lambda e: F.concat_ws(" ", F.substring(F.col("text"), F.greatest(F.lit(1), e["start"] + 1 - window), F.least(F.lit(window), e["start"])),
                                 F.substring(F.col("text"), e["end"] + 1, F.lit(window)))
    beside = (found.select("text", F.explode("entities").alias("e"))
              .select(F.xxhash64("text").alias("copy"), F.col("e.kind").alias("kind"), F.col("e.value").alias("value"),
                      F.explode(F.array_distinct(F.split(F.lower(near(F.col("e"))), WORD_BREAK))).alias("word")))
    entity_texts = (found.select(F.xxhash64("text").alias("copy"), F.explode("entities").alias("e"))
                    .select("copy", F.col("e.value").alias("value")).distinct().groupBy("value").agg(F.count("*").alias("with_entity"))
                    .where(F.col("with_entity") >= min_texts))
    together = (beside.where(F.length("word") >= 3).distinct().groupBy("kind", "value", "word").agg(F.count("*").alias("both"))
                .where(F.col("both") >= min_texts).join(entity_texts, "value"))
    seen, total = _texts_with_words(rows)
    share, base = F.least(F.lit(1.0), F.col("both") / F.col("with_word")), F.col("with_entity") / F.lit(max(1, total))
    apart = F.when((F.col("share") < 1) & (F.col("base") < 1), (1 - F.col("share")) * F.log2((1 - F.col("share")) / (1 - F.col("base"))))
    evidence = F.col("with_word") * (F.col("share") * F.log2(F.col("share") / F.col("base")) + F.coalesce(apart, F.lit(0.0)))
    return (together.join(seen, "word").withColumns({"share": share, "base": base})
            .withColumn("evidence", evidence)
            .where((F.col("share") > F.col("base")) & (F.col("share") - F.col("base") >= min_share * (1 - F.col("base")))
                   & (F.col("evidence") >= min_evidence))
            .groupBy("word").agg(F.min("kind").alias("kind"), F.max("evidence").alias("evidence")))


def find_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """``(doc_id, text, entities, words)`` for every row of ``docs``.

    ``entities`` are the addresses and numbers, ``words`` the places of revealing
    words (``start, end, value``). Places count code points, with the end exclusive. NULL
    texts count as empty and have neither. Copies of a text count once for the estimates.
    Rows that repeat an id, or have none, each keep the places of their own text.
    ``thresholds`` are those of ``revealing_words``.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("_row", F.concat_ws(":", "doc_id", F.xxhash64("text")))  # equal only where id and text are
    found = stored(rows.withColumn("entities", entities(F.col("text"))).where(F.size("entities") > 0), "entities")
    words = stored(revealing_words(rows, found.dropDuplicates(["text"]), **thresholds), "words")
    holders = stored(rows.select("_row", F.explode(F.array_distinct(F.split(F.lower("text"), WORD_BREAK))).alias("word"))
               .join(small_side(words.select("word")), "word").groupBy("_row").agg(F.array_sort(F.collect_set("word")).alias("revealing")), "holders")
    pattern = F.concat(F.lit("(?iu)(?<!\\p{L})(?:"), F.array_join("revealing", "|"), F.lit(")(?!\\p{L})"))
    placed = rows.join(small_side(holders), "_row").select("_row", matches(F.col("text"), pattern).alias("words")).dropDuplicates(["_row"])
    none = lambda name, like: F.coalesce(F.col(name), F.expr(f"CAST(array() AS {like.schema[name].dataType.simpleString()})")).alias(name)
    return (rows.join(found.select("_row", "entities").dropDuplicates(["_row"]), "_row", "left").join(placed, "_row", "left")
            .select("doc_id", "text", none("entities", found), none("words", placed)))


def mask(found: DataFrame) -> DataFrame:
    """Replace each entity of ``find_personal_data`` by its kind in brackets, and remove revealing words."""
    cuts = F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("["), F.upper(e["kind"]), F.lit("]")).alias("put"))),
        F.transform("words", lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.lit("").alias("put")))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, c: Column) -> Column:  # a cut inside an earlier one adds nothing
        inside = c["start"] < state["at"]
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(F.lit(0), c["start"] - state["at"]))
        return F.struct(F.greatest(state["at"], c["end"]).alias("at"),
                        F.concat(state["out"], F.when(inside, F.lit("")).otherwise(F.concat(before, c["put"]))).alias("out"))

    masked = F.aggregate(cuts, start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", masked).drop("entities", "words")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the places of addresses and numbers, and all places as text."""
    found = find_personal_data(docs)
    place = lambda kind: lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])
    base = F.transform("entities", place(lambda e: e["kind"]))
    words = F.transform("words", place(lambda w: F.lit("word")))
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, words), ",").alias("spans"))
