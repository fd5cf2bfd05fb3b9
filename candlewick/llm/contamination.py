"""Benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.storage import stored
from candlewick.sources.tables import read_table

#: Words in a window. A shorter item can't be told from chance text and isn't sought.
WINDOW = 8
#: A window with fewer plain words than this, the others being placeholders, is sought by its own words only.
PLAIN_WORDS = 4
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.5
#: Parts of an item count together if words put in or left out between them shift them by up to this many places.
SHIFT = 8
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()
#: What parts words: ASCII signs, Latin-1 signs, and general and wide punctuation.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]+"
#: Separators within a number, such as those of 1,000.5, which is one word.
IN_NUMBER = r"[.,](?<=[0-9].)(?=[0-9])"
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"


def _words() -> Column:
    return F.split(F.regexp_replace("text", IN_NUMBER, ""), GAPS)


def _typed(word: Column) -> Column:
    """A placeholder for a number, a unit or a capitalised word; any other word stays."""
    start = F.substring(word, 1, 1)
    return F.when(start != F.lower(start), NAME).when(word.isin(UNITS), UNIT).when(start.between("0", "9"), NUMBER).otherwise(word)


def _exact(own: Column) -> Column:
    return F.xxhash64(own, F.lit("own words"))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """The key, place and hash of every window of the texts, and the hashes of its own words.

    The hash is that of the template, or of the own words where the template has too few plain ones.
    """
    each = lambda words: F.struct(
        F.transform(words, lambda w: F.xxhash64(_typed(w))).alias("typed"),
        F.transform(words, lambda w: F.xxhash64(F.lower(w))).alias("own"),
        F.transform(words, lambda w: (_typed(w) == w).cast("int")).alias("plain"),
    )
    plain = lambda x, i: sum((F.get(x["plain"], i + k) for k in range(1, WINDOW)), F.get(x["plain"], i))
    template = lambda x, i: F.xxhash64(*(F.get(x["typed"], i + k) for k in range(WINDOW)))
    window = lambda x, i: F.struct(
        F.when(plain(x, i) >= PLAIN_WORDS, template(x, i)).otherwise(_exact(F.slice(x["own"], i + 1, WINDOW))).alias("hash"),
        F.slice(x["own"], i + 1, WINDOW).alias("own"),
    )
    windows = lambda x: F.when(
        F.size(x["typed"]) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(x["typed"]) - WINDOW), lambda i: window(x, i))
    )
    # As the argument of a function, each step's result is made once for all windows.
    found = F.transform(F.transform(F.array(_words()), each), windows)[0]
    return texts.select(key, F.posexplode(found).alias("place", "window")).select(key, "place", "window.hash", "window.own")


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SHARE) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, windows, share, reparameterised.

    Texts become templates: numbers, units and capitalised words turn into typed placeholders.
    A document wholly in capitals is read in lower case, and items are sought so too.
    Windows of eight template words are joined by hash; those with few plain words must be equal.
    A document holds an item when ``least`` of the item's windows lie in it, or as many words
    as such a run would have. Parts between which words were put in, left out or exchanged add up.
    In each part values agree: a value of the item stands for one value in the document,
    wherever it recurs. ``share`` is that of the item's words found, and ``reparameterised`` tells that
    some value differs. Null texts hold nothing; repeated items are reported by item_id; rows
    with a null id are left out. Other columns of either table are ignored.
    """
    read = F.when(F.col("text") == F.upper("text"), F.lower("text")).otherwise(F.col("text"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), read.alias("text"))
    item = F.struct(F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))  # ids may repeat with other texts
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(item.alias("item_id"), "text").distinct()
    small = items.select("item_id", F.lower("text").alias("text"))
    windows = _windows(items, "item_id").union(_windows(small, "item_id"))
    sought = windows.select("item_id", "place", F.explode(F.array("hash", _exact(F.col("own")))).alias("hash"))
    sought = stored(sought.select("item_id", F.col("place").alias("item_place"), "hash").distinct(), "item-windows")
    here = F.slice("words", F.col("item_place") + 1, WINDOW)
    places = sought.select("item_id", "item_place").distinct().join(items.select("item_id", _words().alias("words")), "item_id")
    places = places.select("item_id", "item_place", here.alias("here"), (F.size(F.filter(here, lambda w: _typed(w) == w)) >= PLAIN_WORDS).alias("plain"))
    places = stored(places, "item-places")
    sizes = places.groupBy("item_id").agg((F.count("*") + WINDOW - 1).alias("item_words"), F.count_if("plain").alias("item_plain"))
    enough = lambda plain, words: ((F.col("item_plain") > 0) & (plain >= least * F.col("item_plain"))) | (
        words >= least * F.col("item_words") + (1 - least) * (WINDOW - 1)
    )

    # The written table's size tells Spark whether it can broadcast the items' windows.
    found = _windows(docs, "doc_id").join(sought, "hash")
    found = stored(found.select("doc_id", "place", "item_id", "item_place", F.col("own").alias("there")).distinct(), "item-finds")
    line = found.withColumn("line", F.col("place") - F.col("item_place")).join(places, ["item_id", "item_place"])
    held = line.groupBy("doc_id", "item_id").agg(F.count_distinct("item_place").alias("n")).join(sizes, "item_id")
    held = held.where(enough(F.col("n"), F.col("n") * WINDOW)).select("doc_id", "item_id", "item_words", "item_plain")
    line = line.join(held, ["doc_id", "item_id"])
    pairs = line.select("doc_id", "item_id", "line", F.explode(F.arrays_zip("here", "there")).alias("w"))
    values = pairs.groupBy("doc_id", "item_id", "line", F.col("w.here").alias("here")).agg(F.min("w.there").alias("least"), F.max("w.there").alias("most"))
    agreed = values.groupBy("doc_id", "item_id", "line").agg(
        F.bool_and(F.col("least") == F.col("most")).alias("agreed"), F.bool_or(F.col("least") != F.xxhash64(F.lower("here"))).alias("changed")
    )
    # A part counts by itself and in two overlapping ranges of lines, so that parts up to SHIFT apart meet in one.
    ranges = [F.struct(F.lit(k).alias("kind"), F.floor(at).alias("at")) for k, at in enumerate((F.col("line"), F.col("line") / (2 * SHIFT), (F.col("line") + SHIFT) / (2 * SHIFT)))]
    parts = line.join(agreed.where("agreed"), ["doc_id", "item_id", "line"]).withColumn("near", F.explode(F.array(*ranges)))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("item_place", F.col("item_place") + WINDOW - 1))))
    groups = parts.groupBy("doc_id", "item_id", "near", "item_words", "item_plain").agg(
        F.count_distinct("item_place").alias("windows"), F.count_distinct(F.when(F.col("plain"), F.col("item_place"))).alias("plain"),
        F.size(covered).alias("words"), F.bool_or("changed").alias("changed"),
    )
    return groups.where(enough(F.col("plain"), F.col("words"))).groupBy("doc_id", F.col("item_id.id").alias("item_id")).agg(
        F.max("windows").alias("windows"), F.max(F.col("words") / F.col("item_words")).alias("share"), F.bool_and("changed").alias("reparameterised")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, to keep test answers out of training data."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
