"""Benchmark decontamination that also finds questions whose numbers or names were changed.

Both sides are rewritten as templates: numbers, units after a number, and
capitalised words become typed placeholders, neighbouring capitalised words one
for the whole name.  Template windows are joined by
hash.  A re-parameterised copy keeps the template and swaps the values, each
for the same other value throughout.  Where the values facing each other do not
map like that, the windows that hold them do not count.

A template of fewer words than a window would fit too many texts, so such short
items are looked for word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import let

CAPITALISED = r"[\p{L}&&[^\p{Lu}\p{Lt}]]*+[\p{Lu}\p{Lt}]\p{L}*+"
#: What may stand between the words of one name: spaces, hyphens, apostrophes, and the point after an initial.
JOINT = r"(?:(?<!\p{L}\p{L})\.[\s'’-]*+|[\s'’-]++)"
TOKEN = rf"{CAPITALISED}(?:{JOINT}{CAPITALISED})*+|\p{{L}}+|\p{{N}}+(?:[.,]\p{{N}}+)*"
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = (
    "mm cm m km g kg t l ml s min h hour hours day days week weeks month months year years percent "
    "usd eur dollars euros cents mile miles foot feet inch inches pound pounds ounce ounces litre litres metre metres"
).split()
SINGULAR = {u: u[:-1] for u in UNITS if u.endswith("s") and u[:-1] in UNITS} | {"feet": "foot", "inches": "inch"}
WINDOW = 5
#: Items of fewer words are no sentence; they only match a document that consists of them.
SHORTEST = 3
#: Share of an item's template windows that a document must repeat.
MIN_SHARE = 0.8


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def template(words: Column) -> Column:
    """Words with numbers, units and names replaced by typed placeholders."""
    def number(w: Column) -> Column:
        return (w >= "0") & (w < ":")

    def typed(w: Column, i: Column) -> Column:
        return (
            F.when(number(w), NUMBER)
            .when(w.isin(UNITS) & (i > 0) & number(F.get(words, i - 1)), UNIT)
            .when(F.lower(w) != w, NAME)
            .otherwise(w)
        )

    return F.transform(words, typed)


def _starts(words: Column, length: int, alone: bool) -> Column:
    """First positions of all windows of ``length`` words; if ``alone``, only of a text that is one such window."""
    fits = F.size(words) == length if alone else F.size(words) >= length
    return F.when(fits, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))


def _windows(words: Column, placed: Column, short: Sequence[int], within: int, window: Callable[[Column, Column, int], Column]) -> Column:
    """``window(source, start, length)`` of every template window, and of the word windows of the lengths ``short``.

    Word windows of fewer than ``within`` words are not cut from longer texts.
    """
    def of(source: Column, length: int, alone: bool = False) -> Column:
        return F.transform(_starts(source, length, alone), lambda i: window(source, i, length))

    return F.concat(of(placed, WINDOW), *[of(words, n, n < within) for n in short])


def window_hashes(text: Column, short: Sequence[int] = (), within: int = SHORTEST) -> Column:
    """The hash of every window of a text."""
    return let(tokens(text), lambda w: let(template(w), lambda t: _windows(
        w, t, short, within, lambda source, i, n: F.xxhash64(F.slice(source, i, n)))))


def windows(text: Column, short: Sequence[int] = (), within: int = SHORTEST) -> Column:
    """Every window of a text: position, hash, and the values behind its placeholders (null elsewhere)."""
    singular = F.create_map(*[F.lit(x) for pair in SINGULAR.items() for x in pair])

    def of(w: Column, t: Column) -> Column:
        values = F.transform(w, lambda x, i: F.when(F.get(t, i) == NAME, F.regexp_replace(x, r"[^\p{L}]+", " ")).when(
            F.get(t, i) == UNIT, F.coalesce(F.element_at(singular, x), x)).when(F.get(t, i) == NUMBER, x))
        return let(values, lambda v: _windows(w, t, short, within, lambda source, i, n: F.struct(
            i.alias("at"), F.xxhash64(F.slice(source, i, n)).alias("hash"), F.slice(v, i, n).alias("values"))))

    return let(tokens(text), lambda w: let(template(w), lambda t: of(w, t)))


def _clashing(facing: Column) -> Column:
    """The item's values that clash along one alignment, given its facing windows.

    A value that faces two others clashes.  Two values may face the same one, as
    new values drawn for two places can coincide, unless the item repeats one of
    them: then it relies on telling them apart.
    """
    slots = F.array_distinct(F.flatten(F.transform(facing, lambda x: F.filter(F.transform(x["item_values"], lambda v, i: F.struct(
        (x["item_at"] + i).alias("at"), v.alias("item"), F.get(x["values"], i).alias("doc"))), lambda s: s["item"].isNotNull()))))
    pairs = let(slots, lambda all_slots: F.array_distinct(F.transform(all_slots, lambda s: F.struct(
        s["item"].alias("item"), s["doc"].alias("doc"),
        F.exists(all_slots, lambda o: (o["item"] == s["item"]) & (o["at"] != s["at"])).alias("repeated")))))

    def clash(a: Column, b: Column) -> Column:
        return (a["item"] == b["item"]) & (a["doc"] != b["doc"]) | (
            (a["doc"] == b["doc"]) & (a["item"] != b["item"]) & (a["repeated"] | b["repeated"]))

    return let(pairs, lambda p: F.transform(F.filter(p, lambda a: F.exists(p, lambda b: clash(a, b))), lambda a: a["item"]))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE,
) -> DataFrame:
    """Documents that repeat a benchmark item: ``id_col``, ``item_id`` and ``share`` of the item's windows found.

    Windows whose values clash do not count toward ``share``; values are
    compared along one alignment of document and item at a time, so a document
    may repeat an item twice with different values.  Where alignments differ on
    a window, the one with most windows left decides, or those without a clash.
    An item of three or four words is found where a document holds the same words in a row, a shorter one where it is
    the whole document.  Null and empty texts on either side match nothing; repeated rows do not change the result.
    """
    item_words = F.size(tokens(F.col(item_text_col)))
    short = sorted(r[0] for r in benchmark.select(item_words).filter(item_words.between(1, WINDOW - 1)).distinct().collect())
    items = benchmark.select(F.col(item_col).alias("item_id"), F.explode(windows(F.col(item_text_col), short, WINDOW)).alias("w")).select(
        "item_id", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash"), F.col("w.values").alias("item_values")).distinct()
    needed = items.groupBy("item_id").agg(
        F.count_distinct("hash").alias("windows"), F.count_distinct("item_at").alias("places"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    hashes = items.select("item_id", "hash").distinct()
    touched = texts.select("_id", F.explode(window_hashes(F.col("_text"), short)).alias("hash")).join(hashes, "hash")
    likely = touched.groupBy("_id", "item_id").agg(F.count_distinct("hash").alias("found")).join(needed, "item_id").filter(
        F.col("found") >= min_share * F.col("windows")).select("_id", "item_id")

    near = texts.join(likely.select("_id").distinct(), "_id", "left_semi").select(
        "_id", F.explode(windows(F.col("_text"), short)).alias("w")).select("_id", "w.*")
    facing = near.join(items, "hash").join(likely, ["_id", "item_id"]).withColumn("shift", F.col("at") - F.col("item_at"))
    aligned = facing.groupBy("_id", "item_id", "shift").agg(
        F.collect_set(F.struct("item_at", "hash", "item_values", "values")).alias("facing"))
    judged = let(_clashing(F.col("facing")), lambda bad: F.transform("facing", lambda x: F.struct(
        x["item_at"].alias("item_at"), x["hash"].alias("hash"), (F.size(bad) == 0).alias("clean"),
        (~F.coalesce(F.arrays_overlap(x["item_values"], bad), F.lit(False))).alias("fits"))))
    left = F.size(F.filter("judged", lambda x: x["fits"])).alias("left")
    places = aligned.select("_id", "item_id", judged.alias("judged")).select("_id", "item_id", left, F.explode("judged").alias("w")).groupBy(
        "_id", "item_id", "w.item_at", "w.hash").agg(F.max(F.struct("left", "w.fits")).alias("best"), F.max("w.clean").alias("clean"))
    found = places.groupBy("_id", "item_id").agg(
        F.count_if("best.fits").alias("fitting"), F.count_distinct(F.when(F.col("clean"), F.col("hash"))).alias("found"))
    share = F.greatest(F.col("found") / F.col("windows"), F.col("fitting") / F.col("places"))
    return found.join(needed, "item_id").filter(share >= min_share).select(F.col("_id").alias(id_col), "item_id", share.alias("share"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    found = contaminated(docs, benchmark, id_col, **columns).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
