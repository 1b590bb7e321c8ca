"""Find benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, units after numbers, and capitalised words turn
into typed placeholders. A word that starts a sentence is tried both as a name
and as a plain word. Windows of template words are
hashed and joined with those of the benchmark. A matching window counts only if
its placeholders are consistent: each benchmark value must stand for one value
in the document, and different names for different names. Windows are compared
word for word as well, without regard to case, which finds copies of short items
and of those that are mostly numbers or names.

Everything runs as column expressions. Of a document's windows, only those
whose first words also begin a benchmark window are hashed whole and joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, SHORTEST = 13, 8
BROADCAST_HASHES = 1_000_000  # of 8 bytes each
# windows of documents are looked at if their first words begin a benchmark window, by a bit set of fixed size
BEGINNING, BITS = 4, 1 << 20
# units that count as a placeholder when they follow a number
UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz ml l kb mb gb tb s sec ms min h hr hrs kwh w kw mph kmh "
         "inch inches feet foot yards miles meters metres grams pounds litres liters seconds minutes hours "
         "days weeks months years dollars cents euros pounds percent degrees").split()
# marks in front of words; a capitalised word that starts a sentence may be a name or not
NAME, UNIT, START = "\x01", "\x02", "\x03"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Lower-case words; names, units and starts of sentences carry a mark in front, numbers start with a digit."""
    named = F.regexp_replace(text, r"(\p{Lu})(?=\p{Ll})(?<=[\p{L}\p{N},;:]\s\p{Lu}|^, \p{Lu})", f"{NAME}$1")
    started = F.regexp_replace(named, rf"(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}])(\p{{Lu}})(?=\p{{Ll}})", f"{START}$1")
    joined = F.regexp_replace(F.lower(started), r"(\d)[.,](?=\d)", "$1")
    united = F.regexp_replace(joined, rf"(\d)\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    return F.array_remove(F.split(united, rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}{START}]+"), "")


def _unmarked(word: Column) -> Column:
    return F.when(word < "0", F.substring(word, 2, 1_000_000)).otherwise(word)


def _is_slot(word: Column) -> Column:
    return (word < ":") & ~word.startswith(START)


def _is_slot_or_start(word: Column) -> Column:
    return word < ":"


# ways to read a text: word for word, and with placeholders, where words that start a sentence are plain or names
FORMS = {"plain": None, "template": _is_slot, "started": _is_slot_or_start}


def _value(word: Column) -> Column:
    """A placeholder's value; a name has the same one wherever it stands."""
    return F.when(word.startswith(START), F.concat(F.lit(NAME), F.substring(word, 2, 1_000_000))).otherwise(word)


def _form(words: Column, is_slot: Callable[[Column], Column] | None) -> Column:
    if is_slot is None:
        return F.transform(words, _unmarked)
    return F.transform(words, lambda w: F.when(is_slot(w), F.when(w >= "0", "#").otherwise(F.substring(_value(w), 1, 1))).otherwise(_unmarked(w)))


def _beginning(form: Column, position: Column, width: int) -> Column:
    """Hash of the first words of a window."""
    return F.xxhash64(*[F.get(form, position + k) for k in range(-1, min(width, BEGINNING) - 1)])


def _windows(text: Column, widths: list[int], known: Column | None = None) -> Column:
    """Per window: hash of its words and of its beginning, position, and the values in its placeholders.

    Every window comes word for word, without values, and in the other FORMS
    where these differ. ``known`` is a set of beginnings as
    ``_beginning_bits`` makes it; windows that begin otherwise are left out.
    """
    def of(words: Column, form: Column, name: str) -> Column:
        n, is_slot = F.size(form), FORMS[name]

        def values(i: Column, width: int) -> Column:
            return F.array().cast("array<string>") if is_slot is None else F.array_compact(
                F.transform(F.slice(words, i, width), lambda w: F.when(is_slot(w), _value(w))))

        def differs(i: Column, width: int) -> Column:
            return F.lit(True) if is_slot is None else F.exists(
                F.slice(words, i, width), is_slot if name == "template" else lambda w: w.startswith(START))

        def sized(starts: Column, width: int) -> Column:
            return F.transform(F.filter(starts, lambda i: (i <= n - width + 1) & differs(i, width)), lambda i: F.struct(
                F.xxhash64(F.slice(form, i, width)).alias("hash"), i.alias("position"), values(i, width).alias("values"),
                _beginning(form, i, width).alias("beginning")))

        def is_known(i: Column) -> Column:
            return reduce(Column.__or__, [_with(F.pmod(_beginning(form, i, k), F.lit(BITS)).cast("int"), lambda bit: F.getbit(
                F.get(known, F.shiftright(bit, 6)), bit.bitwiseAND(63)) == 1) for k in sorted({min(w, BEGINNING) for w in widths})])

        starts = F.when(n >= widths[0], F.sequence(F.lit(1), n - widths[0] + 1))
        if known is not None:
            starts = F.filter(starts, is_known)
        return _with(starts, lambda s: F.flatten(F.array_compact(F.array(*[sized(s, w) for w in widths]))))

    return _with(_words(text), lambda words: _with(F.struct(
        words.alias("words"), *[_form(words, is_slot).alias(name) for name, is_slot in FORMS.items()]), lambda t: F.concat(
        *[of(t["words"], t[name], name) for name in FORMS])))


def _beginning_bits(windows: DataFrame) -> Column:
    """A constant array of BITS bits, 64 to an item, with those of all ``beginning`` hashes set."""
    bit = F.pmod("beginning", F.lit(BITS))
    items = windows.groupBy(F.shiftright(bit, 6).alias("item")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(beginning, {BITS}) & 63))")).alias("bits"))
    found = dict(map(tuple, items.collect()))
    return F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(BITS // 64))), ",").cast("array<long>")


def _is_consistent(slots: Column) -> Column:
    """Whether each benchmark value stands for one value, and different names for different names.

    Different numbers or units may become equal: 5 and 3 apples can turn into 4 and 4.
    """
    names = F.filter(slots, lambda s: s["theirs"].startswith(NAME))
    return (F.size(F.array_distinct(slots["theirs"])) == F.size(slots)) & (F.size(F.array_distinct(names["ours"])) == F.size(names))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents: doc_id, text_key, item_id, n_windows, same_values.

    A document holds an item if it shares a window of 13 words with it, or the
    whole item where that is shorter. Placeholders in a window may have other,
    consistent values if it has 8 words or more and at least half of them are
    plain; else every word must be the same. So an item of very few words is
    found in each document that has them in a row. ``n_windows`` counts the consistent windows of
    the best alignment, ``same_values`` tells if no value was changed there,
    and ``text_key`` is the hash of the text. Null and empty texts hold
    nothing. Repeated documents and items give one row for each pair of ids.
    An empty table on either side gives an empty result.
    """
    items = benchmark.select("item_id", F.size(_words(F.col("text"))).alias("n"), "text").where(F.col("n") > 0)
    widths = sorted(r[0] for r in items.select(F.least("n", F.lit(WINDOW))).distinct().collect()) or [WINDOW]
    wanted = None
    for width in widths:
        sized = items.where(F.least("n", F.lit(WINDOW)) == width)
        # within a document, an item's first word may or may not start a sentence
        texts = sized.select("item_id", F.explode(F.array("text", F.concat(F.lit(", "), "text"))).alias("text")).distinct()
        part = texts.select("item_id", F.explode_outer(_windows(F.col("text"), [width])).alias("w")).select(
            "item_id", F.col("w.hash").alias("hash"), F.col("w.position").alias("item_position"),
            F.col("w.values").alias("item_values"), F.col("w.beginning").alias("beginning")).where(
                F.size("item_values") <= (width // 2 if width >= SHORTEST else 0)).distinct()
        wanted = part if wanted is None else wanted.unionByName(part)
    known = _beginning_bits(wanted)
    wanted = wanted.drop("beginning")
    hashes = wanted.select("hash").distinct()
    # a hash join per window where the benchmark's hashes have a small bound, a shuffled join beyond it
    if hashes.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(_windows(F.col("text"), widths, known)).alias("w")).select(
        "doc_id", "text_key", F.col("w.hash").alias("hash"), F.col("w.position").alias("position"), F.col("w.values").alias("values")
    ).join(hashes, "hash", "left_semi")

    slots = F.array_distinct(F.arrays_zip(F.col("item_values").alias("theirs"), F.col("values").alias("ours")))
    runs = found.join(wanted, "hash").select(
        "doc_id", "text_key", "item_id", (F.col("position") - F.col("item_position")).alias("shift"), "item_position", slots.alias("slots")
    ).where(_is_consistent(F.col("slots"))).groupBy("doc_id", "text_key", "item_id", "shift").agg(
        F.size(F.collect_set("item_position")).alias("n_windows"),
        F.size(F.collect_set(F.when(F.forall("slots", lambda s: s["theirs"] == s["ours"]), F.col("item_position")))).alias("n_same"))
    unchanged = F.col("n_same") == F.col("n_windows")
    return runs.groupBy("doc_id", "text_key", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.max_by(unchanged, F.struct("n_windows", unchanged)).alias("same_values"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Null and empty texts hold nothing and stay, as does everything if the
    benchmark is empty. Other columns, of any name, are handed on.
    """
    leaked = find_leaks(docs, benchmark).select(F.col("text_key").alias("leaked_key")).distinct()
    rows = docs.select(F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    return rows.join(leaked, F.col("text_key") == F.col("leaked_key"), "left_anti").select("row.*")


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    leaks = find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return leaks.select("doc_id", "item_id", "n_windows", "same_values")
