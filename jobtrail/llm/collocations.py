"""Phrases whose words belong together, from counts of all phrases in a corpus.

Tasks count phrases in a HAT-trie: the first words of phrases are its nodes, and
what follows them lies in hash containers; a container that grows too large bursts
into nodes for the second words with containers of their own. When the trie is
full, its largest subtrees leave it whole as runs sorted by phrase, and Spark
adds up the runs, each phrase in the partition of its own words, so that
frequent first words load no single task.

A phrase can't be more frequent than its parts. Words are counted first, then
pairs of frequent words, then three and four words made of frequent pairs, these
by their hashes alone, and last the phrases that may be frequent. What is
frequent is handed on as a bit set of fixed size; wrong hits are counted with the
phrases and dropped afterwards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.bitset import bits_of, may_hold
from jobtrail.llm.storage import saved

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_PIECES = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
HASH_BITS = 40  # of the hash by which phrases are counted first; all but the last 24 choose a partition
_ID_BITS = 21
_ID = 2**_ID_BITS - 1
_TURN = np.uint64(23)


class PhraseTrie:
    """Counts of phrases of word ids: first word, then the packed ids of up to three more."""

    def __init__(self, burst: int = 4096):
        self.burst, self.size = burst, 0
        self.containers: dict[int, dict] = {}
        self.nodes: dict[int, dict[int, dict]] = {}  # first words whose container burst

    def add(self, firsts: list[int], rests: list[int]) -> None:
        containers, nodes, burst = self.containers, self.nodes, self.burst
        for first, rest in zip(firsts, rests):
            box = containers.get(first)
            if box is None:
                if first in nodes:
                    box = nodes[first].setdefault(rest >> 2 * _ID_BITS, {})
                else:
                    box = containers[first] = {}
            seen = box.get(rest)
            if seen is not None:
                box[rest] = seen + 1
                continue
            box[rest] = 1
            self.size += 1
            if len(box) > burst and first in containers:
                parts = nodes[first] = defaultdict(dict)
                for key, n in containers.pop(first).items():
                    parts[key >> 2 * _ID_BITS][key] = n

    def taken_out(self, down_to: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, packed rests and counts of the largest subtrees, which leave the trie."""
        subtrees = [(len(box), first, None) for first, box in self.containers.items()]
        subtrees += [(len(box), first, second) for first, parts in self.nodes.items() for second, box in parts.items()]
        subtrees.sort(key=lambda s: -s[0])
        firsts, rests, counts = [], [], []
        for n, first, second in subtrees:
            if self.size <= down_to:
                break
            box = self.containers.pop(first) if second is None else self.nodes[first].pop(second)
            self.size -= n
            firsts.append(np.full(n, first))
            rests.append(np.fromiter(box.keys(), np.int64, n))
            counts.append(np.fromiter(box.values(), np.int64, n))
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (firsts, rests, counts))


class _FrequentWords(dict):
    """Ids from 1 on of words that may be frequent. All others, and the ends of pieces, are 0, as no phrase goes across them."""

    def __init__(self, frequent: np.ndarray):
        super().__init__()
        self.frequent, self.words, self.hashes = frequent, [b""], np.zeros(1, np.uint64)

    def coded(self, words: list[bytes]) -> np.ndarray:
        new = [word for word in set(words) if word not in self]
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in new], np.uint64)
        kept = np.flatnonzero(may_hold(self.frequent, hashes)).tolist()
        self.hashes = np.concatenate([self.hashes, hashes[kept]])
        for k in kept:
            self[new[k]] = len(self.words)
            self.words.append(new[k])
        return np.fromiter(map(self.get, words, repeat(0)), np.int64, len(words))


def _together(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words from theirs."""
    return first ^ (second << _TURN | second >> np.uint64(64) - _TURN)


def _pairs(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two known words stand together, and the hashes of these pairs."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return at, _together(hashes[ids[at]], hashes[ids[at + 1]])


def _longer(ids: np.ndarray, hashes: np.ndarray, at: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of the phrases follows another by one word, and the hashes of both together, a word longer than each."""
    k = np.flatnonzero(at[1:] == at[:-1] + 1)
    return at[k], _together(hashes[ids[at[k]]], phrases[k + 1])


def _frequent(found: tuple[np.ndarray, np.ndarray], frequent: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    kept = may_hold(frequent.value, found[1])
    return found[0][kept], found[1][kept]


def _windows(ids: np.ndarray, hashes: np.ndarray, pairs: Broadcast, longer: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """From each word on the longest phrase that is frequent with all its parts: its first word and the packed rest."""
    twos = _frequent(_pairs(ids, hashes), pairs)
    threes = _frequent(_longer(ids, hashes, *twos), longer)
    fours = _frequent(_longer(ids, hashes, *threes), longer)
    third, fourth = np.zeros((2, len(ids)), np.int64)
    third[threes[0]] = ids[threes[0] + 2]
    fourth[fours[0]] = ids[fours[0] + 3]
    at = twos[0]
    return ids[at], ids[at + 1] << 2 * _ID_BITS | third[at] << _ID_BITS | fourth[at]


def _run(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted phrases of a language as rows in the order of the phrases."""
    rows = pa.table({"phrase": phrases.cast(pa.string()), "n": pa.array(counts, pa.int64())}).sort_by("phrase")
    for batch in rows.to_batches(50_000):
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(batch)), batch["phrase"], batch["n"]], names=["lang", "phrase", "n"])


def _phrases_of(words: list[bytes], part: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """All phrases of two to four words in a part of a trie; a node's count holds those of the longer phrases below it."""
    order = np.lexsort((part[1], part[0]))
    firsts, rests, counts = (column[order] for column in part)
    found = []
    for shift in (0, _ID_BITS, 2 * _ID_BITS):
        there = (rests >> shift & _ID) > 0
        heads, keys = firsts[there], rests[there] >> shift << shift
        if len(heads):
            at = np.flatnonzero(np.append(True, (heads[1:] != heads[:-1]) | (keys[1:] != keys[:-1])))
            found.append((heads[at], keys[at], np.add.reduceat(counts[there], at)))
    firsts, rests, counts = (np.concatenate(column) for column in zip(*found))
    texts = pa.array(words, pa.binary())
    ids = [firsts, *(rests >> shift & _ID for shift in (2 * _ID_BITS, _ID_BITS, 0))]
    columns = [pc.if_else(pa.array(x > 0), texts.take(pa.array(x)), None) for x in ids]
    return pc.binary_join_element_wise(*columns, b" ", null_handling="skip"), counts


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of about a million characters at a time; a line feed stands between pieces."""
    def split(texts: list[str]) -> list[bytes]:
        pieces = "\n".join(texts).encode().lower().translate(_TO_PIECES)
        return [word for word in pieces.replace(b"\n", b" \n ").split(b" ") if word]

    for batch in batches:
        held = defaultdict(list)
        size = 0
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang.as_py()].append(text.as_py())
            size += len(text.as_buffer())
            if size > 1_000_000:
                yield from ((lang, split(texts)) for lang, texts in held.items())
                held.clear()
                size = 0
        yield from ((lang, split(texts)) for lang, texts in held.items())


def _count_words(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the single words in a partition; the empty phrase counts all words."""
    counts: dict[str, Counter] = defaultdict(Counter)
    totals = Counter()

    def runs() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield from _run(lang, pa.array(found.keys(), pa.binary()), np.fromiter(found.values(), np.int64, len(found)))
        counts.clear()

    for lang, words in _words_by_language(batches):
        counts[lang].update(words)
        totals[lang] += len(words) - counts[lang].pop(b"\n", 0)
        if sum(map(len, counts.values())) > most:
            yield from runs()
    yield from runs()
    for lang, n in totals.items():
        yield from _run(lang, pa.array([b""]), np.array([n]))


def _count_hashes(batches: Iterator[pa.RecordBatch], words: Broadcast, pairs: Broadcast | None, fewest: int, most: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of hashes: of pairs of frequent words or, given the frequent ``pairs``, of three and four words made of them.

    Hashes with the same first bits are one row, with the last three bytes of
    each and its count. A count stops at ``fewest``, as more makes no difference.
    """
    known: dict[str, _FrequentWords] = {}
    held, size = [], 0

    def run() -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(held), return_counts=True)
        starts = np.searchsorted(hashes, np.arange(2**(HASH_BITS - 24), dtype=np.uint64) << np.uint64(24))
        prefixes = np.flatnonzero(np.diff(starts, append=len(hashes)))
        ends = np.append(starts[prefixes], len(hashes))
        rests = hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        counts = np.minimum(n, fewest).astype(np.min_scalar_type(fewest))
        packed = [pa.Array.from_buffers(pa.binary(), len(prefixes), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(x.tobytes())])
                  for x, width in ((rests, 3), (counts, counts.itemsize))]
        return pa.RecordBatch.from_arrays([pa.array(prefixes), *packed], names=["prefix", "rests", "counts"])

    for lang, found in _words_by_language(batches):
        vocabulary = known.setdefault(lang, _FrequentWords(words.value))
        ids = vocabulary.coded(found)
        groups = [_pairs(ids, vocabulary.hashes)]
        if pairs is not None:
            threes = _longer(ids, vocabulary.hashes, *_frequent(groups[0], pairs))
            groups = [threes, _longer(ids, vocabulary.hashes, *threes)]
        for _, hashes in groups:
            held.append(hashes >> np.uint64(64 - HASH_BITS))
            size += len(hashes)
        if size > 8 * most:
            yield run()
            held, size = [], 0
        if sum(map(len, known.values())) > _ID // 2:
            known.clear()
    if size:
        yield run()


def _frequent_hashes(batches: Iterator[pa.RecordBatch], fewest: int, most: int) -> Iterator[pa.RecordBatch]:
    """Hashes that runs, merged in the order of their prefixes, count ``fewest`` times; holds one prefix at a time and what has just come."""
    held, size = [], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        hashes, at = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        return hashes, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

    def keys(hashes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array((hashes << np.uint64(64 - HASH_BITS)).view(np.int64))], names=["key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rests = np.frombuffer(b"".join(batch["rests"].to_pylist()), np.uint8).reshape(-1, 3)
        prefixes = batch["prefix"].to_numpy().astype(np.uint64) << np.uint64(24)
        hashes = np.repeat(prefixes, pc.binary_length(batch["rests"]).to_numpy() // 3)
        hashes |= np.pad(rests, ((0, 0), (0, 1))).view("<u4").ravel()
        held.append((hashes, np.frombuffer(b"".join(batch["counts"].to_pylist()), np.min_scalar_type(fewest))))
        size += len(hashes)
        if size > 8 * most:
            hashes, n = summed()
            done = np.searchsorted(hashes, prefixes[-1])
            yield keys(hashes[:done][n[:done] >= fewest])
            held, size = [(hashes[done:], n[done:])], 0
    if held:
        hashes, n = summed()
        yield keys(hashes[n >= fewest])


def _count_phrases(batches: Iterator[pa.RecordBatch], words: Broadcast, pairs: Broadcast, longer: Broadcast, most: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrases of two to four words that may be frequent."""
    known: dict[str, tuple[_FrequentWords, PhraseTrie]] = {}
    for lang, found in _words_by_language(batches):
        if lang not in known:
            known[lang] = _FrequentWords(words.value), PhraseTrie()
        vocabulary, trie = known[lang]
        ids = vocabulary.coded(found)
        firsts, rests = _windows(ids, vocabulary.hashes, pairs, longer)
        trie.add(firsts.tolist(), rests.tolist())
        if sum(t.size for _, t in known.values()) > most:
            for name, (vocabulary, trie) in known.items():
                part = trie.taken_out(trie.size // 2)
                if len(part[0]):
                    yield from _run(name, *_phrases_of(vocabulary.words, part))
        if sum(len(v) for v, _ in known.values()) > _ID // 2:
            # word ids are used up
            yield from _all_of(known)
    yield from _all_of(known)


def _all_of(known: dict[str, tuple[_FrequentWords, PhraseTrie]]) -> Iterator[pa.RecordBatch]:
    for lang, (vocabulary, trie) in known.items():
        if trie.size:
            yield from _run(lang, *_phrases_of(vocabulary.words, trie.taken_out(0)))
    known.clear()


def frequent_phrases(docs: DataFrame, fewest: int = 30, most_in_memory: int = 500_000) -> DataFrame:
    """All phrases of up to four words that occur ``fewest`` times in texts of one language: lang, phrase, n.

    The empty phrase stands for all words of a language, however few. See
    ``collocations`` for words and odd input.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")

    def merged(count: Callable, name: str) -> DataFrame:
        runs = rows.mapInArrow(partial(count, most=most_in_memory), "lang string, phrase string, n long").repartition("lang", "phrase")
        return saved(runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= fewest) | (F.col("phrase") == "")), name)

    words = merged(_count_words, "phrase-words")
    share = docs.sparkSession.sparkContext.broadcast
    known_words = share(bits_of(words.where("phrase != ''").select(F.xxhash64("phrase").alias("key")), "key"))

    def frequent(pairs: Broadcast | None) -> Broadcast:
        runs = rows.mapInArrow(partial(_count_hashes, words=known_words, pairs=pairs, fewest=fewest, most=most_in_memory),
                               "prefix long, rests binary, counts binary")
        merged_runs = runs.repartition("prefix").sortWithinPartitions("prefix")
        return share(bits_of(merged_runs.mapInArrow(partial(_frequent_hashes, fewest=fewest, most=most_in_memory), "key long"), "key"))

    pairs = frequent(None)
    longer = frequent(pairs)
    return words.unionByName(merged(partial(_count_phrases, words=known_words, pairs=pairs, longer=longer), "phrases"))


def _words_of(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, fewest: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at blanks and tabs; A-Z count as a-z. A phrase has two to four words
    within a piece and occurs ``a`` times, at least ``fewest``. Cut in two, its
    parts occur ``l`` and ``r`` times, and its score is 2,000,000 a / (l + r),
    rounded down, at the cut where that is lowest (the first of such). Phrases
    within a longer one that occurs at least 0.8 times as often are left out.
    ``n`` counts all words of the language.

    A null language is ``und``. Null and empty texts have no words. Repeated
    rows count again. A table without such phrases gives an empty result. Ties
    go to the more frequent phrase, then to the first in byte order.
    """
    counts = frequent_phrases(docs, fewest)
    exact = F.lit(1).cast("decimal(20,0)")
    length = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), length.alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words_of(F.col("phrase"), 1, F.col("k")).alias("left"),
                       _words_of(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _words_of(F.col("phrase"), start, size)))))
    around = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), inner.alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * exact * F.col("longer") < 80 * exact * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
                                              F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the corpus."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
