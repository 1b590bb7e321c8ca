"""Runs, collocations and fingerprint groups against brute-force versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from jobtrail.llm import collocations, periodic, simhash

DOCS = "doc_id long, text string, lang string, source string, copies int, print string, runs string"


def docs_of(spark, rows):
    """Rows of (doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", 1, "x", None) for i, t, lang in rows], DOCS)


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_brute_force(shortest):
    pick = random.Random(shortest)
    for _ in range(4000):
        words = [pick.choice("abcdefghi"[:pick.choice([1, 2, 3, 9])]) for _ in range(pick.randint(0, 70))]
        if len(words) > 20:
            start, period = pick.randrange(15), pick.randint(1, 20)
            for k in range(start + period, pick.randint(start, len(words))):
                words[k] = words[k - period]
        assert periodic.runs_of(words, shortest) == plain_runs(words, shortest), words


def test_runs_of_documents(spark):
    song = "la " * 20 + "end"
    rows = [(1, song, "en"), (1, song, "en"), (2, None, None), (3, "", "en"), (4, " \t\n", "en"), (5, "one two three", "en"),
            (6, "x y z " * 40_000, "en"), (None, "a b " * 6, "en")]
    found = periodic.periodic_runs(docs_of(spark, rows))
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect())
    assert got == Counter({(1, ((0, 20, 1),), "la end"): 2, (2, (), ""): 1, (3, (), ""): 1, (4, (), ""): 1,
                           (5, (), "one two three"): 1, (6, ((0, 120_000, 3),), "x y z"): 1, (None, ((0, 12, 2),), "a b"): 1})
    digests = {r.doc_id: r for r in periodic.run_digests(found).collect()}
    assert tuple(digests[1])[1:6] == (1, 0, 20, 1, 20_000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"0,20,1\n").hexdigest()
    assert digests[1].collapsed_sha256 == hashlib.sha256(b"la end").hexdigest()
    assert tuple(digests[2])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert periodic.periodic_runs(docs_of(spark, [])).count() == 0


def plain_collocations(rows, fewest, best):
    counts = Counter()
    totals = Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= fewest:
            cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, *words] = (a, counts[lang, *words[:k]], counts[lang, *words[k:]], score)
    covered = {(lang, *words[k:k + n]) for (lang, *words), (a, *_) in found.items() for n in range(2, len(words))
               for k in range(len(words) - n + 1) if 100 * a >= 80 * found[lang, *words[k:k + n]][0]}
    result = []
    for lang in totals:
        own = sorted((-v[3], -v[0], " ".join(p[1:]).encode(), v) for p, v in found.items() if p[0] == lang and p not in covered)
        result += [(lang, rank, phrase.decode(), *v[:3], totals[lang], v[3]) for rank, (_, _, phrase, v) in enumerate(own[:best], 1)]
    return result


def test_collocations_equal_brute_force(spark):
    pick = random.Random(4)
    fixed = ["new york city", "New York", "of the", "in spite of the", "Über uns", "a b c"]
    rows = []
    for k in range(300):
        parts = [pick.choice(fixed) if pick.random() < 0.4 else pick.choice("abcdefgh") + pick.choice(["", ".", ",", "\n", "\t", "!"])
                 for _ in range(pick.randint(0, 60))]
        rows.append((k, " ".join(parts), pick.choice(["en", "en", "de", None])))
    rows += [(1, None, "en"), (2, "", "xx"), rows[0], (None, "of the " * 5000, "en")]
    docs = docs_of(spark, rows)
    for fewest, best in ((30, 2000), (8, 20)):
        got = [tuple(r) for r in collocations.collocations(docs, fewest, best).collect()]
        assert sorted(got) == sorted(plain_collocations(rows, fewest, best)) and got
    assert collocations.collocations(docs_of(spark, [])).count() == 0


def test_counts_stay_right_when_the_trie_is_full(spark):
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choice("abcdefghijklmnop") for _ in range(400)), "en") for k in range(40)]
    docs = docs_of(spark, rows).coalesce(1)
    roomy, tight = (collocations.frequent_phrases(docs, 3, most) for most in (1_000_000, 50))
    assert roomy.exceptAll(tight).isEmpty() and tight.exceptAll(roomy).isEmpty() and roomy.count() > 1000


def test_containers_burst():
    trie = collocations.PhraseTrie(burst=10)
    rests = [(k % 7 + 1) << 42 | (k % 50) << 21 for k in range(1000)]
    trie.add([3] * 1000, rests)
    assert 3 in trie.nodes and 3 not in trie.containers
    first, rest, n = trie.taken_out(0)
    assert Counter(dict(zip(rest.tolist(), n.tolist()))) == Counter(rests) and set(first.tolist()) == {3} and trie.size == 0


def test_golay_code_is_perfect():
    index = simhash.nearest_codewords()
    assert np.bincount(index).tolist() == [2048] * 4096


def test_fingerprints_within_four_bits_share_a_key():
    pick = random.Random(6)
    ours = [pick.getrandbits(64) for _ in range(3000)]
    theirs = [x ^ sum(1 << b for b in pick.sample(range(64), k % 5)) for k, x in enumerate(ours)]
    (a, owner_a), (b, owner_b) = (simhash.keys_of(np.array(x, np.uint64)) for x in (ours, theirs))
    shared = set(zip(a.tolist(), owner_a.tolist())) & set(zip(b.tolist(), owner_b.tolist()))
    assert {owner for _, owner in shared} == set(range(3000))


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark, monkeypatch):
    pick, rows = random.Random(7), []
    for group in range(12):
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.choice([2, 5, 200, 600]))]
        for _ in range(25):
            changed = words.copy()
            for _ in range(pick.randint(0, 3)):
                changed[pick.randrange(len(words))] = "Changed"
            rows.append((len(rows) + 5, pick.choice([" ", "\n "]).join(changed), "en"))
    rows += [(1000, None, None), (1001, "", "en"), (1002, " \t", "en"), rows[3], (None, rows[3][1], "en"), (2000, "long text " * 50_000, "en")]
    prints = [plain_fingerprint(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(r[0] for r, other in zip(rows, group) if other == g and r[0] is not None) for g in set(group)}
    want = Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    # with tiny blocks, common keys are the work of several tasks
    for block in (2000, 3):
        monkeypatch.setattr(simhash, "BLOCK", block)
        got = simhash.simhash_components(docs_of(spark, rows))
        assert Counter((r.doc_id, f"{r.print % 2**64:016x}", r.component_id) for r in got.collect()) == want
    assert simhash.simhash_components(docs_of(spark, [])).count() == 0
