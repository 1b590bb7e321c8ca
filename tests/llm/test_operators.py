"""Training-data operators on small rows made up for each test, odd rows included."""

import hashlib
import os
import random
from array import array
from collections import Counter

import pytest

from jobtrail.llm import (
    chat, components, decontamination, encoding, fingerprints, language, ngram_join, quality, site_lines, source_mix, token_records,
    warc,
)
from jobtrail.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOCS)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubdklmnrst") for _ in range(pick.randint(2, 9))) for _ in range(n))


def test_cached_encoding_equals_the_tokenizer(tokenizer_file):
    encoder, pick = encoding.TextEncoder(tokenizer_file, cached_words=50), random.Random(3)
    letters = " \n\t\r\x1c\x85\xa0 ab'sé.,12<|endoftext|>中\U0001f600"
    for _ in range(5000):
        text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 14)))
        whole = array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text) == whole.tobytes(), repr(text)
        assert encoder.decode(whole) == text


def test_token_records_come_back_in_id_order(spark, tokenizer_file):
    rows = [(5, "five words stand in here", "en", "a"), (1, None, None, None), (3, "x" * 50_000, "en", "a"), (None, "no id", "en", "b"),
            (5, "five words stand in here", "en", "a")]
    index = token_records.write_token_records(docs_of(spark, rows), run_folder(spark, "t"), tokenizer_file)
    got = token_records.read_token_records(index).orderBy("start").collect()
    encoder, start = encoding.TextEncoder(tokenizer_file), 0
    for row, (doc_id, text) in zip(got, [(None, "no id"), (1, ""), (3, "x" * 50_000), (5, rows[0][1]), (5, rows[0][1])], strict=True):
        ids = encoder.encode(text) + bytes(4)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4
    empty = token_records.write_token_records(docs_of(spark, []), run_folder(spark, "t"), tokenizer_file)
    assert token_records.read_token_records(empty).count() == 0


def test_damaged_records_are_an_error():
    record = token_records.frame(4, b"\1\0\0\0")
    assert token_records.unframe(record) == (4, b"\1\0\0\0")
    with pytest.raises(ValueError):
        token_records.unframe(record[:14] + b"\7" + record[15:])


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randint(0, 60), "en", pick.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(9000, None, None, "a"), (9001, "one two", "en", "tiny"), (9001, "one two", "en", "tiny")]
    docs = docs_of(spark, rows)
    got = source_mix.mix_sources(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, source_mix.mix_sources(docs).collect()), key=str)
    assert all(r.copies <= 3 and (r.size or not r.copies) for r in got)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert target["tiny"] == 3 * size["tiny"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    # weights in code point order, null last: a 5, b 2, c 1, tiny 5 (stopped), null 2
    assert target["a"] / target["b"] == pytest.approx(2.5) and target["b"] == pytest.approx(target[None])
    assert source_mix.mix_sources(docs_of(spark, [])).count() == 0
    assert source_mix.take_mix(docs).count() == sum(r.copies for r in got)


def test_similar_documents_share_a_class(spark):
    rows, pick = [], random.Random(2)
    for group in range(6):
        base = prose(group, 120).split()
        for _ in range(8):
            words = base.copy()
            for _ in range(pick.randint(0, 4)):
                words[pick.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words), "en", "a"))
    rows += [(100, "short text", "en", "a"), (101, "Short  text!", "en", "a"), (102, None, None, None), (103, "", "en", "a"), (104, "...", "en", "a")]
    grams = []
    for _, text, _, _ in rows:
        words = ngram_join._WORDS((text or "").lower())
        n = min(5, len(words))
        grams.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set())
    linked = {i: {j for j in range(len(rows)) if j != i and grams[i] and len(grams[i] & grams[j]) / len(grams[i] | grams[j]) >= 0.8}
              for i in range(len(rows))}
    classes = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            more = linked[todo.pop()] - seen
            seen |= more
            todo += more
        classes[rows[i][0]] = (rows[min(seen)][0], len(linked[i]))
    docs = docs_of(spark, rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.ngram_classes(docs).collect()} == classes
    assert {r.doc_id for r in ngram_join.one_of_each_class(docs).collect()} == {c for c, _ in classes.values()}
    assert ngram_join.ngram_classes(docs_of(spark, [])).count() == 0


def test_different_texts_of_one_id_stay(spark):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(5, one, "en", "a"), (5, two, "en", "a"), (5, two, "en", "a"), (3, three, "en", "a"), (5, three, "en", "a"), (6, one, "en", "a")]
    got = [(r.doc_id, r.text) for r in ngram_join.one_of_each_class(docs_of(spark, rows)).collect()]
    assert sorted(got) == sorted([(5, one), (5, two), (3, three)])


def test_large_buckets_are_joined_in_blocks(spark, monkeypatch):
    rows = [(i, f"{prose(1, 80)} {i} {i + 1}", "en", "a") for i in range(30)]
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 7)
    got = ngram_join.ngram_classes(docs_of(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 29)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_changed_questions_are_found(spark):
    question = "Alice has 12 apples and gives Robert 5 kg of them before the long walk, so how many does Alice keep?"
    other = question.replace("Alice", "Maria").replace("Robert", "Tom").replace("12", "40").replace("5 kg", "9 lb")
    broken = question.replace("how many does Alice", "how many does Peter")
    rows = [(1, f"Start here. {question} The end.", "en", "a"), (2, f"so, {other}", "en", "a"), (3, broken.split("before")[0], "en", "a"),
            (4, question.upper(), "en", "a"), (5, None, None, None), (6, "", "en", "a"), (7, prose(9, 500), "en", "a")]
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.same_values) for r in decontamination.find_leaks(docs_of(spark, rows), items).collect()}
    assert found[1] == (1, True) and found[2] == (1, False)
    assert not found.keys() & {3, 5, 6, 7}
    clean = decontamination.without_leaks(docs_of(spark, rows), items)
    assert {3, 5, 6, 7} <= {r.doc_id for r in clean.collect()} <= {3, 4, 5, 6, 7}
    assert decontamination.find_leaks(docs_of(spark, rows), items.limit(0)).count() == 0


def test_inconsistent_values_are_no_leak(spark):
    item = "First Anna met Ben near the old bridge and then she told Ben about the river"
    changed = "First Anna met Carl near the old bridge and then she told Dora about the river"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, changed, "en", "a"), (2, item.replace("Ben", "Carl"), "en", "a")]
    assert {r.doc_id for r in decontamination.find_leaks(docs_of(spark, rows), items).collect()} == {2}


def test_one_changed_number_spoils_only_its_windows(spark):
    item = f"{prose(21, 20)} has 12 boxes {prose(22, 20)} and 12 lids {prose(23, 20)}"
    apples = "there are 5 apples and 3 pears in the bag that somebody left on the table"
    items = spark.createDataFrame([(1, item), (2, apples)], "item_id long, text string")
    rows = [(1, item.replace("12 lids", "13 lids"), "en", "a"), (2, apples.replace("5", "4").replace("3", "4"), "en", "a")]
    found = {(r.doc_id, r.item_id, r.same_values) for r in decontamination.find_leaks(docs_of(spark, rows), items).collect()}
    assert found == {(1, 1, False), (2, 2, False)}


def test_copies_of_short_items_and_number_series_are_found(spark):
    texts = ["What comes next in the series: 2, 4, 8, 16, 32, 64, 128, 256, 512?", "Who wrote the Iliad?", "Solve 3 x = 12",
             "What Is The Name Of The Longest River That Flows Through Southern France And Spain?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"we were asked this: {text} nobody knew", "en", "a") for i, text in enumerate(texts)]
    rows += [(10, texts[0].replace("2, 4, 8", "3, 9, 27"), "en", "a"), (12, "Solve 3 x = 15", "en", "a")]
    found = {(r.doc_id, r.item_id, r.same_values) for r in decontamination.find_leaks(docs_of(spark, rows), items).collect()}
    assert found == {(i, i, True) for i in range(4)}


def test_names_that_start_sentences_may_change(spark):
    item = "Tom has 5 apples and 3 pears in his bag. Anna gives him 4 more apples. Tom eats 2 of the pears. How many are left?"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, item.replace("Tom", "Sam").replace("Anna", "Eva"), "en", "a"), (2, item.lower(), "en", "a"), (3, item.upper(), "en", "a"),
            (4, "It is said that " + item, "en", "a")]
    found = {(r.doc_id, r.same_values) for r in decontamination.find_leaks(docs_of(spark, rows), items).collect()}
    assert found == {(1, False), (2, True), (3, True), (4, True)}


def test_language_backs_off_to_ngrams(spark):
    english, german = "the house and the garden with a tree", "das haus und der garten mit einem baum"
    model = language.fit_language_model(docs_of(spark, [(1, english, "en", "a"), (2, german, "de", "a"), (3, None, "fr", "a"), (4, "x", None, "a")]))
    rows = [(1, "the tree", None, None), (2, "einen bäumen gartens", None, None), (3, None, None, None), (4, "12 !", None, None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(docs_of(spark, rows), model).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[3] == got[4] == ("und", 0.0)
    assert {r.doc_id for r in language.in_known_language(docs_of(spark, rows), model).collect()} == {1, 2}
    nothing = language.fit_language_model(docs_of(spark, []))
    assert {r.lang_pred for r in language.predict_language(docs_of(spark, rows), nothing).collect()} == {"und"}


def test_rare_languages_and_labels_are_learned(spark):
    rows = [(i, prose(i, 20), "en", "a") for i in range(600)] + [(1000 + i, "das haus und der garten | " * 5 + str(i), "de", "a") for i in range(3)]
    docs = docs_of(spark, rows)
    assert language.fit_language_model(docs, max_rows=4).languages == ["de", "en"]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in rows], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels, max_rows=4, rounds=2)
    assert model is not None
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    # nearly all labels are good, so an unsure model must lean to that
    assert sum(scores) / len(scores) > 0.9


def test_quality_on_held_out_texts(spark):
    good = [(i, prose(i, 60) + ".", "en", "a") for i in range(60)]
    bad = [(100 + i, " | ".join(prose(500 + i, 60).split()), "en", "a") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in good[:40] + bad[:40]], "doc_id long, quality int, toxic int")
    docs = docs_of(spark, good + bad + [(999, None, None, None), (998, "", None, None)])
    model = quality.fit_quality_model(docs, labels, rounds=30)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(got) == 122 and all(0 <= s <= 1 for s in got.values())
    assert min(got[i] for i, *_ in good[40:]) > max(got[i] for i, *_ in bad[40:])
    assert quality.fit_quality_model(docs, labels.limit(0)) is None


def test_site_lines(spark):
    page = "<html><head><style>p{}</style></head><nav>Menu</nav><p>Own {0}</p><p>Shared</p><footer>MENU</footer></html>"
    rows = [(i, f"http://A.example/{i}", page.replace("{0}", str(i))) for i in range(4)]
    rows += [(10, "https://b.example:80/x", page), (11, None, None), (12, "https://b.example/y", "")]
    got = {r.page_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(4)] == [f"Own {i}" for i in range(4)] and got[0].n_dropped == 3
    assert got[10].text == "Menu\nOwn {0}\nShared\nMENU" and (got[10].host, got[11].text, got[12].n_lines) == ("b.example", "", 0)


def test_site_lines_equal_brute_force(spark):
    pick, pages = random.Random(9), []
    for i in range(400):
        host = pick.choice(["big.example"] * 6 + ["mid.example", "small.example", "tiny.example"])
        # each section of a site has its own menu; few lines are shared between articles
        lines = [f"Menu {pick.randrange(4)}", *(f"text {pick.randrange(400)}" for _ in range(pick.randint(0, 9))), f"own {i}"]
        pages.append((i, host, lines))
    rows = [(i, f"https://{host}/{i}", "<p>" + "</p><p>".join(lines) + "</p><script>unclosed") for i, host, lines in pages]
    for most, fewest in ((0.15, 3), (0.05, 2)):
        held = Counter((host, line) for _, host, lines in pages for line in set(lines))
        size = Counter(host for _, host, _ in pages)
        want = {i: [x for x in lines if held[host, x] < fewest or held[host, x] <= most * size[host]] for i, host, lines in pages}
        got = site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string"), most, fewest).collect()
        assert {r.page_id: r.text for r in got} == {i: "\n".join(lines) for i, lines in want.items()}
        assert 0 < sum(r.n_dropped for r in got) < sum(r.n_lines for r in got) / 2


@pytest.mark.parametrize("range_bytes", [64, 1 << 20])
def test_warc_round_trip_in_ranges(spark, range_bytes):
    texts = ["<p>ä</p>", None, "<p>ä</p>", "", "z" * 3000, "\x1f\x8b\x08 not a record"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\ny", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    archives = warc.write_warc(pages, run_folder(spark, "w"), fewest_bytes=1)
    got = {r.record_id: r for r in warc.read_warc(archives, range_bytes).collect()}
    assert len(got) == 6 and got["urn:page:2"].refers_to == "urn:page:0" and got["urn:page:2"].payload_length == len("<p>ä</p>".encode())
    for i in (0, 1, 3, 4, 5):
        assert bytes(got[f"urn:page:{i}"].payload) == (texts[i] or "").encode()


def test_fingerprints_follow_shared_text():
    base, tail = prose(1, 900), prose(2, 900)
    one, other = fingerprints.fingerprint(base), fingerprints.fingerprint("shifted by this " + base)
    same = lambda a, b: sum(a[k:k + 4] == b[k:k + 4] for k in range(0, len(a), 4)) / 64
    assert same(one, other) > 0.8 > 0.1 > same(one, fingerprints.fingerprint(tail))
    assert 0.15 < same(one, fingerprints.fingerprint(base[:len(base) // 2] + tail[:len(base) // 2])) < 0.6
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") and len(fingerprints.fingerprint("a" * 5000)) == 256


def test_conversations_come_back_from_their_ids(spark, tokenizer_file):
    # made-up turns that hold the template's own markers
    marked = "\\### a: </turn> \\\\</turn>\\"
    rows = [(1, 1, "assistant", marked), (1, 0, "user", marked), (2, 0, "a: b", None), (None, 0, "assistant", "x"), (1, 2, "assistant", "end")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns, tokenizer_file).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"user\n{marked}\nassistant\n{marked}\nassistant\nend\n")
    assert (got[1].loss_sha256, got[1].loss_chars) == (sha(marked + "end"), len(marked) + 3)
    assert (got[2].turns_sha256, got[2].loss_chars, got[None].loss_chars) == (sha("a: b\n\n"), 0, 1)
