"""Operators on single texts: chat examples, decontamination, packing, main text, site lines."""

from __future__ import annotations

import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm import chat_examples, decontamination, main_text, packing, site_lines

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chat_round_trip(spark):
    # Invented turns; the texts imitate the template's own marks.
    turns = [(1, 0, "user", "a </turn> \\</turn> \\"), (1, 1, "assistant", "\n</turn>\n<turn x>"), (1, 2, None, None),
             (1, 3, "assistant", ""), (1, 4, "user\n>", "end"), (2, None, "user", "x"), (2, None, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("n_turns", F.lit(9))
    rows = chat_examples.chat_examples(df).withColumn("turns", chat_examples.read_turns(F.col("text"))).orderBy(
        "conv_id", "example").collect()
    assert [(r.conv_id, r.n_turns, r.final) for r in rows] == [(1, 2, False), (1, 4, False), (1, 5, True), (2, 2, True)]
    assert [tuple(t) for t in rows[2].turns] == [(role or "", text or "") for _, _, role, text in turns[:5]]
    assert [r.loss_chars > 0 for r in rows] == [True, False, False, False]
    assert chat_examples.example_digests(df.where("false")).count() == 0


def test_window_search_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
        length = rng.randint(1, 5)
        items = [(str(i), "".join(f"{rng.choice('abc')} " for _ in range(rng.choice([0, 2, length, length + 2])))) for i in range(4)]
        hit, found = set(), set()
        for item, text in items:
            size = min(length, len(text.split()))
            for at in range(len(text.split()) - size + 1 if size else 0):
                window = text.split()[at:at + size]
                places = [i for i in range(len(words) - size + 1) if words[i:i + size] == window]
                hit |= {i + k for i in places for k in range(size)}
                found |= {item} if places else set()
        n_words, hits, ids = decontamination.TestTexts(items, length).find(" ".join(words))
        assert n_words == len(words) and ids == sorted(found)
        assert {i for start, end in hits for i in range(start, end)} == hit


def test_decontamination_odd_rows(spark, monkeypatch):
    test = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"x {test.upper()}, y"), (2, None), (3, ""), (4, "short item"), (5, "w1 w2")],
                                 "doc_id long, text string").withColumn("items", F.lit("clash"))
    bench = spark.createDataFrame([(7, test), (7, test), (8, "Short item!"), (9, None), (None, "w1 w2")],
                                  "item_id long, text string")
    for size in (decontamination.BENCHMARK_BYTES, 20):  # in one block and in several
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", size)
        found = decontamination.find_benchmark(docs, bench).withColumn("n", decontamination.words_hit(F.col("hits")))
        assert {r.doc_id: (r.n_words, r.n, sorted(r["items"], key=str)) for r in found.collect()} == {
            1: (14, 12, ["7", None]), 2: (0, 0, []), 3: (0, 0, []), 4: (2, 2, ["8"]), 5: (2, 2, [None])}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 3}


def test_decontamination_of_repeated_ids(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "short item"), (1, "other words"), (None, "short item"), (None, "x")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(8, "Short item!"), (9, "no such text")], "item_id long, text string")
    for size in (decontamination.BENCHMARK_BYTES, 12):  # in one block and in several
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", size)
        found = decontamination.find_benchmark(docs, bench).collect()
        assert sorted((r.doc_id or 0, r.n_words, r["items"]) for r in found) == [
            (0, 1, []), (0, 2, ["8"]), (1, 2, []), (1, 2, ["8"])]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "Don't STOP. ÉTÉ, 12", "many words " * 50, "a\tb\r\nc\u00a0d ΣΑΣ."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("x"))
    packed = packing.pack_documents(docs, TOKENIZER, 64).cache()
    whole = {r.sequence_id: r.ids for r in packing.sequences(docs, packed, TOKENIZER, 64).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(texts):
        pieces = packed.where(F.col("doc_id") == doc_id).orderBy("piece").collect()
        ids = list(itertools.chain(*(whole[p.sequence_id][p.offset:p.offset + p.length] for p in pieces)))
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(whole) == 2 and packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0


def test_word_ids_are_the_tokenizers():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        rules = f.read()
    tokenizer, encoder = Tokenizer.from_str(rules), packing.WordEncoder(rules)
    draw = random.Random(2)
    parts = ["İ", "VALİLİĞİ.", "e\u0301", "\u0307", "é", "É", "ß", "Σ", "ς", "ab", "AB", "I", "x", "ᾈ", "ŉ", "ǰ", "1", "²", "'s",
             "'LL", "'", ".", ",", "..", "-", "<", ">", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", " ", " ", " ",
             "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2028", "\u200b", "😀", "汉", "ा", "क", "א", "\ud7a3", "\u1100", "\u1161"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert memoryview(encoder.encode(text)).cast("I").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    other = packing.WordEncoder(json.dumps(json.loads(rules) | {"normalizer": {"type": "NFC"}}))
    assert encoder.by_word and not other.by_word
    assert memoryview(other.encode("Ab, c")).cast("I").tolist() == other.tokenizer.encode("Ab, c").ids


def test_best_fit_takes_the_tightest_bin():
    assert packing.best_fit([7, 6, 4, 3, 1], 10) == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0)]


def test_least_cut_equals_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-1, 1) for _ in range(n)]
        edges = [(i, j, rng.random()) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(side):
            own = sum(max(0, -g if s else g) for s, g in zip(side, gains))
            return own + sum(w for i, j, w in edges if side[i] != side[j])

        best = min(cost(side) for side in itertools.product([False, True], repeat=n))
        assert cost(main_text.least_cut(gains, edges)) == pytest.approx(best)


def test_main_text_of_odd_pages(spark):
    page = ("<header>Site</header><div class='cookie-notice'>We use cookies.</div><div id=content><header><h1>Title "
            "&amp; more</h1></header><p>First <b>para</b>.<p>Second&nbsp;one.<form>Name</form><div class=comments>"
            "<p>Nice!</div></div><![if x]><script>a<b</script><aside>Side")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    pages = pages.withColumn("text", F.lit("clash"))
    texts = {r.page_id: r.text for r in main_text.extract(pages, main_text.train(pages)).collect()}
    assert texts == {1: "Title & more\nFirst para.\nSecond one.", 2: "", 3: "", 4: texts[4]}


@pytest.mark.parametrize("around", ['<body class="single has-sidebar">{}</body>', '<main class="with-sidebar">{}</main>',
                                    "<form>{}</form>", '<div class="with-sidebar"><div>{}</div></div>'])
def test_main_text_inside_a_marked_container(around):
    text = "The river rose over night and the lower bridge was closed. " * 4
    page = around.format(f"<nav><a>Home</a></nav><article><p>{text}</p><p>{text}</p></article><footer>Imprint</footer>")
    assert main_text.main_text(page, main_text.PLAIN_WEIGHTS) == "\n".join([text.strip()] * 2)


@pytest.mark.parametrize("opening", ['<article class="post tag-social">', '<article class="hentry comments-open">',
                                     '<div class="entry-content share-enabled">'])
def test_main_text_of_containers_with_mixed_names(opening):
    text = "The river rose over night and the lower bridge was closed."
    page = f"<nav><a>Home</a></nav>{opening}<p>{text}</p><p>{text}</p></{opening[1:].split()[0]}><div class=post-comments>Nice!</div>"
    assert main_text.main_text(page, main_text.PLAIN_WEIGHTS) == f"{text}\n{text}"


def test_open_cells_and_items_do_not_nest():
    closed = "<table><tr><td>one</td><td>two<ul><li>a</li><li>b</li></ul></td></tr><tr><td>three</td></tr></table>"
    opened = "<table><tr><td>one<td>two<ul><li>a<li>b</ul><tr><td>three</table>"
    shape = lambda html: [(b.text, b.depth, b.shared) for b in main_text.blocks_of(html)]
    assert shape(opened) == shape(closed)
    for cell in ("<tr><td>x", "<li>x", "<dt>x<dd>y", "<div>x</section>"):
        assert len(main_text.blocks_of(cell * 20_000)) >= 20_000


def test_site_lines(spark):
    rows = [(i, "a", f"menu\n\nown {i}\nown {i}") for i in range(5)] + [(9, None, "menu"), (10, "a", None), (11, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_lines", F.lit("x"))
    found = {r.doc_id: (r.text, r.n_dropped) for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert found == {**{i: (f"\nown {i}\nown {i}", 1) for i in range(5)}, 9: ("menu", 0), 10: (None, 0), 11: ("", 0)}


def test_copied_text_is_no_boilerplate(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(30))
    text = [line() for _ in range(8)]
    rows = [(i, "\n".join(["menu", *text])) for i in range(10)]  # equal copies
    rows += [(i, "\n".join(["menu", *text[:i % 8], text[i % 8] + " edited", *text[i % 8 + 1:]])) for i in range(10, 20)]
    rows += [(i, "\n".join(["menu", *[line() for _ in range(8)]])) for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    found = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert found == {i: text.removeprefix("menu\n") for i, text in rows}


def test_notice_on_part_of_a_host(spark):
    rows = [(i, f"own text of page {i}" + "\nWe use cookies to make this site work for you. Accept?" * (i % 11 == 0))
            for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    found = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert found == {i: text.split("\n")[0] for i, text in rows}


def test_dropped_lines_equal_a_count_of_texts(spark):
    draw = random.Random(8)
    stock = [f"stock {i}" for i in range(12)]
    rows = []
    for host in ("a", "b", None):
        for text in range(draw.randint(20, 60)):  # each text has one to six pages, equal or with a line added
            lines = [f"{host} {text} {i}" for i in range(8)] + draw.sample(stock, draw.randint(0, 2))
            rows += [(host, text, "\n".join(lines + [f"page {len(rows)} {k}"] * (k % 2))) for k in range(draw.choice([1, 1, 1, 6]))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, n long, text string")
    found = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(docs, max_ratio=0.1).collect()}
    for host in ("a", "b", None):
        texts = {n: set(t.split("\n")) for h, n, t in reversed(rows) if h == host}
        common = {line for line in stock if sum(line in t for t in texts.values()) >= max(3, 0.1 * len(texts))}
        for i, (h, _, text) in enumerate(rows):
            if h == host:
                assert found[i] == "\n".join(line for line in text.split("\n") if line not in common)


def test_lines_on_few_pages_of_a_large_host(spark):
    rows = [(i, f"own text of page {i}" + "\nshare this page" * (i % 50 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    assert site_lines.drop_site_boilerplate(docs).where("n_dropped > 0").count() == 20
