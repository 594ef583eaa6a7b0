"""Operators on single texts: repeats, benchmark hits, pseudonyms, languages, tokens, pages."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from tests.conftest import data_dir
from tillsense.llm import language_id, quality, repeats
from tillsense.llm.decontamination import nearest, with_benchmark_hits
from tillsense.llm.graphs import stored
from tillsense.llm.html_text import main_text
from tillsense.llm.packing import best_fit, pack, pack_texts, token_pieces
from tillsense.llm.pseudonyms import Permutation, luhn_digit, pseudonymise, with_pseudonyms
from tillsense.llm.repeats import without_repeats


def without_shared_bytes(texts):
    """What is left of each text without any 200 bytes that also start elsewhere, by comparing all of them."""
    data, where = [(t or "").encode() for t in texts], {}
    for i, t in enumerate(data):
        for k in range(len(t) - 199):
            where.setdefault(t[k : k + 200], []).append((i, k))
    gone = {(i, x) for places in where.values() if len(places) > 1 for i, k in places for x in range(k, k + 200)}
    return {i: bytes(c for k, c in enumerate(t) if (i, k) not in gone) for i, t in enumerate(data)}


def test_repeats_match_brute_force(spark):
    rng = np.random.default_rng(5)
    noise = ["".join(rng.choice(list("abcdé "), 300)) for _ in range(6)]
    texts = [noise[0], noise[0], noise[1] + noise[2][:250], noise[2], "x" * 500, noise[3][:199], noise[3][:199], noise[4] + "q" + noise[4][:230], None, ""]
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == without_shared_bytes(texts)


def test_copies_of_a_common_passage_are_spread_over_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    noise = ["".join(rng.choice(list("abcdef "), 400)) for _ in range(41)]
    texts = [x[: 100 + 5 * k] + noise[40][:230] + x[100 + 5 * k :] for k, x in enumerate(noise[:40])]
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return stored(df)

    monkeypatch.setattr(repeats, "stored", noted)
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plans.append(found._jdf.queryExecution().toString())
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == without_shared_bytes(texts)
    assert any("MapInArrow" in p for p in plans)
    assert not any("RepartitionByExpression [anchor" in p for p in plans)


def test_edit_distance_of_the_nearest_part():
    assert nearest("kitten", "the sitting cat")[0] == 2
    assert nearest("abc", "xxabcxx") == (0, 5)
    assert nearest("abc", "")[0] == 3


def test_benchmark_items_are_found_despite_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven old wizards mix jugs of liquid"
    texts = [f"intro {item} outro", item.upper().replace(" ", "\n"), f"a {item.replace('brown', 'brwn').replace('dog', 'dig')} b", item[:40], None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, HITS string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: [(h.item_id, h.distance) for h in r.hits] for r in with_benchmark_hits(docs.drop("HITS"), items).collect()}
    assert found == {0: [(7, 0)], 1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: []}


def test_short_items_are_found_as_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "the party started"), (2, "party art, more"), (3, "Art"), (4, "artart art")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "art")], "item_id long, text string")
    found = {r.doc_id: [(h.item_id, h.end) for h in r.hits] for r in with_benchmark_hits(docs, items).collect()}
    assert found == {1: [], 2: [(7, 9)], 3: [(7, 3)], 4: [(7, 10)]}
    assert with_benchmark_hits(docs, items.limit(0)).where("size(hits) > 0").count() == 0
    assert with_benchmark_hits(docs.limit(0), items).count() == 0


def test_permutation_is_one_to_one():
    permute = Permutation(b"key")
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(v, size, "t") for v in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links():
    # all values are made up for this test
    text = 'Card 4111111111111111, mail ann.lee42@mail.example.com, call +1 (555) 010-9999, from 10.1.2.3 on 1980-02-29; token = "0123456789abcdef0123"'
    permute = Permutation(b"key")
    new, counts = pseudonymise(text, permute)
    assert counts == {"card": 1, "mail": 1, "phone": 1, "address": 1, "date": 1, "secret": 1}
    assert pseudonymise(text, permute)[0] == new
    card = re.search(r"Card ([0-9]{16}),", new)[1]
    assert luhn_digit(card[:-1]) == card[-1]
    for value in ("4111111111111111", "ann.lee42", "010-9999", "10.1.2.3", "1980-02-29", "0123456789abcdef0123"):
        assert value not in new
    for clean in ("", "Version 4.0 of 12 files", "4111111111111112", "on 2023-02-30", "999.1.1.1"):
        assert pseudonymise(clean, permute) == (clean, {})


def test_dates_month_first_and_with_a_time():
    # all dates are made up for this test
    permute = Permutation(b"key")
    for text, shape in (("born 12/31/1985.", r"born (\d\d)/(\d\d)/\d{4}\."), ("at 2024-05-01T10:00", r"at \d{4}-(\d\d)-(\d\d)T10:00"), ("on 2024-05-01Z", r"on \d{4}-(\d\d)-(\d\d)Z")):
        new, counts = pseudonymise(text, permute)
        assert counts == {"date": 1} and new != text
        assert int(re.fullmatch(shape, new)[1]) <= 12
    days = [f"{a:02d}/{b:02d}/1985" for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    assert len({pseudonymise(day, permute)[0] for day in days}) == len(days)
    assert pseudonymise("13/31/1985", permute) == ("13/31/1985", {})


def test_languages_of_held_out_texts(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "quick brown foxes jump high", "cc": "żółć gęślą jaźń źdźbło"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(words[lang].split())), lang) for k, lang in enumerate(list(words) * 10)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "123 !?", None), (103, words["cc"], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 20"))).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert [found[k].lang_pred for k in (100, 101, 102, 103)] == ["und", "und", "und", "cc"]
    nothing = language_id.identify(docs, language_id.train(docs.where("false")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_unknown_and_mixed_languages_are_told(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    long = {r.lang: r.text for r in docs.where("length(text) > 1000").collect()}
    # sentences made up for the test, in languages that no document is labelled with
    foreign = ["Сегодня утром мы долго гуляли по берегу реки и говорили о погоде. " * 8, "Kävelimme tänään aamulla pitkään joen rannalla ja puhuimme säästä. " * 8]
    texts = [*foreign, long["en"][:500] + long["de"][:500], long["fr"][:500] + long["es"][:500], long["en"][:1000]]
    new = spark.createDataFrame([(-1 - k, t, None) for k, t in enumerate(texts)], docs.schema)
    kept = {r.doc_id for r in language_id.in_known_language(docs.unionByName(new), docs).select("doc_id").collect()}
    assert kept & {-1, -2, -5} == {-5}
    lettered = {r.doc_id for r in docs.where("text rlike '[A-Za-z]'").collect()}
    assert lettered <= kept
    found = {r.doc_id: r.ambiguous for r in language_id.identify(new, language_id.train(docs)).collect()}
    assert found == {-1: True, -2: True, -3: True, -4: True, -5: False}


def test_best_fit_fills_sequences():
    lengths = np.array([5, 5, 3, 7, 2, 8, 10, 1, 9])
    sequence, offset, left = best_fit(lengths, 10)
    assert len(left) == 5 and left.sum() == 0
    for s in set(sequence):
        inside = sorted((offset[k], lengths[k]) for k in np.flatnonzero(sequence == s))
        assert [o for o, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]]


def test_token_pieces_equal_direct_encoding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "a.b 's don't it's x's. '' ''s <|endoftext|> 12.5%", "é. É… ≠ a≠b 日本語 text。 x\x1cz", "one two " * 3000, "a <|endoftext|> b", "x<|endoftext|><|endoftext|>", "no <|end", "oftext|>"]
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(token_pieces(docs, path)).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 2048)
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in pack_texts(docs, path, checksums=True).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


@pytest.mark.parametrize("outer", ["article", "div"])
def test_article_text_without_its_surroundings(outer):
    body = "<h1>A  title</h1><p>Long text of the article with many words in it, &amp; more of them here.<p>Short.<p>Second<br>long paragraph with <b>bold</b> words that go on and on for a while."
    page = f"""<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <div><{outer}>{body}</{outer}></div><aside>Side</aside><div id=comments><p>First!</p></div><form>Mail <input></form><footer>End</footer></body></html>"""
    assert main_text(page).split("\n") == [
        "A title",
        "Long text of the article with many words in it, & more of them here.",
        "Short.",
        "Second long paragraph with bold words that go on and on for a while.",
    ]
    assert main_text("") == main_text("<p></p>") == ""


@pytest.mark.parametrize("wrapper", ['div class="page has-sidebar"', "form", 'div id="header-search"'])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_article_inside_a_doubtful_wrapper(wrapper, outer):
    text = "Long text of the article with many words in it, and more of them follow here."
    title = '<header class="entry-header"><h1>Title</h1></header>' if outer == "article" else "<h1>Title</h1>"
    page = f"<body><{wrapper}><nav><a href=x>Menu</a></nav><{outer}>{title}<p>{text}</p><p>{text}</p></{outer}><div class=share>Share</div></{wrapper.split()[0]}></body>"
    assert main_text(page).split("\n") == ["Title", text, text]


def test_parts_of_an_article_survive_any_name():
    long = "Long text of the article with many words in it, and more of them follow here."
    page = f"""<article><p>read <a class="related">this guide</a> before, {long}</p><div class="related-work"><p>{long}</p></div>
    <section id="comments-on-method"><p>{long}</p></section><div class="related-posts">Other posts</div><div class="comments"><p>First! {long}</p></div></article>"""
    assert main_text(page).split("\n") == [f"read this guide before, {long}", long, long]


def test_density_decides_where_no_element_names_the_article():
    long = "Long text of the page with many words in it, and more of them follow here."
    links = "".join(f"<li><a href=x>Link {k}</a></li>" for k in range(30))
    assert main_text(f"<body><div><ul>{links}</ul></div><div><p>{long}</p><p>{long}</p><p>{long}</p></div></body>").split("\n") == [long] * 3


def test_nested_pages_take_time_in_proportion():
    page = "<article>" + "<div>word " * 50_000
    assert main_text(page).count("word") == 50_000


def test_phone_numbers_keep_apart():
    # all numbers are made up for this test
    permute = Permutation(b"key")
    new = {pseudonymise(f"+1 {k:04d}000", permute)[0] for k in range(3000)}
    assert len(new) == 3000
    assert sum(x[3] == "0" for x in new) == 1000


def test_values_in_other_forms_are_replaced():
    # all values are made up for this test
    permute = Permutation(b"key")
    for text in ("id 123-45-6789.", "born 1/2/1985", "call 555 010 9999", "Tel. 0171 5550123", 'password: "correcthorse"', "pwd=correcthorse"):
        new, counts = pseudonymise(text, permute)
        assert sum(counts.values()) == 1 and new != text and re.sub(r"\w", "", new) == re.sub(r"\w", "", text), text
    for text in ("version 1.2.3.4", "password: required here", "id 000-12-3456", "in 100 200 3000 4000 rows"):
        assert pseudonymise(text, permute) == (text, {}), text


def test_many_values_take_time_in_proportion():
    dates = " ".join(f"{1 + k % 28:02d}.03.{1900 + k % 200}" for k in range(40_000))
    assert pseudonymise(dates, Permutation(b"key"))[1] == {"date": 40_000}


def test_pseudonyms_replace_an_older_column_of_counts(spark):
    docs = spark.createDataFrame([(1, "mail ann@example.com", "old"), (2, None, None)], "doc_id long, text string, REPLACED string")
    out = with_pseudonyms(docs, b"key")
    assert out.columns == ["doc_id", "text", "replaced"]
    assert {r.doc_id: r.replaced for r in out.collect()} == {1: {"mail": 1}, 2: {}}
    assert with_pseudonyms(docs.limit(0), b"key").count() == 0


def test_quality_threshold_counts_every_labelled_text(spark):
    rng = random.Random(11)
    texts = []
    for k in range(24_000):  # made-up texts; every third one is worse
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(6, 14))]
        texts.append((k, " ".join(w + rng.choice(["", "", "$#", "7"]) if k % 3 == 0 else w for w in words) + "x", int(k % 3 > 0)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int").repartition(3, "doc_id").cache()
    model = quality.train(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert quality.with_quality(rows.select("doc_id", "text"), model).where("predicted = 0").count() == 8000
