"""Token ids, packing, token files, top-k search, quality and page text,
against plain versions on small made-up rows."""

from __future__ import annotations

import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm import html_text, packing, quality, token_files, topk, urls
from moodwire.llm.tokens import ID_TYPE, WordwiseEncoder, tokenizer_file

TEXTS = ["", None, "a", "Hello, world!  Two  spaces\n\n and\tmore ", "é中🙂 'tis <|endoftext|>", "word " * 5000, "x" * 9000, "Hello, world!"]


@pytest.fixture(scope="module")
def encoder():
    return WordwiseEncoder(tokenizer_file())


def docs_table(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return df.withColumns({"length": F.lit("x"), "ids": F.lit(1), "uid": F.lit(None).cast("string")})


def ids_of(encoder, text):
    whole = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, 0], ID_TYPE)


def test_wordwise_ids_equal_whole_text_ids(encoder):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "中", "'s", "123", "!?", "🙂", "<|endoftext|>", "\r\n", "\u00a0", "Word,"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert encoder.encode([text]) == [ids_of(encoder, text)[:-1].tobytes()], repr(text)


def test_best_fit_and_bound():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        bins, places, loads = packing.best_fit(lengths, 100)
        assert loads.max() <= 100 and np.array_equal(np.bincount(bins, lengths), loads)
        assert packing.least_bins(lengths, 100) <= len(loads)
        for b in range(len(loads)):
            inside = np.argsort(places[bins == b])
            assert np.array_equal(places[bins == b][inside], np.cumsum(lengths[bins == b][inside]) - lengths[bins == b][inside])
    assert packing.least_bins(np.array([51, 51, 51]), 100) == 3 and packing.least_bins(np.array([34] * 6), 100) == 3


def test_packing_places_every_id(spark, encoder):
    rows = packing.pack_documents(docs_table(spark, TEXTS * 20), capacity=2048).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = ids_of(encoder, TEXTS[doc_id % len(TEXTS)])
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])] == list(pieces["ids_crc32"])
    filled = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (filled.cumsum().sort_index() == (rows["offset"] + rows["length"])).all() and filled.sum().max() <= 2048
    assert len(filled) == packing.least_bins(rows["length"].to_numpy(), 2048)
    assert packing.pack_documents(docs_table(spark, [])).count() == 0


def test_groups_exchange_documents(spark):
    # Small groups leave gaps that only pieces of other groups can fill.
    rng = random.Random(4)
    halves = [(rng.randrange(20, 50), rng.randrange(20, 40)) for _ in range(200)]
    lengths = [n for a, b in halves for n in (a, b, 100 - a - b)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECES)
    used = packing.pack(pieces, capacity=100, group_size=40).select("sequence_id").distinct().count()
    assert 200 <= used <= 225


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 10_000, 300)
    lengths = token_files.code_lengths(counts)
    import heapq
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    assert (counts * lengths).sum() == cost
    steep = token_files.code_lengths(2 ** np.arange(40), longest=8)
    assert steep.max() <= 8 and (0.5 ** steep).sum() <= 1


def test_token_files_round_trip(spark, encoder):
    path = tempfile.mkdtemp(prefix="moodwire-tokens-") + "/files"
    token_files.write_token_files(docs_table(spark, TEXTS).repartition(3), path, tokenizer_file())
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = ids_of(encoder, text)
        assert r.ids == ids.tolist() and (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = path + "-empty"
    token_files.write_token_files(docs_table(spark, []), empty, tokenizer_file())
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("skip, block", [(0, 8192), (5, 60), (9, 8192)])
def test_top_k(spark, skip, block):
    rng = np.random.default_rng(skip)
    vectors = rng.normal(0, 0.3, (240, 12)).astype(np.float32)
    vectors[50:120] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [None] + [0.1] * 11), (951, [float("nan")] * 12), (952, [float("-inf")] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = [tuple(r) for r in topk.top_k(df, F.col("vec_id") % 50 == 0, skip=skip, block=block, query_bytes=block * 4).collect()]
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    want = []
    for q in range(0, 240, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(240), -scores)) if i != q][:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(got) == want
    assert topk.top_k(df.where("vec_id < 0"), F.lit(True)).count() == 0
    assert topk.top_k(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    twice = topk.top_k(df.where("vec_id < 9").unionByName(df.where("vec_id = 0")), F.col("vec_id") == 0)
    assert sorted(r["rank"] for r in twice.collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels)
    right = scored.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert {r[0]: r[1] > (0.98 if r[0] else 0.85) for r in right} == {0: True, 1: True}


def test_quality_tells_junk_in_normal_sentences(spark):
    # Made-up texts: both kinds have sentences of the same form, only the words differ.
    good = "river teacher morning garden window station village winter letter doctor captain harbour kitchen mountain evening forest".split()
    spam = "casino jackpot viagra discount bonus lottery cheapest pharmacy winner coupon payday replica betting credits voucher dealers".split()
    rng = random.Random(6)

    def text(words):
        return " ".join(" ".join(rng.choices(words, k=7)).capitalize() + "." for _ in range(12))
    docs = spark.createDataFrame([(i, text(spam if i % 4 == 0 else good)) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    held_out = quality.score_quality(docs, labels).where("held_out").collect()
    assert len(held_out) > 40 and all(r.predicted == (r.doc_id % 4 != 0) for r in held_out)


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(7)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = docs_table(spark, TEXTS).withColumn("label", F.lit("x"))
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert [r.score for r in quality.score_quality(docs, labels.limit(0)).collect()] == [1.0] * len(TEXTS)
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_urls(spark):
    rows = [(1, "http://A.Example.NET/en/x?q"), (2, "http://example.net/de"), (3, "http://example.com/free-porn"), (4, "http://sussex.org/adult"),
            (5, "http://x.org/adult/dating"), (6, None), (7, "no address"), (8, "http://badexample.net"), (None, "https://x.org/fr/porn"), (5, "a://b#c://d")]
    df = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))
    got = [tuple(r)[:5] for r in urls.judge_urls(df, urls.HOST_RULES).collect()]
    assert set(got) == {
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "example.net", "/de", "net/", "block"),
        (3, "example.com", "/free-porn", None, "block"), (4, "sussex.org", "/adult", None, "allow"),
        (5, "x.org", "/adult/dating", None, "block"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "badexample.net", "", None, "allow"), (None, "x.org", "/fr/porn", "org/fr/", "allow"), (5, "b", "", None, "allow")}
    assert urls.judge_urls(df.limit(0), {}).count() == 0


def test_urls_without_a_host_rule(spark):
    # Made-up addresses.
    spam = ["http://m.casino-win.example.com/en/1", "https://www.cheap-pills.example.com/", "https://free-bets.example.com/a#top", "http://spam-farm.test/x",
            "http://ads-track.test/?id=3", "https://online-pharmacy.test/", "http://a.test/best-gambling-bonuses", "http://hot-singles.test",
            "http://royal-poker.test/about", "http://lucky-slots777.test/", "http://x.test/buy-cheap-viagra-overnight", "http://payday-loans.test"]
    clean = ["https://news.test/politics/2024/betting-law", "http://farm.test/buy-cheap-eggs-online", "https://alphabet.test/slots-and-fillers",
             "http://essex.test/free", "https://library.test/adult-education", "https://blog.test/winter?utm_source=feed&page=2",
             "https://cert.test/advice/how-to-avoid-phishing", "https://university.test/student-loans/online", "https://news.test/best-pharmacy-near-you",
             "https://health.test/adult-sexual-health", "https://shop.test/click?ads=1&q=casino+poker", "https://news.test/casino-closes/casinos",
             "https://medicines.test/viagra", "https://history.test/poker#bets", "https://downloads.test/tracks/hot-cheap-deals"]
    df = spark.createDataFrame(list(enumerate(spam + clean)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, {}).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(spam) + ["allow"] * len(clean)


def test_url_words_equal_a_plain_search():
    # Made-up addresses from pieces of the vocabulary.
    lists = urls.STRICT_TERMS, urls.TRADE_TERMS, urls.SOFT_TERMS, urls.SALES_TERMS
    kinds = {form: (term.split()[0], kind) for term_list, kind in zip(lists, ("strict", "trade", "soft", "sales"))
             for term in term_list for form in term.split()}
    assert len(kinds) == sum(len(t.split()) for term_list in lists for t in term_list)  # no form stands twice
    rng = random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choice(["-", "/", "", "s", "7", "é", "."]) + rng.choice([*kinds]) for _ in range(rng.randrange(6)))
        words = "".join(c if c.isalpha() else " " for c in text).split()
        assert urls.term_hits(text, urls.vocabulary(*lists)) == {kinds[w] for w in words if w in kinds}, text


# Made-up page with everything that does not belong to the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>text<br>line<p>Second&nbsp;&#233;
<script>var t="</p>";</script><div class="box"><span>Read our magazine</span></div><form>Mail <input></form><aside>Side</aside>
<section id="comments"><p>Nice!</p></section></article><footer>(c)</footer>"""


def test_main_text(spark):
    unique = "Title & more First boldtext line Second é"
    assert html_text.main_text(PAGE) == unique + " Read our magazine"
    rows = [(i, f"http://Host.org/{i}", PAGE.replace("First", f"Page {i}")) for i in range(25)]
    rows += [(100, "http://other.org/", PAGE), (101, None, None), (102, "x", ""), (103, "x", "<p>a</p>b &lt; c"), (None, "x", "<div>" * 3000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("templates", F.lit("x"))
    got = {r.page_id: r for r in html_text.extract_text(df).collect()}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got.values())
    assert all(got[i].text == unique.replace("First", f"Page {i}") for i in range(25))
    assert [got[i].text for i in (100, 101, 102, 103, None)] == [unique + " Read our magazine", "", "", "a b < c", "deep"]
    assert html_text.extract_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article><p>Text</p></article></div>', '<article class="post category-social"><p>Text</p></article>',
    '<div id="promo"><div class="widget"><main class="related"><p>Text</p></main></div></div>',
    '<div class="no-comments"><p>Text</p></div><div class="x Cookie_Notice">We use cookies</div>',
    '<article><p>Text</p><div class="wide ad">Buy</div></article>',
    '<article class="comment"><p>Text</p></article>', '<article class="page-with-comments">Text</article>',
    '<article>Text</article><ol class="comment-list"><li><article class="comment-body">Nice!</article></ol><div id="user_comments">Bad!</div>',
    '<form id="frame"><header>Site</header><nav>Menu</nav><div>Text</div><input><select><option>1</select></form>',
    '<form><div><article>Text<form><h1>Subscribe</h1></form></article></div></form>', '<div class="related"><article>Mo</article></div><article>Text</article>',
    '<header>Site</header><div role="main"><pre>Text</pre></div><div>Other</div>', '<form>Name <input></form><p>Text'])
def test_names_drop_no_article(page):
    assert html_text.main_text(page) == "Text"


def test_code_comments_and_all_articles_stay():
    assert html_text.main_text('<article>x = 1 <span class="token comment"># one</span></article><article>y</article>') == "x = 1 # one y"


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "<form><nav>Menu</nav><article>{}</article></form>"])
def test_articles_keep_what_they_have_in_common(spark, frame):
    # Made-up recipes, data sheets and interviews, with a box that stands on every page.
    kinds = {"recipe": "<h1>Dish {0}</h1><h2>Needs</h2><ul><li>Salt</li><li>Herb {0}</li></ul><p>Cook {0}</p>",
             "sheet": "<h1>Model {0}</h1><table><tr><td>Weight</td><td>{0} kg</td></tr><tr><th>Made in</th><td>Town {0}</td></tr></table>",
             "talk": "<h1>Guest {0}</h1><div>Who are you?</div><div>I am {0}.</div><div>What next?</div><div>Book {0}</div>"}
    box = "<div><p>Follow us</p><p>Write to us</p></div>"
    rows = [(f"http://{k}.test/{i}", frame.format(page.format(i) + box)) for k, page in kinds.items() for i in range(12)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.url[7:]: r.text for r in html_text.extract_text(df).collect()}
    for i in range(12):
        assert got[f"recipe.test/{i}"] == f"Dish {i} Needs Salt Herb {i} Cook {i}"
        assert got[f"sheet.test/{i}"] == f"Model {i} Weight {i} kg Made in Town {i}"
        assert got[f"talk.test/{i}"] == f"Guest {i} Who are you? I am {i}. What next? Book {i}"


def test_templates_by_share_of_a_hosts_pages(spark):
    # Made-up pages: a small site, one that repeats an article, and a large one where some pages share a table.
    offer, table = "<p>Read all our stories for one euro</p>", "<table><tr><td>1 2 3</td></tr></table>"
    small = [f"<h1>Story {i}</h1><p>Text {i}</p>{offer}" for i in range(4)]
    promo = [f"<article><p>{'Join the club today ' * 9}</p></article><article><p>Text {i}</p></article>" for i in range(4)]
    copied = [f"<p>Visit {i}</p><article><p>Copy</p>{table}</article>" for i in range(25)] + [f"<article><p>Own {i}</p></article>" for i in range(5)]
    large = [f"<article><p>Text {i}</p>{table if i < 25 else ''}</article>" for i in range(200)]
    sites = {"small": small, "promo": promo, "copied": copied, "large": large}
    rows = [(f"http://{host}.test/{i}", page) for host, pages in sites.items() for i, page in enumerate(pages)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.url[7:]: r.text for r in html_text.extract_text(df).collect()}
    assert [got[f"small.test/{i}"] for i in range(4)] == [f"Story {i} Text {i}" for i in range(4)]
    assert [got[f"promo.test/{i}"] for i in range(4)] == [f"Text {i}" for i in range(4)]
    assert {got[f"copied.test/{i}"] for i in range(25)} == {"Copy 1 2 3"}
    assert all(got[f"large.test/{i}"] == f"Text {i}" + " 1 2 3" * (i < 25) for i in range(200))
