"""Operators on vectors, pages, conversations and captures, on rows made up for the tests."""

import datetime as dt
import math

import numpy as np

from shelfcast.llm import chat, near_vectors, page_text, url_lists


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    rows = [(i, (centres[i % 12] + rng.normal(size=20) * rng.choice([0, 0.15, 0.3])).tolist()) for i in range(240)]
    rows += [(900, None), (901, []), (902, [0.0] * 20), (903, [math.nan] * 20), (904, [1.0] * 19 + [None]), (905, [1.0, 2.0])]
    x = np.array([v for _, v in rows[:240]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for most in (1000, 7):
        monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", most)
        got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(vectors).collect()}
        assert [got[i].n_links for i in range(240)] == (linked.sum(1) - 1).tolist()
        assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
        assert all(got[i].component_id == got[j].component_id for i, j in zip(*np.nonzero(linked)))


def test_page_text_by_markup():
    page = """<head><title>T</title></head><header>Top</header><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>
    <p>one <b>tw</b>o<br>three<p>x &lt; y<div class="comments"><p>first!</div><form>mail</form></article><footer>end"""
    assert page_text.page_lines(page) == (["A & B", "one two three", "x < y"], [True] * 3)
    assert page_text.page_lines("<p>cut off &am") == (["cut off &am"], [False])


def test_article_and_elements_around_it_are_no_frame():
    lines = lambda page: page_text.page_lines(page)[0]
    assert lines('<article class="post category-social"><p>Hello world</p></article>') == ["Hello world"]
    assert lines('<main class="with-sidebar"><p>Hello</p></main>') == ["Hello"]
    assert lines('<div class="has-sidebar"><p>Hello</p></div>') == ["Hello"]
    assert lines('<div class="sidebar"><p>Menu</p><article><p>Hello</p></article></div>') == ["Hello"]
    assert lines('<form><main><p>Hello</p><div id="comments"><article>First!</article></div></main></form>') == ["Hello"]
    assert lines('<article><p>Hello</p></article><article class="comment">First!</article>') == ["Hello"]
    assert lines('<article><p>Hello</p><aside><article>More</article></aside><p>world</p></article>') == ["Hello", "world"]
    history = '<article><p>Hello</p><section class="social-history"><div>Long ago</div></section><p>Now</p></article>'
    assert page_text.page_lines(history) == (["Hello", "Long ago", "Now"], [True, False, True])


def test_regions_in_doubt_go_if_the_nearest_page_shares_them(spark):
    page = lambda story, region: f'<article><p>{story}</p><p>Said the mayor.</p><div class="social-box-2"><p>{region}</p></div></article>'
    rows = [
        (1, "http://h.example/a/1", page("First story of the day", "Follow us")),
        (2, "http://h.example/a/2", page("Second story of the day", "Follow us")),
        (3, "http://other.example/a", page("A third story", "How clubs began")),
        (4, "http://other.example/b", page("A fourth story", "How clubs ended")),
    ]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: "First story of the day\nSaid the mayor.",
        2: "Second story of the day\nSaid the mayor.",
        3: "A third story\nSaid the mayor.\nHow clubs began",
        4: "A fourth story\nSaid the mayor.\nHow clubs ended",
    }


def test_frames_without_markup_go_by_nearest_page(spark):
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in lines)
    rows = [
        (1, "http://h.example/a/1", page("Site name", "First story", "All rights reserved")),
        (2, "http://h.example/a/2", page("Site name", "Second story", "More of it", "All rights reserved")),
        (3, "http://other.example/", page("Site name", "Alone")),
        (4, "http://h.example/z", None),
        (5, None, ""),
    ]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "First story", 2: "Second story\nMore of it", 3: "Site name\nAlone", 4: "", 5: ""}


def test_copied_pages_keep_their_article(spark):
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in lines)
    frame = lambda *lines: page("Site name", *lines, "All rights reserved")
    first, second = "The first story is long enough to outweigh the frame. " * 3, "Another story, just as long, on the same site. " * 3
    rows = [
        (1, "http://h.example/a/1", frame(first)),
        (2, "http://h.example/a/1/", frame(first)),
        (3, "http://h.example/a/1/print", page(first)),
        (4, "http://h.example/a/2", frame(second)),
        (5, "http://h.example/a/2/", frame(second)),
        (6, "http://copies.example/1", frame(first)),
        (7, "http://copies.example/2", frame(first)),
    ]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    alone = f"Site name\n{first.strip()}\nAll rights reserved"
    assert got == {1: first.strip(), 2: first.strip(), 3: first.strip(), 4: second.strip(), 5: second.strip(), 6: alone, 7: alone}


def test_long_paths_are_compared_whole(spark):
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in lines)
    start = "http://h.example/" + "long/" * 60
    rows = [(1, start + "archive/1", page("Archive", "Old story")), (2, start + "news/1", page("News", "One story")), (3, start + "news/2", page("News", "Two stories"))]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "One story"


def test_only_maximal_conversations_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]
    rows = [(c, i, r, t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for i, (r, t) in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (5, 1, "assistant", "bye"), (6, 0, "assistant", "hello"), (None, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.rendered_conversations(frame).collect()}
    assert {c: n for c, (n, _) in got.items()} == {2: 4, 5: 2, 6: 1}
    assert got[5][1] == "<|turn|>user\nhi<|end|>\n<|turn|>assistant\nbye<|end|>\n"


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda m, d=1: dt.datetime(2024, m, d)
    changes = [("bad.example", day(2), True), ("bad.example", day(5, 10), False), ("Shop.example/ads", day(1), True), ("bad.example", day(9), True), (None, day(1), True)]
    captures = [
        (1, "http://www.bad.example/x", day(1, 31)), (2, "http://www.bad.example/x", day(2)), (3, "http://bad.example", day(5, 9)),
        (4, "http://bad.example/", day(5, 10)), (5, "https://BAD.example:80/q?x", day(12)), (6, "http://notbad.example/", day(3)),
        (7, "http://shop.example/ads/1", day(3)), (8, "http://shop.example/adsy", day(3)), (9, None, day(3)), (10, "http://bad.example/", None),
    ]
    got = url_lists.filtered_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "pattern string, changed_at timestamp, listed boolean"),
    )
    assert {r.page_id for r in got.collect() if not r.kept} == {2, 3, 5, 7} and got.count() == len(captures)
