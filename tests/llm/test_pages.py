"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from loanrisk.llm.pages import best_children, constant_sections, extract_main_text, matching, outlined

RNG = random.Random(5)


def texts_of(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(i, url, html, "own") for i, (url, html) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, outline string"))
    return [r.text for r in sorted(found.collect())]


def test_text_of_an_article_is_never_dropped(spark):
    article = [
        "<p>Before</p><svg/><p>After</p>",
        "<p>Read</p><p><a href='/x'>the whole report</a></p>",
        "<p class='share-price'>Up by 3</p><p id=comment>No comment</p>",
        "<div class='comments'>Me too!</div><div class='share'>Send</div><p>Text</p>",
    ]
    pages = [(f"http://h{i}/", f"<body><nav>Menu</nav><article>{a}</article><p><a href=/>Home</a></p></body>") for i, a in enumerate(article)]
    assert texts_of(spark, pages) == ["Before\n\nAfter", "Read\n\nthe whole report", "Up by 3\n\nNo comment", "Text"]


def test_constant_sections_between_varying_ones_are_the_template(spark):
    """All sections look alike, and some pages lack one, so only the alignment tells them apart."""

    def page(i: int) -> str:
        sections = ["We sell clocks", f"Story {i}", *[["Visit our shop"], []][i % 4 == 0], f"End {i}", "Open all day"]
        return "".join(f"<div><p>{s}</p></div>" for s in sections)

    pages = [("http://a/", page(i)) for i in range(20)] + [("http://b/", page(0)), (None, None), (None, "")]
    whole = "We sell clocks\n\nStory 0\n\nEnd 0\n\nOpen all day"
    assert texts_of(spark, pages) == [f"Story {i}\n\nEnd {i}" for i in range(20)] + [whole, "", ""]
    assert texts_of(spark, []) == []


def test_template_sections_that_reference_pages_lack(spark, monkeypatch):
    """A notice on half of a host's pages belongs to the template, whichever page the others are first aligned with."""
    monkeypatch.setattr("loanrisk.llm.pages.REFERENCES", 1)

    def page(host: int, i: int) -> str:
        return f"<div><p>Welcome</p></div><div><p>Story {host} {i}</p></div>" + "<div><p>Visit our shop</p></div>" * (i % 2)

    pages = [(host, i) for host in range(8) for i in range(8)]
    assert texts_of(spark, [(f"http://h{host}/", page(host, i)) for host, i in pages]) == [f"Story {host} {i}" for host, i in pages]


def test_matching_is_the_heaviest_in_order():
    for _ in range(200):
        one, two = list(range(RNG.randint(0, 5))), list(range(RNG.randint(0, 5)))
        weights = {(a, b): RNG.randint(0, 4) for a in one for b in two if RNG.random() < 0.7}
        sizes = range(min(len(one), len(two)) + 1)
        every = (sum(weights.get(p, 0) for p in zip(x, y)) for n in sizes for x in combinations(one, n) for y in combinations(two, n))
        total, pairs = best_children(one, two, weights)
        assert total == max(every) == sum(weights.get(p, 0) for p in pairs)


def test_odd_pages_are_aligned():
    deep, long = "<div>" * 5000 + "x", "<div>item</div>" * 5000
    for page in (deep, long, "<div><p>", "text <b>only"):
        outline, keys, blocks = outlined(page)
        assert len(keys) == len(blocks) and constant_sections(outline, outline) == {k for k in keys if k}


def test_each_section_of_a_long_list_is_judged_by_itself(spark):
    """Eighty sections beside each other, of which every second one is the same on all pages."""

    def page(i: int) -> str:
        return "".join(f"<div><div>{f'Offer {n}' if n % 2 else f'Story {i} part {n}'}</div></div>" for n in range(80 + i % 2))

    found = texts_of(spark, [("http://a/", page(i)) for i in range(9)])
    assert found == ["\n\n".join(f"Story {i} part {n}" for n in range(0, 80 + i % 2, 2)) for i in range(9)]


def test_alignment_by_kinds_is_the_heaviest():
    """Against matching every pair of sections of small random trees."""

    def grown(depth: int) -> str:
        return "".join(f"<div class={RNG.choice('xy')}>{RNG.choice(['', 'a', 'b', RNG.random()])}{grown(depth - 1)}</div>" for _ in range(RNG.randint(0, 3) * (depth > 0)))

    def weight(one: list[int], two: list[int], i: int, j: int) -> int:
        first, second = ([c for c, parent in enumerate(o[::3]) if parent == at] for o, at in ((one, i), (two, j)))
        below = {(a, b): weight(one, two, a, b) for a in first for b in second if one[3 * a + 1] == two[3 * b + 1]}
        return 1 + (one[3 * i + 2] == two[3 * j + 2] != 0) + best_children(first, second, below)[0]

    for _ in range(100):
        one, two = outlined(grown(3))[0], outlined(grown(3))[0]
        total, constant = matching(one, two)
        assert constant == constant_sections(one, two) and constant <= set(one[2::3]) & set(two[2::3])
        assert total == weight(one, two, 0, 0) or not set(one[2::3]) & set(two[2::3]) - {0}
