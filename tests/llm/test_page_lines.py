"""Alignment of page lines against a plain version, and articles that repeat their neighbours."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import pages


def plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("cells", [0, 40, 10_000])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(pages, "TABLE_CELLS", cells)
    rng = random.Random(cells)
    for _ in range(150):
        a, b = (rng.choices("abcdefg"[: rng.randrange(1, 8)], k=rng.randrange(30)) for _ in "ab")
        found = sorted(pages.shared_lines(a, b))
        assert len(found) == plain_length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)  # in the order of the other page


def test_very_long_tables_are_aligned():
    rng = random.Random(1)
    cells = [str(rng.randrange(50)) for _ in range(40_000)]
    other = [c for c in cells if rng.random() < 0.9]
    assert len(pages.shared_lines(["own", *cells], other)) == len(other)


def test_an_article_keeps_lines_that_its_neighbour_has_too(spark):
    # Made-up pages: every article begins and ends with lines that the next page repeats; the frame has no telling names.
    def page(i):
        return (f"<body><div><p>Site</p><p>Weather</p></div><article><h1>News</h1><p>Story {i}</p><p>Read on</p></article>"
                f"<article><p>Teaser</p></article><div><p>Imprint</p></div></body>")

    table = spark.createDataFrame([(i, f"http://a.test/{i:03}", page(i)) for i in range(40)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_texts(table.coalesce(1)).collect()}
    assert got == {i: f"News\n\nStory {i}\n\nRead on" for i in range(40)}
