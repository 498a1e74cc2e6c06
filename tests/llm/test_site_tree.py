"""What a site repeats is found whatever its elements are called, on pages made up here."""

import random

import pytest
from pyspark.sql import functions as F

from tickframe.llm import pages


@pytest.mark.parametrize("broadcast_chars", [pages.BROADCAST_CHARS, -1])
def test_repeated_branches_go_from_every_page_of_a_host(spark, monkeypatch, broadcast_chars):
    monkeypatch.setattr(pages, "BROADCAST_CHARS", broadcast_chars)
    rng = random.Random(2)

    def text():
        return " ".join(rng.choice(["tide", "boat", "rope", "sail"]) + str(rng.randrange(99)) for _ in range(30))

    rows, expected = [], {}
    for i in range(24):
        body = text()
        top = "<div class='a1'>All boats <a href='/x'>Harbour</a></div>" if i % 2 else "<nav>Start | Boats</nav>"
        rows.append((i, f"http://host{i % 2}.example/{i}", f"<html><body>{top}<div class='b2'><p>{body}</p></div><div class='c3'>Terms apply</div></body></html>"))
        expected[i] = body
    rows += [(50, "http://small.example/", "<body><div class='a1'>All boats</div><p>Only page</p></body>"), (51, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.main_text(table).collect()}
    assert found == expected | {50: "All boats\nOnly page", 51: ""}

    hosted = table.select("html", F.regexp_extract("url", "//([^/]*)", 1).alias("host"))
    removed = {r["_host"]: set(r.removed) for r in pages.unimportant_branches(pages.site_styles(hosted), 5, 0.2).collect()}
    assert removed == {"host0.example": {"html/body/nav", "html/body/div.c3"}, "host1.example": {"html/body/div.a1", "html/body/div.c3"}}
