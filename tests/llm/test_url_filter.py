"""Words of pages in the verdicts on their addresses."""

from __future__ import annotations

import itertools

from activitylake.llm.url_filter import judge_urls


def test_rare_and_long_words_of_pages_count_in_urls(spark):
    # made-up words: 50,625 frequent ones, and two pairs of rare ones with the same letters
    frequent = [" ".join(a + "".join(b) for b in itertools.product("abcdefghijklmno", repeat=3)) for a in "abcdefghijklmno"]
    rare = {"block": ["quixotry", "quvwxyzt" * 4], "allow": ["yrtoxiuq", "tzyxwvuq" * 4]}
    html = [*frequent, *frequent, " ".join(rare["block"] + rare["allow"])]
    hosts = {"block": "x.net", "allow": "x.org"}
    known = [f"http://{hosts[verdict]}/{word}" for verdict in rare for word in rare[verdict]] * 10
    urls = [*[f"http://x.x/{word}" for verdict in rare for word in rare[verdict]], *known]
    pages = spark.createDataFrame(list(zip(range(len(urls)), urls, html + [None] * len(urls), strict=False)), "page_id int, url string, html string")
    found = judge_urls(pages, {"net/": "block", "org/": "allow"}).where("page_id < 4").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow"]
