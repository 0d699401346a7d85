"""Each text operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from activitylake.llm import repeated_text
from activitylake.llm.ann import nearest_vectors
from activitylake.llm.components import connected_components
from activitylake.llm.decontaminate import covered_words, find_benchmark
from activitylake.llm.fm_index import FMIndex
from activitylake.llm.language import LanguageModel, identify_language
from activitylake.llm.license_notices import license_notices
from activitylake.llm.license_scan import find_licenses
from activitylake.llm.mixing import mix_sources
from activitylake.llm.pseudonyms import permute, pseudonymize
from activitylake.llm.simhash import drop_near_duplicates, simhash_groups
from activitylake.llm.suffix_runs import LoserTree, front_code
from activitylake.llm.toxicity import ToxicityModel, labelled_sample
from activitylake.llm.url_filter import Segmenter, fitting_rule, judge_urls, url_host, url_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng: random.Random, n: int, words: str = "alpha beta gamma delta epsilon zeta eta theta iota kappa") -> str:
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", ",", "."]) for _ in range(n))


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, blanks, a null and a long one."""
    rng = random.Random(3)
    base = [_text(rng, 120) for _ in range(12)]
    shared = _text(rng, 60)
    near = [base[0].replace("gamma", "omega", 1), base[1] + " end", base[2][:500] + shared + base[3][:300], shared, shared[3:] + base[4]]
    return [*base, *near, base[5], base[5], None, "", "   ", "été ß " * 90, "x", _text(rng, 4000)]


def _docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark, _texts()).withColumn("score", F.lit("clash")).checkpoint()


def test_simhash_groups_match_all_pairs(docs):
    rows = docs.collect()
    prints = []
    for row in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (row.text or "").encode().lower())
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = simhash_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == want
    assert drop_near_duplicates(docs).count() == len(set(group))
    assert simhash_groups(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (1, 0)]
    rng.shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_long_texts_are_searched_in_sections(monkeypatch):
    text = _text(random.Random(8), 900).encode()

    def windows():
        frame = pd.concat(repeated_text._find_stretches(iter([pd.DataFrame({"doc": [1], "text": [text.decode()]})])))
        out = {}
        for packed, anchor in zip(frame["stretch"].tolist(), frame["anchor"].tolist(), strict=True):
            first, count, before = packed >> 16, packed >> 8 & 0xFF, packed & 0xFF
            out.update({w: (first + before, anchor) for w in range(first, first + count)})
        return out

    whole = windows()
    monkeypatch.setattr(repeated_text, "SECTION", 333)
    assert windows() == whole and list(whole) == list(range(len(text) - 199))


@pytest.mark.parametrize("parts", [8192, 2])
def test_repeated_text_matches_every_window(docs, monkeypatch, parts):
    monkeypatch.setattr(repeated_text, "GROUP", parts)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        edges = [i for i, (before, g) in enumerate(zip(b"\0" + gone, gone + b"\0", strict=True)) if before != g]
        want[doc_id, kept, tuple(edges[::2]), tuple(edges[1::2])] += 1
    found = repeated_text.remove_repeated_text(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), tuple(r.starts), tuple(r.ends)) for r in found) == want
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(rng.randrange(20))) for _ in range(5)]
    merged = list(LoserTree([front_code(run) for run in runs]))
    assert [m[1] for m in merged] == sorted(x for run in runs for x in run)
    assert all(m[1] == runs[m[2]][m[3]] for m in merged)
    assert all(b[0] == len(re.match(b"(?s)(.*).*\n\\1", a[1] + b"\n" + b[1])[1]) for a, b in zip(merged, merged[1:], strict=False))


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(0, 4, 500), 0)
    phrases = np.array([[1, 2, 3], [1, 1, 1], [3, 3, 2], [2, 2, 2]])
    which, at = FMIndex(tokens, 3).search(phrases)
    want = {(p, i) for p, phrase in enumerate(phrases) for i in range(len(tokens) - 2) if (tokens[i : i + 3] == phrase).all()}
    assert len(at) == len(want) and set(zip(which.tolist(), at.tolist(), strict=True)) == want


def test_benchmark_passages_match_a_plain_search(spark, docs):
    texts = _texts()
    items = [(1, texts[0][40:200]), (1, texts[0][40:200]), (2, texts[4][:120]), (3, "NO id, at all"), (4, None), (5, ""), (None, texts[1])]
    found = find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), into="found", cut=True)
    out = found.select("doc_id", "text", "found.*", covered_words(F.col("found")).alias("n_hit"), F.coalesce("found.rest", "text").alias("cut"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in out.collect():
        words, hit, ids = split(row.text), set(), set()
        for item, text in items:
            own = split(text)
            for window in {tuple(own[i : i + 10]) for i in range(max(1, len(own) - 9))} if own and item else ():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        ids.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))
        assert split(row.cut) == [w for i, w in enumerate(words) if i not in hit]


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal values for the test
    texts = ["a +1 (316) 555-2121, 4429 8209 3081 9525", "4429820930819525 and 55.178.81.26", "jo.81@mail.example 1980-02-29", "4429820930819526 999.1.1.1 1981-02-29", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r.text for r in pseudonymize(frame, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"\d", "0", t))
    assert shape(new[0]) == shape(texts[0]) and new[0] != texts[0]
    card = new[1].split()[0]
    assert card == new[0].split(", ")[1].replace(" ", "")
    doubled = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(card))]
    assert sum(doubled) % 10 == 0
    assert "jo.81" not in new[2] and "@mail.example" in new[2] and "1980-02-29" not in new[2]
    assert new[3:] == texts[3:]


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(12 * 7).select(F.array((F.col("id") / 7).cast("int"), (F.col("id") % 7).cast("int")).alias("v"))
    found = [tuple(r[0]) for r in pairs.select(permute(F.col("v"), F.array(F.lit(12), F.lit(7)), "key")).collect()]
    assert sorted(found) == [(a, b) for a in range(12) for b in range(7)]


def test_mix_reaches_the_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") < 4000, "big").when(F.col("id") < 5500, "small").alias("source"), F.lit(9).alias("copy"))
    mixed = mix_sources(rows, weights={"big": 1.0, "small": 3.0}).checkpoint()
    assert mixed.columns == rows.columns
    sizes = dict(mixed.groupBy("source").count().collect())
    assert set(sizes) == {"big", "small"} and abs(sizes["big"] - 1500) < 200 and abs(sizes["small"] - 4500) < 350
    assert sorted(map(tuple, mix_sources(rows, weights={"big": 1.0, "small": 3.0}).collect())) == sorted(map(tuple, mixed.collect()))
    assert mix_sources(rows).where("source is null").count() > 500
    assert mix_sources(rows.limit(0)).count() == 0


def test_languages_and_toxicity_on_held_out_texts(spark):
    # made-up words stand for two languages and for insults
    rng = random.Random(5)
    words = {"aa": "schlon brecht wurf einden", "bb": "olla mirado vente quesa"}
    rows = []
    for i in range(300):
        lang, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.3)
        rows.append((i, _text(rng, 30, words[lang]) + (" you grobnik." if toxic else ""), lang, toxic))
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    learned, held = frame.where("doc_id < 200"), frame.where("doc_id >= 200")
    model = LanguageModel.fit(learned)
    assert held.where(identify_language(model)["lang"] != F.col("lang")).count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r[0]) for r in odd.select(identify_language(model).alias("x")).select(F.struct("x.lang", "x.score")).collect()} == {("und", 0.0)}
    judge = ToxicityModel.fit(learned)
    assert held.where((judge.score(F.col("text")) >= 0.5).cast("int") != F.col("toxic")).count() == 0
    assert all(0 <= r[0] < 0.5 for r in odd.select(judge.score(F.col("text"))).collect())
    assert {r[0] for r in odd.select(identify_language(LanguageModel.fit(learned.limit(0)))["lang"]).collect()} == {"und"}
    assert odd.select(ToxicityModel.fit(learned.limit(0)).score(F.col("text")).alias("s")).where("s < 0.01").count() == 3


def test_every_language_of_a_text_is_named(spark):
    # made-up words stand for four languages
    words = {"aa": "schlon brecht wurf einden", "bb": "olla mirado vente quesa", "cc": "ikkopu mukki pakku", "dd": "thyx ryzyx wyxt"}
    rng = random.Random(5)
    rows = [(_text(rng, 30, own), lang) for lang, own in words.items() for _ in range(40)]
    model = LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(_text(rng, n, own) for n, own in zip((50, 30, 60, 40), words.values(), strict=True))
    found = spark.createDataFrame([(mixed,), (rows[0][0],)], "text string").coalesce(1).select(identify_language(model).alias("x")).select("x.*").collect()
    assert found[0].lang == "cc" and all(abs(found[0].shares[k] - n / 180) < 0.05 for k, n in zip(words, (50, 30, 60, 40), strict=True))
    assert list(found[1].shares) == ["aa"]


def test_licenses_in_changed_case_and_line_breaks(spark):
    texts = ["x " * 300 + "RELEASED under\nthe MIT license! " + "y " * 50, "Licensed under CC BY-NC 4.0", "the MIT press released it", None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    assert [sorted(r[0]) for r in frame.orderBy("doc_id").select(find_licenses(F.col("text"))).collect()] == [["MIT"], ["CC-BY-NC-4.0"], [], [], []]


def test_neighbouring_licenses_are_told_apart(spark):
    notices = license_notices()
    wrap = lambda notice: "def run(): pass " * 30 + f"This program is free software; {notice}." + " more words follow here" * 20
    texts = {name: wrap(own[0].upper()) for name, own in notices.items()}
    texts |= {"AGPL-3.0 ": "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;", "CC-BY-SA-4.0 ": "Licensed under CC BY-SA 4.0"}
    texts["GPL-2.0 "] = "This work is licensed under the GNU General Public License, version 2"
    frame = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r.name: set(r.found) for r in frame.select("name", find_licenses(F.col("text")).alias("found")).collect()}
    assert found == {name: {name.strip()} for name in texts}
    both = spark.createDataFrame([(texts["MIT"] + texts["ISC"] + " SPDX-License-Identifier: (Zlib OR GPL-2.0-only)",)], "text string")
    assert set(both.select(find_licenses(F.col("text"))).first()[0]) == {"MIT", "ISC", "Zlib", "GPL-2.0"}
    assert both.limit(0).select(find_licenses(F.col("text"))).count() == 0


def test_ordinary_pages_are_allowed_in_every_language(spark):
    # made-up addresses; the rules block most of one ending and one language
    rng = random.Random(6)
    names = ["goodnews", "newsday", "dayvalley", "valleygood"]
    urls = [f"https://{rng.choice(names)}.example.{rng.choice(['com', 'net', 'org'])}/{rng.choice(['en', 'de', 'fr', 'es'])}/{i}" for i in range(400)]
    urls += [f"https://cheappills.example.com/{lang}/{i}" for i in range(5) for lang in ("en", "es")]
    pages = spark.createDataFrame([(i, u, "<p>good news day valley cheap</p>") for i, u in enumerate(urls)], "page_id int, url string, html string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for part in (pages, pages.where("page_id % 4 = 0 or page_id >= 400")):
        free = judge_urls(part, rules).where("rule is null").select("host", "verdict").distinct().collect()
        assert {r.host for r in free if r.verdict == "block"} == {"cheappills.example.com"}
        assert len(free) == len({r.host for r in free}) > 5
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_urls_are_cut_and_judged(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/x?q=1", "https://example.net/de#t", "x://notexample.net", "no scheme", None, "http://casinowin.example.com/"]
    pages = spark.createDataFrame([(i, u, "<p>good news here</p>") for i, u in enumerate([*urls, *urls[:2] * 30])], "page_id int, url string, html string")
    parts = pages.select("page_id", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    rows = parts.select("h", "p", fitting_rule(F.col("h"), F.col("p"), rules)["rule"], "page_id").orderBy("page_id").limit(6).collect()
    assert [tuple(r)[:3] for r in rows] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/de", "net/"), ("notexample.net", "", None), ("", "", None), ("", "", None), ("casinowin.example.com", "/", None)
    ]
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (verdicts[0], verdicts[1], verdicts[5]) == ("allow", "block", "block") and len(verdicts) == 66
    assert Segmenter({"good": 5, "news": 5, "go": 1})["goodnews"] == ["good", "news"]


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 8)).round(3).tolist()
    vectors[10] = vectors[20] = vectors[30]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (None, [1.0] * 8)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(rows, rows.where("vec_id % 50 = 0 or vec_id = 30"), k=3).collect()
    values = np.array(vectors, dtype=np.float32).astype(float)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    again = rows.union(rows).union(rows).repartition(4)
    assert sorted(nearest_vectors(again, again.where("vec_id % 50 = 0 or vec_id = 30"), k=3).collect()) == sorted(found)
    for query in [*range(0, 400, 50), 30]:
        near = sorted((-round(s, 9), i) for i, s in enumerate(units @ units[query]) if i != query)[:3]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in near]


def test_labelled_sample_keeps_few_labels_whole(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, "x"), (2, 0, "x"), (3, None, "x"), (9, 1, "x")], "doc_id long, toxic int, text string")
    found = labelled_sample(documents, labels)
    assert found.columns == ["doc_id", "text", "toxic"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (2, None, 0)]
    assert labelled_sample(documents, labels.limit(0)).count() == 0
