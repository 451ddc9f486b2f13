"""Page text, licence notices and source mixes on small rows made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormgrid.llm.license_notices import find_notices
from stormgrid.llm.license_wordings import wordings
from stormgrid.llm.mixing import mix_sources
from stormgrid.llm.page_text import extract_text
from stormgrid.llm.queries import tokenizer_path

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header class="site-header">Site name</header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this page and would like you to agree to that.</div>
<div class="content-wrapper"><aside>Other things to read in the sidebar of this page</aside>
<article class="post"><h1>Storm &amp; <i>wind</i></h1><p>First   part<br>goes on.<p>Short.</p><!-- <p>hidden</p> --><div class="ad-slot">Buy this now</div>
<blockquote title="a > b">Said &quot;so&quot;</blockquote><form><label>Mail</label><input></form>
<section id="comments"><article><p>I liked this text very much, thanks for it!</p></article></section></article></div>
<footer>&copy; 2020 All that</footer></body></html>"""


def test_main_text_of_pages(spark):
    plain = "<div><a href=1>Home</a> <a href=2>News</a></div><p>" + "Some words of the text stand here. " * 6 + "</p><p>" + "More words follow after that part. " * 6
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, plain, "x"), (5, "<p" * 5000 + "<!--", "x"), (6, "<article>" + "<p>word" * 50_000, "x")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found[1] == 'Storm & wind\n\nFirst part goes on.\n\nShort.\n\nSaid "so"'
    assert found[2] == found[3] == found[5] == ""
    assert found[4].startswith("Some words") and found[4].endswith("that part.") and "Home" not in found[4]
    assert found[6].count("\n\n") == 49_999


def test_license_notices_with_changes_and_in_long_texts(spark):
    filler = "some other words that stand around here "
    rows = [
        (1, filler * 2000 + "Released under the MIT License." + filler * 5),
        (2, "this work is LICENSED under the gnu general public license -- version 3"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of the software and associated documentation files"),
        (4, filler),
        (5, None),
        (6, ""),
        (7, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
        (7, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
    ]
    found = {(r.doc_id, r.license): r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT"), (2, "GPL-3.0"), (3, "MIT"), (7, "MIT"), (7, "CC-BY-NC-4.0")}
    assert found[1, "MIT"].position == 14_000 and found[7, "CC-BY-NC-4.0"].position == 5


def test_each_place_goes_to_the_license_that_matches_best(spark):
    free = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
    later = " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    expected = {
        "Licensed under the MIT License": {"MIT"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "To the extent possible under law, Jo has waived all copyright and related or neighboring rights to this work.": {"CC0-1.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": {"ISC"},
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": {"EPL-1.0"},
        free.format("library", "Lesser General Public"): {"LGPL"},
        free.format("program", "Affero General Public") + later.format(3): {"AGPL-3.0"},
        free.format("program", "General Public") + later.format(2): {"GPL-2.0"},
        free.format("program", "General Public") + " and " * 9 + free.format("program", "Affero General Public"): {"GPL", "AGPL"},
    }
    full = [(name, text) for name, text in wordings() if len(text) > 600]
    assert len(full) > 20
    expected |= {"word " * 30 + text.replace(" any ", " some ", 3): {name} for name, text in full}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {i: set() for i in range(len(expected))}
    for r in find_notices(docs).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(expected.values())


def test_edited_notices_are_retrieved(spark):
    """Of the notices that keep 80% of their words in runs of five, at least nine in ten are found."""
    rng, rows, expected = random.Random(5), [], set()
    names = {}
    for name, text in wordings():
        names.setdefault(" ".join(re.findall(r"[^\W_]+", text.lower())), name)
    for words, name in [(w.split(), n) for w, n in names.items()] * 3:
        kept = [rng.random() > 0.04 for _ in words]
        runs = [i for i in range(len(words) - 4) if all(kept[i : i + 5])]
        covered = {i + k for i in runs for k in range(5)}
        filler = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(90))]
        if len(covered) >= 0.8 * len(words):
            expected.add(len(rows))
        rows.append((len(rows), " ".join(filler + [w if k else "changed" for w, k in zip(words, kept)] + filler)))
    found = {r.doc_id for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id").collect()}
    assert len(expected) > 500
    assert len(expected & found) >= 0.97 * len(expected)


def test_versions_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
    expected = {gnu.format(1): "GPL-1.0", gnu.format(2): "GPL-2.0", gnu.format(3): "GPL-3.0"}
    expected |= {f"Licensed under the Apache License, Version {v}": f"Apache-{v}" for v in ("1.0", "1.1", "2.0")}
    expected |= {f"Distributed under the Mozilla Public License, v. {v}": f"MPL-{v}" for v in ("1.1", "2.0")}
    expected |= {f"/* SPDX-License-Identifier: {x} */": x for x in ("Apache-2.0", "GPL-3.0")}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(expected)], "doc_id long, text string, license string")
    found = find_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(expected.values()))
    assert find_notices(docs.limit(0)).count() == 0


def test_sections_of_an_article_stay_whatever_their_topic(spark):
    page = "<article><p>How it began in the first of many years.</p>{}</article>"
    text = "<p>A paragraph with enough words to be read as one.</p>"
    stays = [f"<section class='related-work'>{text}</section>", f"<div id='share-prices'>{text}</div>"]
    goes = [f"<div class='{name}'>{text}</div>" for name in ("related-posts", "share-buttons", "comments", "ad-summer", "user-comments")]
    docs = spark.createDataFrame([(i, page.format(part)) for i, part in enumerate(stays + goes)], "page_id long, html string")
    found = {r.page_id for r in extract_text(docs).filter("text like '%enough words%'").collect()}
    assert found == {0, 1}
    assert extract_text(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def shelves(spark):
    # Tokens: a/x 1000, a/y 100, b/z 3000; every document has ten words.
    rows = [(i, "w " * 10, *key) for i, key in enumerate([("a", "x")] * 100 + [("a", "y")] * 10 + [("b", None)] * 300)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit("old"))


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def shares(mix):
    return {(r.lang, r.source): r["count"] * 10 for r in mix.groupBy("lang", "source").count().collect()}


def test_shortages_go_to_siblings_before_relatives(shelves):
    # Of 2050 tokens, half each; y can't use its half of 1025, so x takes the rest of it.
    even = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    mix = mix_sources(shelves, levels(), budget_share=0.5, weights=even, max_epochs=1)
    assert shares(mix) == {("a", "x"): 920, ("a", "y"): 100, ("b", None): 1020}
    # All of a is too little for its share, so b takes the rest.
    mix = mix_sources(shelves, levels(), budget_share=0.75, weights={("a",): 0.8, ("b",): 0.2}, max_epochs=1)
    assert shares(mix) == {("a", "x"): 1000, ("a", "y"): 100, ("b", None): 1970}


def test_small_sources_repeat_in_whole_epochs_first(shelves):
    mix = mix_sources(shelves, levels(), budget_share=0.25, weights={("a",): 1.0, ("a", "y"): 0.25, ("a", "x"): 0.75}, max_epochs=4).cache()
    y = mix.filter("source = 'y'").groupBy("epoch").count().collect()
    assert {r.epoch: r["count"] for r in y} == {0: 10, 1: 10, 2: 5}
    assert mix.select("doc_id", "epoch").distinct().count() == mix.count()
    again = mix_sources(shelves.repartition(5), levels(), budget_share=0.25, weights={("a",): 1.0, ("a", "y"): 0.25, ("a", "x"): 0.75}, max_epochs=4)
    assert set(again.select("doc_id", "epoch").collect()) == set(mix.select("doc_id", "epoch").collect())


def test_mixes_of_nothing_and_of_texts_without_words(spark, shelves):
    assert mix_sources(shelves.limit(0), levels(), budget_share=0.5).count() == 0
    wordless = spark.createDataFrame([(1, None, "a", "x"), (2, "", None, "x"), (2, "", None, "x")], "doc_id long, text string, lang string, source string")
    assert mix_sources(wordless, levels(), budget_share=1).count() == 3


def test_null_levels_are_apart_from_empty_ones(spark):
    rows = [(i, "one two", None if i % 2 else "", "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mix_sources(docs, {"lang": F.col("lang")}, budget_share=0.5, weights={("",): 0.75}, max_epochs=1)
    assert {r.lang: r["count"] for r in mix.groupBy("lang").count().collect()} == {"": 15, None: 5}


def test_the_budget_counts_tokens(spark):
    """Two languages share a budget evenly by the tokenizer's ids, though one needs more of them for a word."""
    texts = {"en": "the house is on the hill", "hu": "legmegszentségteleníthetetlenebb összeférhetetlenség"}
    docs = spark.createDataFrame([(i, texts[lang], lang) for i, lang in enumerate(["en", "hu"] * 200)], "doc_id long, text string, lang string")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    size = {lang: len(tokenizer.encode(text, add_special_tokens=False).ids) for lang, text in texts.items()}
    assert size["hu"] > size["en"]
    mix = mix_sources(docs, {"lang": F.col("lang")}, budget_share=0.3, weights={("en",): 0.5, ("hu",): 0.5}, max_epochs=1, tokenizer_file=tokenizer_path())
    share = 0.5 * 0.3 * 200 * sum(size.values())
    for r in mix.groupBy("lang").count().collect():
        assert share - size[r.lang] < r["count"] * size[r.lang] <= share
