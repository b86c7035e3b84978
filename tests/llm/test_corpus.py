"""Corpus operators against brute-force versions and round trips on small, odd rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from varejo.llm import compression, licenses, main_text, mixing, near_duplicates, near_vectors, packing, perplexity, token_files
from varejo.llm.labelled import training_sample
from varejo.llm.storage import new_folder

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
BASE = " ".join(f"word{k}" for k in range(60))
#: Made-up texts: empty, null, blank, repeated, near copies, control characters, long.
TEXTS = [None, "", " \t\n", "One, two. THREE...", BASE, BASE, BASE + " more", BASE.replace("word30", "other"), "a\x00b <|endoftext|> it's Ünïcode, naïve.", "x " * 9000, "Released under the MIT License.", "Licensed under CC BY-NC 4.0."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["en", None][k % 2], ["a", "b", None][k % 3], 1, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "a", 1, "clash")], "doc_id long, text string, lang string, source string, size int, score string")


def token_ids(text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_back_the_tokenizers_ids(spark, docs):
    path = new_folder(spark, "test")
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    found, at = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}, 0
    assert len(found) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        ids = token_ids(text, 2)
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(ids), checksum(ids))
        at += len(ids)


def test_elias_fano_round_trip():
    for ends in ([1], [5, 5, 9], list(range(1, 500, 7)), [1, 10**9]):
        assert token_files.select_ends(len(ends), *token_files.elias_fano(np.array(ends))).tolist() == ends


def test_packing_places_every_token_once(docs):
    found = packing.pack(packing.token_pieces(docs, TOKENIZER, 1)).toPandas()
    assert set(found.doc_id) == set(range(len(TEXTS)))
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= packing.SEQUENCE_TOKENS
    for r in found.itertuples():
        assert checksum(token_ids(TEXTS[r.doc_id], 1)[r.start : r.start + r.length]) == r.ids_crc32


def test_two_smaller_pieces_replace_one():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert np.bincount(bins, [6, 3, 2, 2]).tolist() == [10, 3]


def test_mix_meets_targets_and_limits(spark, docs):
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"), F.when(F.col("id") % 3 > 0, F.when(F.col("id") < 800, "big").otherwise("small")).alias("source"))
    found = mixing.taken_words(rows).toPandas()
    assert (found.taken <= 2 * found["size"]).all()
    for (_, target), own in found.groupby(["source_size", "target"]):
        assert abs(own.taken.sum() - target) <= 3 * mixing.BLOCK_WORDS
    assert abs(found.groupby("source_size").target.first().sum() - 1.5 * found["size"].sum()) < 1
    assert mixing.taken_words(docs).count() == len(TEXTS)


def test_mix_misses_no_small_source(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.when(F.col("id") < 60, F.col("id") % 9 + 1).when(F.col("id") == 60, 130).otherwise(100).cast("int")).alias("text"), F.when(F.col("id") <= 60, F.concat(F.lit("site"), "id")).otherwise("large").alias("source"))
    found = mixing.taken_words(rows)
    sums = found.groupBy("source_size", "target", F.when(F.col("source_size") < 200, F.col("doc_id")).alias("own")).agg(F.sum("taken").alias("taken")).collect()
    assert len(sums) == 62 and all(0 <= r.taken - r.target < 1 for r in sums)


def test_near_duplicates_match_all_pairs(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    for k, own in enumerate(sets):
        linked = [j for j, other in enumerate(sets) if own and other and len(own & other) >= 0.8 * len(own | other)]
        assert (found[k].n_shingles, found[k].component_id) == (len(own), min(linked, default=k))


def test_rules_count_like_plain_code(docs):
    found = {r.doc_id: r for r in perplexity.judge(docs).collect()}
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (found[k].n_words, found[k].word_chars) == (len(words), sum(map(len, words)))
    assert found[9].n_repeat_words == 9000 and found[9].base_failed and not found[9].kept and found[4].kept


def test_licences_stand_where_phrases_do(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert (found[10].labels, found[10].first_word, found[11].labels, found[11].last_word) == ("mit", 1, "cc-by-nc", 2)
    assert (found[0].n_words, found[0].labels, found[0].first_word) == (0, "", None)


def test_notices_tell_licences_apart(spark):
    gpl = "This program is free software: you can redistribute it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or any later version."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    wanted = {
        gpl.format("", 3): "gpl-3", gpl.format("", 2): "gpl-2", gpl.format("Lesser ", 3): "",
        "This work is licensed under the GNU General Public License, version 2": "gpl-2", "This work is licensed under the GNU General Public License, version 3": "gpl-3",
        cc.format(""): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-NoDerivatives"): "cc-by-nd", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        cc.format("") + " " + gpl.format("", 2): "cc-by,gpl-2", "Nothing to see here, version 3 of the License": "",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(rows).collect()} == dict(enumerate(wanted.values()))


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 8))
    x[30:] = x[:30] + rng.normal(size=(30, 8)) * 0.25
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert found.n_links[range(60)].tolist() == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert found.n_links[range(60, 64)].sum() == 0


def test_vectors_of_mixed_lengths_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 10)
    rng = np.random.default_rng(3)
    rows = [(k, [1.0, 2.0] if k % 9 == 0 else (rng.normal(size=3)).tolist()) for k in range(54)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    cosine = lambda a, b: len(a) == len(b) and np.dot(a, b) >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b)
    for k, x in rows:
        assert found.n_links[k] == sum(cosine(x, y) for j, y in rows if j != k)


def test_vectors_are_sent_a_few_times_only():
    assert near_vectors.tile_count(50_000, 50_000 * 64) <= 6 and near_vectors.tile_count(1_000_000, 1_000_000 * 64) <= 8
    assert near_vectors.tile_count(100_000, 100_000 * 1024) >= 12  # long vectors take smaller tiles


def test_links_join_the_same_vectors_block_by_block(spark, monkeypatch):
    for name, value in (("TILE", 40), ("STRIPE", 5), ("BLOCK", 7)):
        monkeypatch.setattr(near_vectors, name, value)
    x = np.random.default_rng(8).normal(size=(150, 3))
    found = near_vectors.near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close, least = unit @ unit.T >= 0.95, np.arange(150)
    for _ in range(150):
        least = np.where(close, least, 150).min(1)
    assert found.component_id[range(150)].tolist() == least.tolist()
    assert found.n_links[range(150)].tolist() == (close.sum(1) - 1).tolist()


def test_main_text_leaves_boilerplate():
    page = "<title>t</title><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>text</b>, long enough.<p>Second.</article><div class='comments'><p>Nice!</div><footer>(c)"
    assert main_text.main_text(page, main_text.train([page])) == "A & B\nFirst text, long enough.\nSecond."
    assert main_text.main_text(None, main_text.train([None])) == ""


def test_names_around_an_article_do_not_hide_it():
    article = "<article class='post tag-search'><h1>Title</h1><p>The first paragraph, long enough.</p><section id='related-work'><p>Others did this before, in two ways.</p></section></article>"
    wanted = "Title\nThe first paragraph, long enough.\nOthers did this before, in two ways."
    # A made-up comment, marked up like those of common blog software.
    rest = "<nav><a href=x>Home</a></nav><section id='comments'><ol class='comment-list'><li><article class='comment-body'><div>Nice!</div></article></ol></section><footer>(c)</footer>"
    weights = main_text.train([f"<body>{article}{rest}"])
    for start in ("<body>", "<body class='single right-sidebar'>", "<html class='has-fixed-header'><body>", "<body><div class='content-sidebar-wrap'>", "<body><form id='page'>"):
        assert main_text.main_text(start + article + rest, weights) == wanted


def test_pages_as_browsers_read_them():
    article = "<article><h1>Title</h1><p>The first paragraph, long enough, where a < b.</p><p>The second, in two <svg><g/></svg>parts.</p></article>"
    wanted = "Title\nThe first paragraph, long enough, where a < b.\nThe second, in two parts."
    weights = main_text.train([f"<nav><a href=x>Home</a></nav>{article}<footer>(c)</footer>"])
    starts = ("<head><title>t</title><meta charset=utf-8>", "<svg/>", "<a href=it's>x</a>", "<nav><button>Menu</nav>", "<!-->", "<a title='>'>x</a>", "<template><p>x</p></template>", "<script>'<article>'</script>")
    for start in starts:
        assert main_text.main_text(start + article, weights) == wanted
    assert main_text.main_text("<article><p>Text that goes on, where a < b, to the end", weights) == "Text that goes on, where a < b, to the end"
    many = main_text.main_text(article + "<div><p>A further paragraph, of some length.</p></div>" * 20_000 + "<a title=\"x>" * 20_000, weights)
    assert many.startswith(wanted)


def test_cut_is_the_smallest_of_all():
    rng = np.random.default_rng(4)
    for n in (1, 2, 5, 8, 8, 8, 8, 8):
        gain = rng.normal(0, 1, n)
        edges = [(int(a), int(b), float(c)) for a, b, c in zip(rng.integers(0, n, 12), rng.integers(0, n, 12), rng.random(12)) if a != b]
        cost = lambda kept: sum(abs(g) for g, k in zip(gain, kept) if k != (g > 0)) + sum(c for a, b, c in edges if kept[a] != kept[b])
        best = min(cost([bool(bits >> k & 1) for k in range(n)]) for bits in range(1 << n))
        assert cost(main_text.minimum_cut(gain.tolist(), edges)) == pytest.approx(best)


def test_text_can_outweigh_its_place():
    passage = "A longer passage of plain text, with commas, that goes on for a while. It tells something."
    # Made-up adverts: some with a telling name, one without in the midst of an article.
    page = "<nav><ul>{2}</ul></nav><div class='ad'>{3}</div><article><h1>Title</h1><p>{0}</p>{1}<p>{0}</p></article><footer>(c) {3}</footer>"
    links = [f"<li><a href=x>{'News of today '[: 4 + k]}</a></li>" for k in range(9)]
    weights = main_text.train([page.format(passage[: 9 + k] + ".", "", "".join(links), passage[: 5 + k // 2]) for k in range(80)] * 5)
    for inner, kept in (("<div><a href=x>Buy now and save 50 percent</a></div>", []), (f"<ul><li>{passage}</li><li>Short item</li></ul>", [passage, "Short item"]), (f"<div class='share'>{passage}</div>", [passage])):
        assert main_text.main_text(page.format(passage, inner, links[0], "Buy this"), weights).split("\n") == ["Title", passage, *kept, passage]


def test_training_takes_each_labelled_id_once(spark, docs):
    labels = spark.createDataFrame([(k, [0, 1, None][k % 3]) for k in range(20)] + [(3, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    found = training_sample(docs.union(docs), labels, "quality", 5, 1000)
    wanted = [k for k, text in enumerate(TEXTS) if (k % 3 < 2) and zlib.crc32(str(k).encode()) % 3 != 1 and len(text or "") <= 1000]
    assert found.doc_id.tolist() == wanted
    assert found.label.tolist() == [1 if k == 3 else k % 3 for k in wanted]
    assert found.text.tolist() == [TEXTS[k] or "" for k in wanted]  # whole texts


def test_good_documents_keep_their_rows_whole(spark, docs):
    labels = spark.createDataFrame([(k, int(k in (4, 5, 6, 7))) for k in range(len(TEXTS))], "doc_id long, quality int")
    good = {r.doc_id for r in compression.scored(docs, labels).filter("score >= 0.5").collect()}
    found = compression.good_documents(docs, labels)
    assert found.schema == docs.schema
    assert sorted(found.collect(), key=lambda r: r.doc_id) == [r for r in docs.collect() if r.doc_id in good]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for found in (near_duplicates.near_duplicates(none), perplexity.judge(none), mixing.taken_words(none), licenses.find_licenses(none), packing.pack(packing.token_pieces(none, TOKENIZER, 1))):
        assert found.count() == 0
    spark = none.sparkSession
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert compression.scored(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
