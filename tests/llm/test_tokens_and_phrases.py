"""Token counts, tokenizer alignment and phrases against plain code on small, odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from varejo.llm import alignment, phrases, token_counts
from varejo.llm.skew import with_values
from varejo.llm.storage import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
#: Made-up texts: null, empty, blank, repeated, runs of spaces, control and special strings, many scripts.
TEXTS = [
    None, "", " ", "\n\n", "One, two. THREE...", "One, two. THREE...", "  two  spaces \n and others 　x ",
    "a\x00b <|endoftext|> it's naïve<|endoftext|> <s> <0x41>", "漢字 𓀀𓀁 é é 👩‍👩‍👧 done", "held ▁ back", "tab\t x\r\n y", "long " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ["en", None][k % 2], 7, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", 7, "clash"), (3, "same id", "en", 7, "clash")], "doc_id long, text string, lang string, n_tokens int, content string")


@pytest.mark.parametrize("path", [BYTES, PIECES, f"{FOLDER}/word_bpe_49k.json"])
def test_token_counts_are_the_librarys(spark, docs, path):
    if path.endswith("json"):
        tokenizer = Tokenizer.from_file(path)
        length = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    else:
        length = lambda text: len(SentencePieceProcessor(model_file=path).encode(text))
    cache = new_folder(spark, "test")
    wanted = Counter((r.doc_id, len((r.text or "").encode()), length(r.text or "")) for r in docs.collect())
    for _ in range(2):
        assert Counter(map(tuple, token_counts.token_counts(docs, path, cache).collect())) == wanted
        # Each distinct text is encoded once, and not again by the second run.
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in docs.collect()})


def test_other_tokenizers_do_not_share_counts(spark, docs):
    cache = new_folder(spark, "test")
    a, b = ({r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path, cache).collect()} for path in (BYTES, PIECES))
    assert a[8] != b[8] and token_counts.token_counts(docs.limit(0), BYTES, cache).count() == 0


def test_hot_keys_find_their_values(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("k"))
    values = rows.groupBy("k").agg(F.count("*").alias("times"), (F.max("k") * 2).alias("v"))
    found = with_values(rows, values, "k", "times", 10)
    assert found.count() == 3000 and found.filter("v != 2 * k").count() == 0


def token_bytes():
    """The bytes of each id of both vocabularies, by the libraries' own decoders where they give them."""
    model = SentencePieceProcessor(model_file=PIECES)
    table = alignment.printable_bytes()
    tokenizer = Tokenizer.from_file(BYTES)
    return (
        lambda i: bytes(table[c] for c in tokenizer.id_to_token(i)),
        lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode(),
    )


def aligned_plainly(texts):
    """The query's columns, from whole texts and the bytes of each token alone."""
    tokenizer, model, of = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), token_bytes()
    tokenizer.encode_special_tokens = True
    rows, holders = [], defaultdict(int)
    for text in texts:
        groups = []
        if text:
            ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
            parts = [[f(i) for i in own] for f, own in zip(of, ids)]
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
                both = sorted(set(ends[0]) & set(ends[1]))
                groups = [tuple([i for i, e in zip(own, at) if low < e <= high] for own, at in zip(ids, ends)) for low, high in zip([0, *both], both)]
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        for pair in links:
            holders[pair] += 1
        rows.append((groups, links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    for groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()), hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(n for p, n in links.items() if holders[p] == best[p[0]]), sum(n * holders[p] for p, n in links.items()),
        )


def test_alignment_equals_decoded_bytes(docs):
    rows = docs.collect()
    found = alignment.align_tokenizers(docs, BYTES, PIECES).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    wanted = Counter((r.doc_id, *x) for r, x in zip(rows, aligned_plainly([r.text for r in rows])))
    assert Counter(map(tuple, found.collect())) == wanted
    assert sum(r[4] == 0 for r in wanted) == 3  # null, empty, and the text with U+2581
    assert alignment.align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 300)
    aligner, calls = alignment.Aligner(BYTES, PIECES), []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (calls.append(len(words)), learn(words)))
    texts = [f"made up word{k} and number{k}" for k in range(200)]
    found = list(aligner.align([*texts, None, *texts]))
    assert len(calls) <= 2 and sum(calls) == 403
    assert [x[:5] for x in found] == [x[:5] for x in [*aligner.align(texts), (0, 0, 0, 0, ""), *aligner.align(texts)]]


def phrases_plainly(rows, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k : k + n]] = max(inside[p[k : k + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("support, top", [(30, 2000), (5, 40)])
def test_phrases_equal_plain_counts(spark, support, top):
    rng = np.random.default_rng(3)
    names = np.array(["New", "york", "city", "of", "the", "é\x00", "漢", "x\tY", "end.", "so,  we", "a\nb", "it is", *[f"w{k}" for k in range(60)]])
    odds = 1 / np.arange(1, len(names) + 1)
    rows = [(["en", "pt", None][k % 3], " ".join(rng.choice(names, rng.integers(0, 90), p=odds / odds.sum()))) for k in range(700)]
    rows += [("en", None), ("en", ""), ("pt", "in the event of " * 50), ("pt", "in the event of " * 50)]
    docs = spark.createDataFrame([(k, *r, 1, "clash") for k, r in enumerate(rows)], "doc_id long, lang string, text string, n int, phrase string").repartition(12)
    found = phrases.collocations(docs, support, top)
    wanted = sorted(phrases_plainly(rows, support, top))
    assert len(wanted) > 100 and sorted(map(tuple, found.collect())) == wanted
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counted_phrases_are_frequent_in_the_whole_corpus(spark):
    """A phrase that one part of the corpus holds a few times, and no other part, is not let through."""
    texts = [f"made up a{k} b{k}" for k in range(400) for _ in range(5)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    assert int(np.bitwise_count(phrases.frequent_bitmap(docs, 30)).sum()) == 3  # made, up, made up


def test_frequent_phrases_are_passed_on_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PHRASES", 40)
    monkeypatch.setattr(phrases, "CALL_PHRASES", 7)
    texts = [f"made up w{k % 50}. of w{k % 50}" for k in range(3000)]
    docs = spark.createDataFrame([(["en", "pt"][k % 2], t) for k, t in enumerate(texts)], "lang string, text string").repartition(3)
    found = {(r.lang, r.phrase): r.n for r in phrases.phrase_counts(docs, 30).collect()}
    assert found["en", ""] == found["pt", ""] == 7500 and found["en", "made up"] == 1500 and found["en", "of w2"] == 60
