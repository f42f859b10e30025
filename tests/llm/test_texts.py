"""Mixing, secrets, languages, tokens and page texts.

Texts, pages and credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quadframe.llm import language, pieces, secrets
from quadframe.llm.html_text import extract_main_text, page_blocks
from quadframe.llm.mixing import mix_to_weights
from quadframe.llm.pieces import PieceModel, decode_pieces, encode_pieces
from quadframe.llm.token_trees import TokenCounter, TokenTree, apply_edits, build_trees

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD = [(1, None), (2, ""), (3, " \n"), (None, "plain text"), (4, "twice"), (4, "twice"), (5, "é日本🎉\t x")]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")


def test_mix_meets_its_targets(spark):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randint(0, 60)), r.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_to_weights(df)
    first = sorted(map(tuple, got.collect()))
    assert first == sorted(map(tuple, mix_to_weights(df).collect()))
    assert len(first) == len(rows)
    size: dict = {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(text.split())
    # Water filling, step by step: weights by code point, NULL last.
    weight = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    target, open_, left = {}, set(size), 1.5 * sum(size.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * size[s]}
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2.0 * size[s]
            left -= target[s]
        open_ -= full
    by_size = {size[s]: t for s, t in target.items()}
    taken: dict = {}
    for _, n, source_size, goal, words, copies in first:
        assert goal == pytest.approx(by_size[source_size]) and words == copies * n and 0 <= copies <= 2
        taken[source_size] = taken.get(source_size, 0) + words
    assert all(abs(taken[s] - goal) <= 60 for s, goal in by_size.items())


def test_mix_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", "a"), (None, "x y", "a"), (3, "x", ""), (3, "x", "")], "doc_id long, text string, source string")
    assert sorted(r["size"] for r in mix_to_weights(df).collect()) == [0, 0, 1, 1, 2]
    assert mix_to_weights(df.limit(0)).collect() == []


def test_pattern_spans(spark):
    texts = [
        'é password = "abcdefgh1" and TOKEN:short', "password=token: abcdefghijk", "AKIA" + "B7" * 6 + " AKIAB7", "0f" * 16 + "g " + "0f" * 15,
        "api_key='" + "ab" * 20 + "'", "secret=secret=abcdefgh", None, "",
    ]
    want = []
    for t in texts:
        found = [("assign", m) for m in re.finditer(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", t or "") if len(m[1]) >= 8]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 16]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 32]
        found.sort(key=lambda x: (x[1].start(), secrets.KINDS.index(x[0])))
        want.append(",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found))
    got = secrets.find_secrets(docs_of(spark, enumerate(texts)), [0.0] * secrets.N_CHARS**2)
    assert [r[0] for r in got.orderBy("doc_id").select(secrets.spans_text("base_spans")).collect()] == want


def test_many_secrets_in_one_text(spark):
    # Made-up values; with even ratios and no least odds, every long token counts as random.
    parts = ["token=abcdefgh1 ", "x" * 25 + " ", "é " + "0a" * 16 + "+" * 9 + " ", "secret=" + "Z" * 30 + " "]
    text = "".join(parts[i % 4] for i in range(200_000))
    (row,) = secrets.find_secrets(docs_of(spark, [(1, text)]), [1.0] * secrets.N_CHARS**2, 1.0).collect()
    assert (row["n_assign"], row["n_hex"], row["n_random"]) == (100_000, 50_000, 50_000)
    want = [m.span() for m in re.finditer("token=[a-z0-9]+|x{25}|[0a]{32}|secret=Z+", text)]
    assert [(s["start"], s["end"]) for s in row["spans"]] == want


def test_random_tokens_stand_out(spark):
    r = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    noise = ["".join(r.choice(letters) for _ in range(30)) for _ in range(400)]
    names = ["_".join(r.choice(["get", "user", "name", "value", "index", "count", "buffer", "reader"]) for _ in range(5)) for _ in range(400)]
    samples = spark.createDataFrame([(t, True) for t in noise[:300]] + [(t, False) for t in names[:300]], "token string, is_random boolean")
    ratios = secrets.likelihood_ratios(samples)
    held_out = docs_of(spark, [(i, f"see {t} here") for i, t in enumerate(noise[300:] + names[300:])])
    found = {x["doc_id"] for x in secrets.find_secrets(held_out, ratios).where("n_random > 0").collect()}
    assert len(found & set(range(100))) >= 98 and not found & set(range(100, 200))


def made_language(r, syllables, n):
    return " ".join("".join(r.choice(syllables) for _ in range(r.randint(1, 4))) for _ in range(n))


def test_languages_on_held_out_and_mixed_texts(spark):
    r = random.Random(3)
    kinds = {"aa": ["ka", "to", "mi", "ne"], "bb": ["sch", "ein", "ung", "er"], "cc": ["eau", "ier", "tion", "que"]}
    rows = [(made_language(r, s, r.randint(5, 80)), k) for k, s in kinds.items() for _ in range(60)]
    tagger = language.fit_word_tagger([t for t, _ in rows[::2]], [k for _, k in rows[::2]])
    test = [(i, t) for i, (t, _) in enumerate(rows)]
    got = {x["doc_id"]: x for x in language.predict_languages(docs_of(spark, test), tagger).collect()}
    assert sum(got[i]["lang_pred"] == k for i, (_, k) in enumerate(rows)) >= 0.98 * len(rows)
    mixed = made_language(r, kinds["aa"], 40) + " " + made_language(r, kinds["bb"], 300)
    (row,) = language.predict_languages(docs_of(spark, [(1, mixed)]), tagger).collect()
    assert row["lang_pred"] == "bb" and abs(row["lang_words"]["aa"] - 40) <= 4 and 0 <= row["score"] <= 1


def test_language_of_texts_without_words(spark):
    tagger = language.fit_word_tagger(["ka to mi", "ein ung"], ["aa", "bb"])
    rows = language.predict_languages(docs_of(spark, [(1, None), (2, ""), (3, "12 !"), (4, "a")]), tagger).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, True, False]
    assert language.learn_tagger(spark.createDataFrame([], "text string, lang string")) is None
    assert language.predict_languages(docs_of(spark, [(1, "text")]), None).first()["lang_pred"] == "und"


def test_every_language_is_learned_and_copies_count_once(spark):
    # Each made-up language has letters of its own.
    texts = {f"l{i:02}": [f"{chr(0x4E00 + 9 * i)}{chr(0x4E01 + 9 * i + j % 7)} {chr(0x4E00 + 9 * i)}" for j in range(7)] for i in range(80)}
    rows = [(t, k) for k, made in texts.items() for t in made] + [("copied text", "l00")] * 3000 + [("x", None), (None, "l01")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(tuple(r) for r in language.labelled_sample(docs).collect()) == sorted(set(rows[:-2]))
    tagger = language.learn_tagger(docs)
    test = [(i, made[0] + " " + made[1]) for i, made in enumerate(texts.values())]
    got = {x["doc_id"]: x["lang_pred"] for x in language.predict_languages(docs_of(spark, test), tagger).collect()}
    assert got == dict(enumerate(texts))


@pytest.mark.parametrize("k", [3, 20])
def test_marginals_match_plain_forward_backward(k):
    import numpy as np

    r = np.random.default_rng(1)
    tagger = language.WordTagger([str(i) for i in range(k)], np.zeros((1, k)), np.zeros(1), np.zeros((2, k)), r.normal(size=(k, k)))
    counts = np.array([1, 200, 64, 65])
    e = r.normal(size=(counts.sum(), k)) * 2
    got, at = tagger.marginals(e, counts), 0
    for n in counts:
        lit, move = np.exp(e[at : at + n]), np.exp(tagger.transitions)
        f, b = np.zeros((n, k)), np.ones((n, k))
        f[0] = lit[0]
        for t in range(1, n):
            f[t] = (f[t - 1] @ move) * lit[t]
            f[t] /= f[t].sum()
        for t in range(n - 2, -1, -1):
            b[t] = move @ (lit[t + 1] * b[t + 1])
            b[t] /= b[t].sum()
        want = f * b / (f * b).sum(axis=1, keepdims=True)
        # The first word of a chain comes after an even mix of labels.
        assert np.allclose(got[at + 20 : at + n], want[20:], atol=1e-3)
        at += n


@needs_tokenizers
def test_pieces_round_trip(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = ODD + [(9, "Long text. " * 3000)]
    encoded = encode_pieces(docs_of(spark, rows), model)
    assert all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) for r in encoded.collect())
    assert sorted(r["text"] for r in decode_pieces(encoded, model).collect()) == sorted(t or "" for _, t in rows)


@needs_tokenizers
def test_tokens_keep_large_ids_beside_null(spark):
    rows = [(2**53 + 1, "one"), (None, "two")]
    encoded = encode_pieces(docs_of(spark, rows).coalesce(1), os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    assert {r["doc_id"] for r in encoded.collect()} == {2**53 + 1, None}


@needs_tokenizers
def test_every_text_is_compared_with_the_original_library(spark, monkeypatch):
    def fail_on_last(texts, ids, original):
        if "last" in texts:
            raise ValueError("the last text was compared")

    monkeypatch.setattr(pieces, "check_parity", fail_on_last)
    docs = docs_of(spark, [(1, "Long text. " * 60000), (2, "last")]).coalesce(1)
    with pytest.raises(Exception, match="the last text was compared"):
        encode_pieces(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()


@needs_tokenizers
def test_rebuilt_tokenizer_agrees_with_the_model():
    import sentencepiece

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        data = f.read()
    tokenizer, original = PieceModel.parse(data).tokenizer(), sentencepiece.SentencePieceProcessor(model_proto=data)
    ids_of = PieceModel.parse(data).encoder()
    r = random.Random(8)
    parts = ["the", " ", "  ", "\n", "é", "日本", "🎉", "ing", "<s>", "x1", "▁", "Qu"]
    for _ in range(500):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 40)))
        assert tokenizer.encode(text, add_special_tokens=False).ids == original.encode(text)
        assert ids_of([text, ""]) == [original.encode(text), []]


@needs_tokenizers
def test_edited_counts_equal_full_counts(spark):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    counter, r = TokenCounter(ranks), random.Random(3)
    parts = ["a", " ", "\n", "'", "s", "re", "  ", "1", "é", ".", "the cat", "   \n\n  ", "'r"]
    tree = TokenTree.build("".join(r.choice(parts) for _ in range(2000)), counter)
    for _ in range(800):
        tree.edit(r.randint(0, len(tree.text) + 2), r.choice([0, 1, 5, 60]), "".join(r.choice(parts) for _ in range(r.choice([0, 1, 30]))), counter)
        assert tree.tokens[1] == len(counter.encode(tree.text))
    rows = ODD + [(9, "Some long text here. " * 2000)]
    edits = spark.createDataFrame([(9, 2, 5, 3, "new"), (9, 1, 40, 0, None), (4, 1, None, 2, "x"), (77, 1, 0, 0, "y"), (None, 1, 0, 0, "z"), (1, 1, 9, 9, "added")],
                                  "doc_id long, seq int, start int, removed int, inserted string")
    got = apply_edits(build_trees(docs_of(spark, rows), ranks), edits, ranks).collect()
    assert len(got) == len(rows)
    assert all(x["n_tokens"] == len(counter.encode(x["text"])) == sum(x["leaf_tokens"]) for x in got)
    assert {x["text"] for x in got if x["doc_id"] in (1, 4)} == {"added", "xice"}
    assert next(x for x in got if x["doc_id"] == 9)["encoded_chars"] < 3000


def test_page_blocks():
    html = """<body class="has-sidebar"><div id=cookie-notice>We use</div><header>Site</header><main><article><header><h1>T &amp; x</h1></header>
        <p>one<br>two <i>th</i>ree<p>four<ul><li>a<li>b</ul><div class="share-buttons">tw</div><script>var x="</p>"</script></article>
        <section class=comments><p>hi</section></main><aside>more</aside><footer>f"""
    assert [t for t, _ in page_blocks(html)] == ["T & x", "one two three", "four", "a", "b"]


@pytest.mark.parametrize("html, want", [
    ('<div class="content has-sidebar"><article>story</article></div>', ["story"]),
    ('<article class="post comments-open">story<div class="comment-list">hi</div></article>', ["story"]),
    ('<div class="overflow-hidden">story</div><div class="site-footer">f</div>', ["story"]),
    ('<form class="search"><nav>menu</nav><main>story<aside>more</aside></main></form>', ["story"]),
    ('<nav>menu<main class="notice">story</main>', ["story"]),
    ('<article class="notice">story</article><aside><article>teaser</article></aside>', ["story"]),
    ('<main>title<div class="widget">lead<article>story</article></div></main><div class="related"><article>teaser</article></div>', ["title", "lead", "story"]),
    ('<main>title<div class="widget">lead<article>story</article></div></main>', ["title", "lead", "story"]),
    ('<div>story</div><div class="comments"><article>hi</article><article>ho</article></div>', ["story"]),
    ('<div class="widget"><article>one</article><article>two</article></div>', ["one", "two"]),
])
def test_no_name_drops_the_article(html, want):
    assert [t for t, _ in page_blocks(html)] == want


def test_repeated_branches_are_removed(spark):
    page = "<div class=top>Welcome to our site</div><div class=body><p>{0}</p><p>Thanks for reading, friends</p><p>{1}</p></div>"
    rows = [(i, f"http://h.example/{i}", page.format(f"story {i} begins", f"story {i} ends"), "x") for i in range(20)]
    rows += [(30, None, None, "x"), (31, "no url", "", "x"), (32, "http://other.example/", page.format("a", "b"), "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert all(got[i] == f"story {i} begins\n\nstory {i} ends" for i in range(20))
    assert got[30] == got[31] == "" and got[32].startswith("Welcome")
    assert extract_main_text(df.where(F.lit(False))).collect() == []


def test_copied_pages_and_marked_articles_keep_their_text(spark):
    plain = "<div class=body><p>{0}</p></div>"
    marked = "<article><h2>Ingredients</h2><p>{0}</p></article>"
    rows = [(i, "http://copies.example/", plain.format("the same story"), "x") for i in range(30)]
    rows += [(100 + i, "http://copies.example/", plain.format(f"story {i}"), "x") for i in range(3)]
    rows += [(200 + i, "http://recipes.example/", marked.format("soup" if i < 20 else f"dish {i}"), "x") for i in range(24)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert all(got[i] == "the same story" for i in range(30))
    assert all(got[100 + i] == f"story {i}" for i in range(3))
    assert all(got[200 + i] == "Ingredients\n\n" + ("soup" if i < 20 else f"dish {i}") for i in range(24))
