"""Operators on single texts and pages. All texts here are made up for the tests."""

import hashlib
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

from courtline.llm import fingerprints, hidden_markov, html_extract, piece_coding, token_lengths, toxicity
from courtline.llm.tokens import encoding, vocabulary_path

ODD_TEXTS = ["", None, " ", "one", "a  b\n\nc", "日本語 🙂 text", "x" * 3000, "</s> <|endoftext|>"]


def frame(spark, texts, extra="node"):
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


def test_site_template_goes_and_article_stays(spark):
    def page(i, host):
        return (
            i,
            f"https://{host}/p/{i}",
            f"<html><head><title>T</title><script>var a='</p>';</script></head><body><div><a href='/'>Home</a></div>"
            f"<div><p>Text {i} &amp; <b>more</b>\n here<br>end.</div><p>Second {i}</p><div class='x comments'>Nice {i}</div></body>",
        )

    rows = [page(i, "site.example") for i in range(12)] + [page(99, "small.example"), (100, None, None), (101, "x", "")]
    got = {r["page_id"]: r for r in html_extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert got[3]["text"] == "Text 3 & more here end.\nSecond 3"
    assert got[99]["text"] == "Home\nText 99 & more here end.\nSecond 99"  # one page shows no template
    assert (got[100]["text"], got[100]["n_chars"], got[101]["text"]) == ("", 0, "")


def test_marked_article_and_broken_markup():
    html = "<nav>Menu</nav>Loose<article><header><h1>Head</h1></header><p>One<p>Two<form>Mail</form></article><footer>F</footer>"
    assert html_extract.Page(html).text(set()) == "Head\nOne\nTwo"
    assert html_extract.Page("a < b <p").text(set()) == "a < b <p"


def test_fingerprints_follow_the_edit(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(rng.sample(words, 40)) for _ in range(60)] + ODD_TEXTS
    texts.append(texts[0])
    rows = sorted(enumerate(texts), reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.compared_fingerprints(frame(spark, texts, "range")).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(text)
    assert got[0]["fingerprint"] == got[len(texts) - 1]["fingerprint"]
    near = [sum(got[i][c] for i in range(60)) for c in ("near_edited", "near_next")]
    assert near[0] > near[1]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got.values())
    empty = frame(spark, []).select("doc_id", "text")
    assert fingerprints.compared_fingerprints(empty).count() == 0


def test_pieces_equal_the_library_and_decode(spark):
    path = piece_coding.model_path()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("abehilnostu  .,\nABÉß", k=400)) for _ in range(30)]
    for row in piece_coding.encoded(frame(spark, texts, "ids")).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == model.encode(text)
        assert row["restored"]


def test_words_are_searched_apart_from_punctuation():
    coder = piece_coding.PieceCoder(piece_coding.model_path())
    text = 'Ann, (Bea)  and_Cy\'s "dog"...\n\tÉß 日本🙂 ran; ' * 2
    marked = piece_coding.SPACE + text.replace(" ", piece_coding.SPACE)
    assert coder.encode(text) == list(coder._viterbi(marked))
    assert coder.stretch.cache_info().currsize == len(set(coder.cut.findall(marked)))
    assert {"Bea", "dog", "ran"} <= {part.strip(piece_coding.SPACE) for part in coder.cut.findall(marked)}


def test_unigram_search_takes_the_best_sum():
    coder = piece_coding.PieceCoder(piece_coding.model_path())
    coder.merges = False
    coder.scores = {"a": -2.0, "b": -2.0, "ab": -3.0, "abc": -9.0, "c": -1.0, "bc": -2.5}
    coder.known = {p[:n]: None for p in coder.scores for n in range(1, len(p))} | coder.scores
    coder.ids = {p: i for i, p in enumerate(coder.scores)}
    assert list(coder._viterbi("abc")) == [2, 4]  # ab c: -4


def test_context_limits_equal_direct_sums(spark):
    texts = ODD_TEXTS + ["a b c"] * 5
    encode = encoding(vocabulary_path()).encode
    lengths = [len(encode(t or "", allowed_special="all")) for t in texts]
    rows = token_lengths.context_limits(token_lengths.token_counts(frame(spark, texts, "n_tokens"))).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r["context_limit"]
        assert r["documents"] == lengths.count(limit)
        assert r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert abs(r["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeilmnorst", k=7)) for _ in range(400)]

    def text(bad):
        chosen = rng.choices(words, k=80)
        for _ in range(3 * bad):
            chosen[rng.randrange(80)] = rng.choice(["blarghing", "snorfled", "quibbex"])  # made-up insults
        return " ".join(chosen)

    labelled = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    fresh = [text(i % 4 == 0) for i in range(200)] + ODD_TEXTS
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(frame(spark, fresh, "toxicity"), model).collect()}
    assert sum((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(200)) >= 196
    assert all(scores[i] < toxicity.THRESHOLD for i in range(200, len(fresh)))


def test_without_labels_nothing_is_toxic(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a plain text"), (2, ""), (3, None)], "doc_id long, text string")
    assert toxicity.without_toxic(spark, docs, str(tmp_path)).count() == 3
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert {r["toxicity"] for r in toxicity.score(docs, model).collect()} == {0.0}


def test_language_model_beats_word_counts_and_sums_to_one(spark):
    rng = random.Random(2)
    tongues = [["ba", "be", "bo", "bu", "by"], ["ka", "ke", "ko", "ku", "ky"]]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=40)) for _ in range(400)] + ODD_TEXTS
    rows = hidden_markov.scores(frame(spark, texts, "word"), "doc_id % 10 != 0").collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == len(texts) and held
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + len(held)
    nothing = hidden_markov.scores(frame(spark, ["a b"]), "false").collect()
    assert nothing[0]["n_known"] == 0 and nothing[0]["score"] < 0


def test_articles_survive_names_about_something_else():
    """Made-up pages whose markup mentions boilerplate without being any."""
    page = "<html><body><nav>Menu</nav>{}<div class='site-footer'>Imprint</div></body></html>"
    for html in (
        '<div class="content-sidebar-wrap"><main><p>Text.</p></main></div>',
        '<div class="site has-sidebar"><article><p>Text.</p></article></div>',
        '<article data-title="the hidden valley"><p>Text.</p></article>',
        '<article><p class="share-price">Text.</p></article>',
        '<article><section id="related-work"><p>Text.</p></section></article>',
        '<form id="page"><div class="widget"><main><p>Text.</p></main></div></form>',
        '<article><p>Text.</p><div class="cookie-banner">Accept</div><p hidden>Secret</p></article>',
        '<article><p>Text.</p></article><div id="comments"><article>First!</article></div>',
    ):
        assert html_extract.Page(page.format(html)).text(set()) == "Text.", html


def test_toxicity_codes_are_counted_by_text(spark):
    """Made-up words; each stem counts once a text."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(40)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.randint(0, 1)) for _ in range(200)]
    expected = Counter()
    for text, toxic in rows:
        stems = {word[:k] for word in text.split() for k in toxicity.STEMS if len(word) >= k}
        expected.update((stem, toxic) for stem in stems)
    plain = Counter((expected[stem, 1], expected[stem, 0]) for stem in {stem for stem, _ in expected})
    got = toxicity.code_counts(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert Counter((r["toxic"], r["ordinary"]) for r in got) == plain


def test_piece_window_stays_bounded():
    """Made-up runs without a place where all pieces end."""
    coder, spans = piece_coding.coder(piece_coding.model_path()), []
    committed = coder._committed
    text = "x" * 100_000
    coder._committed = lambda ways, start, at: spans.append(at - start) or committed(ways, start, at)
    try:
        ids = coder.encode(text)
    finally:
        del coder._committed
    assert max(spans) <= 2 * piece_coding.WINDOW * coder.longest and coder.decode(ids) == text
    assert ids == sentencepiece.SentencePieceProcessor(model_file=piece_coding.model_path()).encode(text)
