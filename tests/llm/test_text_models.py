from __future__ import annotations

import numpy as np

from samples import SCHEMA, documents, prose
from threadlens.llm.language import fit_languages, identify_language, keep_identified
from threadlens.llm.main_text import extract_main_text, fit_pages, labelled_layouts, read_blocks
from threadlens.llm.quality import fit_additive, fit_quality, score_quality
from threadlens.llm.samples import bounded_sample
from threadlens.llm.toxicity import fit_toxicity, score_toxicity

ENGLISH = "the house stands where that river bends and nobody knows why this thing happened there"
GERMAN = "das haus steht wo der fluss sich biegt und niemand weiss warum dieses ding dort geschah"


def test_language_of_held_out_and_odd_texts(spark):
    learn = [(k, " ".join(np.random.default_rng(k).permutation(t.split())), lang)
             for k, (t, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)] + [(99, ENGLISH, None)]
    labelled = spark.createDataFrame(learn, SCHEMA + ", lang string")
    model = fit_languages(bounded_sample(labelled, "lang", "doc_id", 1000))
    rows = [(1, "where nobody knows", 5.0), (2, "warum niemand weiss", 5.0), (3, None, 5.0), (4, "12 !?", 5.0), (5, "", 5.0)]
    df = spark.createDataFrame(rows, SCHEMA + ", Score double")
    found = {r["doc_id"]: r for r in identify_language(df, model).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert found[1]["score"] > 0.9 and found[3]["score"] == 0
    assert sorted(r["doc_id"] for r in keep_identified(df, labelled).collect()) == [1, 2]
    empty = fit_languages(labelled.where("false"))
    assert {r["lang_pred"] for r in identify_language(df, empty).collect()} == {"und"}


def test_without_language_labels_every_text_with_letters_stays(spark):
    rows = [(1, ENGLISH, None), (2, "漢字", None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    df = spark.createDataFrame(rows, SCHEMA + ", lang string")
    assert sorted(r["doc_id"] for r in keep_identified(df, df).collect()) == [1, 2]


def test_quality_separates_shouting_and_repetition(spark):
    good = [prose(k, 30 + k) + "." for k in range(60)]
    bad = [t.upper().replace(" ", "!! ") for t in good[::2]] + [f"word{k} " * 40 for k in range(30)]
    rows = [(k, t, int(t in good)) for k, t in enumerate(good + bad)]
    model = fit_quality(spark.createDataFrame([r for r in rows if r[0] % 3], SCHEMA + ", label int"))
    held = spark.createDataFrame([r for r in rows if r[0] % 3 == 0], SCHEMA + ", label int")
    assert all((r["score"] >= 0.5) == r["label"] for r in score_quality(held, model).collect())
    assert all(0 <= r["score"] <= 1 for r in score_quality(spark.createDataFrame(documents(), SCHEMA), model).collect())


def test_additive_model_finds_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_toxicity_tolerates_disguised_insults(spark):
    # Invented insults, so that the test needs no real ones.
    insults = ["grobnak", "flimwort", "zurdlek"]
    rows = [(k, prose(k, 40) + (f" you {insults[k % 3]} there" if k % 4 == 0 else " you there"), int(k % 4 == 0))
            for k in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, SCHEMA + ", label int"))
    tests = ["what a grobnak", "gro.b-nak!", "g r o b n a k", "a FLIMMWORT", "grobxnak again", prose(5000, 60), "", None, "12"]
    found = {r["doc_id"]: r["score"] for r in score_toxicity(
        spark.createDataFrame(list(enumerate(tests)), SCHEMA), model).collect()}
    assert all(found[k] >= 0.7 for k in range(5)), list(found.values())[:5]
    assert all(found[k] < 0.3 for k in range(5, 9)), list(found.values())[5:]


def test_main_text_of_an_unknown_layout(spark):
    model = fit_pages(labelled_layouts())
    page = ('<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>'
            f'<div class="story"><h1>Title &amp; more</h1><p>{prose(1, 40)}.<p>Next&nbsp;<b>bold</b>\n part, {prose(2, 30)}.</div>'
            f'<div class="comments"><p>{prose(3, 30)}</p></div><footer>&copy; us</footer><a hre')
    df = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<<>>", "old")],
                               "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df, model).collect()}
    assert found[1] == f"Title & more\n{prose(1, 40)}.\nNext bold part, {prose(2, 30)}."
    assert found[2] == found[3] == ""
    assert [b.text for b in read_blocks("a<br>b<!-- c --> d<ul><li>e<li>f</ul>")] == ["a b d", "e", "f"]


def test_self_closed_icons_keep_the_rest_of_the_article():
    texts = lambda page: [b.text for b in read_blocks(page)]
    assert texts('<article><p>One <svg class="i"/> two.</p><p>Three.</p></article>') == ["One two.", "Three."]
    assert texts('<p>One <svg title="a > b" /> two <svg a="/"><title>no</title><path/></svg> three.</p>') == ["One two three."]
