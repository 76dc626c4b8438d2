"""Learned operators, held to their accuracy on documents they did not learn from. All texts are made up."""

import random

import numpy as np
import pytest

from roamledger.llm import cotraining, language_id, toxicity
from roamledger.llm.sampling import balanced_priority, fold
from roamledger.llm.text import word_hash, word_hashes

WORDS = {
    "en": "the and of that house with river morning light was walking through there which thought".split(),
    "de": "der die und nicht haus mit fluss morgen licht war durch dort welche gedacht schön straße".split(),
    "fr": "les des est dans maison avec rivière matin lumière était à travers laquelle pensée été".split(),
    "es": "el los las una casa con río mañana luz estaba caminando donde pensó niño año corazón".split(),
}


def sentence(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, "extra") for i, lang in enumerate(list(WORDS) * 40)]
    odd = [(900, None, "en", None), (901, "", None, None), (902, "12 34 !?", "de", None), (903, "the house", None, None),
           (None, "der fluss und das haus", None, None), (903, "the house", None, None)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")


def test_languages_of_unseen_texts(spark, languages):
    model = language_id.fit_language_model(languages.where("doc_id < 100"))
    got = language_id.predict_languages(languages, model).join(languages.select("doc_id", "lang"), "doc_id")
    unseen = got.where("doc_id between 100 and 159").collect()
    assert len(unseen) == 60
    assert np.mean([r.lang == r.lang_pred for r in unseen]) >= 0.95
    assert all(0 <= r.score <= 1 for r in unseen)


def test_texts_without_letters_are_undetermined_and_repeated_rows_stay(spark, languages):
    model = language_id.fit_language_model(languages)
    got = language_id.predict_languages(languages, model).where("doc_id >= 900 or doc_id is null").collect()
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert by_id == {900: "und", 901: "und", 902: "und", 903: "en", None: "de"}
    assert len(got) == 6


def test_language_without_anything_to_learn(spark, languages):
    model = language_id.fit_language_model(languages.where("false"))
    assert {r.lang_pred for r in language_id.predict_languages(languages, model).collect()} == {"und"}
    assert language_id.predict_languages(languages.where("false"), model).count() == 0


def test_long_texts_are_read_to_their_end():
    text = "a" * 3_000_000 + " und nicht"
    assert not np.array_equal(language_id.letter_grams(text), language_id.letter_grams("a" * 3_000_000))


def test_word_hashes_depend_on_the_word_alone():
    long = (b"x" * 99 + b" word ") * 30_000
    assert set(word_hashes(long)[1::2].tolist()) == {word_hash("word")}
    assert len(set(word_hashes(b"ab ba abc cab acb \xc3\xa9").tolist())) == 6
    assert len(word_hashes(b"   ")) == 0
    assert len(set(word_hashes(b"a a\0 \0a \0 \0\0").tolist()) | {0}) == 6


def test_a_word_of_several_blocks_is_one_word():
    long = b"ab1" * 1_000_000
    alone = word_hashes(long)
    assert len(alone) == 1
    assert word_hashes(b"some words " + long + b" end").tolist() == [word_hash("some"), word_hash("words"), alone[0], word_hash("end")]
    assert len({alone[0], *word_hashes(long + b"a").tolist(), *word_hashes(b"a" + long).tolist()}) == 3


def test_sample_is_even_over_labels_and_bounded(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') as label")
    got = {r[0]: r[1] for r in balanced_priority(rows, "label", ["id"], 300).groupBy("label").count().collect()}
    assert 100 <= got["rare"] <= 200 and 100 <= got["common"] <= 200


def test_rare_labels_are_sampled_however_many_there_are(spark):
    rows = spark.range(3000).selectExpr("id", "concat('l', id % 600) as label").union(spark.range(5000).selectExpr("id", "'common'"))
    got = {r[0] for r in balanced_priority(rows, "label", ["id"], 2400).groupBy("label").count().collect()}
    assert len(got) > 580 and "common" in got


@pytest.fixture(scope="module")
def insults(spark):
    """Documents that are toxic if they hold one of two made-up insults, anywhere in the text."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(600):
        lang = ("en", "de")[i % 2]
        words = sentence(rng, lang, rng.choice([20, 80, 300])).split()
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), {"en": "blorgface", "de": "knarzkopf"}[lang])
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic, 1))
    rows += [(1000, None, "x"), (1001, "", "x"), (5, rows[5][1], "x")]
    labels += [(1, None, None), (None, 1, 0), (7, labels[7][1], 1), (5000, 1, 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, label string"),
            spark.createDataFrame(labels, "doc_id long, toxic int, quality int"))


def test_toxic_documents_are_told_apart(spark, insults):
    docs, labels = insults
    held = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held))
    got = toxicity.score_toxicity(docs, model).where(held).join(labels.dropDuplicates(["doc_id"]), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in got]) >= 0.95
    rest = toxicity.score_toxicity(docs, model).where("doc_id in (1000, 1001, 5)").collect()
    assert len(rest) == 4 and all(0 <= r.score <= 1 for r in rest)
    assert all(r.score < 0.5 for r in rest if r.doc_id >= 1000)


def test_toxicity_without_labels(spark, insults):
    docs, labels = insults
    assert toxicity.fit_toxicity_model(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_thresholds_follow_the_share_of_toxic_documents_and_not_the_sample(spark):
    """One made-up insult is a weak sign: half of the toxic documents hold it, and one in twelve others."""
    rng, rows = random.Random(4), []
    for i in range(6000):
        toxic = i % 20 == 0
        insult = rng.random() < (0.5 if toxic else 1 / 12)
        rows.append((i, sentence(rng, "en", 20) + (" blorgface" if insult else "") + (" knarzkopf" if toxic and i % 40 else ""), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table, table, sample_rows=600)
    got = toxicity.score_toxicity(table, model).join(table, "doc_id").collect()
    hits = sum(r.score >= 0.5 and r.toxic for r in got)
    found = sum(r.score >= 0.5 for r in got)
    assert 2 * hits / (found + 300) >= 0.6


def test_max_pooling_reaches_every_block_of_a_long_text(spark, insults):
    model = toxicity.fit_toxicity_model(*insults)
    clean = "the house and the river " * 200
    a, b = (toxicity._buckets(toxicity._words(t)) for t in (clean, clean + "blorgface"))
    assert toxicity._logit(model, b, block=64) == pytest.approx(toxicity._logit(model, b), abs=1e-5)
    assert toxicity._logit(model, b) > toxicity._logit(model, a)


@pytest.fixture(scope="module")
def pages(spark):
    """Good pages are prose, mostly of site a; bad ones are shouting or lists, mostly of site b."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(900):
        good = i % 3 > 0
        text = sentence(rng, "en", 60)
        text = text if good else text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", " | ")
        rows.append((i, text, "a" if (rng.random() < 0.9) == good else "b", len(text), 1.0))
        if i % 4 == 0:
            labels.append((i, int(good)))
    rows += [(2000, None, None, None, None), (2001, "", "a", 0, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, score double"),
            spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, quality int"))


def test_quality_from_both_views(spark, pages):
    docs, labels = pages
    model = cotraining.fit_quality_model(docs, labels, ["source", "n_chars"])
    got = cotraining.score_quality(docs, model, ["source", "n_chars"]).collect()
    assert len(got) == 902
    unseen = [r for r in got if r.doc_id % 4 and r.doc_id < 900]
    right = lambda col: np.mean([(r[col] >= 0.5) == (r.doc_id % 3 > 0) for r in unseen])
    assert right("score") >= 0.95
    assert right("page_score") >= 0.8
    assert all(0 <= r[c] <= 1 for r in got for c in ("text_score", "page_score", "score"))


def test_the_surest_documents_come_from_the_whole_corpus_without_labelled_ones_and_copies(spark):
    rows = spark.range(6001).selectExpr("id", "repeat('w ', greatest(1, least(id, 5999) - 5990)) as text",
                                        "struct(cast(least(id, 5999) as string) as url) as page")
    weights = [np.zeros(cotraining.TEXT_DIM + 4), np.zeros(cotraining.PAGE_DIM + 1)]
    weights[0][cotraining.TEXT_DIM + 2] = -1  # the more words, the worse
    surest = cotraining._surest_of(cotraining._unlabelled(rows, spark.createDataFrame([(5998, 1)], "id long, label int")))
    pages = lambda *urls: np.stack([cotraining.page_view([u]) for u in urls])
    bad, good = surest(weights, 0, 3, 2, -0.0025, 0.0)
    assert np.array_equal(bad, pages("5999", "5997", "5996")) and len(good) == 0
    assert np.array_equal(surest(weights, 0, 1, 0, -0.0025, 0.0)[0], pages("5995"))
    assert len(surest(weights, 0, 9, 0, -0.0025, 0.0)[0]) == 2  # no others are certain enough


def test_quality_without_labels(spark, pages):
    docs, labels = pages
    assert cotraining.fit_quality_model(docs, labels.where("quality = 1"), ["source"]) is None
    assert {r.score for r in cotraining.score_quality(docs, None, ["source"]).collect()} == {0.5}


def test_each_view_learns_from_the_other():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 4000).astype(float)
    view = lambda: np.stack([2 * y - 1 + rng.normal(0, 0.7, 4000), *rng.normal(0, 1, (30, 4000)), np.ones(4000)], 1)
    a, b = view(), view()
    few, tune = slice(0, 30), slice(30, 100)
    alone = cotraining._fit(a[few], y[few])
    left = set(range(100, 2000))

    def surest(weights, view, bad, good, low, high):
        z = (a, b)[view] @ weights[view]
        order = sorted(left, key=lambda i: z[i])
        picked = [i for i in order[:bad] if z[i] <= low], [i for i in order[len(order) - good:] if z[i] >= high]
        left.difference_update(*picked)
        return [(b, a)[view][p] for p in picked]

    both = cotraining.co_train([a[few], b[few]], y[few], ([a[tune], b[tune]], y[tune]), surest, 98, 0.5)[0]
    right = lambda w: np.mean((a[2000:] @ w > 0) == (y[2000:] > 0))
    assert right(both) > right(alone)


def test_a_view_that_knows_nothing_hands_over_nothing():
    rng = np.random.default_rng(1)
    y = (rng.random(600) < 0.85).astype(float)
    noise, telling = rng.normal(0, 1, (600, 5)), np.stack([y * 4 - 2 + rng.normal(0, 0.3, 600), np.ones(600)], 1)
    asked = []

    def surest(weights, view, *_):
        asked.append(view)
        return [np.zeros((0, 5))] * 2

    cotraining.co_train([telling[:300], noise[:300]], y[:300], ([telling[300:], noise[300:]], y[300:]), surest, 50, 0.85)
    assert asked == [0]
