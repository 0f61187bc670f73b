import math
import random
import time

from lexicast.llm import rule_ensemble, toxicity
from lexicast.llm.labelled import labelled_sample

#: Made-up rows: nulls, blanks, a very long text, a repeated row.
ODD = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, "plain words", "x"), (5, "word " * 50000, "x"), (5, "word " * 50000, "x")]


def accuracy(scores, labels, label):
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    hits = [r.predicted == r[1] for r in rows]
    positives = [r.predicted for r in rows if r[1] == (label == "toxic")]
    return sum(hits) / len(hits), sum(positives) / len(positives)


def test_quality_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right, kept = accuracy(rule_ensemble.quality_scores(spark, f"{data_root}/sf0.1"), labels, "quality")
    assert right > 0.97 and kept < 0.05


def test_toxicity_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right, found = accuracy(toxicity.toxicity_scores(spark, f"{data_root}/sf0.1"), labels, "toxic")
    assert right > 0.97 and found > 0.85


def test_odd_rows_get_scores(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1, None), (None, 0, 0)], "doc_id long, quality int, toxic int")
    quality = rule_ensemble.fit_rules(rule_ensemble.with_statistics(labelled_sample(docs, labels, "quality", 10)))
    lexicon = toxicity.train_lexicon(labelled_sample(docs, labels, "toxic", 10))
    for scored in (rule_ensemble.score_quality(docs, quality), toxicity.score_toxicity(docs, lexicon)):
        assert scored.count() == len(ODD) and scored.where("score is null or score not between 0 and 1").count() == 0


def test_rules_hold_as_columns(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "# # # #")], "doc_id long, text string")
    model = rule_ensemble.RuleModel(-1.0, (rule_ensemble.Rule((("symbols_b", True, 0.2), ("log_words", True, 1.0)), 3.0),))
    assert [r.predicted for r in rule_ensemble.score_quality(docs, model).orderBy("doc_id").collect()] == [0, 1]


def test_folding_and_exceptions():
    # Made-up insults and harmless phrases.
    lexicon = toxicity.Lexicon({"idiot": 5.0, "trash": 4.0}, ("trash can",))
    plain = lexicon.density("you idiot")
    assert plain > 0 and lexicon.density("you 1D10T") == plain == lexicon.density("you іdіоt")
    assert lexicon.density("the trash can is full") == 0 == lexicon.density("balltrash") == lexicon.density(None)
    assert lexicon.density("idiot " + "word " * 500) < lexicon.density("idiot word")


def test_automaton_equals_a_plain_scan():
    # Made-up terms over a small alphabet, so that they overlap often.
    rng = random.Random(6)
    word = lambda low, high: "".join(rng.choices("ab", k=rng.randint(low, high)))
    for _ in range(200):
        terms = {word(1, 6): float(rng.randint(1, 9)) for _ in range(6)}
        lexicon = toxicity.Lexicon(terms, tuple({f"{word(1, 4)} {word(1, 4)}" for _ in range(3)}))
        text = " ".join(word(1, 7) for _ in range(30))
        starts = [i for i in range(len(text)) if text[i] != " " and (i == 0 or text[i - 1] == " ")]
        harmless = [(i, i + len(p)) for p in lexicon.exceptions for i in starts if text.startswith(p, i)]
        total = 0.0
        for i in starts:
            whole = text[i:].split()[0]
            fits = [t for t in terms if whole == t or len(t) >= toxicity.SHORTEST and whole.startswith(t)]
            if fits and not any(a <= i < b for a, b in harmless):
                total += terms[max(fits, key=len)]
        assert abs(lexicon.density(text) - (math.log1p(10 * total / math.sqrt(30)) if total else 0)) < 1e-9


def test_short_words_become_terms(spark):
    # Made-up insult "zok"; harmless words begin alike.
    rows = [(f"you zok number{i}", 1) for i in range(20)] + [(f"the zoko plant number{i}", 0) for i in range(20)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    lexicon = toxicity.Lexicon(terms)
    assert "zok" in terms and lexicon.density("a Z0K!") > 0 == lexicon.density("a zoko")


def test_long_texts_take_linear_time():
    lexicon = toxicity.Lexicon({"idiot": 5.0, "trash": 4.0}, ("trash can",))
    started = time.process_time()
    assert lexicon.density("idiot trash can word " * 500000) > 0
    assert time.process_time() - started < 20
