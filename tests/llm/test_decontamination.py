import random

from lexicast.llm.decontamination import (
    MIN_AGREEMENT, MIN_COVERAGE, ORDINARY, WINDOW, benchmark_leaks, leaked_items, without_leaks,
)

#: Made-up exam questions.
ITEMS = [(1, "Today Anna buys 12 apples for 3 dollars. Later Anna sells 5 apples to her friend Peter and keeps the rest."),
         (2, "How long does a train need for the 300 km between the two cities at a speed of 120 km per hour?"),
         (3, "too short to match"), (4, None), (None, "no id here but eight or more words are in this text")]
FILLER = "Some words that have nothing to do with it come first and others come afterwards in this text. "


def test_finds_reparameterised_questions(spark):
    docs = [(1, FILLER + "So Maria buys 7 apples for 9 dollars. Later Maria sells 2 apples to her friend Tom and keeps the rest. " + FILLER),
            (2, FILLER + "So Maria buys 7 apples for 9 dollars. Later Carla sells 2 apples to her friend Carla and keeps the rest. "),
            (3, "HOW long does a train need for the 450km between the two cities at a speed of 90km per hour?\n" + FILLER),
            (4, FILLER * 3), (5, None), (6, ""), (None, ITEMS[1][1]), (7, FILLER * 2000 + ITEMS[1][1]),
            (7, FILLER * 2000 + ITEMS[1][1]), (8, "how long does a train need for the next stop?")]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(*i, "clash") for i in ITEMS], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(df, items).collect()}
    assert found == {(1, 1), (3, 2), (7, 2)}
    assert sorted(r.doc_id or 0 for r in without_leaks(df, items).collect()) == [0, 2, 4, 5, 6, 8]
    assert leaked_items(df.limit(0), items).count() == 0 == leaked_items(df, items.limit(0)).count()


def test_finds_short_questions_word_for_word(spark):
    # Made-up short questions.
    items = spark.createDataFrame([(1, "What is 12 plus 5?"), (2, "Name three noble gases."), (3, ""), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, FILLER + "What is 12 plus 5? " + FILLER), (2, "name three noble gases"), (3, "Name three gases"),
                                  (4, None), (5, "gases"), (6, FILLER + "What is 12 plus 50?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(1, 1), (2, 2)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {3, 4, 5, 6}


def test_common_phrases_and_number_tables_are_no_leaks(spark):
    # Made-up items and documents.
    items = spark.createDataFrame([(1, "True"), (2, "Find the median of 3 5 8 13 21 34 55 89 144 233"), (3, "1 2 4 8 16 32 64 128 256"),
                                   (4, "Is it right?")], "item_id long, text string")
    table = " ".join(str(7 * i % 1000) for i in range(5000))
    docs = spark.createDataFrame([(1, "That is true of most gardens"), (2, "Sales: " + table), (3, "True."), (4, "Row 1 2 4 8 16 32 64 128 256 end"),
                                  (5, FILLER + "Find the median of 3 5 8 13 21 34 55 89 144 233."), (6, "Yes. Is it right? No.")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(3, 1), (4, 3), (5, 2)}


def plain_windows(text):
    """Windows of template words by plain Python, for texts of lower-case words and whole numbers: (template or words, values)."""
    words = text.split()
    template = ["<number>" if w.isdigit() else w for w in words]
    for at in range(len(words) - WINDOW + 1):
        numbers = [w.isdigit() for w in words[at:at + WINDOW]]
        yield tuple((words if sum(numbers) > WINDOW - ORDINARY else template)[at:at + WINDOW]), words[at:at + WINDOW]


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    items = {i: " ".join(rng.choice(["red", "blue", "tall", "old", "12", "7"]) for _ in range(rng.randint(8, 14))) for i in range(12)}
    docs = {}
    for d in range(80):
        text = rng.choice(list(items.values())).split()
        changed = {"12": rng.choice(["12", "40"]), "7": rng.choice(["7", "40", "9"])}
        text = [rng.choice(["red", "5"]) if rng.random() < 0.06 else changed.get(w, w) for w in text]
        docs[d] = " ".join(["so", *text, "then", *rng.choice(list(items.values())).split()[:rng.randint(0, 9)]])
    expected = set()
    for i, item in items.items():
        wanted = list(plain_windows(item))
        for d, doc in docs.items():
            places = {}
            for q, (key, values) in enumerate(plain_windows(doc)):
                for p, (other, originals) in enumerate(wanted):
                    if key == other:
                        places.setdefault(q - p, []).append((p, list(zip(originals, values))))
            covered = set()
            for matches in places.values():
                values = {}
                for _, pairs in matches:
                    for a, b in pairs:
                        if a.isdigit():
                            values.setdefault(a, set()).add(b)
                if not values or sum(len(v) == 1 for v in values.values()) / len(values) >= MIN_AGREEMENT:
                    covered |= {p for p, _ in matches}
            if len(covered) / len(wanted) >= MIN_COVERAGE:
                expected.add((d, i))
    got = leaked_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 20


def test_finds_every_whole_passage(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    planted = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, folder).collect()}
    assert planted and planted <= found and len(found) <= len(planted) + 2
