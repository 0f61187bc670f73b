import itertools
import random
import time

from lexicast.llm import surrogates as s

KEY = b"test key"
#: Made-up personal data and credentials.
TEXT = ('Frau Müller (anna.m7@mail.example.com) called +1 (212) 555-0142 from 10.1.2.33; card 4111 1111 1111 1111, '
        'token = "0af3c2d19b". Later Müller and Mr. Ivan Петров wrote 10.1.2.33 again. SSN 123-45-6789.')


def test_entities_are_replaced_alike():
    new, pairs = s.replace_entities(TEXT, KEY)
    kinds = {old.partition(":")[0] for old, _ in pairs}
    assert kinds == {"name", "email", "phone", "address", "card", "secret", "insurance"}
    for old, _ in pairs:
        assert old.partition(":")[2] not in new
    mapping = dict(pairs)
    assert len(set(mapping.values())) == len(mapping)
    assert new.count(mapping["address:10.1.2.33"].partition(":")[2]) == 2
    surname = mapping["name:Müller"].partition(":")[2]
    assert new.count(surname) == 2 and surname.endswith("r") and surname[0].isupper()
    assert all("а" <= c.lower() <= "я" for c in mapping["name:Петров"].partition(":")[2])
    card = "".join(c for c in mapping["card:4111 1111 1111 1111"] if c.isdigit())
    assert s._check_digit(card[:-1]) == int(card[-1])
    assert len(s.replace_entities(new, KEY)[1]) == len(pairs)


def test_surrogates_are_a_permutation():
    for kind, values in (("phone", ["%03d" % i for i in range(1000)]),
                         ("name", ["".join(p) + "a" for p in itertools.product("BDKLM", "aeiou", "bdklm")])):
        assert len({s.surrogate(kind, v, KEY) for v in values}) == len(values)
    rng = random.Random(2)
    cards = {"".join(rng.choices("0123456789", k=16)) for _ in range(3000)}
    assert len({s.surrogate("card", c, KEY) for c in cards}) == len(cards)
    assert s.surrogate("card", "4111111111111111", KEY) != s.surrogate("card", "4111111111111111", b"other")


def test_no_entity_stands_for_itself_and_none_share_a_surrogate():
    for kind, values in (("name", ["".join(p) for n in (2, 3) for p in itertools.product("ABS", *["aemn"] * (n - 1))]),
                         ("name", [*s.GENDERS, *map(str.upper, s.GENDERS), "AnnA"]), ("secret", ["ab12cd34", "zb12cd34", "AB12CD34"]),
                         ("email", ["a@b.co", "王伟@例子.com", "ա@բ.com", "A@b.co"])):
        for key in (KEY, b"other"):
            new = [s.surrogate(kind, v, key) for v in values]
            assert len(set(new)) == len(values) and not any(a == b for a, b in zip(values, new))
    changed = s.surrogate("email", "王伟@例子.com", KEY)
    assert not set("王伟例子") & set(changed) and changed.endswith(".com") and len(changed) == 9


def test_names_without_a_title():
    # Made-up people.
    new, pairs = s.replace_entities("Yesterday Anna Smith met Павел. SMITH smiled; Smith and Anna left. My name is Zoltan, a smith.", KEY)
    assert [old for old, _ in pairs] == ["name:Anna", "name:Smith", "name:Павел", "name:SMITH", "name:Smith", "name:Anna", "name:Zoltan"]
    mapping = dict(pairs)
    assert mapping["name:SMITH"] == "name:" + mapping["name:Smith"][5:].upper()
    women, men = s.GIVEN_NAMES[0], s.GIVEN_NAMES[3]
    assert mapping["name:Anna"][5:] in women and mapping["name:Павел"][5:] in men and new.endswith("a smith.")


def test_long_tokens_take_linear_time():
    for text in ("a1B" * 300000, "token = " + "a1B" * 300000, "." * 900000, "a@" * 450000, "x@" + "a.1" * 300000, "1 " * 450000,
                 " ".join(f"u{i}@example.com Mr. N{'abcdefghij'[i % 10] * (i % 97)}" for i in range(8000))):
        started = time.process_time()
        s.replace_entities(text, KEY)
        assert time.process_time() - started < 20


def test_collisions_are_found(spark):
    rows = [("name:Bob", "d1"), ("name:Bob", "d2"), ("name:Tim", "d3"), ("name:Tim", "d3")]
    assert [r.surrogate for r in s.shared_surrogates(spark.createDataFrame(rows, "surrogate string, original string")).collect()] == ["name:Bob"]


def test_plain_text_stays(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "no data, 12 apples in 2024 = fine: ok", "x"), (4, TEXT, "x"), (4, TEXT, "x"),
            (5, "word " * 40000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, `text.text` string")
    got = s.with_surrogates(df, KEY, count="n")
    assert got.columns == [*df.columns, "n"]
    for row in got.collect():
        assert (row.text == dict((r[0], r[1]) for r in rows)[row.doc_id]) == (row.doc_id != 4)
        assert row.n == (9 if row.doc_id == 4 else 0) or row.doc_id == 4
    assert s.shared_surrogates(s.surrogate_pairs(df, KEY)).count() == 0
    assert s.with_surrogates(df.limit(0), KEY).count() == 0


def test_corpus_keeps_its_words(spark, data_root):
    before = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    after = s.documents_with_surrogates(spark, f"{data_root}/sf0.01").withColumnRenamed("text", "new")
    for row in before.join(after, "doc_id").collect():
        if row.n_entities == 0:
            assert row.text == row.new
        else:
            assert row.text != row.new and len((row.text or "").split()) == len(row.new.split())
