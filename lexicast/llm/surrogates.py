"""Personal data: detected entities are replaced by keyed surrogates of the same kind.

A surrogate keeps what makes the text read alike: digits stay digits, letters stay in
their script and case, common given names turn into others of the same gender, vowels
in other names stay vowels and the last letter (often the mark of gender) stays, card
numbers keep their check digit right or wrong, addresses stay valid.

All texts of one format form a ring in an order that only the key gives, and an entity
is replaced by the next text of its ring.  So the same entity gets the same surrogate
everywhere, two entities never share one and none stands for itself; a check over the
corpus confirms the second.  Without the key the originals cannot be told from the text.

Names are found after a title or an introduction, or by a common given name, and then
everywhere in the same text.  A capitalised word after a given name counts as a surname,
so a German noun there is replaced as well.  Names in scripts without capitals are found
only after a title.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.sources.tables import read_table

#: Session setting with the secret key; Spark keeps settings of such names out of its logs.
KEY_SETTING = "spark.lexicast.surrogates.secret"
ROUNDS = 6

#: Letters that may stand for each other, by script, case and (in names) sound.
SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
          "àáâãäåæèéêëìíîïòóôõöøùúûü", "ßçðñþýÿ", "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜ", "ÇÐÑÞÝ",
          "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
          "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "אבגדהוזחטיכלמנסעפצקרשת")
DIGITS, HEX = "0123456789", "0123456789abcdef"

#: Titles that come before a name, and words that introduce one.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra")
INTRODUCTIONS = ("my name is", "My name is", "ich heiße", "Ich heiße", "je m'appelle", "Je m'appelle", "me llamo", "Me llamo")

#: Common given names that are no ordinary words, by gender and script.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    "Anna Maria Julia Laura Sarah Sophie Emma Elena Claudia Sabine Monika Petra Ursula Katharina Elizabeth Jennifer Jessica "
    "Susan Karen Nancy Margaret Camille Isabelle Nathalie Sylvie Carmen Lucia Marta Pilar Beatriz",
    "Peter Thomas Michael David Daniel Andreas Stefan Wolfgang Klaus Jürgen Hans James John Robert William Richard Joseph "
    "Charles George Pierre Jacques Philippe Nicolas Olivier Carlos Juan Miguel Javier Antonio Pablo",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел"))
GENDERS = {name: names for names in GIVEN_NAMES for name in names}

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Every alternative begins where a run of its characters begins or has a bounded length, so long tokens cost no more than others.
ENTITY = re.compile(rf"""
    (?<![\w.+-])[_.+-]*(?P<email>[^\W_][\w.+-]*@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{{2,}})
  | (?:token|key|secret|password|passwd|pwd)["']?\s*[=:]\s*["']?(?P<secret>[A-Za-z0-9_/+.-]{{8,}})
  | (?P<address>(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d))
  | (?P<phone>(?<![\w+])\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{2,4}}(?:[ .-]?[0-9]{{2,4}}){{1,4}}(?!\d)
      | (?<![\w(])\([0-9]{{3}}\)[ ]?[0-9]{{3}}-[0-9]{{4}}(?!\d) | (?<![\d-])[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}}(?![\d-]))
  | (?P<account>\b[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
  | (?P<card>(?<![\d.-])[0-9](?:[ -]?[0-9]){{12,18}}(?![\d-]))
  | (?P<insurance>(?<![\d-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![\d-]))
""", re.X | re.I)
NAMED = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\b\.?|{'|'.join(INTRODUCTIONS)})[ ]([^\W\d_]{{2,}})(?:[ ]([^\W\d_]{{2,}}))?")
WORD = re.compile(r"[^\W\d_]+")


@lru_cache(1024)
def _block(start: int, category: str, script: str) -> str:
    letters = (c for c in map(chr, range(start, start + 256)) if unicodedata.category(c) == category)
    return "".join(c for c in letters if unicodedata.name(c, "").split(" ")[0] == script and not any(c in s for s in SOUNDS))


def alphabet(char: str) -> str:
    """The characters that may stand for ``char``: itself alone unless it is a letter or digit.

    Letters without a known sound stand for those of their script and case in the same block of 256.
    """
    known = next((s for s in (*SOUNDS, DIGITS) if char in s), None)
    category = unicodedata.category(char)
    if known or not (category[0] == "L" or category == "Nd"):
        return known or char
    return _block(ord(char) & ~255, category, unicodedata.name(char, "").split(" ")[0]) or char


def next_in_ring(text: str, key: bytes, kind: str, letters: Callable[[str], str] = alphabet,
                 allowed: Callable[[str], bool] = lambda _: True) -> str:
    """The next allowed text of the same format, in the order that the key gives.

    The order numbers the texts by a keyed permutation: the changeable characters form two
    halves that are shifted in turn by a hash of the other half (a Feistel network of mixed
    radix).  The next text is found by permuting, adding one and permuting back.  Only a
    text without any changeable character stays as it is.
    """
    home = {c: a for c in set(text) if len(a := letters(c)) > 1}
    places = [i for i, c in enumerate(text) if c in home]
    if not places:
        return text
    at = {c: a.index(c) for c, a in home.items()}
    values = np.array([at[text[i]] for i in places])
    sizes = np.array([len(home[text[i]]) for i in places])
    shape = f"{kind}/{''.join('.' if c in home else c for c in text)}/".encode() + sizes.astype("<u2").tobytes()
    seed = len(key).to_bytes(4) + key + hashlib.sha256(shape).digest()

    def shift(turn: int, sign: int) -> None:
        mine, other = slice(turn % 2, None, 2), slice(1 - turn % 2, None, 2)
        hashed = hashlib.shake_256(seed + bytes([turn]) + values[other].astype("<u2").tobytes()).digest(4 * len(values[mine]))
        values[mine] = (values[mine] + sign * np.frombuffer(hashed, "<u4").astype(np.int64)) % sizes[mine]

    out = list(text)
    while True:
        for turn in range(ROUNDS):
            shift(turn, 1)
        for k, size in enumerate(sizes):
            values[k] = (values[k] + 1) % size
            if values[k]:
                break
        for turn in reversed(range(ROUNDS)):
            shift(turn, -1)
        for i, value in zip(places, values.tolist()):
            out[i] = home[text[i]][value]
        if allowed(new := "".join(out)):
            return new


def _check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


@lru_cache(64)
def _given_order(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    order = sorted(names, key=lambda n: hashlib.sha256(len(key).to_bytes(4) + key + n.encode()).digest())
    return dict(zip(order, [*order[1:], order[0]]))


def _given_name(word: str) -> str | None:
    """The listed given name that a word is, also one in capitals."""
    name = word.capitalize()
    return name if name in GENDERS and word in (name, name.upper()) else None


def _is_hex(text: str) -> bool:
    return set(text) <= set(HEX)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "address":
        octets = next_in_ring("".join(chr(0x100 + int(x)) for x in value.split(".")), key, kind, lambda _: "".join(map(chr, range(0x100, 0x200))))
        return ".".join(str(ord(c) - 0x100) for c in octets)
    if kind == "card":
        body, last = value[:-1], int(value[-1])
        changed = next_in_ring(body, key, kind)
        old, new = (_check_digit(re.sub(r"\D", "", x)) for x in (body, changed))
        return changed + str((last - old + new) % 10)
    if kind == "name":
        if given := _given_name(value):
            new = _given_order(GENDERS[given], key)[given]
            return new.upper() if value.isupper() else new
        last = value[-1]
        return next_in_ring(value[:-1], key, kind + last.lower(), allowed=lambda new: not _given_name(new + last)) + last
    if kind == "email":
        name, _, top = value.rpartition(".")
        return f"{next_in_ring(name, key, kind + top.lower())}.{top}"
    if kind == "secret":
        if _is_hex(value):
            return next_in_ring(value, key, kind, lambda _: HEX)
        return next_in_ring(value, key, kind, allowed=lambda new: not _is_hex(new))
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=[ .(-])|\+", value)[0]
        return country + next_in_ring(value[len(country):], key, kind + country)
    return next_in_ring(value, key, kind)


def find_names(text: str) -> list[tuple[int, int]]:
    """(start, end) of the words that name a person, in order."""
    titled = any(t in text for t in (*TITLES, *INTRODUCTIONS))
    known = {n for m in NAMED.finditer(text) for n in m.groups() if n and n[0] != n[0].lower() and n not in TITLES} if titled else set()
    if any(map(_given_name, set(WORD.findall(text)))):
        given_end = -1
        for m in WORD.finditer(text):
            word = m[0]
            if word[0].isupper() and len(word) > 1:
                if _given_name(word):
                    known.add(word)
                    given_end = m.end()
                elif m.start() == given_end + 1 and text[given_end] in " -":
                    known.add(word)
    known |= {w.upper() for w in known} | {w.capitalize() for w in known if w.isupper()}
    return [m.span() for m in WORD.finditer(text) if m[0] in known] if known else []


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities of a text, in order and without overlap."""
    found = []
    if any(c in text for c in "@0123456789=:"):
        found = [(*m.span(m.lastgroup), m.lastgroup) for m in ENTITY.finditer(text)]
    names, i = [], 0
    for start, end in find_names(text):
        while i < len(found) and found[i][1] <= start:
            i += 1
        if i == len(found) or found[i][0] >= end:
            names.append((start, end, "name"))
    return sorted(found + names)


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The text with surrogates, and the (kind and original, kind and surrogate) pairs used."""
    out, pairs, at, known = [], [], 0, {}
    for start, end, kind in find_entities(text):
        entity = kind, text[start:end]
        if entity not in known:
            known[entity] = surrogate(*entity, key)
        pairs.append((f"{kind}:{entity[1]}", f"{kind}:{known[entity]}"))
        out += [text[at:start], known[entity]]
        at = end
    return "".join([*out, text[at:]]), pairs


def secret_key(spark: SparkSession) -> bytes:
    """The key named by the session, or a new random one.

    Set ``spark.lexicast.surrogates.secret`` where several runs must give the same surrogates.
    """
    named = spark.conf.get(KEY_SETTING, None)
    return named.encode() if named else secrets.token_bytes(32)


def with_surrogates(documents: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """Replace the entities in ``text``; all rows and other columns stay.

    Null and empty texts stay as they are.  ``count`` names a column to add with
    the number of replaced entities.  Rows are handled alone; nothing is shuffled.
    """
    @F.arrow_udf("struct<text: string, entities: int>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else replace_entities(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()),
                                           pa.array([len(p) for _, p in rows], pa.int32())], ["text", "entities"])

    columns = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    told = documents.select(*columns, replace("text").alias("text"))
    kept = [F.col("text.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return told.select(*kept, *([F.col("text.entities").alias(count)] if count else []))


def surrogate_pairs(documents: DataFrame, key: bytes) -> DataFrame:
    """(surrogate, original) of every entity of each text; originals only as keyed digests.

    So no personal data leaves the tasks.
    """
    digest_key = hashlib.sha256(key).digest()

    @F.arrow_udf("array<struct<surrogate: string, original: string>>")
    def pairs(texts: pa.Array) -> pa.Array:
        rows = [[{"surrogate": new, "original": hashlib.blake2b(old.encode(), key=digest_key, digest_size=16).hexdigest()}
                 for old, new in set(replace_entities(t or "", key)[1])] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("surrogate", pa.string()), ("original", pa.string())])))

    return documents.select(F.explode(pairs("text")).alias("pair")).select("pair.*")


def shared_surrogates(pairs: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of the corpus; empty unless something is wrong.

    Counting keeps only the least and greatest digest of each surrogate.
    """
    return (pairs.groupBy("surrogate").agg(F.min("original").alias("least"), F.max("original").alias("greatest"))
            .where("least <> greatest").select("surrogate"))


def documents_with_surrogates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    documents, key = read_table(spark, dataset_dir, "documents"), secret_key(spark)
    shared = shared_surrogates(surrogate_pairs(documents, key)).head(5)
    if shared:
        raise ValueError(f"surrogates stand for several entities: {[r.surrogate for r in shared]}")
    return with_surrogates(documents.select("doc_id", "text"), key, count="n_entities")
