"""Operators on texts against brute force and exact round trips. All texts,
names and numbers here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolith.llm import jaccard_join, repeats
from aerolith.llm.bpe import load_encoder, round_trip, text_of_ids, token_ids
from aerolith.llm.language_id import identify, learn_dictionaries
from aerolith.llm.names import FAMILY_FIRST, FAMILY_NAMES, GIVEN_NAMES
from aerolith.llm.packing import pack_documents
from aerolith.llm.suffixes import common_prefixes, suffix_array
from aerolith.llm.surrogates import Surrogates, find_entities, replace_entities

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, ids string, row string"


def words(seed, n, of=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(of)}" for _ in range(n)]


def edited(base, seed, changes):
    out, pick = list(base), random.Random(seed)
    for i in pick.sample(range(len(out)), changes):
        out[i] = f"x{seed}"
    return " ".join(out)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Copies, near copies, a shared passage, a very long text and odd rows,
    with columns named like the operators' own."""
    base, passage = words(1, 300), " ".join(words(2, 80))
    texts = [None, "", " \t\n", "one", "one two", "ONE  two", "é" * 150, "ab" * 400, "<|endoftext|> a'b's  \n\n c"]
    texts += [" ".join(base)] * 4 + [edited(base, k, k % 5 + 1) for k in range(30)]
    texts += [f"{' '.join(words(k, 40))} {passage} {' '.join(words(k + 1, 40))}" for k in range(100, 112)]
    texts += [" ".join(words(k, 60)) for k in range(200, 220)] + [" ".join(words(300, 30_000, 10**6))]
    rows = [(i, t, f"s{min(i % 7, 3)}" if i % 11 else None, "x", "y") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_matches_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    for r in round_trip(docs, VOCABULARY).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_separate_encoding_and_decoding_agree(docs):
    ids = docs.withColumn("ids", token_ids(F.col("text"), VOCABULARY))
    apart = ids.select("doc_id", "ids", text_of_ids(F.col("ids"), VOCABULARY).alias("decoded"))
    together = round_trip(docs, VOCABULARY).select("doc_id", "ids", "decoded")
    assert sorted(map(tuple, apart.collect()), key=str) == sorted(map(tuple, together.collect()), key=str)


@pytest.mark.parametrize("percent, size, block", [(100, 3, 1 << 17), (90, 3, 1 << 17), (80, 5, 1 << 17), (90, 3, 900)])
def test_jaccard_join_matches_all_pairs(docs, monkeypatch, percent, size, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    sets = {}
    for i, r in by_id(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(jaccard_join.join_documents(docs, percent, size))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_half_alike_documents_do_not_chain_together(spark):
    """Each set of a chain shares a band with the next; 300 others all share one, and have more by chance."""
    pick = random.Random(6)
    chain = [(i + k, i) for i in range(500) for k in (0, 1)]
    copies = [(i, band) for i in range(1000, 1300) for band in {-1, -pick.randrange(2, 60)}]
    near = jaccard_join.gather_candidates(spark.createDataFrame(chain + copies, "id long, band long")).collect()
    assert len(near) == 2 * 500 + 300
    assert {frozenset(r["id"] for r in near if r["head"] == i) for i in range(500)} == {
        frozenset([i, i + 1]) for i in range(500)}


def test_any_two_that_share_a_band_meet(spark):
    pick = random.Random(7)
    rows = sorted({(pick.randrange(80), pick.randrange(60)) for _ in range(200)})
    places = {}
    for r in jaccard_join.gather_candidates(spark.createDataFrame(rows, "id long, band long")).collect():
        places.setdefault(r["id"], set()).add(r["head"])
    assert all(places[a] & places[b] for a, x in rows for b, y in rows if x == y and a != b)


@pytest.mark.parametrize("shard", [6000, 4])
def test_repeats_match_counting_every_string(docs, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", shard)
    texts = {i: (r["text"] or "").encode() for i, r in by_id(docs).items()}
    times = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for i, r in by_id(repeats.remove_repeats(docs)).items():
        gone = np.zeros(len(texts[i]), dtype=bool)
        for k in range(len(texts[i]) - 199):
            gone[k:k + 200] |= times[texts[i][k:k + 200]] > 1
        kept = bytes(np.frombuffer(texts[i], np.uint8)[~gone])
        assert (texts[i] if r["kept"] is None else bytes(r["kept"])) == kept
        assert r["digest"] == hashlib.sha256(texts[i]).hexdigest() and r["ids"] == "x"


def test_suffix_array_and_prefixes():
    pick = np.random.default_rng(1)
    for n in range(1, 60):
        data = pick.integers(0, 3, n).astype(np.uint8)
        text, order = data.tobytes(), suffix_array(data, 200)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order[1:], order[:-1], strict=True)]
        assert common_prefixes(data, order)[1:].tolist() == shared


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(VOCABULARY)
    pieces = pack_documents(docs, VOCABULARY, sequence_tokens=128).toPandas()
    for i, r in by_id(docs).items():
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and (own.doc_tokens == len(ids)).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == ends - pieces.length).all()
    assert (pieces.groupby("sequence_id").length.sum() < 128).sum() <= 1


def test_sources_share_every_window(spark):
    """Two sources of made-up texts at even shares, though one has twice the tokens."""
    rows = [(i, "a b c d e f g h " * 40, "big" if i % 3 else "small") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).persist()
    pieces = pack_documents(docs, VOCABULARY, sequence_tokens=32, shares={"big": 1.0, "small": 1.0}).join(docs, "doc_id").toPandas()
    windows = pieces.groupby([pieces.sequence_id // 2**32, "source"]).length.sum().unstack(fill_value=0)
    both = windows[windows.small > 0].iloc[1:-2]
    assert len(both) > 5 and (abs(both.big - both.small) <= 2 * 32).all()
    with pytest.raises(ValueError, match="above 0"):
        pack_documents(docs, VOCABULARY, shares={"big": 0.0})


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": ["the", "and", "of", "with", "house"], "bb": ["der", "und", "ein", "nicht", "haus"]}
    rows = [(k, " ".join(random.Random(i).choices(v, k=30))) for k, v in kinds.items() for i in range(60)]
    learned = learn_dictionaries(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    new = [(k, " ".join(random.Random(i).choices(v, k=12))) for k, v in kinds.items() for i in range(900, 930)]
    new += [("und", t) for t in (None, "", "12 34 !!", "½ ² ① Ⅷ")]
    got = spark.createDataFrame(new, "want string, text string").select("want", identify(F.col("text"), learned).alias("g"))
    assert all(r["g"]["lang"] == r["want"] and 0 <= r["g"]["score"] <= 1 for r in got.collect())
    assert learn_dictionaries(spark.createDataFrame([], "lang string, text string")) == {}


def test_texts_in_an_unknown_language_are_rejected(spark):
    """Made-up languages: each has syllables of its own."""
    syllables = {"aa": "ba ke lo mi su", "bb": "schra ung icht elf ott", "cc": "zzyx qwi vvo jux pfk"}
    speak = lambda lang, seed, n: " ".join("".join(random.Random(seed * 997 + i).choices(syllables[lang].split(), k=2)) for i in range(n))
    known = [(lang, speak(lang, i, 60)) for lang in ("aa", "bb") for i in range(80)]
    learned = learn_dictionaries(spark.createDataFrame(known, "lang string, text string"))
    new = [(lang, speak(lang, i, 80) * times) for lang in syllables for i in range(500, 520) for times in (1, 30)]
    got = spark.createDataFrame(new, "lang string, text string").select("lang", identify(F.col("text"), learned).alias("g")).collect()
    assert all(r["g"]["lang"] == r["lang"] and r["g"]["accepted"] for r in got if r["lang"] in learned)
    assert sum(r["g"]["accepted"] for r in got if r["lang"] == "cc") <= 8


def test_greek_names_stay_distinct_and_country_codes_stay():
    made = Surrogates("k")
    letters = "αβγδεζηθικλμνξοπρσςτυφχψω"
    names = [a.upper() + b + c for a in letters if a != "ς" for b in letters for c in letters]
    assert len({made.of("name", n) for n in names}) == len(names)
    for phone, code in [("+49 170 1234567", "+49 "), ("+1 212 5550100", "+1 "), ("+353 1 2345678", "+353 "), ("+7 495 1234567", "+7 ")]:
        assert made.of("phone", phone).startswith(code) and made.of("phone", phone) != phone


def test_surrogates_keep_kind_and_identity(spark):
    texts = ["Mrs. Maria Lopez, +1 (017) 555-7713, a.b7@mail.example.com", "call +1-017-555-7713 or Maria Lopez",
             "4111 1111 1111 1111 and DE89 3704 0044 0532 0130 00 from 10.0.0.1", "Nothing on 2024-01-02.", "", None]
    got = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1).select(
        "n", replace_entities(F.col("text"), "a made-up key").alias("r")).orderBy("n").collect()
    found = [{e["kind"]: e["surrogate"] for e in r["r"]["entities"]} for r in got]
    assert [set(f) for f in found] == [{"name", "phone", "email"}, {"phone", "name"}, {"card", "account", "address"},
                                       set(), set(), set()]
    assert found[0]["name"] == found[1]["name"] and "Lopez" not in got[0]["r"]["text"]
    digits = [re.sub(r"\D", "", f["phone"]) for f in found[:2]]
    assert digits[0] == digits[1] != "10175557713"
    assert [r["r"]["text"] for r in got[3:]] == texts[3:]
    with pytest.raises(ValueError):
        replace_entities(F.col("text"), "")
    made = Surrogates("k")
    assert len({made.of("phone", f"{n:03}") for n in range(1000)}) == 1000


def test_addresses_at_different_top_level_domains_stay_distinct():
    made = Surrogates("k")
    emails = [f"bob@mail.{end}" for end in ("com", "org", "net", "de", "fr", "co.uk", "example")]
    found = [made.of("email", e) for e in emails]
    assert len(set(found)) == len(emails) and all(f.endswith(".example") for f in found)
    assert made.of("email", "Bob@Mail.com").lower() == found[0]


# Log lines made up for the test.
@pytest.mark.parametrize("text, expected", [
    ("2024-01-02 10:00:00 192.168.0.1 GET /", ["192.168.0.1"]),
    ("2024-01-02 192.168.0.1", ["192.168.0.1"]),
    ("port 8080 192.168.10.25 closed by 10.0.0.7.", ["192.168.10.25", "10.0.0.7"]),
    ("02.01.2024 10:30 200 1234 10.20.30.40", ["10.20.30.40"]),
    ("2024-01-02 2024-01-03 10:00 555-010-4567", ["555-010-4567"]),
    ("DE89 3704 0044 0532 0130 00 PAID", ["DE89 3704 0044 0532 0130 00"]),
    ("2024-01-02T10:00:00.123 build 1.2.3.4.5", []),
])
def test_entities_behind_other_numbers_are_found(text, expected):
    assert [text[a:b] for a, b, _ in find_entities(text)] == expected


# People and numbers made up for the test.
@pytest.mark.parametrize("text, expected", [
    ("Yesterday Jennifer Brown met Peter Müller.", ["Jennifer Brown", "Peter Müller"]),
    ("Mary Jane Watson, John F. Kerr and Ludwig van Hoven", ["Mary Jane Watson", "John F. Kerr", "Ludwig van Hoven"]),
    ("Звонил Николай Петров, Γιώργος Παππάς", ["Николай Петров", "Γιώργος Παππάς"]),
    ("昨天王伟和田中太郎 / 김민수는 / فاطمة المصري / דוד כהן / अमित शर्मा।",
     ["王伟", "田中太郎", "김민수", "فاطمة المصري", "דוד כהן", "अमित शर्मा"]),
    ("call 5552345678, 030 1234567 or 015123456789", ["5552345678", "030 1234567", "015123456789"]),
    ("10:00:00 2001:db8::1: up, fe80::a1%eth0", ["2001:db8::1", "fe80::a1"]),
    ("Peter said a[1::2] took 1704189600 or 0.5552345678 s, std::dead", []),
])
def test_names_phones_and_addresses_in_many_forms(text, expected):
    assert [text[a:b] for a, b, _ in find_entities(text)] == expected


def test_listed_names_change_places_one_to_one():
    names = [n for group in [*GIVEN_NAMES.values(), *FAMILY_NAMES.values()] for n in group]
    names += {f + g for s in FAMILY_FIRST for f in FAMILY_NAMES[s] for k in GIVEN_NAMES if k[0] == s for g in GIVEN_NAMES[k]}
    made = Surrogates("k")
    found = {made.of("name", n) for n in names}
    assert len(found) == len(names) and found == set(names)
    assert made.of("address", "2001:db8::1") == made.of("address", "2001:DB8:0::0:1") != made.of("address", "2001:db8::2")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert [f(none).count() for f in (jaccard_join.join_documents, repeats.remove_repeats,
                                      lambda d: round_trip(d, VOCABULARY), lambda d: pack_documents(d, VOCABULARY))] == [0] * 4
