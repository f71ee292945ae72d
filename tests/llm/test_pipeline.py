"""All stages together, and the jobs over whole tables as they are run, on small
tables made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerolith.llm import queries

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder, pick = str(tmp_path_factory.mktemp("corpus")), random.Random(6)
    speak = lambda n, kind: " ".join("".join(pick.choices(kind.split(), k=3)) for _ in range(n))
    kinds = {"aa": "ba ke lo mi su na", "bb": "schra ung icht elf ott een"}
    texts = [(speak(90, kinds[k]), k) for k in kinds for _ in range(60)]
    passage = "é" + speak(60, kinds["aa"])
    texts += [(texts[0][0], "aa"), (texts[0][0] + " end", None), (f"\ufffd {speak(50, kinds['aa'])} {passage}", "aa"),
              (f"{speak(50, kinds['aa'])} ê{passage[1:]}", "aa"), (f"{speak(40, kinds['aa'])} write to bob@mail.org", "aa")]
    texts += [(None, "aa"), ("", None), ("12 34", "aa")]
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, u, h) for i, (u, h) in enumerate([("http://a.org/x", "same"), (None, "same"), ("b", None), ("http://x.com/de/1", "é")])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark, root):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, root).toPandas().sort_values(["doc_id", "start"])
    library = Tokenizer.from_file(VOCABULARY)
    left = {i: library.decode(np.frombuffer(b"".join(own.ids), "<u4")[:-1].tolist(), skip_special_tokens=False)
            for i, own in pieces.groupby("doc_id")}
    assert set(range(1, 120)) <= set(left) and len({0, 120, 121} & set(left)) == 1  # copies of one text
    assert not {125, 126, 127} & set(left)  # no letters
    assert all(left[i] == texts[i] for i in range(1, 120))
    cut = [left[122], left[123]]
    assert cut[0].startswith("\ufffd ") and all(len(c) < len(texts[122]) / 1.5 and c in texts[i] for i, c in zip((122, 123), cut, strict=True))
    assert "write to" in left[124] and "bob@mail.org" not in left[124]


def test_languages_and_passages_as_registered(spark, root):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = queries.document_languages(spark, root).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == ("und" if r["doc_id"] >= 125 else docs[r["doc_id"]]["lang"] or "aa")
    for r in queries.repeated_passages(spark, root).collect():
        data = (docs[r["doc_id"]]["text"] or "").encode()
        assert r["n_bytes"] == len(data) and (r["n_removed"] > 0) == (r["n_spans"] > 0) == (r["doc_id"] in (0, 120, 121, 122, 123))
        if not r["n_removed"]:
            assert r["kept_sha256"] == hashlib.sha256(data).hexdigest()


def test_tokens_and_packing_as_registered(spark, root):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    library = Tokenizer.from_file(VOCABULARY)
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in docs.items()}
    for r in queries.token_round_trip(spark, root).collect():
        own = np.array(ids[r["doc_id"]], "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(own), hashlib.sha256(own.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest()
    pieces = queries.packed_documents(spark, root).toPandas()
    for r in pieces.itertuples():
        own = np.array([*ids[r.doc_id], 0], "<u4")
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(x) + 1 for i, x in ids.items()}


def test_pages_as_registered(spark, root):
    found = {r["page_id"]: r for r in queries.archive_pages(spark, root).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        0: ("response", None), 1: ("revisit", 0), 2: ("response", None), 3: ("response", None)}
    assert found[3]["payload_digest"] == base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    judged = {r["page_id"]: tuple(r)[1:] for r in queries.url_verdicts(spark, root).collect()}
    assert judged == {0: ("a.org", "/x", "org/", "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
                      3: ("x.com", "/de/1", "com/de/", "block")}
    assert all(re.fullmatch("[A-Z2-7]{32}", r["payload_digest"]) for r in found.values())
