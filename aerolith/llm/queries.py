"""Jobs over whole tables of documents, embeddings and pages.

Each takes the session and the folder with the tables, applies one operator
with its production parameters and returns one row per result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.bpe import round_trip
from aerolith.llm.hard_negatives import mine_negatives
from aerolith.llm.jaccard_join import join_documents
from aerolith.llm.language_id import identify, learn_dictionaries
from aerolith.llm.near_vectors import link_vectors
from aerolith.llm.nearest import search_nearest
from aerolith.llm.packing import pack_documents
from aerolith.llm.quality import default_rules, good_probability, learn_votes, measure_texts
from aerolith.llm.repeats import remove_repeats
from aerolith.llm.surrogates import replace_entities, session_key
from aerolith.llm.url_filter import judge_urls
from aerolith.llm.warc import read_records, write_bundles
from aerolith.llm.whitening import identity_error, learn_whitening, whiten
from aerolith.session import run_dir
from aerolith.sources.layers import stored

# Rules for sites: host, path, verdict.
URL_RULES = """VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
    AS rules (host, path, verdict)"""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings with the same label, and which of them to keep."""
    return link_vectors(read(spark, root, "embeddings"), min_cosine=0.98)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to WARC bundles, reads them back and lists the records."""
    where = f"{run_dir(spark, 'warc')}/bundles"
    pages = read(spark, root, "pages")
    write_bundles(pages, least_revisit_bytes=0).write.option("compression", "uncompressed").parquet(where)
    page = lambda name: F.nullif(F.split(name, ":")[2], F.lit("")).cast(pages.schema["page_id"].dataType)
    return read_records(spark.read.parquet(where)).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words."""
    return join_documents(read(spark, root, "documents"), percent=90, words=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    docs = read(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    learned = learn_dictionaries(docs.filter("NOT held_out"))
    return (docs.select("doc_id", "held_out", identify(F.col("text"), learned).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    found = remove_repeats(read(spark, root, "documents").select("doc_id", "text"), length=200)
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return found.select(
        "doc_id", "n_bytes",
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.coalesce(F.sha2("kept", 256), "digest").alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return search_nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates in place of personal data, and where they stand."""
    return (read(spark, root, "documents")
            .select("doc_id", replace_entities(F.col("text"), session_key(spark)).alias("r"))
            .select("doc_id", "r.text", "r.entities", F.size("r.entities").alias("n_entities")))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    return (round_trip(read(spark, root, "documents").select("doc_id", "text"), tokenizer_file())
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return (judge_urls(read(spark, root, "pages").select("page_id", "url"), spark.sql(f"SELECT * FROM {URL_RULES}"))
            .select("page_id", "host", "path", "rule", "verdict"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file(), with_ids=False)


def whole_vectors(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """Embeddings in whole steps of 1 / ``scale``. Vectors that are null or hold
    null or non-finite components become null."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + shift)
    return vectors.withColumn("embedding", F.when(finite, steps))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight main components, with how much these explain."""
    vectors = whole_vectors(read(spark, root, "embeddings"), scale=1024, shift=100_000)
    rows = stored(vectors.select("vec_id", F.col("embedding").alias("x")).filter("x IS NOT NULL"), "whitening")
    learned = learn_whitening(rows, components=8, vector="x")
    if learned is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, sums = F.lit(learned.count).cast("long"), F.array(*(F.lit(int(s)).cast("long") for s in learned.sums))
    squares = F.zip_with("x", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whiten(F.col("x"), learned)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, learned.explained.tolist())), F.col("at") + 1).alias("explained"),
                    F.lit(identity_error(rows, learned, "x")).alias("identity_error")))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five closest positives.
    Every seventh embedding moves on to the next label first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(read(spark, root, "embeddings"), scale=256).withColumn("label", moved)
    return (mine_negatives(vectors, F.col("vec_id") % 100 == 0)
            .withColumn("positive_score", F.col("positive_score").cast("long"))
            .withColumn("negative_score", F.col("negative_score").cast("long")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: those with enough words, little repetition and
    more likely good than bad by the votes of all rules."""
    measured = stored(read(spark, root, "documents").select("doc_id", measure_texts(F.col("text")).alias("m")), "quality")
    rules = default_rules(F.col("m"))
    model = learn_votes(measured.select(*(vote.alias(name) for name, vote in rules.items())))
    failed = F.expr("m.n_words < 50 OR 100 * m.n_repeat_words > 50 * m.n_words")
    return (measured.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                            failed.alias("base_failed"), good_probability(list(rules.values()), model).alias("quality"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"))
