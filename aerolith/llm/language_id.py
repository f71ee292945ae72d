"""Language identification by compression.

Each language has a Zstandard dictionary of raw text. A text is compressed
with every dictionary; the language whose dictionary makes it smallest wins.
Texts whose two best sizes lie too close together are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
UNKNOWN = "und"
# Lower levels match too few of a dictionary's short strings to tell the
# languages of short texts apart.
LEVEL = 12


def words_only(text: str) -> str:
    """Lower-case words with single spaces, for dictionaries and texts alike."""
    return NO_LETTERS.sub(" ", f" {text.lower()} ")


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts_per_language: int = 400, chars_per_text: int = 2000,
                       dictionary_bytes: int = 110_000) -> dict[str, bytes]:
    """Raw-content dictionaries from a bounded sample of labelled rows.

    Per language, ``texts_per_language`` distinct texts (those with the
    smallest hashes) give up to ``chars_per_text`` characters each, cut at
    ``dictionary_bytes``. The driver so holds at most these bytes for each
    language. Rows without text or language are left out; no labelled rows
    give no dictionaries.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .filter("lang IS NOT NULL AND text IS NOT NULL")
            .withColumn("h", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("h")
    picked = (rows.select("lang", "h").distinct()
              .withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= texts_per_language))
    # At most texts_per_language small rows for each language.
    sample = (rows.join(F.broadcast(picked), ["lang", "h"])
              .groupBy("lang", "h").agg(F.min(F.substring("text", 1, chars_per_text)).alias("text")))
    found: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["h"])):
        found.setdefault(row["lang"], []).append(words_only(row["text"]))
    return {k: " ".join(v).encode()[:dictionary_bytes] for k, v in found.items()}


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.02,
             segment_bytes: int = 4096) -> Column:
    """A struct of ``lang``, ``score`` and ``accepted`` for each text.

    The whole text is compressed, in segments so that a long text keeps
    meeting the dictionaries rather than itself. ``score`` is the saving of the
    best language over the second one, from 0 to 1. ``accepted`` is false if
    it lies below ``min_margin``, as for most texts in a language that was not
    learned and few others. Texts without a letter, null included, and
    every text if nothing was learned, are ``und`` with score 0, not accepted.
    Equal sizes go to the alphabetically first language.
    """
    learned = sorted(dictionaries.items())

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def packer(content: bytes) -> zstandard.ZstdCompressor:
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(
                dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)

        packers = [(name, packer(content)) for name, content in learned]

        def one(value: str | None) -> tuple[str, float, bool]:
            if not value or not learned or LETTER.search(value) is None:
                return UNKNOWN, 0.0, False
            data = words_only(value).encode()
            parts = [data[i:i + segment_bytes] for i in range(0, len(data), segment_bytes)]
            sizes = sorted((sum(len(p.compress(x)) for x in parts), k) for k, p in packers)
            score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], score, score >= min_margin

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "accepted"])
    return classify(text)
