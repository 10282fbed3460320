"""Language identification by compression.

A text is compressed with one raw-content dictionary per language; the language whose dictionary
gives the fewest bytes wins, and a narrow lead is marked as not confident.  Only letters count: both
sides are lower case, with one space for everything between letters.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.words import per_batch

UNDETERMINED = "und"
LEVEL = 3
CHUNK = 16_384
_BETWEEN_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words of ``text``; empty if it has no letter (number signs such as ½ are none)."""
    words = _BETWEEN_LETTERS.sub(" ", (text or "").lower()).strip()
    return words if any(map(str.isalpha, words)) else ""


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", samples: int = 200, sample_chars: int = 1000) -> dict[str, bytes]:
    """Sample text per language: ``sample_chars`` characters of ``samples`` different documents chosen by hash.

    Each part starts at a hashed position, so that common headers don't stand for the language.  Only
    letters count, and equal texts count once.  The languages with most documents come
    first.  Rows without a language or a letter are ignored.  The driver holds ``samples * sample_chars``
    characters per language."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    known = rows.groupBy("lang", "hash").agg(F.count("*").alias("copies"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= samples).select("lang", "hash", "n")
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("words") - sample_chars, F.lit(0)) + 1) + 1
    part = F.substring("words", start.cast("int"), sample_chars)
    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " "))
    found = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "n", "hash", words.alias("words")).select("lang", "n", part.alias("part"))
    chosen = found.groupBy("lang", "n").agg(F.min("part").alias("part")).orderBy("lang", "n").collect()
    common = known.groupBy("lang").agg(F.sum("copies").alias("count")).orderBy(F.desc("count"), "lang").collect()
    parts: dict[str, list[str]] = {row["lang"]: [] for row in common}
    for row in chosen:
        parts[row["lang"]].append(letters(row["part"]))
    return {key: " ".join(value).encode() for key, value in parts.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], id: str = "doc_id", text: str = "text", min_margin: float = 0.02
) -> DataFrame:
    """``id, lang_pred, score, margin, confident`` for each row of ``docs``, repeated rows included.

    ``margin`` is the share of bytes that the best dictionary saves against the second best, and
    ``confident`` is false where it is under ``min_margin``.  ``score`` is near 1 for a clear lead and
    1 / number of languages for a tie, which goes to the language that ``dictionaries`` has first.  Texts that are null or have no
    letter, and all texts if nothing was learned, give ``und`` with score 0 and are not confident."""
    source = docs.select(F.col(id), F.col(text).alias("__text")) if id != "__text" else docs
    id_type = source.schema[id].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def compressors():
        for name, content in shared.value.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            yield name, zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False)

    def run(batches):
        known = list(compressors())

        def classify(value: str | None) -> tuple[str, float, float]:
            data = letters(value).encode("utf-8", "replace")
            if not known or not data:
                return UNDETERMINED, 0.0, 0.0
            chunks = [data[at : at + CHUNK] for at in range(0, len(data), CHUNK)]
            sizes = [sum(len(c.compress(chunk)) for chunk in chunks) for _, c in known]
            best, second = sorted(sizes)[0], sorted(sizes)[min(1, len(sizes) - 1)]
            name = known[sizes.index(best)][0]
            score = 1 / sum(2.0 ** max(best - size, -60) for size in sizes)
            return name, score, 1 - best / second if len(sizes) > 1 else 1.0

        def build(batch):
            names, scores, margins = zip(*map(classify, batch["__text"].to_pylist()), strict=True)
            sure = [n != UNDETERMINED and m >= min_margin for n, m in zip(names, margins, strict=True)]
            return pa.RecordBatch.from_arrays([batch[id], pa.array(names), pa.array(scores), pa.array(margins), pa.array(sure)], [id, "lang_pred", "score", "margin", "confident"])

        return per_batch(build)(batches)

    return source.mapInArrow(run, f"`{id}` {id_type}, lang_pred string, score double, margin double, confident boolean")
