"""Quality rules whose thresholds follow each language and source.

The measures of every document feed quantile sketches per language and source.  Sketches merge, so
those of a small source give way to the merged sketch of its language.  A document fails where a
measure lies far outside the usual range of its group.  How wide that range may be is bounded by the
other sources, so that a source full of junk doesn't set its own standard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import per_batch

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_punctuation"]

#: Measure: (its formula, the distance from the median that counts as unusual in a group without any spread, whether low values are unusual too).
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1, False),
    "punctuation_per_word": ("n_punctuation / n_words", 0.3, False),
    "upper_share": ("n_upper / word_chars", 0.15, False),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.35, False),
    "repeated_words": ("n_repeat_words / n_words", 0.3, False),
    "word_length": ("word_chars / n_words", 1.5, True),
}


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Number of words inside a window of ``length`` words that occurs at least twice in ``words``."""
    if len(words) <= length:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - length + 1]
    for k in range(1, length):  # renumbering keeps the pair codes exact at any length
        pairs = windows * len(number) + ids[k : len(ids) - length + 1 + k]
        windows = np.unique(pairs, return_inverse=True)[1]
    again = np.bincount(windows)[windows] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[: len(again)] += again
    edges[length : length + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a whole text; all 0 for a null one."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(str.isupper, text)) if not text.islower() else 0,
        len(data) - len(data.translate(None, PUNCTUATION)),
    )


def measure_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``id``, the group columns and ``COUNTS`` for each row of ``docs``, repeated rows included."""
    rows = docs.select(F.col(id), *map(F.col, groups), F.col(text).alias("__text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def build(batch):
        counts = zip(*map(text_counts, batch["__text"].to_pylist()), strict=True)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in counts)], [*batch.schema.names[:-1], *COUNTS])

    return rows.mapInArrow(per_batch(build), f"{schema}, {', '.join(f'{c} bigint' for c in COUNTS)}")


def adaptive_quality(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
    spread: float = 12.0, min_docs: int = 200, accuracy: int = 400, widest: float = 3.0,
) -> DataFrame:
    """``id``, language, source, ``COUNTS``, ``base_failed``, ``kept`` and the measures for each row of ``docs``.

    ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows.  Other
    documents are kept while each measure is at most ``spread`` times the distance from the median to
    the upper quartile of its group above the median; where both quantiles are equal, the distance in
    ``MEASURES`` holds.  Groups of under ``min_docs`` documents use their language's quantiles.  Each distance
    stays within ``widest`` times and one ``widest``-th of the median one of the language's larger groups, or
    of all languages where it has fewer than two; where all documents share one range, nothing else bounds it.  A null language or source is
    a group of its own; null texts have no words and fail."""
    counts = measure_quality(docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source")), "id", "text")
    failed = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    measured = written(counts.selectExpr("*", f"{failed} as base_failed", *(f"{formula.replace('/', '/ greatest(1,')}) as {m}" for m, (formula, _, _) in MEASURES.items())))

    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(m, F.lit(accuracy)).alias(m) for m in MEASURES)
    )
    by_lang = sketches.groupBy(F.col("lang").alias("l")).agg(*(F.kll_merge_agg_double(m, F.lit(accuracy)).alias(f"l_{m}") for m in MEASURES))

    def limits(m: str) -> list[Column]:
        sketch = F.when(F.col("docs") >= min_docs, F.col(m)).otherwise(F.col(f"l_{m}"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return [middle.alias(f"{m}_middle"), F.when(upper > middle, spread * (upper - middle)).otherwise(MEASURES[m][1]).alias(f"{m}_reach")]

    own = written(sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).select(
        F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), "docs", *(c for m in MEASURES for c in limits(m))
    ))
    # Small groups have the range of their language, which counts once.
    large = F.when(F.col("docs") >= min_docs, F.struct("t_source"))
    ranges = own.groupBy("t_lang", large.alias("large")).agg(*(F.max(f"{m}_reach").alias(f"{m}_reach") for m in MEASURES))
    usual_reach = [F.percentile_approx(f"{m}_reach", 0.5, 10_000).alias(f"{m}_usual") for m in MEASURES]
    overall = ranges.agg(*usual_reach).first()
    of_lang = ranges.where("large is not null").groupBy(F.col("t_lang").alias("l")).agg(F.count("*").alias("groups"), *usual_reach).where("groups > 1")

    def bounded(m: str) -> Column:
        usual = F.coalesce(F.col(f"{m}_usual"), F.lit(overall[f"{m}_usual"]).cast("double"))
        return F.greatest(F.least(F.col(f"{m}_reach"), widest * usual), usual / widest).alias(f"{m}_reach")

    thresholds = own.join(of_lang, F.col("t_lang").eqNullSafe(F.col("l")), "left").select(
        "t_lang", "t_source", *(f"{m}_middle" for m in MEASURES), *map(bounded, MEASURES)
    )
    usual = F.lit(True)
    for m, (_, _, both) in MEASURES.items():
        away = F.col(m) - F.col(f"{m}_middle")
        usual &= (F.abs(away) if both else away) <= F.col(f"{m}_reach")
    joined = measured.join(thresholds, F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source")), "left")
    kept = (~F.col("base_failed") & usual).alias("kept")
    return joined.select(F.col("id").alias(id), F.col("lang").alias(lang), F.col("source").alias(source), *COUNTS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), *MEASURES)
