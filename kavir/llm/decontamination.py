"""Finds and removes benchmark passages in training documents.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item. Every window holds
one of the blocks of half its length that tile a document, so only those blocks are looked up
where the document is read, in a broadcast hash set of all such blocks of the benchmark. Around
each hit the whole windows are compared, which makes the result exact; only they are shuffled.
A benchmark with more than ``MOST_BLOCKS`` blocks is split into several sets, and the documents
are read once for each.

Words are runs of letters and digits, a letter being anything beyond ASCII too, with A-Z in
lower case. An item of fewer than ``WINDOW`` words is one window. Null and empty texts have no
words. An item without an id marks documents like any other, but is neither counted nor listed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kavir.llm.key_filter import build_filter, maybe_in, slots_for
from kavir.llm.staging import read_corpus, staged

WINDOW = 10
#: Blocks in one broadcast set, each some 100 bytes.
MOST_BLOCKS = 1_000_000
#: Words of a document that are taken apart at once.
STRETCH = 2_000

#: All of ASCII but letters and digits, inside a character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"[{SEPARATORS}]+"), "")


def _grams(run: Column, length: int | Column, step: int = 1) -> Column:
    """``(start, gram)`` of every ``step``-th window of ``length`` words in ``run``, which has as many at least."""
    starts = F.sequence(F.lit(0), F.size(run) - length, F.lit(step))
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(run, i + 1, length), " ").alias("gram"))
    )


def _block(length: int) -> int:
    """Words in a block: any window of ``length`` words holds a whole one, wherever the tiling begins."""
    return (length + 1) // 2


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``(gram, length, item_id)`` of all items."""
    runs = benchmark.select("item_id", words(F.col("text")).alias("run")).filter(F.size("run") > 0)
    short = runs.filter(F.size("run") < WINDOW).select(
        F.array_join("run", " ").alias("gram"), F.size("run").alias("length"), "item_id"
    )
    full = runs.filter(F.size("run") >= WINDOW).select(
        "item_id", F.explode(_grams(F.col("run"), WINDOW)).alias("window")
    )
    return short.unionByName(full.select("window.gram", F.lit(WINDOW).alias("length"), "item_id")).distinct()


def _row_key() -> Column:
    """Names a row by its content: equal rows have equal results."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    return F.md5(F.concat(doc_id, F.lit(":"), F.coalesce("text", F.lit(""))))


def _stretches(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` in overlapping stretches ``row, at, run``: each window lies in one of them as a whole."""
    runs = docs.select(_row_key().alias("row"), words(F.col("text")).alias("run")).filter(F.size("run") > 0)
    starts = F.sequence(F.lit(0), F.size("run") - 1, F.lit(STRETCH))
    parts = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("run", at + 1, STRETCH + WINDOW - 1).alias("run")))
    return runs.select("row", F.explode(parts).alias("part")).select("row", "part.at", "part.run")


def _suspects(docs: DataFrame, grams: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` words that share an aligned block with the benchmark: ``row, start, length, gram``."""
    size = _block(length)
    blocks = grams.filter(F.col("length") == length).select(
        F.explode(_grams(F.split("gram", " "), size)["gram"]).alias("block")
    ).distinct()
    runs = _stretches(docs).filter(F.size("run") >= length)
    tiles = F.transform(
        F.sequence(F.lit(0), F.size("run") - size, F.lit(size)),
        lambda i: F.struct(
            F.array_join(F.slice("run", i + 1, size), " ").alias("block"),
            F.greatest(i - size + 1, F.lit(0)).alias("start"),
            F.slice("run", F.greatest(i - size + 2, F.lit(1)), length + F.least(i, F.lit(size - 1))).alias("around"),
        ),
    )
    tiles = runs.select("row", "at", F.explode(tiles).alias("tile")).select(
        "row", (F.col("at") + F.col("tile.start")).alias("at"), "tile.block", "tile.around"
    )
    parts = max(1, -(-blocks.count() // MOST_BLOCKS))
    part = F.pmod(F.xxhash64("block"), F.lit(parts))
    met = reduce(
        DataFrame.unionByName,
        (tiles.join(F.broadcast(blocks.filter(part == i)), "block", "left_semi") for i in range(parts)),
    )
    windows = met.filter(F.size("around") >= length).select("row", "at", F.explode(_grams(F.col("around"), length)).alias("w"))
    return windows.select("row", (F.col("at") + F.col("w.start")).alias("start"), F.lit(length).alias("length"), "w.gram")


def find_passages(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """Every window of ``docs`` that is in ``grams``: ``row, start, length, gram``.

    ``start`` is a word number from 0.
    """
    lengths = [r.length for r in grams.select("length").distinct().collect()]  # 1 to WINDOW
    if not lengths:
        return docs.sparkSession.createDataFrame([], "row string, start int, length int, gram string")
    suspects = reduce(DataFrame.unionByName, (_suspects(docs, grams, n) for n in lengths))
    return suspects.join(grams.select("gram").distinct(), "gram", "left_semi").select("row", "start", "length", "gram").distinct()


def _covered(hits: DataFrame) -> DataFrame:
    """Per row the number of words inside hits, and the stretches ``(start, length)`` of words outside.

    The last stretch is open-ended. ``reach`` is where the hits before one end at most.
    """
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    spans = spans.withColumn("reach", F.coalesce(F.max("end").over(before), F.lit(0)))
    gap = F.struct(F.col("reach").alias("start"), (F.col("start") - F.col("reach")).alias("length"))
    tail = F.struct(F.max("end").alias("start"), F.lit(1 << 30).alias("length"))
    return spans.groupBy("row").agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "reach"), F.lit(0))).alias("n_hit"),
        F.concat(F.array_sort(F.collect_list(F.when(F.col("start") > F.col("reach"), gap))), F.array(tail)).alias("outside"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text, and of which items.

    One row per input row: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    ``items_sha256`` is the SHA-256 of the item ids, sorted as text and joined by commas.
    """
    grams = staged(benchmark_windows(benchmark), "benchmark_windows")
    hits = staged(find_passages(docs, grams), "benchmark_hits")
    items = (
        hits.select("row", "gram").distinct().join(grams.select("gram", F.col("item_id").cast("string").alias("item")), "gram")
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    rows = docs.select("doc_id", _row_key().alias("row"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(_covered(hits).drop("outside").join(items, "row"), "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _split_by_hits(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without any hit, and the others with their ``outside`` stretches, as ``doc`` structs.

    Rows that are surely clean pass without a shuffle.
    """
    grams = staged(benchmark_windows(benchmark), "benchmark_windows")
    covered = staged(_covered(find_passages(docs, grams)), "benchmark_covered")
    n_slots = slots_for(covered.count())
    slots = staged(build_filter(covered, "row", n_slots), "benchmark_rows")
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row"))
    flagged = maybe_in(rows, F.col("row"), slots, n_slots, "maybe")
    met = flagged.filter("maybe").join(covered, "row", "left")
    clean = flagged.filter(~F.col("maybe")).select("doc").unionByName(met.filter(F.col("n_hit").isNull()).select("doc"))
    return clean.select("doc.*"), met.filter(F.col("n_hit").isNotNull()).select("doc", "outside")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return _split_by_hits(docs, benchmark)[0]


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words inside benchmark windows removed from their texts.

    A removed word takes the separators before it along; all other text is unchanged.
    """
    clean, dirty = _split_by_hits(docs, benchmark)
    text = F.col("doc.text")
    pieces = F.regexp_extract_all(text, F.lit(f"[{SEPARATORS}]*[^{SEPARATORS}]+"), F.lit(0))
    kept = F.transform("outside", lambda s: F.array_join(F.slice(pieces, s["start"] + 1, s["length"]), ""))
    end = F.regexp_extract(text, f"(?<![{SEPARATORS}])[{SEPARATORS}]*+\\z", 0)
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.concat(F.array_join(kept, ""), end)}
    return clean.unionByName(dirty.select(*(c.alias(name) for name, c in columns.items())))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Passages of ``benchmark`` in every whole text of ``documents``."""
    return contamination_report(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
