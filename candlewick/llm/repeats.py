"""Removes passages that repeat earlier ones, line by line, with DataFrame functions only.

Runs of lines are found by winnowing.  The gram of a line is the run of lines that begin within the next
``words / 2`` words.  Among the grams that begin within ``words / 2`` words of each other, the one with the least hash
is kept as a fingerprint.  So two texts that share a run of at least ``words`` words also share a fingerprint of it,
while most grams are never sent anywhere.  Each fingerprint is joined with its first occurrence in the corpus, and the
match is extended line by line both ways.  The later run is deleted.

The first text with a fingerprint may share less of a run than a later one does.  So in texts that share fingerprints,
the shortest runs of at least ``words`` words from each line on and up to each line are looked up as well; together they
cover every longer run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.columns import numbered


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by its id and text, nulls included."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _fingerprints(lines: DataFrame, words: int) -> DataFrame:
    """(key, id, gram, pos) of the selected grams, from (key, id, pos, hash, n) with positions from 0 and n words."""
    half = words // 2
    text = Window.partitionBy("key").orderBy("pos")
    placed = lines.withColumn("at", F.sum("n").over(text) - F.col("n"))
    # Every line counts at least one word, so places differ and a range of words is a range of lines.
    ahead = Window.partitionBy("key").orderBy("at").rangeBetween(0, half - 1)
    grams = placed.withColumn("size", F.sum("n").over(ahead)).withColumn("gram", F.xxhash64(F.collect_list("hash").over(ahead)))
    best = grams.withColumn("best", F.min(F.when(F.col("size") >= half, F.struct("gram", "pos"))).over(ahead))
    return best.where("best IS NOT NULL").select("key", "id", F.col("best.gram").alias("gram"), F.col("best.pos").alias("pos")).distinct()


def _later_runs(lines: DataFrame, words: int) -> DataFrame:
    """(key, first, last) of the stretches made of runs of ``words`` words that stand earlier, from lines as above."""
    text = Window.partitionBy("key").orderBy("pos")
    placed = lines.withColumn("end", F.sum("n").over(text)).withColumn("at", F.col("end") - F.col("n"))
    ahead = Window.partitionBy("key").orderBy("at").rangeBetween(0, words - 1)
    behind = Window.partitionBy("key").orderBy("end").rangeBetween(1 - words, 0)
    both = [
        F.struct(F.xxhash64(F.collect_list("hash").over(w)).alias("gram"), F.min("pos").over(w).alias("first"), F.max("pos").over(w).alias("last"), F.sum("n").over(w).alias("size"))
        for w in (ahead, behind)
    ]
    runs = placed.select("key", "id", F.array(*both).alias("runs")).select("key", "id", F.explode(F.array_distinct("runs")).alias("run"))
    runs = runs.where(F.col("run.size") >= words).select("key", "id", "run.gram", "run.first", "run.last")
    earliest = runs.groupBy("gram").agg(F.min(F.struct("id", "key", "first")).alias("source"), F.max(F.struct("id", "key", "first")).alias("latest"))
    earliest = earliest.where("NOT source <=> latest").select("gram", F.col("source.key").alias("source"), F.col("source.first").alias("start"))
    later = runs.join(earliest, "gram").where("key <> source OR first <> start")
    # Runs that overlap or touch become one.
    order = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = later.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    return parted.withColumn("stretch", F.sum("new").over(order)).groupBy("key", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _words(line: Column) -> Column:
    """Words of a line, counted by its spaces; an empty line counts as one."""
    return (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).cast("long")


def remove_repeated_lines(
    documents: DataFrame, words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with later repeats of runs of lines taken out of their texts, and ``removed_lines``.

    A run of at least ``words`` words that stands earlier in the corpus is always found, one of less than half of that
    never; lines are compared exactly.  Earlier means a smaller id, then an earlier line; a null id comes first.  The
    first occurrence always stays, also within one text.  A text repeated as a whole becomes empty, a null text stays
    null.  Repeated rows are one document.  All columns are returned, but one named ``removed_lines`` gives way.
    """
    documents, (id_col, text_col), names = numbered(documents.drop("removed_lines"), id_col, text_col)
    text = F.split(F.col(text_col).cast("string"), "\n", -1)
    measured = F.transform(text, lambda line: F.struct(F.xxhash64(line).alias("hash"), _words(line).alias("n")))
    rows = documents.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), measured.alias("lines")).dropDuplicates(["key"])
    lines = rows.select("key", "id", F.posexplode("lines").alias("pos", "line")).select("key", "id", "pos", "line.*")
    marks = _fingerprints(lines, words)
    first = marks.groupBy("gram").agg(F.count("*").alias("uses"), F.min(F.struct("id", "key", "pos")).alias("first"))
    first = first.where("uses > 1").select("gram", F.col("first.key").alias("source"), F.col("first.pos").alias("start"))
    again = marks.join(first, "gram").where("key <> source OR pos <> start")
    again = again.groupBy("key", "source", (F.col("pos") - F.col("start")).alias("shift")).agg(F.collect_set("pos").alias("anchors"))

    hashes = rows.select("key", F.col("lines.hash").alias("own"))
    sources = hashes.select(F.col("key").alias("source"), F.col("own").alias("other"))
    low = F.greatest(F.lit(0), "shift")
    high = F.least(F.size("own"), F.size("other") + F.col("shift")) - 1
    differ = F.filter(F.sequence(low, high), lambda p: F.get("own", p) != F.get("other", p - F.col("shift")))
    bounded = again.join(hashes, "key").join(sources, "source").select(
        "key", "anchors", F.concat(F.array(low - 1), differ, F.array(high + 1)).alias("ends")
    )
    run = F.transform(
        "anchors",
        lambda p: F.struct(
            (F.array_max(F.filter("ends", lambda e: e < p)) + 1).alias("first"),
            (F.array_min(F.filter("ends", lambda e: e > p)) - 1).alias("last"),
        ),
    )
    sharing = marks.join(first, "gram", "left_semi").select("key").distinct()
    whole = _later_runs(lines.join(sharing, "key", "left_semi"), words).select("key", F.struct("first", "last").alias("run"))
    runs = bounded.select("key", F.explode(F.array_distinct(run)).alias("run")).union(whole).groupBy("key").agg(F.collect_set("run").alias("runs"))

    kept = F.filter("_lines", lambda line, p: ~F.exists("_runs", lambda r: p.between(r["first"], r["last"])))
    joined = documents.withColumn("_key", row_key(id_col, text_col)).join(runs.select(F.col("key").alias("_key"), F.col("runs").alias("_runs")), "_key", "left")
    cleaned = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), text)).withColumn("_kept", kept)
    return cleaned.select(
        *[F.coalesce(F.array_join("_kept", "\n"), c).alias(c) if c == text_col else F.col(c) for c in documents.columns],
        F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)),
    ).toDF(*names, "removed_lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document, or the document itself, has already."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_lines(documents).select("doc_id", "text", "removed_lines")
