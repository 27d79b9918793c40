"""Removing repeated runs of lines with a suffix array over line numbers, in DataFrame operations only.

Lines that occur more than once get a rank. Prefix doubling turns ranks of 2^k lines into ranks of
2^(k+1) lines: pairs of neighbouring ranks are sorted and numbered anew, so suffixes with equal ranks
share that many lines. Two such blocks, overlapping where needed, name a run of any length, and equal
names form the interval of all suffixes whose common prefix is at least the run. The interval's first
position keeps its lines; the later ones lose theirs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripintent.sources.storage import materialize

#: A document is known by hashes of its id and its text.
DOC = ("doc_hash", "text_hash")
#: Unicode white space, inside a regular expression's brackets.
SPACE = r"\s\x85\p{Z}"


def _doc_hashes() -> list[Column]:
    return [F.xxhash64(F.lit("doc"), "doc_id").alias(DOC[0]), F.xxhash64("text").alias(DOC[1])]


def _words(line: str) -> Column:
    """Runs of anything but white space in a line that has one: each becomes one character, without an array of them."""
    return F.length(F.regexp_replace(line, rf"(?:^[{SPACE}]+)?[^{SPACE}]+[{SPACE}]*", "w"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word that occur at least twice: the document, at (place among its lines with a word),
    line_no (place among all), words (parts between white space) and rank (equal for equal lines)."""
    parts = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("line_no"), x.alias("line")))
    lines = (docs.select("doc_id", *_doc_hashes(), F.posexplode(F.filter(parts, lambda p: p["line"].rlike(f"[^{SPACE}]"))).alias("at", "p"))
             .select("doc_id", *DOC, "at", "p.line_no",
                     _words("p.line").alias("words"),
                     F.xxhash64("p.line").alias("line_a"), F.hash("p.line").alias("line_b")))
    twice = lines.groupBy("line_a", "line_b").count().where("count > 1").drop("count")
    return materialize(_numbered(twice, ["line_a", "line_b"]).join(lines, ["line_a", "line_b"])
                       .dropDuplicates([*DOC, "at"]).drop("line_a", "line_b"))


def _numbered(keys: DataFrame, by: list[str]) -> DataFrame:
    """Numbers distinct keys in their order, each range of them in a task of its own."""
    return materialize(keys.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()))


def least_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words from each line on, and up to each line.

    Every longer repeated run is covered by runs of these two kinds inside it, so they are enough.
    """
    line = F.struct("at", "words")
    place = Window.partitionBy(*DOC).orderBy("at")

    def length(near: Column) -> Column:
        """Lines of the nearest run that is long enough; null if a line between isn't repeated."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
        step = lambda s, x: F.when((s["words"] >= min_words) | (F.abs(x["at"] - F.col("at")) != s["n"]), s).otherwise(
            F.struct((s["n"] + 1).alias("n"), (s["words"] + x["words"]).alias("words")))
        return F.aggregate(near, start, step, lambda s: F.when(s["words"] >= min_words, s["n"]))

    # Each line has a word, so no run needs more lines than words.
    ahead = F.collect_list(line).over(place.rowsBetween(0, min_words - 1))
    behind = F.collect_list(line).over(place.rowsBetween(1 - min_words, 0))
    found = (lines.select("doc_id", *DOC, "at", "words", ahead.alias("ahead"), behind.alias("behind"))
             .select("doc_id", *DOC, "at", length(F.col("ahead")).alias("on"), length(F.reverse("behind")).alias("back")))
    runs = F.array(F.struct(F.col("at"), F.col("on").alias("n")), F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n")))
    return found.select("doc_id", *DOC, F.explode(F.array_distinct(runs)).alias("r")).select("doc_id", *DOC, "r.at", "r.n").where(
        "n is not null").distinct()


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines that lie in a later copy of a run of lines: the document and its line_no, each once."""
    lines = repeated_lines(docs)
    runs = materialize(least_runs(lines, min_words))
    longest = runs.agg(F.max("n")).first()[0] or 0
    ranks, size, named = lines.select(*DOC, "at", "rank"), 1, []
    while size <= longest:
        # The run's first and last blocks of `size` lines.
        fit = runs.where(F.col("n").between(size, 2 * size - 1)).withColumn("end", F.col("at") + F.col("n") - size)
        last = ranks.select(*DOC, F.col("at").alias("end"), F.col("rank").alias("last"))
        named.append(fit.join(ranks, [*DOC, "at"]).join(last, [*DOC, "end"]).drop("end"))
        if 2 * size <= longest:
            after = ranks.select(*DOC, (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
            pairs = ranks.join(after, [*DOC, "at"])
            twice = pairs.groupBy("rank", "next").count().where("count > 1").select(F.col("rank").alias("first"), "next")
            new = _numbered(twice, ["first", "next"])
            ranks = materialize(pairs.withColumnRenamed("rank", "first").join(new, ["first", "next"]).select(*DOC, "at", "rank"))
        size *= 2
    place = F.struct("doc_id", *DOC, "at")
    if not named:
        return lines.select(*DOC, "line_no").limit(0)
    suffixes = materialize(reduce(DataFrame.unionByName, named).withColumn("place", place))
    # Written first: Spark splits a run that very many documents share only if its join reads stored rows.
    firsts = materialize(suffixes.groupBy("n", "rank", "last").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    later = suffixes.join(firsts, ["n", "rank", "last"]).where("place > first")
    gone = later.select(*DOC, F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    return lines.join(gone, [*DOC, "at"]).select(*DOC, "line_no")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Returns the documents with lines_removed added and without later copies of repeated runs of lines.

    A run counts if it has at least ``min_words`` words in consecutive lines, lines without a word aside.
    Its copy in the smallest doc_id (null first), and there the first, stays. Where copies overlap, as in
    one line over and over, what the first copy shares with a later one goes too. Rows with equal doc_id and text
    are one document: they keep the same lines. A document may end up empty; null texts stay null. A column
    of the input named lines_removed is replaced; all others stay.
    """
    gone = later_copies(docs.where("text is not null").select("doc_id", "text"), min_words)
    lists = gone.groupBy(*DOC).agg(F.collect_set("line_no").alias("gone"))
    names = [c for c in docs.columns if c != "lines_removed"]
    # The input's columns stay in a struct, where their names can't clash with others.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), *_doc_hashes())
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return rows.join(lists, list(DOC), "left").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("lines_removed"))
