"""Quality rules on the words and lines of documents, and on lines that many documents of a host share.

Menus, notices and other boilerplate are lines that occur in many documents of
one host.  Such lines are removed, and a document of which little remains is
rejected.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm.columns import let, word_runs
from hydrant.session import stored
from hydrant.sources.tables import read_table

#: A line is removed when more than so many different documents of a host have it.
MAX_DOCUMENTS = 20

#: A document is rejected when more than this share of its words is in removed lines.
MAX_REMOVED = 0.5

MIN_WORDS, MAX_REPEATED = 50, 0.5

BLANK = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def count(pairs: Column) -> Column:
            beside = lambda i, k: F.coalesce(F.get(pairs, i + k)["run"] == F.get(pairs, i)["run"], F.lit(False))
            repeated = F.filter(pairs, lambda _, i: beside(i, 1) | ((i > 0) & beside(i, -1)))
            starts = F.array_sort(F.transform(repeated, lambda p: p["at"]))
            zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(starts, zero, lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")))["n"]

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(ordered, count))

    return let(word_runs(words, 3), covered)


def with_text_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``rules`` of counts: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, and ``lines``: hash and number of words of each line, blank ones too.

    Words are runs of anything but ASCII white space.  A line counts as
    repeated when it has a word and equals an earlier one.  Hashed lines are in
    lower case with single spaces.  Null texts have no words and no lines.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    plain = lambda line: F.filter(F.split(F.lower(line), BLANK), lambda w: w != "")
    n_repeated = lambda found: F.size(found) - F.size(F.array_distinct(found))
    of_lines = let(
        F.split(text, "\n"),
        lambda found: F.struct(
            let(F.filter(found, lambda line: line.rlike(r"[^\x20\x09-\x0D]")), n_repeated).cast("long").alias("n_dup_lines"),
            F.transform(found, lambda line: let(plain(line), lambda w: F.struct(F.xxhash64(F.array_join(w, " ")).alias("line"), F.size(w).alias("words")))).alias("lines"),
        ),
    )
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return docs.withColumns({"of_words": of_words, "of_lines": of_lines, "n_symbols": symbols})


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the positions ``removed``, in ascending order from 0; a null list removes none."""

    def rest(lines: Column) -> Column:
        between = lambda ends: F.transform(F.sequence(F.lit(0), F.size(ends) - 2), lambda i: F.slice(lines, F.get(ends, i) + 2, F.get(ends, i + 1) - F.get(ends, i) - 1))
        return F.array_join(F.flatten(let(F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines))), between)), "\n")

    return F.when(removed.isNull(), text).otherwise(let(F.split(text, "\n"), rest))


def judge_documents(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Per document the counts of the text rules, ``n_removed_words``, ``base_failed``, ``kept`` and ``text`` without the removed lines.

    A document fails by itself with under 50 words or with more than half of
    them in repeated runs of three.  Otherwise it is rejected when more than
    ``max_removed`` of its words are in lines that over ``max_documents``
    different documents of its host have.  Documents differ by their id, not by
    their text, so a page that a host serves in many copies is boilerplate; each
    row without an id is a document.  Documents without a host share one;
    repeated rows are judged alike.  The counts of the text rules are those of
    the whole text.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).cast("string").alias("text"))
    ruled = with_text_rules(source).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", F.xxhash64("text").alias("content"), "of_words.*", "n_symbols", "of_lines.*"
    )
    rows = stored(ruled, "line-rules")

    # The host is hashed into its lines, which keeps it out of the shuffles.
    of_host = lambda line: F.xxhash64("host", line).alias("line")
    lines_with_words = F.filter("lines", lambda l: l["words"] > 0)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("row")).alias("unnamed")
    seen = rows.select("host", "doc_id", unnamed, F.explode(F.array_distinct(lines_with_words["line"])).alias("line"))
    common = seen.select("doc_id", "unnamed", of_host("line")).distinct().groupBy("line").count().where(F.col("count") > max_documents).drop("count")
    placed = rows.select("row", "host", F.posexplode("lines").alias("at", "l")).where("l.words > 0").select("row", "at", of_host("l.line"), "l.words")
    removed = placed.join(common, "line").groupBy("row").agg(F.sum("words").alias("n_removed_words"), F.array_sort(F.collect_list("at")).alias("removed"))

    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = rows.drop("lines").join(removed, "row", "left").withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("n_removed_words") <= max_removed * F.col("n_words")))

    # The texts are read again, so that they are neither stored nor carried through the steps above.
    judged = judged.drop("row").dropDuplicates(["doc_id", "host", "content"]).withColumnsRenamed({"doc_id": "of_id", "host": "of_host", "content": "of_content"})
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("host") == F.col("of_host")) & (F.xxhash64("text") == F.col("of_content"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"]
    return source.join(judged, same).select("doc_id", *counts, without_lines(F.col("text"), F.col("removed")).alias("text"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over the documents table, its sources being the hosts, and the texts without the lines that many documents of a source share."""
    return judge_documents(read_table(spark, folder, "documents"))
