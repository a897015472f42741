"""Removal of passages that repeat earlier text, wherever in a line they start and end.

A run of at least ``min_words`` words is removed when the same run occurs earlier: in an
earlier document (by id) or further up in the same one.  Any such run is made up of windows of
exactly ``min_words`` words, so a word goes if a window around it has an earlier copy.

1. Of the word groups in a window, the one with the smallest hash is its anchor (winnowing).
   Copies of a window choose the same anchor, so only windows whose anchor occurs again
   are looked at further, and no repeated window is missed.
2. Successive windows with the same anchor form a span.  Of equal spans all but the first are
   repeated as a whole.
3. The first ones of spans that differ around the same anchor are compared window by window, which
   extends a match word by word in both directions as far as the copy goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.columns import WORD, Stored, fingerprint, splittable, text_or_empty

#: The low bits of an anchor's rank hold its position, so that of equal word groups the first one leads.
_POSITION = (1 << 30) - 1


def _word_hashes(body: Column) -> Column:
    return F.transform(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _later(values: str, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc``, ``text_key``, ``first`` and ``last`` (starts of windows), ``anchor`` and ``content`` of every span.

    Anchor and content together are a 128-bit fingerprint of the span's words.
    """
    choices = 1
    while 3 * choices <= min_words:
        choices *= 2
    width = min_words - choices + 1  # words in a group
    keep = ("doc", "text_key", "words")
    table = docs.select("doc", "text_key", _word_hashes(F.col("body")).alias("words")).withColumn("groups", F.col("words"))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        table = table.select(*keep, F.zip_with("groups", _later("groups", step), lambda a, b: F.xxhash64(a, b)).alias("groups"))
        reach += step
    ranked = F.transform("groups", lambda g, i: g.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long")))
    table = table.select(*keep, "groups", ranked.alias("least"))
    reach = 1
    while reach < choices:
        table = table.select(*keep, "groups", F.zip_with("least", _later("least", reach), lambda a, b: F.least(a, b)).alias("least"))
        reach *= 2
    whole = F.slice("least", 1, F.greatest(F.size("words") - min_words + 1, F.lit(0)))
    table = table.select(*keep, "groups", whole.alias("least"))
    starts = F.filter(F.transform("least", lambda x, i: i), lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1)))
    table = table.select(*keep, "groups", "least", starts.alias("starts"))

    def span(first: Column, i: Column) -> Column:
        after = F.coalesce(F.get("starts", i + 1), F.size("least"))
        return F.struct(
            first.alias("first"),
            (after - 1).alias("last"),
            F.get("groups", F.get("least", first).bitwiseAND(F.lit(_POSITION)).cast("int")).alias("anchor"),
            F.xxhash64(F.slice("words", first + 1, after - first + min_words - 1)).alias("content"),
        )

    return table.select("doc", "text_key", F.explode(F.transform("starts", span)).alias("s")).select("doc", "text_key", "s.*")


def repeated_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``doc``, ``text_key`` and ``removed``: the runs of words to remove as (first, last), for texts that have any.

    The runs are in order and do not touch.  Rows equal in id and text count as one document
    and are treated alike; a null id comes first.  Of a run repeated back to back in one text,
    one period stays.
    """
    body = text_or_empty(text)
    rows = docs.select(F.col(doc).alias("doc"), F.xxhash64(body).alias("text_key"), body.alias("body"))
    stored, found = Stored(docs.sparkSession, "passages"), Stored(docs.sparkSession, "passages")
    spans = found(_spans(rows, min_words))
    place = F.struct("doc", "text_key", "first")
    # copies of a span collapse before anything is grouped by anchor alone, however common the anchor is
    low = F.min(F.struct("doc", "text_key", "first", "last")).alias("low")
    earliest = stored(spans.groupBy("anchor", "content").agg(low, F.count("*").alias("n")))
    repeated = earliest.filter("n > 1").select("anchor", "content", F.struct("low.doc", "low.text_key", "low.first").alias("low"))
    copies = found.replace(
        spans.join(repeated, ["anchor", "content"]).filter(place > F.col("low")).select("doc", "text_key", "first", (F.col("last") + min_words - 1).alias("last"))
    )

    varied = earliest.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    open_spans = earliest.join(splittable(varied), "anchor").groupBy("low.doc", "low.text_key").agg(F.collect_set(F.struct("low.first", "low.last")).alias("spans"))
    wanted = open_spans.select(F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), "spans")
    texts = rows.join(wanted, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
    window = lambda i: F.struct(i.alias("first"), fingerprint(F.slice("words", i + 1, min_words)).alias("content"))
    starts = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    hashed = texts.select("doc", "text_key", starts.alias("starts"), F.explode(F.array(_word_hashes(F.col("body")))).alias("words"))
    windows = stored.replace(hashed.select("doc", "text_key", F.explode(F.transform("starts", window)).alias("w")).select("doc", "text_key", "w.*"))
    again = windows.groupBy("content").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low <> high").select("content", "low")
    single = windows.join(splittable(again), "content").filter(place > F.col("low")).select("doc", "text_key", "first", (F.col("first") + min_words - 1).alias("last"))

    # runs that overlap or touch become one
    order = W.partitionBy("doc", "text_key").orderBy("first", "last")
    apart = F.col("first") > F.coalesce(F.max("last").over(order.rowsBetween(W.unboundedPreceding, -1)) + 1, F.lit(-1))
    numbered = copies.union(single).withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order.rowsBetween(W.unboundedPreceding, 0)))
    runs = numbered.groupBy("doc", "text_key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    removed = stored.replace(runs.groupBy("doc", "text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed")))
    found.clear()
    return removed.withColumnRenamed("doc", doc)


def _without(removed: Column, words: Column, gaps: Column) -> Column:
    """The text without the removed runs.  Between what stays, a line break is kept if there was one."""
    n, breaks = F.size(words), lambda gap: gap.contains("\n")

    def separator(run: Column) -> Column:
        before, after = F.get(gaps, run["first"]), F.get(gaps, run["last"] + 1)
        inside = F.exists(F.slice(gaps, run["first"] + 1, run["last"] - run["first"] + 1), breaks)
        between = F.when(breaks(after), after).when(breaks(before), before).when(inside, F.lit("\n")).otherwise(after)
        return F.when((run["first"] == 0) | (run["last"] == n - 1), F.lit("")).otherwise(between)

    def part(first: Column, last: Column) -> Column:
        spaced = F.zip_with(F.slice(words, first + 1, last - first), F.slice(gaps, first + 2, last - first), lambda w, g: F.concat(w, g))
        return F.when(first > last, F.lit("")).otherwise(F.concat(F.array_join(spaced, ""), F.get(words, last)))

    def before(run: Column, i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(removed, i - 1)["last"] + 1)
        return F.concat(part(start, run["first"] - 1), separator(run))

    end = F.element_at(removed, -1)["last"]
    head = F.when(F.get(removed, F.lit(0))["first"] > 0, F.get(gaps, F.lit(0))).otherwise(F.lit(""))
    tail = F.when(end < n - 1, F.concat(part(end + 1, n - 1), F.get(gaps, n))).otherwise(F.lit(""))
    return F.concat(head, F.array_join(F.transform(removed, before), ""), tail)


def remove_repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Every row of ``docs`` with its ``text`` freed of repeated runs, and ``n_removed_lines``.

    ``n_removed_lines`` is by how many the lines with words became fewer; a run inside a line
    removes none.  No row is dropped: a document that only repeats others ends with an empty text.
    Null and empty texts stay as they are.  All other columns pass through.
    """
    found = repeated_runs(docs, doc, text, min_words).select(F.col(doc).alias("doc"), F.col("text_key"), "removed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc).alias("row_doc"), F.xxhash64(text_or_empty(text)).alias("row_key"))
    joined = rows.join(found, F.col("row_doc").eqNullSafe(F.col("doc")) & (F.col("row_key") == F.col("text_key")), "left")
    old = F.col("row")[text]
    cut = F.transform(
        F.array(F.struct(F.regexp_extract_all(old, F.lit(WORD), F.lit(0)).alias("words"), F.split(old, WORD, -1).alias("gaps"))),
        lambda t: _without(F.col("removed"), t["words"], t["gaps"]),
    )[0]
    changed = joined.select("row", F.array(F.when(F.col("removed").isNotNull(), cut)).alias("new")).select("row", F.explode("new").alias("new"))
    lines = lambda x: F.regexp_count(x, F.lit(r"[^\n]*[^\x20\x09-\x0D][^\n]*"))
    columns = [F.coalesce("new", old).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return changed.select(*columns, F.when(F.col("new").isNull(), 0).otherwise(lines(old) - lines(F.col("new"))).cast("long").alias("n_removed_lines"))
