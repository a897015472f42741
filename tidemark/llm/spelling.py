"""Spelling variants: words one edit apart, the rare ones grouped under the common one they stem from.

Comparing all words with each other is out of the question, and so is generating every string one edit
away from a word, since alphabets are large.  So letters are hashed to a few symbols first.  Words one
edit apart have reduced words that are equal or one edit apart, and over few symbols all
edits of a reduced word are quickly listed.  A join with the reduced vocabulary finds the candidates,
and the edit distance of the original words decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import Stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text", min_length: int = 7) -> DataFrame:
    """``doc`` and ``word``: every run of at least ``min_length`` Latin letters, with A to Z lower-cased.

    Null and empty texts have none.
    """
    pattern = rf"[A-Za-zÀ-ÿ]{{{min_length},}}"
    runs = docs.select(doc, F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(pattern), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _LOWER))


def _reduced(word: Column, symbols: int) -> Column:
    """The word with every character hashed to one of ``symbols`` digits."""
    letters = F.filter(F.split(word, ""), lambda c: c != "")
    return F.array_join(F.transform(letters, lambda c: (F.ascii(c) % symbols).cast("string")), "")


def _edits(reduced: Column, symbols: int) -> Column:
    """All strings that are one edit from a reduced word, each pair of neighbours listed from one side.

    An insertion is a deletion seen from the longer word, and a lower symbol a higher one seen
    from the other word; so deletions and higher symbols cover the whole neighbourhood.
    """
    places = F.sequence(F.lit(1), F.length(reduced))
    digits = F.array(*[F.lit(str(d)) for d in range(symbols)])
    before = lambda i: F.substring(reduced, F.lit(1), i - 1)
    after = lambda i: F.substring(reduced, i + 1, F.length(reduced))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    higher = lambda i: F.filter(digits, lambda d: d > F.substring(reduced, i, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(higher(i), lambda d: F.concat(before(i), d, after(i)))))
    return F.array_distinct(F.concat(deleted, replaced))


def near_words(counts: DataFrame, symbols: int = 6) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every pair of words that differ by one character, from both sides.

    ``counts`` has each ``word`` once, with its number ``n``.  One inserted, deleted or replaced
    character counts, whatever alphabet it is from.  ``symbols``, at most 10, changes the work but not the result:
    more of them mean more strings to join and fewer candidates to compare.
    """
    reduced = counts.select("word", "n", _reduced(F.col("word"), symbols).alias("reduced"))
    known = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("reduced").alias("key"))
    same = F.struct(F.col("reduced").alias("string"), F.lit(True).alias("same"))
    edited = F.transform(_edits(F.col("reduced"), symbols), lambda e: F.struct(e.alias("string"), F.lit(False).alias("same")))
    listed = reduced.select("word", "n", F.explode(F.concat(F.array(same), edited)).alias("e"))
    listed = listed.select("word", "n", F.xxhash64("e.string").alias("key"), "e.same")
    # words with the same reduced word find each other twice
    once = ~F.col("same") | (F.col("word") < F.col("near"))
    pairs = listed.join(known, "key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    forth = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(forth, back)).alias("p")).select("p.*")


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10, symbols: int = 6) -> DataFrame:
    """Group the rare spellings in ``words`` (a row for each occurrence of a ``word``) under the common ones.

    Words of at least ``min_length`` characters that occur ``min_count`` times or more take part.  A
    word's ``form`` is its most frequent near word (of equally frequent ones the first in code point
    order), if that is at least ``times`` as frequent; else null.  ``root`` is where the forms lead in
    the end, the word itself if it has none.  Also returns ``n``, ``n_near`` (number of near words)
    and ``form_n``.  Null words do not count.
    """
    stored = Stored(words.sparkSession, "spelling")
    long_enough = words.select("word").filter(F.length("word") >= min_length)
    counts = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))
    best = near_words(counts, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.minus_n")
    common = form_n >= times * F.col("n")
    grouped = stored(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, form_n).alias("form_n")
        )
    )
    # every step leads to a word at least `times` as frequent, so there are few
    steps = grouped.filter("form is not null").select("word", F.col("form").alias("root"))
    further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while True:
        moved = stored(steps.join(further, "root", "left"))
        if not moved.filter("next is not null").head(1):
            break
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
