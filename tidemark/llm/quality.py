"""Quality rules whose cutoffs are certified on labelled documents.

Every rule compares one measure of a text (share of symbols, of repeated words,
...) with a cutoff and rejects what lies above it.  For each stratum a cutoff may
be used only if an exact binomial test on the labelled good documents shows that
it rejects few of them:

* The allowed share of falsely rejected documents is split evenly over the rules,
  so all rules together stay within it.
* The error level is split over all pairs of stratum and rule (Bonferroni).  Within
  a pair the cutoffs are tested from the most lenient to the strictest and the
  first failure ends the sequence, which needs no further correction.

Among the certified cutoffs the one that best separates the labelled bad documents
from the good ones is chosen.  A stratum with too few labels gets no cutoff and
rejects nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import WORD, splittable, text_or_empty

#: The measures that rules cut, each a share between 0 and 1 of a text's words, lines or characters.
RULES = ("symbol_share", "capital_share", "mark_share", "repeat_share", "duplicate_line_share")
#: Cutoffs on offer, fixed before any label is seen.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)


def _repeat_words(keys: Column) -> Column:
    """Words inside three-word windows that occur at least twice, from the words' hashes."""
    windows = F.when(
        F.size(keys) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(keys) - 3),
            lambda i: F.struct(F.xxhash64(F.get(keys, i), F.get(keys, i + 1), F.get(keys, i + 2)).alias("h"), i.alias("i")),
        ),
    )

    def repeated(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    # a one-element array binds the sorted windows once for all the look-ups
    starts = F.transform(F.array(F.sort_array(windows)), repeated)[0]
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"],
    )
    return F.coalesce(covered, F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of every document, then the measures of its whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    are counts; the columns named in RULES are shares.  A null text counts as empty;
    an empty text has zero everywhere.
    """
    body = text_or_empty(text)
    count = lambda pattern: F.regexp_count(body, F.lit(pattern)).cast("long")
    words = docs.select(
        *keep,
        F.transform(F.regexp_extract_all(body, F.lit(WORD), 0), lambda w: F.xxhash64(w)).alias("_keys"),
        F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\v\f\r", body)).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"[A-Z]").alias("_capitals"),
        count(r"[!?]").alias("_marks"),
        F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    share = lambda part, whole: F.when(whole > 0, F.least(part / whole, F.lit(1.0))).otherwise(0.0)
    counted = words.select(
        *keep,
        F.size("_keys").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("_keys")).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        "_capitals",
        "_marks",
    )
    return counted.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("_capitals"), F.col("word_chars")).alias("capital_share"),
        share(F.col("_marks"), F.col("word_chars")).alias("mark_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        share(F.col("n_dup_lines"), F.col("_n_lines")).alias("duplicate_line_share"),
    )


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact; 1 where k is not below the mean."""
    log_top = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.lit(0.0),
        lambda a, i: a + F.when(i > 0, F.log((n - k + i) / F.greatest(i, F.lit(1)))).otherwise(0.0),
    ) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    # the terms below k, as multiples of the term at k
    below = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"), (a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term")),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_top) * below)


def certified_cutoffs(
    labelled: DataFrame, stratum: str, good: str, max_rejected: float = 0.05, error: float = 0.05
) -> DataFrame:
    """One row for each stratum of ``labelled`` with a column of cutoffs by rule.

    ``good`` is a boolean column; rows where it is null are left out.  ``cutoffs`` maps
    a rule to its cutoff and lacks the rules for which no cutoff could be certified.
    With probability ``1 - error`` the cutoffs of every stratum together reject at
    most the share ``max_rejected`` of its good documents.
    """
    above = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(step).alias("step"),
            F.lit(cutoff).alias("cutoff"),
            F.count_if(F.col(good) & (F.col(rule) > cutoff)).alias("lost"),
            F.count_if(~F.col(good) & (F.col(rule) > cutoff)).alias("caught"),
        )
        for rule in RULES
        for step, cutoff in enumerate(CUTOFFS)
    ]
    counts = labelled.filter(F.col(good).isNotNull()).groupBy(F.col(stratum).alias("stratum")).agg(
        F.count_if(F.col(good)).alias("n_good"), F.count_if(~F.col(good)).alias("n_bad"), F.array(*above).alias("tests")
    ).checkpoint()
    level = error / (len(RULES) * max(1, counts.count()))
    passes = lambda t: binomial_at_most(t["lost"], F.col("n_good"), max_rejected / len(RULES)) <= level
    gain = lambda t: t["caught"] / F.greatest(F.col("n_bad"), F.lit(1)) - t["lost"] / F.greatest(F.col("n_good"), F.lit(1))
    tested = F.transform("tests", lambda t: t.withField("passes", passes(t)).withField("gain", gain(t)))

    def chosen(rule: str) -> Column:
        own = F.filter("tested", lambda t: t["rule"] == rule)
        failed = F.coalesce(F.array_min(F.transform(F.filter(own, lambda t: ~t["passes"]), lambda t: t["step"])), F.lit(len(CUTOFFS)))
        best = F.array_max(F.transform(F.filter(own, lambda t: t["step"] < failed), lambda t: F.struct(t["gain"], -t["step"], t["cutoff"])))
        return F.struct(F.lit(rule).alias("key"), best["cutoff"].alias("value"))

    return counts.select("stratum", "n_good", "n_bad", tested.alias("tested")).select(
        "stratum",
        "n_good",
        F.map_from_entries(F.filter(F.array(*[chosen(r) for r in RULES]), lambda e: e["value"].isNotNull())).alias("cutoffs"),
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``failed_rules``: the sorted names of the rules that reject the row.

    Rows of a stratum without cutoffs, a null stratum among them, fail none.
    """
    joined = measured.join(
        splittable(cutoffs).select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs")),
        F.col(stratum).eqNullSafe(F.col("_stratum")),
        "left",
    )
    fails = [F.when(F.col(r) > F.try_element_at("_cutoffs", F.lit(r)), F.lit(r)) for r in sorted(RULES)]
    return joined.withColumn("failed_rules", F.array_compact(F.array(*fails))).drop("_stratum", "_cutoffs")
