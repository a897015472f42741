"""Taking over a history that another loader kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import attr_fingerprint, key_fingerprint
from tidemark.operators.keys import assign_surrogate_keys
from tidemark.sources.store import HistoryTable, LoadEntry
from tidemark.spec import CaptureSpec


def repaired_versions(old: DataFrame, spec: CaptureSpec) -> DataFrame:
    """The versions worth keeping, with new fingerprints and the surrogate key they had (``sk_column``).

    Of the rows of one key and attribute text, the earliest load's stay; equal ones become one, with the
    smallest key.  Rows without a load time or source name are left out.
    """
    sk, kh, ah = spec.sk_column, spec.key_hash_column, spec.attr_hash_column
    dated = old.filter(F.col("load_date").isNotNull() & F.col("source_name").isNotNull())
    fresh = dated.withColumns({kh: key_fingerprint(dated, spec.key, spec.hash_kind), ah: attr_fingerprint(dated, spec.attributes, spec.hash_kind)})
    rows = fresh.groupBy(*[c for c in spec.history_columns if c != sk]).agg(F.min(sk).alias(sk))
    first = rows.groupBy(F.col(kh).alias("_kh"), F.col(ah).alias("_ah")).agg(F.min("load_date").alias("_first"))
    same = (F.col(kh) == F.col("_kh")) & (F.col(ah) == F.col("_ah")) & (F.col("load_date") == F.col("_first"))
    return rows.join(first, same, "left_semi").select(*spec.history_columns)


def take_over_history(old: DataFrame, root: str, spec: CaptureSpec) -> HistoryTable:
    """Store a repaired copy of ``old`` as a history that loads can continue; ``old`` stays as it is.

    A surrogate key that several versions share is replaced in each by a new one above the greatest key of
    ``old``.  Beside the history lie ``set_aside`` (rows without a load time or source name, with the
    reason) and ``replaced_keys`` (old and new key).
    """
    spark, sk = old.sparkSession, spec.sk_column
    history = HistoryTable(spark, f"{root}/history")
    reason = F.when(F.col("load_date").isNull(), "no load time").when(F.col("source_name").isNull(), "no source name")
    old.withColumn("reason", reason).filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{root}/set_aside")

    rows = repaired_versions(old, spec).checkpoint()
    shared = rows.groupBy(F.col(sk).alias("_sk")).count().filter("count > 1")
    clashing = rows.join(shared, F.col(sk).eqNullSafe(F.col("_sk")), "left_semi").withColumnRenamed(sk, "old_key")
    top = old.agg(F.max(sk)).first()[0] or 0
    order = [spec.key_hash_column, spec.attr_hash_column]
    renewed = assign_surrogate_keys(clashing, sk, top + 1, order, spec.hash_kind).checkpoint()
    renewed.select("old_key", *spec.key, "load_date", F.col(sk).alias("new_key")).write.mode("overwrite").parquet(f"{root}/replaced_keys")
    kept = rows.join(shared, F.col(sk).eqNullSafe(F.col("_sk")), "left_anti")

    history.create(rows.schema, list(spec.key), list(spec.attributes), spec.hash_kind, spec.not_null)
    folder = "data/taken-over"
    history.write_rows(kept.unionByName(renewed.select(*rows.columns)), folder)
    loads = spark.read.schema(history.schema).parquet(f"{history.root}/{folder}").groupBy("load_date", "source_name")
    found = sorted(loads.agg(F.count("*").alias("n"), F.min(sk).alias("low"), F.max(sk).alias("high")).collect())
    if not history.visible_loads():
        history.commit([LoadEntry(i, r["load_date"], r["n"], r["low"], r["high"], folder, r["source_name"]) for i, r in enumerate(found, 1)])
    return history
