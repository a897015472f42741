"""Jobs over a folder of tables, one function each: what the operators find, as one row per document."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import importance, language_model, licenses, line_dedup, mixing, near_duplicates, packing, quality, secret_scan
from tidemark.llm import token_files, toxicity, vector_search
from tidemark.llm.columns import text_or_empty, word_count
from tidemark.sources.store import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def certified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by quality rules whose cutoffs are certified for its language.

    ``base_failed`` marks texts under 50 words or with over half of their words in repeated
    three-word windows.  ``kept`` is false for those and for texts that a rule rejects.
    """
    measured = quality.measure(_table(spark, folder, "documents"), keep=("doc_id", "lang")).checkpoint()
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = quality.certified_cutoffs(measured.join(labels, "doc_id"), "lang", "good")
    judged = quality.judge(measured, cutoffs, "lang")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of runs of 50 words or more that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and licence notices of every document."""
    found = licenses.scan_licenses(spark, _table(spark, folder, "documents"))
    base, starts = F.transform("places", lambda p: p["label"]), F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, "matched")).alias("labels"),
        "score",
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, weak ones only next to another part of a credential."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == list(secret_scan.KINDS).index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in secret_scan.CERTAIN],
        F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("certain", "linked"))).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents")).select("doc_id", "group_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from labels of four fifths of the documents.

    ``held_out`` marks the fifth whose labels and texts were not learned from.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs.filter(~held_out), _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score(docs, model).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit their neighbours, by a network trained on all documents."""
    return language_model.pseudo_likelihood(_table(spark, folder, "documents"))


#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(docs: DataFrame, source: str, size: str, scale: float = 1.5) -> DataFrame:
    """(source, source_size, target): ``scale`` times all sizes, shared by SOURCE_WEIGHTS, at most twice a source."""
    sizes = sorted(docs.groupBy(source).agg(F.sum(size)).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    known = [int(r[1] or 0) for r in sizes]
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(known))]
    targets = mixing.capped_targets(known, weights, scale * sum(known))
    rows = [(r[0], k, float(t)) for r, k, t in zip(sizes, known, targets)]
    return docs.sparkSession.createDataFrame(rows, "source string, source_size bigint, target double")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the shards of the mix hold; ids may be null or repeat."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    docs = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(docs, "source", "size")
    taken = mixing.mix(docs, targets, "source", "size", "doc_id").groupBy("row").agg(F.sum("size").alias("taken"))
    of_source = docs.join(F.broadcast(targets) if targets.count() <= mixing.MAX_BROADCAST_ROWS else targets, docs["source"].eqNullSafe(targets["source"]))
    joined = of_source.join(taken, "row", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, folder, "embeddings").filter(finite).select("vec_id", scaled.alias("vector"))
    found = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8,192 words."""
    docs = _table(spark, folder, "documents").select("doc_id", word_count(text_or_empty("text")).alias("size"))
    return packing.pack_sequences(docs, "size")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A random draw of one document in twenty, those that read like the benchmark texts being likelier."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each document's token ids stand in the files that hold those of all documents.

    ``tokenizer`` is the path of a tokenizer that drops white space, by default one in TOKENIZER_DIR.
    """
    definition = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").read_text(encoding="utf-8")
    path = new_run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, definition, end_id, separate_words=True)
    return token_files.with_checksum(token_files.read_token_files(spark, path))
