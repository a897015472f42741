"""Secrets in texts: certain ones by their form, weak ones by what stands near them.

An access identifier, a long hexadecimal key or an assignment such as ``token = ...`` is a
secret by itself.  An address, an account name or a random-looking string is not; it is
reported only where complementary parts of one credential stand in the same paragraph, on
request also close together: something that identifies, something secret, or the endpoint that they open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.columns import text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Weak candidates: they count only next to another part.
ACCOUNT = r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
ENDPOINT = r"(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans with the same start are listed, with the part each plays.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret", "account": "identifier", "endpoint": "endpoint", "random": "secret"}
CERTAIN = ("assign", "access", "hex")


def _spans(text: Column, pattern: str, kind: str, value_group: int | None = None, least: int = 0) -> Column:
    """All matches, leftmost and not overlapping, as (start, kind number, end) in code points.

    Cutting the text at the matches gives what lies between them; adding up both kinds of
    lengths gives the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    values = matches if value_group is None else F.regexp_extract_all(text, F.lit(pattern), value_group)
    lengths = F.zip_with(
        F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("n"))),
        values,
        lambda g, v: g.withField("value", F.length(v)),
    )
    walked = F.aggregate(
        F.filter(lengths, lambda g: g["n"].isNotNull()),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans")),
        lambda a, g: F.struct(
            (a["end"] + g["gap"] + g["n"]).alias("end"),
            F.when(
                g["value"] >= least,
                F.concat(a["spans"], F.array(F.struct((a["end"] + g["gap"]).alias("start"), F.lit(list(KINDS).index(kind)).alias("kind"), (a["end"] + g["gap"] + g["n"]).alias("end")))),
            ).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def find_parts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``text_key``, the ``certain`` and the ``weak`` spans, and the offsets of blank lines."""
    body = text_or_empty(text)
    certain = F.concat(_spans(body, ASSIGN, "assign", 2, 8), _spans(body, ACCESS, "access"), _spans(body, HEX, "hex"))
    weak = F.concat(_spans(body, ACCOUNT, "account"), _spans(body, ENDPOINT, "endpoint"), _spans(body, RANDOM, "random"))
    found = docs.select(*keep, F.xxhash64(body).alias("text_key"), certain.alias("certain"), weak.alias("weak"), body.alias("_body"))
    return found.select(*keep, "text_key", "certain", "weak", F.when(F.size("weak") > 0, F.transform(_spans(F.col("_body"), r"\n\s*\n", "assign"), lambda s: s["start"])).alias("breaks"))


def link_parts(parts: DataFrame, doc: str, within: int | None = None) -> DataFrame:
    """The weak spans with a complementary part in their paragraph, at most ``within`` characters away if given.

    ``doc``, ``text_key`` and ``linked``, the array of those spans.  The distance counts from the end of
    one part to the start of the next.  The interval join runs as running windows, over the ends of earlier parts and the
    starts of later ones, so its work grows with the number of parts and not with the number of pairs.
    """
    scope = F.coalesce(F.size(F.filter("breaks", lambda b: b < F.col("part.start"))), F.lit(0))
    rows = (
        parts.filter(F.size("weak") > 0)
        .select(doc, "text_key", "breaks", F.explode(F.array_distinct(F.concat("certain", "weak"))).alias("part"))
        .select(doc, "text_key", scope.alias("scope"), "part", F.get(F.array(*[F.lit(r) for r in KINDS.values()]), F.col("part.kind")).alias("role"))
        .distinct()
    )
    start, end, group = F.col("part.start"), F.col("part.end"), W.partitionBy(doc, "text_key", "scope")
    earlier = group.orderBy(start).rangeBetween(W.unboundedPreceding, W.currentRow)
    later = group.orderBy(start.desc()).rangeBetween(W.unboundedPreceding, W.currentRow)

    def close(role: str) -> Column:
        if within is None:
            return (F.col("role") != role) & F.max(F.col("role") == role).over(group)
        before = F.max(F.when(F.col("role") == role, end)).over(earlier) >= start - within
        after = F.min(F.when(F.col("role") == role, start)).over(later) <= end + within
        return (F.col("role") != role) & (F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)))

    others = [close(r) for r in ("identifier", "secret", "endpoint")]
    linked = rows.withColumn("complement", others[0] | others[1] | others[2]).filter(F.col("complement") & (F.col("part.kind") >= len(CERTAIN)))
    return linked.groupBy(doc, "text_key").agg(F.collect_list("part").alias("linked"))


def scan_secrets(docs: DataFrame, doc: str = "doc_id", text: str = "text", within: int | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``doc``, the ``certain`` spans and the ``linked`` weak ones.

    Spans are (start, kind, end): code points, end exclusive, and an index into KINDS.  Null
    and empty texts have none; rows equal in id and text are treated alike.
    """
    parts = find_parts(docs, text, (doc,)).checkpoint()
    linked = link_parts(parts, doc, within).select(F.col(doc).alias("_doc"), F.col("text_key").alias("_key"), "linked")
    joined = parts.join(linked, F.col(doc).eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select(doc, F.sort_array("certain").alias("certain"), F.sort_array(F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>"))).alias("linked"))
