"""Jobs over the person sources: each takes a session and the folder of tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import clean_name, display_name, has_reference
from tidemark.functions.time import ntz
from tidemark.operators import audit
from tidemark.operators.changes import first_of_equal_texts, removals
from tidemark.operators.dimension import PersonSources, exclusion_set
from tidemark.operators.edit import update_rows
from tidemark.operators.stamp import with_hash_texts
from tidemark.operators.temporal import as_of, flag_current, lookup_keys, type2_intervals
from tidemark.operators.validate import ExportRules, valid_rows
from tidemark.plans.erasure import departed_keys, erase_keys
from tidemark.plans.person_exports import PersonExports, PersonRefresh, replay_sources
from tidemark.sources.image import ImageTable
from tidemark.plans.takeover import take_over_history
from tidemark.sources.store import HistoryTable, new_run_folder, temporary_run_folder
from tidemark.sources.tables import PERSON_SNAPSHOT_SCHEMA, read_declared, read_person_snapshot, read_table, table_path
from tidemark.spec import PERSON_COLUMNS, PERSON_SPEC

HISTORY_KEY = PERSON_SPEC.key_hash_column


def _exports(spark: SparkSession, folder: str) -> PersonExports:
    return PersonExports.from_folder(spark, folder)


def _pick(times: list[datetime], t: datetime | str | None, default_index: int) -> datetime:
    if t is None:
        return times[min(default_index, len(times) - 1)]
    return datetime.fromisoformat(t) if isinstance(t, str) else t


# -- names ------------------------------------------------------------------------------------


def person_name_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row's last and first name as the dimension stores them."""
    p = read_person_snapshot(spark, folder)
    return p.select(
        "person_id",
        "snapshot_at",
        clean_name(F.col("last_name")).alias("last_name"),
        clean_name(F.col("first_name")).alias("first_name"),
    )


def person_display_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row's display name ``Last, First M.``."""
    p = read_person_snapshot(spark, folder)
    return p.select(
        "person_id", "snapshot_at", display_name(F.col("last_name"), F.col("first_name"), F.col("middle_name")).alias("display_name")
    )


def name_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: rows, names with references, names cleaning changes or empties."""
    p = read_person_snapshot(spark, folder)
    last, first = F.col("last_name"), F.col("first_name")
    cl, cf = clean_name(last), clean_name(first)
    changed = ~cl.eqNullSafe(last) | ~cf.eqNullSafe(first)
    emptied = (last.isNotNull() & cl.isNull()) | (first.isNotNull() & cf.isNull())
    return p.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_reference(last) | has_reference(first)).alias("with_reference"),
        F.count_if(changed).alias("changed"),
        F.count_if(emptied).alias("emptied"),
    )


# -- dimension --------------------------------------------------------------------------------


def rehire_exclusion_set(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates their placing firm's enterprise will not take back."""
    return exclusion_set(PersonSources.from_folder(spark, folder))


def person_enrichment(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """People of one export joined to accounts, candidates and exclusions."""
    ex = _exports(spark, folder)
    return ex.enriched(_pick(ex.times, t, 0)).drop("snapshot_at")


def person_dimension_extract(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """The person dimension of one export, stamped and fingerprinted."""
    ex = _exports(spark, folder)
    return ex.extract(_pick(ex.times, t, 0))


def person_numeric_hashes(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """Key and attribute texts of one export's dimension rows with their fingerprints."""
    ex = _exports(spark, folder)
    rows = with_hash_texts(ex.extract(_pick(ex.times, t, 0)), PERSON_SPEC)
    return rows.select("person_id", "key_text", "attribute_text", "source_key_hash", "attribute_hash")


def person_key_check(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """People with several dimension rows in one export, and why."""
    ex = _exports(spark, folder)
    t = _pick(ex.times, t, 0)
    rows = ex.extract(t)
    per_person = rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct(F.struct("user_name")) > 1).alias("several_users"),
        (F.countDistinct(F.struct("candidate_id")) > 1).alias("several_candidates"),
    ).filter(F.col("rows") > 1)
    source_rows = (
        ex.people(t).distinct().groupBy(F.col("person_id").alias("_p")).agg(F.count(F.lit(1)).alias("_src"))
    )
    return per_person.join(source_rows, per_person["person_id"] == source_rows["_p"], "left").select(
        "person_id", F.col("rows").cast("bigint"), "several_users", "several_candidates",
        F.coalesce(F.col("_src") > 1, F.lit(False)).alias("several_source_rows"),
    )


# -- refreshes --------------------------------------------------------------------------------


def _refresh(spark: SparkSession, folder: str, out: str | None) -> PersonRefresh:
    """A refresh over exports that are split into folders first, so that each run reads its own."""
    out = out or new_run_folder(spark, "person")
    return PersonRefresh(spark, out, _exports(spark, folder).landed(f"{out}/exports"))


def person_dimension_refresh(
    spark: SparkSession, folder: str, t: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """Refresh the exports before ``t``, then refresh ``t``; return what ``t`` appended."""
    refresh = _refresh(spark, folder, out)
    ex = refresh.exports
    t = _pick(ex.times, t, 1)
    refresh.replay([u for u in ex.times if u < t])
    return refresh.refresh(t)


CORRECTED_FIELDS = ("last_name", "first_name", "middle_name", "title")


def correct_people(people: DataFrame, corrections: DataFrame) -> DataFrame:
    """``people`` with single values set: each correction names a person, a field and its new value.

    NULL clears the field.  Of several corrections of one field the one with the greatest id holds.
    """
    latest = corrections.groupBy(F.col("person_id"), "field").agg(F.max(F.struct("correction_id", "new_value")).alias("last"))
    for field in CORRECTED_FIELDS:
        values = latest.filter(F.col("field") == field).select("person_id", F.col("last.new_value").alias(field))
        people = update_rows(people, values, ["person_id"], [field])
    return people


def person_correction_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Correct given people in the latest export, store that as the next day's export and refresh it.

    Returns what the refresh appended: the corrected people whose new version was never stored.
    """
    out = out or new_run_folder(spark, "person")
    ex = _exports(spark, folder)
    last = ex.times[-1]
    t = last + timedelta(days=1)
    corrected = correct_people(ex.people(last), read_table(spark, folder, "person_correction"))
    corrected.withColumn("snapshot_at", ntz(t)).select(*ex.sources.person.columns).write.mode("overwrite").parquet(f"{out}/corrected")
    following = spark.read.schema(ex.sources.person.schema).parquet(f"{out}/corrected")
    refresh = PersonRefresh(spark, out, PersonExports(replace(ex.sources, person=ex.sources.person.unionByName(following))))
    refresh.replay(ex.times)
    return refresh.refresh(t)


def person_extract_toggle(
    spark: SparkSession, folder: str, t: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """What readers get under the extract's stable name after the refresh of ``t``."""
    refresh = _refresh(spark, folder, out)
    ex = refresh.exports
    t = _pick(ex.times, t, 1)
    refresh.replay([u for u in ex.times if u <= t])
    return refresh.published.read()


def person_history_replay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the daily refresh for every person export in time order."""
    refresh = _refresh(spark, folder, out)
    return first_of_equal_texts(refresh.replay().read(), refresh.exports.spec)


def person_history_dated_listings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The person history in which every refresh knows only the do-not-rehire listings made by then.

    So it records when a person became barred: a listing between two exports gives them a new version.
    """
    out = out or new_run_folder(spark, "person")
    exports = PersonExports(PersonSources.from_folder(spark, folder), dated_listings=True)
    return PersonRefresh(spark, out, exports.landed(f"{out}/exports")).replay().read()


def person_history_takeover(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The person history of an older loader (``person_history_store``), repaired so that refreshes can continue it."""
    old = read_table(spark, folder, "person_history_store")
    return take_over_history(old, out or new_run_folder(spark, "person"), PERSON_SPEC).read()


def person_history_erasure(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The person history without the people whom none of the latest ``n`` exports holds.

    The history that the refreshes stored, their extracts and landed exports are removed with the
    erased people's rows.  Spark's own checkpoints go once ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    people = PersonSources.from_folder(spark, folder).person
    with temporary_run_folder(spark, "person") as built:
        refresh = PersonRefresh(spark, built, _exports(spark, folder).landed(f"{built}/exports"))
        stored = refresh.replay()
        gone = departed_keys(stored.read(), people, "person_id", n)
        return erase_keys(stored, f"{new_run_folder(spark, 'person')}/history", gone, PERSON_SPEC).read()


def person_multi_source_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One history for the people of two source systems, whose ids overlap but mean different people.

    The second system delivers only people: no accounts, candidate records or exclusions.  The
    source's name is part of the key, so that a load of one source never hides a version of the other.
    """
    out = out or new_run_folder(spark, "people")
    main = PersonSources.from_folder(spark, folder)
    branch = read_declared(spark, table_path(folder, "person_branch_snapshot"), PERSON_SNAPSHOT_SCHEMA)
    none = {f.name: getattr(main, f.name).limit(0) for f in fields(main)}
    refreshes = []
    for name, sources in (("USPROD", main), ("EUPROD", PersonSources(**{**none, "person": branch}))):
        spec = replace(PERSON_SPEC, source_name=name, key=("source_name", *PERSON_SPEC.key))
        exports = PersonExports(sources, spec).landed(f"{out}/exports-{name}")
        refreshes.append(PersonRefresh(spark, out, exports, extract=f"extract-{name}"))
    replay_sources(refreshes)
    return HistoryTable(spark, f"{out}/history").read()


# -- temporal reads ----------------------------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _exports(spark, folder).history()


def person_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored person version with its current flag (ties all ``'Y'``)."""
    return flag_current(_history(spark, folder), key=HISTORY_KEY)


def person_state_as_of(spark: SparkSession, folder: str, at: datetime | str | None = None) -> DataFrame:
    """Person dimension rows current at ``at`` (default: the middle export time)."""
    ex = _exports(spark, folder)
    at = _pick(ex.times, at, len(ex.times) // 2)
    return as_of(ex.history(), at, key=HISTORY_KEY)


INTERVAL_COLUMNS = [*PERSON_COLUMNS, "source_name", "source_key_hash", "source_attr_hash", "effective_date", "terminate_date"]


def person_type2_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 view of the person history: every version with its dates."""
    return type2_intervals(_history(spark, folder), key="person_id").select(*INTERVAL_COLUMNS)


def person_version_lookup(spark: SparkSession, folder: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Dated versions of the given people (default: the five with most versions and an unknown id)."""
    history = _history(spark, folder)
    if ids is None:
        top = audit.deepest_keys(history, "person_id", 5)
        ids = [r["person_id"] for r in top.collect()] + [-1]
        ids = ids + ids[:2]
    return type2_intervals(lookup_keys(history, "person_id", ids), key="person_id").select(*INTERVAL_COLUMNS)


def rehire_listing_person_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every do-not-rehire listing with the person version that was current when it was made.

    A candidate first captured after the listing gets the earliest version.  Listings
    without a time or a captured candidate keep NULL in the person's columns.
    """
    listings = read_table(spark, folder, "cand_ineligible_for_rehire").distinct()
    history = _history(spark, folder).filter(F.col("candidate_id").isNotNull())
    loads = history.select(F.col("candidate_id").alias("_candidate"), F.col("load_date").alias("_load")).distinct()
    in_time = F.max(F.when(F.col("_load") <= F.col("listed_at"), F.col("_load")))
    chosen = (
        listings.join(loads, F.col("candidate_fk") == F.col("_candidate"), "left")
        .groupBy(*listings.columns)
        .agg(F.when(F.col("listed_at").isNotNull(), F.coalesce(in_time, F.min("_load"))).alias("_load"))
    )
    versions = history.select("candidate_id", "person_change_capture_sk", "person_id", "display_name", "title", "load_date")
    return chosen.join(versions, (F.col("candidate_fk") == F.col("candidate_id")) & (F.col("_load") == F.col("load_date")), "left").select(
        "candidate_fk", "enterprise_fk", "reason", "listed_at",
        "person_change_capture_sk", "person_id", "display_name", "title", "load_date",
    )


def person_rows_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the person history captured per load time."""
    return audit.rows_per_load(_history(spark, folder)).select("load_date", F.col("rows_captured").cast("bigint"))


def person_history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of broken invariants of the stored person history ``person_history_store``."""
    return audit.stored_history_violations(read_table(spark, folder, "person_history_store"), PERSON_SPEC, "person_id")


def do_not_rehire_current(spark: SparkSession, folder: str) -> DataFrame:
    """People whose current dimension row says not to rehire them."""
    current = person_current_versions(spark, folder)
    flagged = current.filter((F.col("current_version") == "Y") & (F.col("do_not_rehire_flag") == "Y"))
    return flagged.select("person_id", "candidate_id", "display_name", "bus_org_id", "load_date").distinct()


def person_changes_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: extract rows and people new, changed, unchanged and removed."""
    ex = _exports(spark, folder)
    extracts = ex.keep_extracts()
    rows = extracts.groupBy(F.col("load_date").alias("snapshot_at")).agg(F.count(F.lit(1)).alias("extract_rows"))
    pair_first = extracts.groupBy("person_id", "attribute_hash").agg(F.min("load_date").alias("_pair_first"))
    person_first = extracts.groupBy("person_id").agg(F.min("load_date").alias("_person_first"))
    per_person = (
        extracts.select("person_id", "attribute_hash", "load_date")
        .join(pair_first, ["person_id", "attribute_hash"])
        .groupBy("person_id", "load_date")
        .agg(F.max(F.col("_pair_first") == F.col("load_date")).alias("_new_text"))
        .join(person_first, "person_id")
    )
    kinds = per_person.groupBy(F.col("load_date").alias("snapshot_at")).agg(
        F.count_if(F.col("_person_first") == F.col("load_date")).alias("new_people"),
        F.count_if((F.col("_person_first") < F.col("load_date")) & F.col("_new_text")).alias("changed_people"),
        F.count_if((F.col("_person_first") < F.col("load_date")) & ~F.col("_new_text")).alias("unchanged_people"),
    )
    removed = (
        removals(ex.sources.person.select("person_id", "snapshot_at"), "person_id", "snapshot_at")
        .groupBy(F.col("removed_at").alias("snapshot_at"))
        .agg(F.count(F.lit(1)).alias("removed_people"))
    )
    out = rows.join(kinds, "snapshot_at", "left").join(removed, "snapshot_at", "left")
    counts = ["extract_rows", "new_people", "changed_people", "unchanged_people", "removed_people"]
    return out.select("snapshot_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def person_delete_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """People present in one export and absent from the next."""
    p = read_person_snapshot(spark, folder).select("person_id", "snapshot_at")
    return removals(p, "person_id", "snapshot_at")


def person_source_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current image of the person source, merged export by export.

    A person with two or more distinct rows in one export is left as it was for
    that export.
    """
    p = read_person_snapshot(spark, folder)
    single = valid_rows(p, ExportRules(key="person_id"))
    image = ImageTable(spark, out or new_run_folder(spark, "person-image"), key=["person_id"], seen_column="last_seen_at")
    cols = [c for c in p.columns if c != "snapshot_at"]
    for t in sorted(r[0] for r in p.select("snapshot_at").distinct().collect()):
        image.merge(single.filter(F.col("snapshot_at") == ntz(t)).select(*cols, F.col("snapshot_at").alias("last_seen_at")))
    return image.read()
