"""The person dimension: joining the person sources into one row per person.

A person is combined with each of their login accounts, each of their candidate
records and, per candidate, the rehire exclusions that apply; unmatched sides
are kept (left joins).  Names are cleaned (see :mod:`tidemark.functions.names`)
and duplicate rows removed before the rows are stamped and fingerprinted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import clean_name, display_name
from tidemark.spec import PERSON_COLUMNS
from tidemark.sources.tables import read_person_snapshot, read_table


@dataclass(frozen=True)
class PersonSources:
    """The eight source tables of the person dimension."""

    person: DataFrame
    users: DataFrame
    candidates: DataFrame
    firms: DataFrame
    assignments: DataFrame
    roles: DataFrame
    organizations: DataFrame
    ineligible: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> PersonSources:
        return cls(
            person=read_person_snapshot(spark, folder),
            users=read_table(spark, folder, "iq_user"),
            candidates=read_table(spark, folder, "candidate"),
            firms=read_table(spark, folder, "buyer_firm"),
            assignments=read_table(spark, folder, "assignment_continuity"),
            roles=read_table(spark, folder, "firm_role"),
            organizations=read_table(spark, folder, "business_organization"),
            ineligible=read_table(spark, folder, "cand_ineligible_for_rehire"),
        )


def exclusion_set(s: PersonSources) -> DataFrame:
    """Candidates placed at a firm whose enterprise lists them as not to rehire.

    A match needs the same candidate and the same enterprise on both sides: the
    placement's firm -> its roles -> each role's organization -> that
    organization's enterprise must be an enterprise that listed the candidate.
    Output: distinct ``(candidate_id, track_res_over_suppliers, fed_id,
    fed_id_type_fk)``.

    The listing is applied first, which cuts the largest table (assignments,
    skewed towards one firm) down to listed candidates before it meets the firm
    tables; repeated rows are collapsed by ``distinct`` before each join.
    """
    listed = s.ineligible.select("candidate_fk", "enterprise_fk").distinct()
    placements = s.assignments.select("candidate_fk", F.col("owning_buyer_firm_fk").alias("firm_id")).distinct()
    firm_enterprise = (
        s.roles.select("firm_id", "business_org_fk")
        .join(
            s.organizations.select("business_organization_id", "enterprise_fk"),
            F.col("business_org_fk") == F.col("business_organization_id"),
        )
        .select("firm_id", "enterprise_fk")
        .distinct()
        .join(s.firms.select("firm_id", "track_res_over_suppliers"), "firm_id")
    )
    # candidate first, then firm and enterprise together: a firm with very many
    # placements and enterprises never pairs all of one with all of the other
    matched = (
        placements.join(listed, "candidate_fk")
        .join(firm_enterprise, ["firm_id", "enterprise_fk"])
        .select("candidate_fk", "track_res_over_suppliers")
        .distinct()
    )
    return (
        matched.join(s.candidates, matched["candidate_fk"] == s.candidates["candidate_id"])
        .select("candidate_id", "track_res_over_suppliers", "fed_id", "fed_id_type_fk")
        .distinct()
    )


def rehire_flag(track, cand_fed_id, cand_fed_type, x_fed_id, x_fed_type, matched):
    """``'Y'`` when an exclusion matched and either the firm tracks residency across
    suppliers as 0, or as 1 with the same federal id and id type (NULL read as
    ``'x'`` and -1); otherwise ``'N'``."""
    same_id = (F.coalesce(cand_fed_id, F.lit("x")) == F.coalesce(x_fed_id, F.lit("x"))) & (
        F.coalesce(cand_fed_type, F.lit(-1)) == F.coalesce(x_fed_type, F.lit(-1))
    )
    yes = matched & ((track == 0) | ((track == 1) & same_id))
    return F.when(F.coalesce(yes, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def enrich_people(people: DataFrame, s: PersonSources, exclusions: DataFrame | None = None) -> DataFrame:
    """Person rows joined to accounts, candidates and exclusions; distinct rows.

    ``people`` are person source rows (one or more exports; ``snapshot_at`` is
    kept when present).  Names stay raw here; the display name follows the
    cleaning rules.
    """
    x = (exclusions if exclusions is not None else exclusion_set(s)).select(
        F.col("candidate_id").alias("_x_cand"),
        F.col("track_res_over_suppliers").alias("_x_track"),
        F.col("fed_id").alias("_x_fed_id"),
        F.col("fed_id_type_fk").alias("_x_fed_type"),
    )
    u = s.users.select(F.col("person_fk").alias("_u_person"), "user_name")
    c = s.candidates.select(
        F.col("person_fk").alias("_c_person"),
        "candidate_id",
        F.col("udf_collection_fk").alias("candidate_udf_collection_id"),
        F.col("fed_id").alias("_c_fed_id"),
        F.col("fed_id_type_fk").alias("_c_fed_type"),
    )
    p = people
    # exclusions meet the candidates, not the people: most people have no candidate record
    # and would all share one missing key
    excluded = c.join(x, F.col("candidate_id") == F.col("_x_cand"), "left")
    joined = p.join(u, p["person_id"] == u["_u_person"], "left").join(excluded, p["person_id"] == F.col("_c_person"), "left")
    flag = rehire_flag(
        F.col("_x_track"), F.col("_c_fed_id"), F.col("_c_fed_type"), F.col("_x_fed_id"), F.col("_x_fed_type"),
        F.col("_x_cand").isNotNull(),
    )
    keep = ["snapshot_at"] if "snapshot_at" in people.columns else []
    return joined.select(
        *keep,
        F.coalesce(F.col("business_organization_fk"), F.lit(-1).cast("bigint")).alias("bus_org_id"),
        "person_id",
        "candidate_id",
        "user_name",
        "last_name",
        "first_name",
        "middle_name",
        display_name(F.col("last_name"), F.col("first_name"), F.col("middle_name")).alias("display_name"),
        "title",
        F.col("contact_info_fk").alias("contact_info_id"),
        F.col("udf_collection_fk").alias("udf_collection_id"),
        "candidate_udf_collection_id",
        flag.alias("do_not_rehire_flag"),
    ).distinct()


def person_dimension(enriched: DataFrame) -> DataFrame:
    """Business rows: enriched rows with cleaned names, de-duplicated."""
    keep = ["snapshot_at"] if "snapshot_at" in enriched.columns else []
    cleaned = enriched.withColumns(
        {"last_name": clean_name(F.col("last_name")), "first_name": clean_name(F.col("first_name"))}
    )
    return cleaned.select(*keep, *PERSON_COLUMNS).distinct()
