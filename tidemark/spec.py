"""What a captured table looks like: its key, its ordered attributes and its names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CaptureSpec:
    """Declares one change-captured table.

    ``columns`` are the business columns in stored order; ``key`` and
    ``attributes`` are subsets of them.  The attribute order is part of the
    fingerprint, so it is recorded with the history table and a mismatch is
    refused.  ``unique_per_load`` says the source delivers at most one row per key
    and load (after validation), as comparing with the latest version requires.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    source_name: str
    hash_kind: str = "md5"
    first_sk: int = 1_000_000
    sk_column: str = "sk"
    key_hash_column: str = "key_hash"
    attr_hash_column: str = "attr_hash"
    extract_attr_hash_column: str | None = None
    unique_per_load: bool = True

    @property
    def extract_attr_hash(self) -> str:
        return self.extract_attr_hash_column or self.attr_hash_column

    @property
    def extract_columns(self) -> list[str]:
        return [*self.columns, "load_date", "source_name", self.key_hash_column, self.extract_attr_hash]

    @property
    def history_columns(self) -> list[str]:
        return [
            self.sk_column,
            *self.columns,
            "load_date",
            "source_name",
            self.key_hash_column,
            self.attr_hash_column,
        ]

    @property
    def not_null(self) -> list[str]:
        return [self.sk_column, "load_date", "source_name", self.key_hash_column, self.attr_hash_column]


JOB_COLUMNS = ("job_id", "fk_1", "fk_2", "attr_1", "attr_2", "attr_3", "attr_4", "attr_5")

JOB_SPEC = CaptureSpec(
    columns=JOB_COLUMNS,
    key=("job_id",),
    attributes=JOB_COLUMNS[1:],
    source_name="FO",
)

PERSON_COLUMNS = (
    "bus_org_id",
    "person_id",
    "candidate_id",
    "user_name",
    "last_name",
    "first_name",
    "middle_name",
    "display_name",
    "title",
    "contact_info_id",
    "udf_collection_id",
    "candidate_udf_collection_id",
    "do_not_rehire_flag",
)

PERSON_SPEC = CaptureSpec(
    columns=PERSON_COLUMNS,
    key=("person_id",),
    attributes=tuple(c for c in PERSON_COLUMNS if c != "person_id"),
    source_name="USPROD",
    hash_kind="xxhash64",
    first_sk=1,
    sk_column="person_change_capture_sk",
    key_hash_column="source_key_hash",
    attr_hash_column="source_attr_hash",
    extract_attr_hash_column="attribute_hash",
    unique_per_load=False,
)
