"""What operators store on their way is removed once nothing reads it any more."""

import glob

import pytest

from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.sources.store import storage_root


@pytest.mark.parametrize("operator, name", [(remove_repeated_lines, "passages"), (near_duplicate_groups, "near-duplicates")])
def test_only_the_last_table_stays(spark, operator, name):
    run = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, run), (2, f"{run} end"), (3, "another text")], "doc_id long, text string")
    tables = lambda: set(glob.glob(f"{storage_root(spark).removeprefix('file:')}/tidemark/{name}-*/*"))
    before = tables()
    found = operator(docs)
    assert len(tables() - before) == 1
    assert found.count() == 3
