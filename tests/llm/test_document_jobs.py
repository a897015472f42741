"""The jobs over a folder of tables: what their columns hold, against plain Python on small invented rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", "one two # three", "alpha beta gamma " * 30, " ".join(f"w{i}" for i in range(60)) + "\nline\nline",
    'token = "abcdefgh1" AKIAABCDEFGHIJKL ' + "0123456789abcdef" * 2, "CC-BY and all rights reserved. Released under the\nMIT license",
]  # the credentials are made up for the test
ROWS = [(i, t, "en", [None, "b", "a"][i % 3]) for i, t in enumerate(TEXTS)]
ODD = [(None, " ".join(["x"] * 10), "en", "a"), (None, " ".join(["y"] * 100), None, "a"), (3, "same id", "en", "b")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS + ODD, "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _by_text(rows, columns):
    """Ids repeat, so results are compared as sorted rows."""
    return sorted((tuple(r[c] for c in columns) for r in rows), key=str)


def test_quality_columns(spark, folder):
    got = queries.certified_quality(spark, folder).collect()
    want = []
    for doc, text, *_ in ROWS + ODD:
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})
        want.append((doc, len(words), repeated, len(words) < 50 or 100 * repeated > 50 * len(words)))
    assert _by_text(got, ["doc_id", "n_words", "n_repeat_words", "base_failed"]) == sorted(want, key=str)
    assert not any(r.kept and r.base_failed for r in got)


def test_credential_digest(spark, folder):
    row = next(r for r in queries.credential_scan(spark, folder).collect() if r.doc_id == 5)
    text = TEXTS[5]
    at = [("assign", 0, 18), ("access", text.index("AKIA"), text.index(" 0123")), ("hex", text.index("0123"), len(text))]
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in at)
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)


def test_license_columns(spark, folder):
    row = next(r for r in queries.license_scan(spark, folder).collect() if r.doc_id == 6)
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (11, 2, 0, 3)
    assert (row.base_labels, row.labels) == ("cc-by,reserved", "cc-by,mit,reserved")


def test_held_out_fifth(spark, folder):
    got = queries.toxicity_scores(spark, folder).collect()
    want = [(d, d is not None and zlib.crc32(str(d).encode()) % 5 == 0) for d, *_ in ROWS + ODD]
    assert _by_text(got, ["doc_id", "held_out"]) == sorted(want, key=str)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_mixed_words_of_null_and_repeated_ids(spark, folder):
    got = queries.source_mix(spark, folder).collect()
    sizes = defaultdict(int)
    for _, text, _, source in ROWS + ODD:
        sizes[source] += len(re.findall(WORD, text or ""))
    want = [(d, len(re.findall(WORD, t or "")), sizes[s]) for d, t, _, s in ROWS + ODD]
    assert _by_text(got, ["doc_id", "size", "source_size"]) == sorted(want, key=str)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    # weights 3, 1, 2 for the sources a, b and null, at most twice a source
    total, targets = 1.5 * sum(sizes.values()), {r.source_size: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total) and all(t <= 2 * s for s, t in targets.items())
    for size, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= max(r["size"] for r in got if r.source_size == size)
