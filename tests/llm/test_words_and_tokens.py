"""Spelling variants, importance resampling and token files against plain Python."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import importance, queries, spelling, token_files

SCHEMA = "doc_id bigint, text string, n bigint, rank string, word string, part int"
RUN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def _texts():
    """Invented texts: random words with typing errors, odd characters, and one very long text."""
    draw = random.Random(5)
    letters = "abcdeÉéß÷s"
    known = ["".join(draw.choices(letters, k=draw.randint(5, 11))) for _ in range(120)]
    texts = []
    for _ in range(150):
        words = draw.choices(known, weights=[1 / (i + 1) for i in range(len(known))], k=draw.randint(0, 60))
        for i, word in enumerate(words):
            if draw.random() < 0.2:
                at = draw.randrange(len(word))
                words[i] = word[:at] + draw.choice(["", "x", word[at] * 2]) + word[at + 1 :]
        texts.append(draw.choice([" ", ", ", "\n", " "]).join(words))
    odd = [None, "", " \n", "It's THE 'save', don't 42 école \x1cx y İI ﬁn 中文字 😀😀", "<|endoftext|> a<|endoftext|>b", "long " * 30_000]
    return texts + odd


@pytest.fixture(scope="module")
def rows():
    numbered = [(i, text, 1, "r", "w", 2) for i, text in enumerate(_texts())]
    return [*numbered, numbered[3], (3, "another text with id three", 1, None, None, None), (None, "a text without an id", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("symbols", [2, 6])
def test_spelling_groups_equal_brute_force(docs, rows, symbols):
    counts = Counter(run.translate(LOWER) for row in rows for run in re.findall(r"[A-Za-zÀ-ÿ]+", row[1] or "") if len(run) >= 7)
    n = {word: count for word, count in counts.items() if count >= 2}
    near = {word: [other for other in n if _one_edit(word, other)] for word in n}
    best = {word: min(others, key=lambda w: (-n[w], w)) for word, others in near.items() if others}
    form = {word: best[word] if word in best and n[best[word]] >= 10 * n[word] else None for word in n}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}
    found = spelling.group_spellings(spelling.letter_runs(docs), symbols=symbols).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(form.values())


def test_forms_lead_on_to_the_root(spark):
    words = [("abcdefg",)] * 400 + [("abcdefgh",)] * 40 + [("abcdefghi",)] * 4 + [("tiedone",)] * 2 + [("tiedona",), ("tiedonb",), (None,), ("short",)] * 20
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling.group_spellings(spark.createDataFrame(words, "word string")).collect()}
    assert found["abcdefghi"] == ("abcdefgh", "abcdefg", 1)
    assert found["tiedone"] == ("tiedona", "tiedona", 2)
    assert found["tiedona"] == (None, "tiedona", 2)
    assert None not in found and "short" not in found


def _features(text):
    words = RUN.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_resampling_equals_plain_python(docs, rows, spark):
    target = [(row[1],) for row in rows[:40]] + [(None,)]
    measured = [(row[0], *_features(row[1])) for row in rows]
    in_docs, in_target = (sum((f for _, f in map(_features, texts)), Counter()) for texts in ([r[1] for r in rows], [t for t, in target]))
    all_docs, all_target = in_docs.total() + 10_000, in_target.total() + 10_000
    gain = [math.floor(1000 * math.log((in_target[b] + 1) * all_docs / ((in_docs[b] + 1) * all_target))) for b in range(10_000)]

    def scored(doc, n_words, features):
        weight = sum(gain[b] * k for b, k in features.items())
        h = int(sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        return doc, n_words, features.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    expected = [scored(*m) for m in measured]
    eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = eligible[: 5 * len(eligible) // 100]
    found = importance.resample(docs, spark.createDataFrame(target, "text string")).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    assert [tuple(r)[:5] for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in found if r.rank) == list(range(1, len(drawn) + 1))


def test_runs_across_pieces_of_a_long_text_are_kept(monkeypatch):
    texts = [b"One two three four", None, b"", "five śix é".encode(), b"seven"]
    whole = list(importance.word_runs(texts))
    monkeypatch.setattr(importance, "_CHUNK", 3)
    pieces = list(importance.word_runs(texts))
    assert len(whole) == 1 and len(pieces) > 3
    for k in range(3):
        assert np.array_equal(np.sort(whole[0][k]), np.sort(np.concatenate([p[k] for p in pieces])))


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.mark.parametrize("separate_words", [False, True])
def test_token_files_hold_what_the_tokenizer_gives(docs, rows, spark, definition, tmp_path, separate_words):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, definition, 2, separate_words)
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter((row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2) for row in rows)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, *r.ids) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((row[0] for row in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert all(r.n_tokens == len(r.ids) for r in found)
    sums = token_files.with_checksum(token_files.read_token_files(spark, path)).collect()
    assert Counter((r.start, r.ids_crc32) for r in sums) == Counter((r.start, zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids))) for r in found)


def test_marks_behind_a_known_word_need_no_tokenizer(definition, monkeypatch):
    encoder, tokenizer = token_files.TextEncoder(definition, True), Tokenizer.from_str(definition)
    ends = ["", ".", "...", "***", "?!", "&&&#"]
    encoder([" ".join(["known", "Known", "a1", *ends]).encode()])
    texts = [f"{word}{end}" for word in ("known", "Known", "a1") for end in ends]
    expected = [struct.pack(f"<{len(ids)}I", *ids) for ids in (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)]
    monkeypatch.setattr(encoder, "_ids", lambda text: pytest.fail(f"encoded again: {text}"))
    assert encoder([text.encode() for text in texts]) == expected
    assert encoder([" ".join(texts).encode()]) == [b"".join(expected)]


def test_one_document_is_read_from_the_token_files(docs, spark, definition, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, definition, 2, True)
    whole = {r.start: r for r in token_files.read_token_files(spark, path).collect()}
    single = token_files.read_token_files(spark, path).filter("doc_id = 77")
    assert "EqualTo(doc_id,77)" in single._jdf.queryExecution().toString()
    assert [whole[r.start] for r in single.collect()] == single.collect() != []


def test_empty_tables_give_empty_results(docs, empty, spark, definition, tmp_path):
    assert spelling.group_spellings(spelling.letter_runs(empty)).count() == 0
    assert importance.resample(empty, docs).count() == 0
    assert importance.resample(docs, empty).count() == docs.count()
    token_files.write_token_files(empty, str(tmp_path / "tokens"), definition, 2, True)
    assert token_files.with_checksum(token_files.read_token_files(spark, str(tmp_path / "tokens"))).count() == 0


def test_queries_over_a_folder_cover_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    drawn = queries.benchmark_like_documents(spark, folder).collect()
    assert {r.doc_id for r in drawn} == set(ids)
    eligible = sum(_features(text)[0] >= 20 for text in ids.values())
    assert sum(r.rank is not None for r in drawn) == 5 * eligible // 100
    tokens = sorted(queries.token_id_files(spark, folder).collect())
    assert [r.doc_id for r in tokens] == sorted(ids)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(tokens, tokens[1:]))
