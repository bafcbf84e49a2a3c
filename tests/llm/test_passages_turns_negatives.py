"""Passage removal, turn repair and hard negatives against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from railgrid.llm import hard_negatives, passages, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts that share passages of 12 to 40 words, with copies, blanks, nulls and one long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["é", "中文", "a|b", "||"]
    shared = [rng.choices(words, k=n) for n in (12, 13, 14, 25, 40)]
    texts = []
    for _ in range(60):
        text = rng.choices(words, k=rng.randint(0, 30))
        for part in rng.sample(shared, rng.randint(0, 3)):
            cut = rng.randint(0, 3)
            text += part[cut:] + rng.choices(words, k=rng.randint(0, 5))
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    return [*texts, texts[3], texts[3] + "\n", "", " \n", None, "x y " * 9000, " ".join(shared[4])]


def words_left(texts: dict[int, list[str]], size: int) -> dict[int, list[str]]:
    first: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        words = texts[doc_id]
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc_id)
    left = {}
    for doc_id, words in texts.items():
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc_id for j in range(i, i + size)}
        left[doc_id] = [w for j, w in enumerate(words) if j not in gone]
    return left


@pytest.mark.parametrize("limits", [(1 << 24, 1 << 22), (1 << 12, 1 << 11)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(passages, "BLOCK_BYTES", limits[0])
    monkeypatch.setattr(passages, "SCAN_BYTES", limits[1])
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, factors string, n_words int")
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs.repartition(5)).collect()}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    left = words_left(words, passages.WINDOW_WORDS)
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row.text == " ".join(left[doc_id])
        assert (row.n_words, row.n_removed) == (len(words[doc_id]), len(words[doc_id]) - len(left[doc_id]))
        for f in row.factors:
            assert f.source_id < doc_id and f.length >= passages.WINDOW_WORDS
            passage = " ".join(words[doc_id][f.start : f.start + f.length])
            assert f" {passage} " in f" {' '.join(words[f.source_id])} " or f.length > passages.WINDOW_WORDS


def test_repeated_passages_of_odd_rows(spark):
    """Rows without an id stay whole, and rows that share one don't repeat each other."""
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (7, None)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (5, 0), (5, 0), (7, 0), (7, 20)]
    assert passages.remove_repeated_passages(docs.limit(0)).collect() == []


def cheapest(letters: str) -> tuple[int, str]:
    """The cheapest edits of a conversation, by trying all of them from its end."""
    costs = {}
    turn = {0: 2, 1: 2, 2: 3, 3: 2}
    for i in range(len(letters), -1, -1):
        for inserted in (3, 2, 1, 0):
            for state in range(4):
                options = [(0, "")] if i == len(letters) and state in (0, 3) else []
                if inserted < 3:
                    cost, edits = costs[i, turn[state], inserted + 1]
                    options.append((cost + 5, "I" + edits))
                if i < len(letters):
                    role, fault = divmod(ord(letters[i]) - ord("a"), 3)
                    steps = [(2, "D", state)]
                    if fault < 2:
                        steps.append((1 + 5 * fault, "R", turn[state]))
                        kept = {0: 1 if state == 0 else None, 1: 2 if state != 2 else None, 2: 3 if state == 2 else None, 3: None}[role]
                        steps += [(5 * fault, "K", kept)] if kept else []
                    options += [(cost + costs[i + 1, to, 0][0], edit + costs[i + 1, to, 0][1]) for cost, edit, to in steps]
                costs[i, state, inserted] = min(options) if options else (10**9, "")
    return costs[0, 0, 0]


def test_repairs_are_the_cheapest_and_first_by_letter():
    rng = random.Random(3)
    tables = turn_repair.RepairTables()
    for n in range(2000):
        letters = "".join(rng.choices("abcdefghijkl" if n % 2 else "adgj", k=rng.randint(0, 11)))
        assert tables.repair(letters)[0] == cheapest(letters)[1]
    assert set(tables.repair("dg" * 50_000)[0]) == {"K"}


def digest(lines: list[str]) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_report(spark):
    """Made-up turns: a sound conversation, faults of every kind, null values, and only blank turns."""
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 1, "user", " \n"), (2, 1, "user", "One?"), (2, 5, "tool", "Two."), (2, 6, "assistant", "cut"),
        (3, None, None, None), (3, 2, "user", ""),
        (None, 4, "user", "Why?"), (None, None, "assistant", "So."),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest(["system:Be brief.", "user:Hi!", "assistant:Hello."])),
        2: (3, 1, 1, 1, 4, 7, "KDDRD", digest(["user:One?", "assistant:Two."])),
        3: (0, 2, 0, 0, 1, 4, "DD", digest([])),
        None: (0, 0, 0, 0, 0, 2, "RR", digest(["user:So.", "assistant:Why?"])),
    }
    assert turn_repair.repair_report(table.limit(0)).collect() == []


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (17, 33, 65), (40, 64, 100), (64, 7, 64)]:
        a, b = rng.integers(-(1 << 20), 1 << 20, (m, k)), rng.integers(-(1 << 20), 1 << 20, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    """Small blocks, so that lists merge; with equal vectors, missing values and a shorter vector."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 8)
    rng = np.random.default_rng(2)
    vectors = [(i, int(rng.integers(3)), (rng.normal(size=20) * 0.3 + 0.2).tolist()) for i in range(150)]
    vectors += [(150 + i, i % 3, vectors[0][2]) for i in range(20)] + [(200, 1, vectors[0][2][:7])]
    odd = [(None, 1, [0.1] * 20), (300, None, [0.1] * 20), (400, 1, None), (500, 1, [float("nan")] * 20), (600, 2, [None] * 20), (700, 1, [])]
    table = spark.createDataFrame([(*v, "clash") for v in vectors + odd], "vec_id long, label int, embedding array<float>, rank string")
    found = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, table.vec_id % 10 == 0).collect())

    scaled = {i: np.floor(np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v))) * 256).astype(int) for i, _, v in vectors}
    expected = []
    for anchor, own, _ in vectors:
        if anchor % 10 == 0:
            scores = [(-int(scaled[anchor] @ scaled[i]), i, label) for i, label, _ in vectors]
            for positive, p, _ in sorted(s for s in scores if s[2] == own and s[1] != anchor)[:5]:
                inside = sorted(s for s in scores if s[2] != own and -30 * positive <= -100 * s[0] <= -90 * positive)[:10]
                expected += [(anchor, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(inside, 1)]
    assert found == sorted(expected) and found
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.vec_id % 10 == 0).collect() == []
