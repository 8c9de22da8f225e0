"""Conversation repair, vector search and token alignment against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import token_alignment, vector_search
from tessera.llm.conversation_repair import repair


def fault_of(role, text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]", text)
    if not words:
        return "blank"
    return "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"


def cheapest_repair(turns):
    """Follow every way to repair a conversation, keeping the best for each role that it may end in."""
    best, seen, faults = {"": (0, "", ())}, set(), []

    def inserted(ways):
        out = dict(ways)
        for _ in range(2):
            for last, (cost, audit, lines) in list(out.items()):
                role = "assistant" if last == "u" else "user"
                out[role[0]] = min(out.get(role[0], (10**9,)), (cost + 5, audit + "I", (*lines, f"{role}:")))
        return out

    for role, text in turns:
        faults.append(fault_of(role, text, seen))
        seen.add((role, text))
        ways = defaultdict(list)
        for last, (cost, audit, lines) in inserted(best).items():
            ways[last].append((cost + 2, audit + "D", lines))
            if faults[-1] in ("blank", "duplicate"):
                continue
            extra, wanted = 5 * (faults[-1] == "truncated"), "assistant" if last == "u" else "user"
            ways[wanted[0]].append((cost + extra + 1, audit + "R", (*lines, f"{wanted}:{text}")))
            if role[:1] == wanted[0] or (last == "" and role[:1] == "s"):
                ways[role[:1]].append((cost + extra, audit + "K", (*lines, f"{role}:{text}")))
        best = {last: min(found) for last, found in ways.items()}
    cost, audit, lines = min(way for last, way in inserted(best).items() if last in ("", "a"))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, "\n".join(lines)


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", None, "tool", "", "admin"], ["a.", "b", "c!", " ", "", None, "d?  ", "e f", "g.\n", "é."]
    rows = [(i % 40 if i < 700 else 99, rng.choice([None, *range(60)]), rng.choice(roles), rng.choice(texts), i) for i in range(1500)]
    found = {r.conv_id: r for r in repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")).collect()}
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert len(found) == len(talks)
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        faults, cost, audit, repaired = cheapest_repair([t[2:] for t in turns])
        numbers = {t[1] for t in turns if t[0]}
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        r = found[conv]
        assert (r.gaps, r.illegal) == (max(numbers) - min(numbers) + 1 - len(numbers), illegal)
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, r.repaired) == (faults, cost, audit, repaired)


def test_a_sound_conversation_stays_and_no_turns_give_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello.")]
    r = repair(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r.gaps, r.cost, r.audit, r.repaired) == (2, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert repair(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_search_finds_the_highest_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "TILE", 64)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * spread).tolist() for i in range(500)]
    vectors += [vectors[0]] * 150 + [[], [1.0, -2.0], None, [float("nan")] * 8, [None, 1.0], [float("inf")], [0.0] * 8, [1e12, -1e12]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("cell", F.lit("clash"))
    found = sorted(tuple(r) for r in vector_search.top_products(df, F.col("vec_id") % 7 == 0).collect())
    usable = {i: [int(np.floor(256 * c)) for c in v] for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    expected = []
    for i in (i for i in usable if i % 7 == 0):
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(usable[i], v)))), j) for j, v in usable.items() if j != i)
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert found == expected


def test_search_among_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema)
    assert [tuple(r) for r in vector_search.top_products(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 131072), (0, 2, 2, -65536)]
    assert vector_search.top_products(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def token_bytes(a, b):
    letters = token_alignment._byte_of_letter()
    return (lambda i: bytes(letters[c] for c in a.id_to_token(i)),
            lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())


def aligned(texts, a, b):
    """Groups and links of each text, found token by token."""
    a_bytes, b_bytes = token_bytes(a, b)
    out = []
    for text in texts:
        sides = [(a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)] if text else []
        spans = []
        for ids, spell in sides:
            ends = np.cumsum([len(spell(i)) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        if not text or any(b"".join(spell(i) for i in ids) != (" " + text).encode() for ids, spell in sides):
            out.append(([], [], [], []))
            continue
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [([], []) for _ in common]
        for side in (0, 1):
            for _, end, i in spans[side]:
                groups[bisect.bisect_left(common, end)][side].append(i)
        links = [(i, j) for s, e, i in spans[0] for t, u, j in spans[1] if s < u and t < e]
        out.append((spans[0], spans[1], groups, links))
    return out


@pytest.mark.parametrize("shared", [1 << 19, 8])
def test_alignment_matches_a_search_token_by_token(spark, monkeypatch, shared):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    words = ["the", "hours", "naïve", "日本語", "🙂", "  ", "\n\n", "don't", "1234", "<|endoftext|>", "</s>", "unhappiness", "été", "\t", "..."]
    texts = [None, "", " ", "▁a b", "\x00", "a" * 3000, " " * 3000, "same text", "same text"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    expected = aligned(texts, a, b)
    counts = Counter(link for *_, links in expected for link in links)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs).collect()}
    for i, (left, right, groups, links) in enumerate(expected):
        told = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert found[i] == (len(left), len(right), len(groups), len(links), sum(counts[k] == highest[k[1]] for k in links),
                            sum(counts[k] for k in links), hashlib.sha256(told.encode()).hexdigest() if left else "")
    assert token_alignment.align_tokenizers(docs.limit(0)).count() == 0
