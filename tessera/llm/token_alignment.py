"""Align two tokenizers over a corpus: which tokens of one meet which of the other.

Both token sequences of a text cover the same bytes.  Offsets where tokens of
both end cut them into groups; between two neighbouring ends of either kind,
exactly one token of each sequence overlaps, which is a link.  Most groups hold
one token of each with the same bytes.  A table from ids to ids of equal bytes
recognises them, so they are counted in one vector as long as the vocabulary,
and only the other links are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.words import chunks, flat

# How byte-level vocabularies split a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Counts of so many of the most frequent pairs are sent to every task; the others are looked up by a join.
SHARED_PAIRS = 1 << 19
# Texts are tokenized together up to so many bytes; tokens take far more memory than their text.
BYTES = 1 << 18
_TOKENS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, plain array<int>, mixed array<long>"


def _byte_of_letter() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary: itself, or the next letter from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner(NamedTuple):
    """Two tokenizers with the bytes of their tokens."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    same: np.ndarray  # for every id of a, an id of b with the same bytes, or -1
    written: pa.Array  # ids as text: of a before "," and "|", of b before "," and ";"


@lru_cache(maxsize=2)
def load(a_path: str, b_path: str) -> Aligner:
    """Read a byte-level BPE file and a sentencepiece model; a process reads them once."""
    with open(a_path, encoding="utf-8") as file:
        told = json.load(file)
    letters = _byte_of_letter()
    special = {t["id"] for t in told["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in told["model"]["vocab"].items() if i not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
    order = [told["model"]["vocab"]["".join(m)] for m in merges]
    if order != sorted(order):
        raise ValueError(f"{a_path}: ids don't follow the order of merges")
    a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_bytes = [b""] * (max(told["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    ids = {token: i for i, token in reversed(list(enumerate(b_bytes))) if not b.is_control(i) and not b.is_unknown(i)}
    same = np.array([ids.get(token, -1) for token in a_bytes], np.int64)
    written = [f"{i}{mark}" for n, marks in ((len(a_bytes), ",|"), (len(b_bytes), ",;")) for mark in marks for i in range(n)]
    return Aligner(a, b, pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()), same,
                   pa.array(written, pa.large_string()))


def _joined(table: pa.Array, index: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The chosen entries one after the other, and where each starts (one more at the end)."""
    taken = table.take(pa.array(index, pa.int64()))
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64)[taken.offset:taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
    return memoryview(data if data is not None else b"").cast("B"), at


def _edges(counts: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def align(texts: Sequence[bytes], tools: Aligner) -> dict[str, np.ndarray | list]:
    """Tokens, groups and links of each text; all zero and empty where the tokens don't spell the text."""
    decoded = [t.decode("utf-8", "replace") for t in texts]
    a_ids = [tools.a.encode_ordinary(" " + t) if t else [] for t in decoded]
    b_ids = tools.b.encode(decoded, num_threads=1) if decoded else []
    b_ids = [ids if t else [] for ids, t in zip(b_ids, decoded)]
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, sum(map(len, side))) for side in (a_ids, b_ids))
    a_edge, b_edge = _edges([len(x) for x in a_ids]), _edges([len(x) for x in b_ids])
    (a_text, a_at), (b_text, b_at) = _joined(tools.a_bytes, a), _joined(tools.b_bytes, b)
    spelled = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        whole = b" " + text
        spelled[i] = bool(text) and whole == a_text[a_at[a_edge[i]]:a_at[a_edge[i + 1]]] == b_text[b_at[b_edge[i]]:b_at[b_edge[i + 1]]]
    n_a, n_b = np.where(spelled, np.diff(a_edge), 0), np.where(spelled, np.diff(b_edge), 0)
    keep_a, keep_b = np.repeat(spelled, np.diff(a_edge)), np.repeat(spelled, np.diff(b_edge))
    a, b = a[keep_a], b[keep_b]
    a_end, b_end = np.cumsum(np.diff(a_at)[keep_a]), np.cumsum(np.diff(b_at)[keep_b])
    ends = np.zeros((a_end[-1] if len(a_end) else 0) + 1, np.uint8)
    ends[a_end] = 1
    ends[b_end] += 2
    cuts = np.flatnonzero(ends)
    kind = ends[cuts]
    both, ends_a, ends_b = kind == 3, (kind & 1).astype(bool), kind >= 2
    link_a, link_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    group = np.cumsum(both) - both
    a_until, b_until = link_a[both] + 1, link_b[both] + 1
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.isin(np.arange(len(a)), a_until - 1), np.isin(np.arange(len(b)), b_until - 1)
    order[np.arange(len(a)) + np.concatenate([[0], b_until])[group[ends_a]]] = a + last_a * len(tools.a_bytes)
    order[np.arange(len(b)) + a_until[group[ends_b]]] = b + 2 * len(tools.a_bytes) + last_b * len(tools.b_bytes)
    told, told_at = _joined(tools.written, order)
    row = _edges(n_a + n_b)
    digests = [hashlib.sha256(told[told_at[row[i]]:told_at[row[i + 1]] - 1]).hexdigest() if n else "" for i, n in enumerate(n_a)]
    # A group of one link follows a common end and ends in one.
    alone = both & np.concatenate([[True], both[:-1]])[:len(both)]
    plain = alone & (tools.same[a[link_a]] == b[link_b])
    last = np.cumsum(n_a)
    text_end = np.where(last > 0, np.concatenate([[0], a_end])[last], 0)
    link_edge = np.concatenate([[0], np.searchsorted(cuts, text_end, "right")])
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(_edges(both)[link_edge]), "n_links": np.diff(link_edge), "groups_sha256": digests,
            "plain": (a[link_a[plain]], _edges(plain)[link_edge]),
            "mixed": ((a[link_a] << 32 | b[link_b])[~plain], _edges(~plain)[link_edge])}


def _lists(values: tuple[np.ndarray, np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(values[1], pa.int32()), pa.array(values[0], kind))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, since each link takes many bytes while it is weighed."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and how many each row has."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links under both tokenizers, and how usual its links are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``a_path``
    is a byte-level BPE file and ``b_path`` a sentencepiece model, by default
    those in the folder that TOKENIZER_DIR names; every executor reads them from
    there.  Both tokenize a blank and the text, special tokens being plain text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  A pair's count is its number of links in all documents;
    ``count_sum`` adds it over the document's links, and ``n_best`` counts links
    that no other token of the first tokenizer beats for that token of the
    second.  NULL and empty texts, and those that a tokenizer can't spell, give
    zeros and an empty digest.  Repeated rows each count and are each returned.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = a_path or f"{folder}/byte_bpe_50k.json", b_path or f"{folder}/piece_bpe_32k.model"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = load(a_path, b_path)
        for batch in batches:
            raw, at = flat(batch.column("text"))
            for i, j in chunks(at, BYTES):
                found = align([raw[at[k]:at[k + 1]].tobytes() for k in range(i, j)], tools)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                     pa.array(found["groups_sha256"], pa.string()), _lists(found["plain"], pa.int32()), _lists(found["mixed"], pa.int64())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "plain", "mixed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = load(a_path, b_path).same
        whole = np.zeros(len(same), np.int64)
        for batch in _slices(batches):
            whole += np.bincount(_numbers(batch.column("plain"))[0], minlength=len(same))
            pairs, n = np.unique(_numbers(batch.column("mixed"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])
        seen = np.flatnonzero(whole)
        yield pa.RecordBatch.from_arrays([pa.array(seen << 32 | same[seen]), pa.array(whole[seen])], ["pair", "n"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = stored(given.mapInArrow(tokenize, _TOKENS).withColumn("row", F.monotonically_increasing_id()), "tokens")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    pairs = stored(tokens.select("plain", "mixed").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    # As many entries as the second vocabulary has tokens.
    highest = pairs.groupBy(second.alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(int(np.max(highest["b"].to_numpy(), initial=0)) + 1, np.int64)
    best[highest["b"].to_numpy()] = highest["n"].to_numpy()
    # Pairs by order of magnitude, at most a few hundred levels: the highest ones that fit are shared.
    magnitude = F.floor(F.log2("n") * 4)
    levels = sorted(pairs.groupBy(magnitude.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([r["count"] for r in levels])
    least = min((r["level"] for r, n in zip(levels, held) if n <= SHARED_PAIRS), default=1 << 20)
    frequent = pairs.filter(magnitude >= least).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((frequent["pair"].to_numpy()[order], frequent["n"].to_numpy()[order], best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        known, counts = np.append(known, -1), np.append(counts, 0)
        same = load(a_path, b_path).same
        for batch in _slices(batches):
            a, n_plain = _numbers(batch.column("plain"))
            mixed, n_mixed = _numbers(batch.column("mixed"))
            a = a.astype(np.int64)
            links, row = np.concatenate([a << 32 | same[a], mixed]), np.concatenate([np.repeat(np.arange(len(n)), n) for n in (n_plain, n_mixed)])
            place = np.searchsorted(known[:-1], links)
            found = known[place] == links
            n = np.where(found, counts[place], 0)
            sums, wins = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, row, n)
            np.add.at(wins, row[found & (n == best[links & (2**32 - 1)])], 1)
            open_row = row[~found]
            by_row = np.argsort(open_row, kind="stable")
            rest = _lists((links[~found][by_row], _edges(np.bincount(open_row, minlength=batch.num_rows))), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(wins), pa.array(sums), rest],
                                             [*kept, "wins", "sums", "rest"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    weighed = stored(tokens.mapInArrow(weigh, "row long, " + _TOKENS.split(", plain")[0] + ", wins long, sums long, rest array<long>"), "token-counts")
    tops = docs.sparkSession.createDataFrame(highest.rename_columns(["b", "top"]))
    rare = (weighed.select("row", F.explode("rest").alias("pair")).join(pairs.filter(magnitude < least), "pair")
            .join(tops, second == F.col("b")).groupBy("row")
            .agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("top")).alias("more_wins")))
    return weighed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("wins") + F.coalesce("more_wins", F.lit(0))).alias("n_best"),
        (F.col("sums") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
