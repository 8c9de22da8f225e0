"""Text operators against brute force on small tables.  All texts, secrets and dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, decontamination, embeddings, language_model, line_dedup, mixing, secrets, shingle_join, tables, toxicity, url_model
from tessera.llm.components import components
from tessera.llm.tables import may_be_in, stored
from tessera.llm.words import word_count

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def connected(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


def test_words_are_counted_like_the_pattern(spark):
    texts = ["", None, " a  b\tc\n", "é\x0bx\x1cy", "z" * 70_000, "end "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", word_count("text").alias("n")).collect()
    assert {r.i: r.n for r in rows} == {i: len(SPACE.findall(t or "")) for i, t in enumerate(texts)}


def test_components_of_a_path_a_star_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)), [200, 201]]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_shingle_join_loses_no_link(spark, n, percent):
    rng = random.Random(n)
    texts = ["", None, " \n", "one two", "ONE  two", "one"]
    for _ in range(25):
        words = made_up_words(rng, rng.randint(n, 160))
        for _ in range(rng.randint(2, 7)):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other"])
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = SPACE.findall((t or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = connected(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("set", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, n, percent).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}
    assert len(links) > 30


def test_shingle_join_loses_no_link_in_divided_clusters(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LEAF_SETS", 3)
    test_shingle_join_loses_no_link(spark, 4, 85)


def test_a_rare_phrase_in_common_does_not_gather_unlike_texts(spark, monkeypatch):
    rng = random.Random(1)
    frequent = made_up_words(rng, 40)
    texts = [" ".join([*rng.choices(frequent, k=110), *[f"{x}{k}" for k in (i, i + 1) for x in "pqrs"]]) for i in range(30)]
    texts += [f"{texts[0]} end", f"{texts[0]} other end"]
    compared, linked = [], shingle_join._linked

    def counted(docs, distinct, clusters, *rest):
        compared.append(clusters.count())
        return linked(docs, distinct, clusters, *rest)

    monkeypatch.setattr(shingle_join, "LEAF_SETS", 8)
    monkeypatch.setattr(shingle_join, "_linked", counted)
    found = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 0 if i >= 30 else i for i in range(32)}
    assert compared == [3]


def test_vectors_match_exact_cosines(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0, 0.1, 0.14, 0.2)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, i % 2 if i % 7 else None) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array(vectors)
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    links = [(i, j) for i in range(len(x)) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2] and cosine[i, j] >= 0.98]
    root, n = connected(range(len(rows)), links), Counter(k for link in links for k in link)
    assert found == {i: (n[i], root[i], root[i] == i) for i in range(len(rows))}
    assert links


def test_edit_distance_and_segments(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(600):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            b.insert(rng.randint(0, len(b)), rng.choice("abé")) if rng.random() < 0.5 or not b else b.pop(rng.randrange(len(b)))
        pairs.append((a, "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    near = F.levenshtein("a", "b") <= line_dedup.EDITS
    assert df.filter(~line_dedup.within_edits(F.col("a"), F.col("b")).eqNullSafe(near)).count() == 0
    own, _ = line_dedup.segment_keys(F.col("a"), F.length("a"))
    _, probes = line_dedup.segment_keys(F.col("b"), F.length("b"))
    assert df.filter(near & (F.length("a") <= F.length("b")) & (F.length("a") > 5)).filter(~F.arrays_overlap(own, probes)).count() == 0


def test_repeated_lines_go_and_the_rest_stays(spark):
    line = "this made up line is long enough to count as content"
    docs = [(1, f"first\n{line}\nshort"), (2, f"  {line}\nother words"), (3, line.replace("made", "maid")), (4, None), (5, ""), (6, "short\nshort")]
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: (docs[0][1], 0), 2: ("other words", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("short\nshort", 0)}


def test_texts_without_an_id_are_judged_one_by_one(spark):
    line = "this made up line is long enough to count as content"
    docs = [(None, f"first text\n{line}"), (None, f"{line}\nquite another made up line that stands only here"), (7, line), (7, line)]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(line in r.text for r in rows) == 1 and sum(r.n_dropped for r in rows) == 3
    assert any("stands only here" in r.text for r in rows) and any("first text" in r.text for r in rows)


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_changed_words_go(spark):
    rng = random.Random(9)
    lines = []
    for size in [8, 9, 12, 15, 16, 17, 31, 32, 33, 60, 64, 66, 100, 127, 130, 250, 258, 300] * 2:
        base = [f"word{rng.randrange(10**6)}" for _ in range(size)]
        lines.append(base)
        for edits in {1, 2, size // 16, size // 16 + 1, size // 10}:
            near = list(base)
            for _ in range(edits):
                at, kind = rng.randrange(len(near)), rng.randrange(3)
                near[at:at + (kind > 0)] = [f"changed{rng.randrange(10**6)}"] * (kind < 2)
            lines.append(near)
    expected = set()
    for i, line in enumerate(lines):
        for other in lines[max(0, i - 6):i]:
            shorter = min(len(line), len(other))
            if shorter >= 8 and word_edits(line, other) <= max(1, 2 ** (shorter.bit_length() - 1) // 16):
                expected.add(i)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).filter("n_dropped > 0").collect()} == expected
    assert 60 < len(expected) < len(lines) - 40


def test_lines_like_no_other_are_stored_only_with_their_text(spark, monkeypatch):
    rng, tables, store = random.Random(4), [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, name: tables.append(store(df, name)) or tables[-1])
    docs = [(i, " ".join(f"word{rng.randrange(10**9)}" for _ in range(5 + i))) for i in range(90)]
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == {0}
    assert [t.count() for t in tables if t.count()] == [90]


def test_texts_of_files_are_not_written_again(spark, monkeypatch):
    rng, written, store = random.Random(6), [], line_dedup.stored
    texts = [" ".join(f"word{rng.randrange(10**9)}" for _ in range(9)) for _ in range(40)]
    # Ids repeat or are missing, and each text ends with a line that all have.
    docs = store(spark.createDataFrame([(i % 5 or None, f"{text}\nthe same made up last line of all") for i, text in enumerate(texts)],
                                       "doc_id long, text string").repartition(3), "texts")
    monkeypatch.setattr(line_dedup, "stored", lambda df, name: written.append(df.columns) or store(df, name))
    found = line_dedup.drop_repeated_lines(docs, row=tables.file_row(docs)).collect()
    assert sorted(r.text.split("\n")[0] for r in found) == sorted(texts)
    assert sum(r.n_dropped for r in found) == 39 and not any("text" in columns for columns in written)


def test_only_rows_that_may_have_a_partner_pass_the_map(spark):
    ids = stored(spark.range(0, 3000, 3), "ids")
    values = spark.range(3000).select(F.col("id").cast("int").alias("n")).unionAll(spark.createDataFrame([(None,)], "n int"))
    passed = {r.n for r in values.filter(may_be_in(F.col("n"), ids)).collect()}
    assert passed >= set(range(0, 3000, 3)) and len(passed) < 1010 and None not in passed
    assert values.filter(~may_be_in(F.col("n"), ids)).count() == 3001 - len(passed)


def test_texts_without_repeated_lines_are_not_moved(spark):
    docs = [(i, f"made up line number {i} of a text that has no other like it {i * 7919}") for i in range(3)] + [(9, "short"), (10, None)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.doc_id, r.text) for r in found.filter("doc_id > 8").collect()} == set(docs[3:])


def test_secrets_match_the_patterns_and_are_scanned_once(spark, scratch):
    texts = ["é api_key = 'abcdef123' token: abc secret=Zyxwvu1", "AKIA" + "A1B2C3D4" * 2 + " AKIA12", "id " + "0f" * 14 + " 😀 " + "ab" * 12,
             None, "", "secret: token: abcdefgh", "password:x PASSWORD : \"longer-one\""]
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
              lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    expected = {i: sorted((m.start(), k, m.end(), kind) for k, (kind, p, fits) in enumerate(rules) for m in p.finditer(t or "") if fits(m))
                for i, t in enumerate(texts)}
    files = spark.createDataFrame(list(enumerate(texts)) + [(9, texts[0])], "path long, text string")
    ledger = f"{scratch}/ledger"
    found = {r.path: [tuple(s) for s in r.found] for r in secrets.scan_versions(files, ledger).collect()}
    assert found == expected | {9: expected[0]}
    scanned = spark.read.parquet(ledger).count()
    secrets.scan_versions(files, ledger).collect()
    assert spark.read.parquet(ledger).count() == scanned
    assert spark.read.parquet(ledger).filter(F.col("blob") == hashlib.sha256(texts[0].encode()).hexdigest()).count() == len(secrets.RULES)


def test_secrets_without_a_path_are_found(spark, scratch):
    files = spark.createDataFrame([(None, "password=madeup123"), (1, "nothing")], "path long, text string")
    assert {r.path: len(r.found) for r in secrets.scan_versions(files, f"{scratch}/ledger").collect()} == {None: 1, 1: 0}


def test_every_participant_sees_the_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é"), (1, 2, "bob", "Ho"), (1, 3, "ann", None), (2, None, None, "alone")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_part=3).collect()
    assert {(r.conv_id, r.perspective, r.part) for r in rows} == {(1, p, k) for p in ("ann", "bob") for k in (0, 1)} | {(2, None, 0)}
    first = next(r for r in rows if r.perspective == "ann" and r.part == 0)
    assert first.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é<|im_end|>\n<|im_start|>user name=bob\nHo<|im_end|>\n")
    assert [first.text[m.start:m.end] for m in first.mask] == ["Hi é<|im_end|>"]


def test_url_rules(spark):
    rules = [url_model.UrlRule("allow", "org", "/"), url_model.UrlRule("block", "example.org", "/es/")]
    urls = ["http://A.Example.org/es/1?x=/", "https://example.org/en", "http://notorg/es/", "http://org", None, "no scheme", "ftp://x.org#/"]
    rows = url_model.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.org/es/", "org/", None, None, None, None, None]
    assert [(r.host, r.path) for r in rows] == [("a.example.org", "/es/1"), ("example.org", "/en"), ("notorg", "/es/"), ("org", ""), ("", ""), ("", ""), ("x.org", "")]
    assert {r.verdict for r in rows} <= {"allow", "block"} and rows[0].verdict == "block"


def test_url_contexts_are_counted_exactly(spark):
    rng = random.Random(10)
    rows = [("".join(rng.choices("abcdefghijklmnop/.", k=30)), i % 2) for i in range(4000)]
    examples = spark.createDataFrame(rows, "url string, accepted int")
    model = url_model.train(examples)
    seen = Counter()
    for r in examples.filter(F.pmod(F.xxhash64("url"), F.lit(5)) > 0).collect():
        padded = "\0" * url_model.ORDER + r.url
        for at in range(url_model.ORDER, len(padded)):
            for k in range(url_model.ORDER + 1):
                seen[r.accepted, padded[at - k:at], padded[at]] += 1
                seen[r.accepted, padded[at - k:at]] += 1
    for url, _ in rows[:20]:
        padded, logs = "\0" * url_model.ORDER + url, [0.0, 0.0]
        for kind in (0, 1):
            for at in range(url_model.ORDER, len(padded)):
                p = 1 / 256
                for k in range(url_model.ORDER + 1):
                    before = padded[at - k:at]
                    p = (seen[kind, before, padded[at]] + url_model.STRENGTH * p) / (seen[kind, before] + url_model.STRENGTH)
                logs[kind] += np.log(p)
        assert model.difference(pa.array([url]))[0] == pytest.approx((logs[1] - logs[0]) / len(url))


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60)) for i in range(900)] + [(900, "tiny", 3)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, source string, size long")).collect()
    assert len(rows) == len(docs)
    for source in {d[1] for d in docs}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own) and own[0].target <= 2 * own[0].source_size
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(d[2] for d in docs))


def test_mix_moves_few_texts(spark, monkeypatch):
    rng, store, moved = random.Random(3), tables.stored, []
    ids = [*range(500), *[500] * 9, *[None] * 9]
    docs = spark.createDataFrame([(i, rng.choice(["a", "b", None]), " ".join(made_up_words(rng, rng.randint(0, 30)))) for i in ids],
                                 "doc_id long, source string, text string")

    def watched(df, name):
        table = store(df, name)
        moved.append(table.count() if "row" in df.columns else 0)
        return table

    monkeypatch.setattr(tables, "stored", watched)
    key = "doc_id", "source", word_count("text").alias("size")
    mixed = Counter(tuple(r) for r in mixing.mixed_documents(docs, word_count("text")).select(*key).collect())
    assert sum(moved) <= 50
    expected = Counter()
    for r in mixing.mix_sources(docs.select(*key)).collect():
        expected[r.doc_id, r.source, r.size] += r.copies
    assert mixed == +expected


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    items = [(i, " ".join(made_up_words(rng, rng.randint(30, 60)))) for i in range(20)]
    docs = []
    for i, text in items:
        near = text.split()
        near[0] = "changed"
        docs += [(3 * i, f"{' '.join(made_up_words(rng, 50))}\n{text} {' '.join(made_up_words(rng, 9))}"),
                 (3 * i + 1, f"x {' '.join(near)} y"), (3 * i + 2, " ".join(made_up_words(rng, 80)))]
    docs += [(100, None), (101, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + [(99, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3 * i + k, i) for i, _ in items for k in (0, 1)}


def test_toxic_words_are_learned(spark):
    rng = random.Random(5)
    common = made_up_words(rng, 200)

    def text(toxic: bool) -> str:
        return " ".join(rng.choices(common, k=60) + rng.choices(["blarg", "snood", "gronk"], k=4 * toxic))

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    fresh = [(i, text(i % 5 == 0)) for i in range(200)] + [(201, None), (202, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(200)) >= 196 and scores[201] < 0.5 and scores[202] < 0.5


def test_language_model_beats_the_unigram(spark):
    rng = random.Random(6)
    tongues = [made_up_words(rng, 40), [w.upper() + "z" for w in made_up_words(rng, 40)]]
    docs = [(i, " ".join(rng.choices(tongues[i % 2], k=40)), i % 10 > 0) for i in range(1500)] + [(2000, None, False), (2001, "unseen here", False)]
    rows = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string, learned boolean")).collect()}
    counts = Counter(w for _, t, learned in docs if learned for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for i, t, _ in docs[::97] + docs[-2:]:
        tokens = [*(t or "").lower().split(), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens))
    held = [r for r in rows.values() if r.doc_id < 1500 and r.doc_id % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_do_not_depend_on_the_words_held(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(6000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=50)), i % 10 > 0) for i in range(400)] + [(400, "unseen here", False)]
    table = spark.createDataFrame(docs, "doc_id long, text string, learned boolean").coalesce(1)
    few, all_ = [{r.doc_id: r.score for r in language_model.score_documents(table, held=held).collect()} for held in (2500, 10_000)]
    assert few == pytest.approx(all_, abs=1e-3)


def test_the_last_tokens_are_learned_from():
    rng = np.random.default_rng(11)
    start = language_model.Weights.initial(np.full(45 ** 2 + 1, 1 / (45 ** 2 + 1)))
    tokens = rng.integers(2, 9, 3 * 64 + 2)
    other = np.concatenate([tokens[:-2], [700, 701]])
    one, two = (language_model.train_on(start, t) for t in (tokens, other))
    assert two.class_bias[700 // 45 + 1] > one.class_bias[700 // 45 + 1]


def test_only_the_inputs_of_words_in_a_window_change():
    start = language_model.Weights.initial(np.full(45 ** 2 + 1, 1 / (45 ** 2 + 1)))
    tokens = np.tile(np.arange(2, 9), 300)
    changed = np.flatnonzero((language_model.train_on(start, tokens).inputs != start.inputs).any(axis=1))
    assert changed.tolist() == list(range(1, 9))


def test_few_texts_in_many_partitions_pass_on_one_set_of_weights(spark, monkeypatch):
    tasks = []
    texts = spark.range(400).selectExpr("concat('made up text ', id) AS text").repartition(20)
    coalesce = type(texts).coalesce
    monkeypatch.setattr(type(texts), "coalesce", lambda df, n: tasks.append(n) or coalesce(df, n))
    counts = spark.range(50).select(F.col("id").alias("word"), F.lit(2).cast("long").alias("n"))
    language_model.train(texts, counts)
    assert tasks == [1, 1]


def test_the_recurrent_model_knows_more_words_of_a_larger_vocabulary(spark):
    known = []
    for size in (1000, 200_000):
        counts = spark.range(size).select(F.col("id").alias("word"), F.lit(2).cast("long").alias("n"))
        model = language_model.train(spark.createDataFrame([("made up text",)], "text string"), counts)
        known.append(int((model.tokens > 0).sum()))
    assert known[0] == 1001 and known[1] > 5000
