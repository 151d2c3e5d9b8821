"""Text and embedding operators on small rows made up for the tests, against brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pegboard.llm import lattice, line_windows, mixing, near_dedup, packing, passages, quality, syncmers, toxicity, vector_dedup

SCHEMA = "doc_id long, text string, lang string, source string, digest string, removed string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", ".", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Plain texts, exact and near copies, a shared passage, nulls, empty and short texts, repeated rows."""
    texts = ["\n".join(prose(100 * i + k, 25) for k in range(5)) for i in range(20)]
    near = texts[3].split(" ")
    near[40] = "changed"
    texts += [texts[0], texts[0].upper(), " ".join(near), texts[5] + "\n" + prose(77_777, 60), texts[6] + "\n" + prose(77_777, 60),
              None, "", " \n\t", "one", "One", "Ünïcode “quotes”. <|endoftext|>Abc J̌\xa0x", "x\n" * 40]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[2], out[2], (None, texts[7], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups(documents, rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = near_dedup.near_duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert any(r.doc_id is None and r.component_id == 7 and not r.kept for r in found)


def test_repeated_windows_leave_first_occurrence(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc\nd"), (4, "q\nq\nq\nq\nq"), (5, None), (6, "b\nc"), (None, "a\nb\nc")],
                                 "doc_id long, text string")
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_windows.remove_repeated_windows(docs).collect()}
    assert out == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("", 3), 4: ("q", 4), 5: (None, 0), 6: ("b\nc", 0), None: ("", 3)}


def test_window_and_passage_removal_keep_other_columns(documents, rows):
    for done in (line_windows.remove_repeated_windows(documents), passages.remove_repeated_passages(documents)):
        assert done.count() == len(rows)
        assert done.where("digest = 'clash'").count() == len(rows) - 2


def test_passages_round_trip(documents, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    out = {r.doc_id: r for r in passages.remove_repeated_passages(documents).collect() if r.doc_id is not None}
    for i, r in out.items():
        if texts[i] is not None:
            edges = [0, *(x for s in r.removed for x in (s.start, s.stop)), len(texts[i])]
            assert "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2])) == r.text
    assert not out[0].removed and out[20].text.strip() == "" and prose(77_777, 60) in out[23].text and out[24].removed
    assert all(not out[i].removed for i in range(20))


def test_short_lines_go_only_if_repeated(spark):
    """The lines and the amount are made up for the test."""
    above, below = (prose(seed, 14).replace(".", "") for seed in (501, 502))
    docs = spark.createDataFrame([(1, f"{above}\nTotal: 90 EUR\n{below}"), (2, f"{above}\nTotal: 250 EUR\n{below}"),
                                  (3, f"{above}\nTotal: 90 EUR\n{below}"), (4, "Total: 90 EUR\n" * 9)], "doc_id long, text string")
    out = {r.doc_id: (r.text.split("\n"), len(r.removed)) for r in passages.remove_repeated_passages(docs).collect()}
    assert out == {1: ([above, "Total: 90 EUR", below], 0), 2: (["", "Total: 250 EUR", ""], 2), 3: ([""], 1),
                   4: (["Total: 90 EUR"] * 9 + [""], 0)}


def test_mix_reaches_targets_and_repeats_rows(documents, rows):
    out = mixing.mix_sources(documents).collect()
    sizes: dict = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len((r[1] or "").encode().split())
    assert {r.source: r.source_size for r in out} == sizes
    targets = {r.source: r.target for r in out}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in out if r.source == source]
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) * 3
    taken = sum(len((r.text or "").encode().split()) for r in mixing.documents_of_mix(documents).collect())
    assert taken == sum(r.taken for r in out)


def test_packing_matches_whole_text_tokenization(documents, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(documents.where("doc_id <> 2"), file, window=256).collect()
    for i, text in ((r[0], r[1]) for r in rows if r[0] not in (None, 2)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 256 for s, n in filled.items() if s != max(filled))


def test_fingerprints_of_edited_texts(documents, rows):
    docs = sorted(((r[0], r[1] or "") for r in rows if r[0] not in (None, 2)))
    out = {r.doc_id: r for r in syncmers.fingerprints_after_edit(documents.where("doc_id <> 2")).collect()}
    for k, (i, text) in enumerate(docs):
        half = len(text) // 2
        edited = text[:len(text) - half] + docs[(k + 1) % len(docs)][1][:half]
        import hashlib
        assert (out[i].n_chars, out[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= out[i].near_edited <= 1 and 0 <= out[i].near_next <= 1
    assert out[0].fingerprint == out[20].fingerprint != out[1].fingerprint


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"w{k}x{n}x{i}" for i in range(n)) for n in range(1, 14) for k in range(8)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = syncmers.with_anchors(rows, "text", "own").select(syncmers.fingerprint("own").alias("f")).collect()
    assert all(r.f for r in out) and len({r.f for r in out}) == len(texts)


def test_anchors_match_by_place(spark):
    """Every window of eight words is compared with the rule; passages count where they stand."""
    a, b, c = (prose(k, 300) for k in (31, 32, 33))
    texts = [f"{a} {b} {c}", f"{a} {b} {c}", f"{c} {b} {a}", f"{a} new words {b} {c}", f"{a} {c}", f"{a} {a} {a}", prose(34, 900)]
    rows = syncmers.with_anchors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "own").persist()
    hashed = spark.createDataFrame([(w,) for w in sorted(set(" ".join(texts).split()))], "w string").select("w", F.xxhash64("w").alias("h"))
    code = {r.w: r.h for r in hashed.collect()}
    pairs = sorted({(x, y) for t in texts for x, y in zip(t.split(), t.split()[1:])})
    hashed = spark.createDataFrame([(x, y, code[x], code[y]) for x, y in pairs], "x string, y string, hx long, hy long").select("x", "y", F.xxhash64("hx", "hy").alias("h"))
    inner = {(r.x, r.y): r.h for r in hashed.collect()}
    for row in rows.collect():
        words = texts[row.doc_id].split()
        runs = [inner[pair] for pair in zip(words, words[1:])]
        places = [i for i in range(len(words) - 7) if min(runs[i:i + 7]) in (runs[i], runs[i + 6])]
        assert [x & 0xFFFFFFFF for x in row.own.anchors] == places and row.own.words == len(words)
    first = rows.where("doc_id = 0").select(F.col("own").alias("first"))
    like = {r.doc_id: r.v for r in rows.crossJoin(first).select("doc_id", syncmers.likeness("own", "first").alias("v")).collect()}
    assert like[0] == like[1] == 1 and like[2] < 0.4 and like[3] > 0.95 and 0.7 < like[4] < 0.85 and like[5] < 0.4 and like[6] == 0


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁a", "▁", "a", "b", "ab", "▁ab"]
    p = dict(zip(pieces, [.2, .1, .3, .1, .2, .1]))
    model = lattice.Lattice(pieces, np.log(list(p.values())))
    total = p["▁ab"] + p["▁a"] * p["b"] + p["▁"] * p["ab"] + p["▁"] * p["a"] * p["b"]
    assert np.exp(model.log_likelihood(["ab"])[0]) == pytest.approx(total)
    counts = dict(zip(pieces, model.expected_counts(["ab"], np.array([2]))))
    assert counts["▁ab"] == pytest.approx(2 * p["▁ab"] / total)


def test_lattice_takes_long_pieces_and_capitals_beyond_ascii():
    lattice_of = lattice.Lattice(["▁", "a", "▁" + "a" * 14], np.log([.3, .2, .5]))
    assert np.exp(lattice_of.log_likelihood(["a" * 14])[0]) == pytest.approx(.5 + .3 * .2**14)
    pieces = lattice.lower_case_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert "É" in pieces and "é" in pieces and "E" not in pieces and max(map(len, pieces)) > 12


def test_document_scores_match_counts(documents, rows):
    docs = documents.where("doc_id IS NOT NULL")
    out = lattice.score_documents(docs, F.col("doc_id") % 3 != 0, F.col("lang"), ["▁", "ka", "lo", "mi", "▁ka", "ru", "te", "."]).collect()
    known = [r for r in rows if r[0] is not None and r[0] % 3]
    words = [w for r in known for w in (r[1] or "").encode().lower().split()]
    total, distinct = len(words) + len(known), len(set(words)) + 1
    assert len(out) == sum(r[0] is not None for r in rows)
    texts = {r[0]: r[1] for r in rows}
    for r in out:
        own = (texts[r.doc_id] or "").encode().lower().split()
        base = sum(np.log10((words.count(w) + .1) / (total + .1 * (distinct + 1))) for w in own) + np.log10((len(known) + .1) / (total + .1 * (distinct + 1)))
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(own) + 1, total, r.doc_id % 3 == 0)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(12, 16))
    vectors = middle[rng.integers(0, 12, 240)] + rng.normal(size=(240, 16)) * 0.11
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)] + [(240, vectors[0].tolist(), 0), (241, None, 0), (242, [0.0] * 16, 0), (243, vectors[0].tolist(), None), (244, [], 1)]
    out = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    every = np.concatenate([vectors, vectors[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    label = np.array([i % 2 for i in range(240)] + [0])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 200 and [out[i].n_links for i in range(241)] == linked.sum(axis=1).tolist()
    assert all(out[i].n_links == 0 and out[i].kept for i in range(241, 245))


@pytest.mark.parametrize("threshold", [0.98, 0.8])
def test_vector_links_across_distant_centres(spark, monkeypatch, threshold):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 50)
    angles = np.random.default_rng(5).uniform(0, 2 * np.pi, 200)
    unit = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    out = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(rows, threshold).collect()}
    assert [out[i] for i in range(200)] == ((unit @ unit.T >= threshold).sum(axis=1) - 1).tolist()


def test_classifiers_on_held_out_rows(spark):
    """Texts, insults and junk marks are made up for the test."""
    texts, labels = [], []
    for i in range(600):
        text = prose(10_000 + i, 40)
        toxic, junk = i % 5 == 0, i % 7 == 0
        text = text + " you utter blockhead" if toxic else text
        texts.append((i, text.upper().replace(" ", "!! ") if junk else text, "en", "s"))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*texts, (None, None, None, None), (600, "", None, None)], "doc_id long, text string, lang string, source string")
    truth = spark.createDataFrame([*labels, (None, None, None)], "doc_id long, quality int, toxic int")
    training = F.col("doc_id") % 4 != 0
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, truth, training)).collect()
    good = quality.score_quality(docs, quality.fit_quality(docs, truth, training)).collect()
    held = [r for r in toxic if r.doc_id is not None and r.doc_id % 4 == 0 and r.doc_id < 600]
    assert np.mean([(r.toxicity_score >= 0.5) == (r.doc_id % 5 == 0) for r in held]) > 0.97
    held = [r for r in good if r.doc_id is not None and r.doc_id % 4 == 0 and r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 7 != 0) for r in held]) > 0.95
    assert len(toxic) == len(good) == 602


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    truth = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        near_dedup.near_duplicate_groups(none), line_windows.remove_repeated_windows(none), passages.remove_repeated_passages(none),
        mixing.mix_sources(none), packing.pack_documents(none, file), syncmers.fingerprints_after_edit(none),
        lattice.score_documents(none, F.lit(True), F.col("lang"), ["▁", "a"]),
        vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, truth, F.lit(True))),
        quality.score_quality(none, quality.fit_quality(none, truth, F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
