"""Corpus operations on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatelog.llm import (
    exact_copies,
    line_dedup,
    linking,
    mixing,
    packing,
    quality,
    queries,
    secret_scan,
    shingle_join,
    text_hashing,
    toxicity,
)
from tests.conftest import data_dir

WHITE = " \t\n\x0b\x0c\r"
WORDS = "amber basil cedar delta ember fjord grove haze iris jade kelp lumen moss nectar opal".split()
# Names that the operations use for columns of their own.
EXTRA = "id string, hub long, key string, row long, _copies long, size string, position int, `a.b` int"
SCHEMA = f"doc_id long, text string, source string, {EXTRA}"


def made_up_texts() -> list[str | None]:
    """Texts with exact, near and partial copies, shared lines and odd cases."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n ", "one", "one two", "ONE  two", "x" * 300_000, "É ß İ\x0b\x85"]
    notice = "This made-up notice is long enough to count as a line."
    for i in range(60):
        words = rng.choices(WORDS, k=rng.choice([4, 9, 30, 120]))
        texts.append(" ".join(words))
        if i % 3 == 0:
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near), "  ".join(words).upper()]
        if i % 4 == 0:
            texts.append(f"{notice}\n{' '.join(words[:7])}\n {notice.upper()}\t\n")
    texts.append(" ".join(rng.choices(WORDS, k=40_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "é"][i % 4] if i % 3 else "a", "x", 1, "k", 2, 3, "s", 4, 5)
            for i, t in enumerate(made_up_texts())]
    rows += [rows[10], rows[10], (None, "no id", None, *rows[0][3:]), (None, None, "b", *rows[0][3:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def words_of(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def test_word_hashes_tell_words_apart():
    texts = [*made_up_texts(), "a " * 700_000]
    seen: dict[str, int] = {}
    for first, hashes, counts in text_hashing.word_hashes(pa.array(texts)):
        for i, own in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
            words = words_of(texts[first + i])
            assert len(words) == len(own)
            assert all(seen.setdefault(w, h) == h for w, h in zip(words, own.tolist()))
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("name", ["copied_documents", "deduplicated_lines"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_reference_sql(spark, name, folder):
    path = os.path.join(data_dir(folder), "documents.parquet")
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{path}'")
    found = getattr(queries, name)(spark, data_dir(folder))
    expected = con.execute(queries.reference_sql(name)).fetchall()
    names = [d[0] for d in con.description]
    assert sorted(map(tuple, found.select(names).collect())) == sorted(expected)


def test_exact_copies_keeps_one_of_each_group(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    found = exact_copies.exact_copies(docs).collect()
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    assert len(found) == docs.count()
    for r in found:
        group = by_hash[r.text_sha256]
        best = min(group, key=lambda g: (-len(g.text or ""), g.doc_id is None, g.doc_id or 0))
        assert (r.group_size, r.keep_id) == (len(group), best.doc_id)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
@pytest.mark.parametrize(("block", "keys"), [(shingle_join.BLOCK_SHINGLES, None), (200, shingle_join.MAX_KEYS)])
def test_similar_documents_equal_brute_force(docs, monkeypatch, size, percent, block, keys):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    sets, parent = {}, {}
    for r in docs.where("doc_id is not null").collect():
        w = words_of(r.text)
        n = min(size, len(w))
        sets[r.doc_id] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        parent[r.doc_id] = r.doc_id

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    for r in shingle_join.similar_documents(docs, size, percent, max_keys=keys).collect():
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id))


def test_all_parts_of_long_texts_find_every_link():
    # Pairs of sets with over 1,000 shingles, just at the threshold.
    rng = np.random.default_rng(6)
    missed = {None: 0, shingle_join.MAX_KEYS: 0}
    for percent in (80, 90) * 20:
        n = int(rng.integers(1000, 3000))
        other = n * (100 - percent) // (100 + percent)  # in one set only
        values = np.unique(rng.integers(0, 1 << 63, n + other, dtype=np.uint64))
        rng.shuffle(values)
        a, b = np.sort(values[:n]), np.sort(values[other:])
        shared = len(np.intersect1d(a, b))
        assert 100 * shared >= percent * (len(a) + len(b) - shared)
        for keys in missed:
            missed[keys] += not len(np.intersect1d(*[shingle_join.part_keys(s, percent, keys) for s in (a, b)]))
    assert missed == {None: 0, shingle_join.MAX_KEYS: 0}


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    found = {r.id: r.component_id for r in linking.components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_lines_stay_in_their_largest_document(docs):
    held, rows = defaultdict(set), docs.collect()
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    for r in rows:
        for line in (r.text or "").split("\n"):
            held[fold(line)].add(-1 if r.doc_id is None else r.doc_id)
    expected = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 40 or len(held[fold(x)]) < 5 or max(held[fold(x)]) == r.doc_id]
        expected.append((str(r.doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["n_lines", "n_dropped", *docs.columns]
    assert sorted((str(r.doc_id), r.text or "", r.n_lines, r.n_dropped) for r in found.collect()) == sorted(expected)
    assert any(e[3] for e in expected)


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # One text holds the vocabulary's end-of-text mark, which is a token of its own.
    marked = docs.limit(1).withColumns({"doc_id": F.lit(5000), "text": F.lit("one<|endoftext|> two <|endoftext|>")})
    small = docs.where("length(coalesce(text, '')) < 3000 or doc_id = 6").unionByName(marked)
    limits = packing.Capacity(tokens=64, documents=6, attention=64 * 64)
    placed = packing.pack_documents(small, queries.rank_file(), limits).collect()
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
           for r in small.collect() if r.doc_id is not None}
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
            assert (len(piece), zlib.crc32(piece.tobytes())) == (r.length, r.ids_crc32)
            lengths[r.doc_id] += r.length
    copies = small.groupBy("doc_id").count().where("doc_id is not null").collect()
    assert dict(lengths) == {r.doc_id: len(ids[r.doc_id]) * r["count"] for r in copies}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and len(pieces) <= 6
    assert len(sequences) <= 1.1 * max(sum(r.length for r in placed) / 64, len(placed) / 6) + 2


def test_mix_meets_its_targets(docs):
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len(words_of(r.text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        share = rest / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3 * sizes[s] if full else share * weight[s]
        rest -= sum(target[s] for s in full)
        free -= full or free
    found = mixing.mix_sources(docs, block_words=50).collect()
    assert len(found) == docs.count()
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[round(r.target, 3), r.source_size] += r.taken
    assert {k: v for k, v in taken.items()} == {
        (round(t, 3), sizes[s]): int(t + 1e-6) for s, t in target.items()}
    again = mixing.mix_sources(docs.repartition(3), block_words=50).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    once = {str(r.doc_id): round(r.taken / r.size) for r in found if r.taken >= r.size > 0 and r.doc_id not in (10, None)}
    copies = {str(r.doc_id): r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert once.items() <= copies.items()


def test_near_duplicates_leave_one_document(docs):
    groups = {r.component_id for r in shingle_join.similar_documents(docs).collect() if r.doc_id is not None}
    left = shingle_join.drop_similar(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups) and ids.count(None) == 2


def test_classifiers_on_held_out_documents(spark):
    for found, label, cut in ((queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)):
        labels = queries.read(spark, data_dir("sf0.1"), "labels")
        rows = found(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").collect()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= cut) for r in rows)
        right = [r.predicted == r[label] for r in rows]
        assert sum(right) / len(right) > 0.95


def test_toxicity_features_equal_brute_force(spark):
    # Made up: "sour" texts have the label. One text is very long, one null.
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=12)) + (" sour" if i % 2 else ""), i % 2) for i in range(200)]
    rows += [(200, "sour " * 60_000, 1), (201, None, 0)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    learned = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    held, texts = np.zeros((2, 1 << toxicity.BITS), int), np.zeros(2, int)
    for _, text, label in learned:
        texts[label] += 1
        held[label, np.unique(text_hashing.ngram_ids(text or "", toxicity.SIZES, toxicity.BITS))] += 1
    share = (held + 1) / (texts[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    used = np.flatnonzero(model.weights)
    assert 0 < len(used) <= toxicity.FEATURES and (held[:, used].sum(axis=0) >= 5).all()
    assert abs(ratio[used]).max() == abs(ratio[held.sum(axis=0) >= 5]).max()
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all(found[i].predicted == label for i, _, label in rows)


def test_patterns_and_learned_formats(spark):
    # All credentials here are made up for this test.
    rng = random.Random(3)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"é password = '{code(18)}' and {' '.join(WORDS)} AKIA{'7Q' * 8}" for _ in range(40)]
    odd = ["secret=token:abcdefg", "TOKEN: abcdef", "paſsword=abcdefgh", "a" * 24, "AKIAAKIA" + "Z" * 11, None,
           f"see {code(20)} there", "phone 4917085256960696", "an-ordinary-hyphenated-word-x2"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    model = secret_scan.train(docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs, model).collect()}
    kinds = [[k for k, *_ in found[i]] for i in range(len(texts + odd))]
    assert kinds[:40] == [["assign", "access"]] * 40
    assert kinds[40:] == [[], ["assign"], [], ["hex"], [], [], ["format"], [], []]
    assert found[0][0][1:3] == (2, 2 + len("password = '") + 18)
    # What looks like the known ones scores high, a word that was only named does not.
    assert min(found[i][0][3] for i in range(40)) > found[41][0][3]


def test_scan_time_grows_with_the_text():
    # Made up: nothing but hex strings, each a match.
    model = secret_scan.learn_model({"hex": [f"{i * 7919:032x}" for i in range(50)]}, {"a": 1})
    seconds = []
    for n in (2000, 16_000):
        text = " ".join(f"{i * 104729:024x}" for i in range(n))
        start = time.process_time()
        assert len(model.spans(text, secret_scan.pattern_spans(text))) == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 20 * seconds[0]


def test_any_stretch_of_the_mix_is_near_its_weights(spark):
    # Made up: three equally large sources; the mix wants 5, 2 and 1 parts.
    text = " ".join(WORDS[:10])
    rows = [(i, text, "abc"[i % 3]) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    mixed = [r.source for r in mixing.mixed_documents(table, block_words=40).collect()]
    target = {s: mixed.count(s) / len(mixed) for s in "abc"}
    assert [round(8 * target[s]) for s in "abc"] == [5, 2, 1]
    for start in range(0, len(mixed) - 400, 100):
        stretch = mixed[start:start + 400]
        assert all(abs(stretch.count(s) / 400 - target[s]) < 0.06 for s in "abc")
    found = mixing.mix_sources(table, block_words=40).where("taken > 0")
    assert found.where("position is null").count() == 0
    by_slot = [found.where(f"position >= {a} and position < {a} + 100").count() for a in (0, 200, 400)]
    assert min(by_slot) > 0


def test_packing_keeps_an_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    rows = [(i, " ".join(WORDS[:1 + i % 9]), (i * 37) % 400) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, at long").repartition(6)
    limits = packing.Capacity(tokens=64, documents=64, attention=64 * 64)
    placed = packing.pack_documents(table, queries.rank_file(), limits, order=["at"]).collect()
    at = {i: a for i, _, a in rows}
    groups = defaultdict(set)
    for r in placed:
        groups[r.sequence_id // 50].add(at[r.doc_id])
    assert [sorted(groups[g]) for g in sorted(groups)] == [list(range(g * 50, g * 50 + 50)) for g in range(8)]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert exact_copies.exact_copies(none).count() == 0
    assert shingle_join.drop_similar(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, queries.rank_file()).count() == 0
    assert secret_scan.find_secrets(none, secret_scan.train(none)).count() == 0
    # Without labels every text gets a score all the same.
    assert toxicity.score_documents(docs, toxicity.train(docs, labels)).count() == docs.count()
    assert quality.score_documents(docs, quality.train(docs, labels)).count() == docs.count()
