import os
import random
import re

import pytest

from strata.llm.components import components
from strata.llm.near_copies import fitting, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, width, percent):
    """Components by comparing all pairs that share a shingle."""
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    holders = {}
    for key, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(key)
    for a, b in {(a, b) for keys in holders.values() for i, a in enumerate(keys) for b in keys[:i]}:
        if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


@pytest.mark.parametrize("width", [4, 5])
def test_components_equal_those_of_all_pairs(spark, width):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in df.collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df.repartition(4), width=width).collect()}
    assert found == plain(texts, width, 80)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \t\n", 4: "a b", 5: "A  B", 6: "a b c", 7: "\x85a b", 8: "x " * 50_000, 9: "x x x x x", 10: "É a", 11: "é a"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df, width=4).collect()}
    assert found == plain(texts, 4, 80)
    assert near_copies(df.limit(0)).collect() == []


def test_repeated_rows_count_once(spark):
    rows = [(4, "a b c d e f g"), (9, "a b c d e f g"), (2, "other words here now"), (3, None)] * 3
    found = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), width=4)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2), (3, 0, 3), (4, 4, 4), (9, 4, 4)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(5, 5), (7, 8)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(8, 60)}}


def test_crowd_of_edits_of_one_text(spark):
    """Made-up edits of one text, most of them near the threshold to it and to each other."""
    draw = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    texts = {}
    for key in range(300):
        words = list(base)
        for _ in range(draw.randint(1, 4)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(1, 3)] = [f"{draw.choice('abc')}{at}"] * draw.randint(0, 2)
        texts[key] = " ".join(words[draw.choice([0, 0, 5]):])
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), width=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain(texts, 4, 80)


def test_every_document_with_a_fitting_partner_stays(spark):
    """Fits are those of all pairs around a centre; the sums over sizes may keep more, but not all."""
    draw = random.Random(8)
    rows = []
    for key in range(400):
        size = draw.randint(1, 60)
        rows.append((key, key % 3, key % draw.choice([7, 50]), size, draw.randint(size * 3 // 4, size)))
    members = spark.createDataFrame(rows, "doc_id bigint, centre bigint, component bigint, n_shingles bigint, inside bigint")
    kept = {r.doc_id for r in fitting(members, 80).collect()}
    fit = {a[0] for a in rows for b in rows if a[1] == b[1] and a[2] != b[2]
           and 100 * min(a[4], b[4]) >= 80 * (a[3] + b[3] - min(a[4], b[4]))}
    assert fit <= kept and len(kept) < len(rows)
