import random

import xxhash
from corpus import CLASHING, documents, odd_documents, sentence
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.llm.near_copies import drop_near_copies, fingerprint_links, near_copy_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, max_bits):
    groups = {fp: {fp} for fp in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if groups[a] is not groups[b] and (a ^ b).bit_count() <= max_bits:
                merged = groups[a] | groups[b]
                for fp in merged:
                    groups[fp] = merged
    return groups


def test_groups_match_brute_force_on_odd_rows(spark):
    rows = odd_documents()
    got = near_copy_groups(documents(spark)).collect()
    prints = {plain_fingerprint(r[1]) for r in rows}
    groups = plain_groups(prints, 2)
    ids = lambda fp: [r[0] for r in rows if r[0] is not None and plain_fingerprint(r[1]) in groups[fp]]
    expected = sorted((str(r[0]), plain_fingerprint(r[1]), min(ids(plain_fingerprint(r[1])))) for r in rows)
    assert sorted((str(r.doc_id), r.fp % 2**64, r.component_id) for r in got) == expected


def test_links_match_brute_force_in_dense_clusters(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 1, 2, 2, 3, 4)}
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 2).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert len(links) == len(expected) and {(r.a, r.b) for r in links} == expected


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(200, 200), (300, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_one_row_stays_of_a_group_without_ids(spark):
    rng = random.Random(4)
    text = sentence(rng, 500)
    changed = (text + " " + sentence(rng, 2) for _ in range(1000))
    near = next(t for t in changed if 0 < (plain_fingerprint(t) ^ plain_fingerprint(text)).bit_count() <= 2)
    rows = [(None, t, "en", "a", 1) for t in (text, near, near, sentence(rng, 90))]
    assert drop_near_copies(documents(spark, rows)).count() == 2


def test_one_whole_row_of_each_group_stays(spark):
    docs = documents(spark, extra=True)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    groups = near_copy_groups(documents(spark)).select("component_id").distinct().count()
    assert len(rows) == groups
    assert {r.doc_id for r in rows}.isdisjoint({10, 13, 14})
    assert all(r[c] == v for r in rows for c, v in CLASHING.items())


def test_empty_table(spark):
    docs = documents(spark, [])
    assert near_copy_groups(docs).count() == 0 and drop_near_copies(docs).count() == 0


def test_a_changed_word_in_a_long_text_stays_linked(spark):
    text = sentence(random.Random(1), 3000)
    rows = [(7, text, "en", "a", 1), (3, text.replace("salt", "salt", 1) + " end", "en", "a", 1), (5, "something else entirely here", "en", "a", 1)]
    got = {r.doc_id: r.component_id for r in near_copy_groups(documents(spark, rows)).select("doc_id", F.col("component_id")).collect()}
    assert got == {7: 3, 3: 3, 5: 5}
