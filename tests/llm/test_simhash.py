from __future__ import annotations

import random

import xxhash

from roastery.llm import simhash
from roastery.llm.components import connected_components
from tests.llm.conftest import prose


def plain_fingerprint(text: str | None, k: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= radius and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_fingerprints_and_groups_match_a_plain_version(spark, odd_texts):
    texts = odd_texts + [prose(i, 80) for i in range(30)] + [prose(3, 80) + " more", prose(3, 80).upper(), prose(4, 80)]
    docs = spark.createDataFrame([(i * 7, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 7: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(prints, 2)


def test_links_join_every_group_of_close_fingerprints(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for value in list(values)[:60]:
        for _ in range(draw.randint(1, 4)):
            value ^= 1 << draw.randrange(64)
            value ^= 1 << draw.randrange(64)
            values.add(value)
    ordered = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in ordered]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint bigint"), 2)
    rows = [(r["u"] % (1 << 64), r["v"] % (1 << 64)) for r in links.collect()]
    assert all((u ^ v).bit_count() <= 2 for u, v in rows)
    group = plain_groups(dict(enumerate(ordered)), 2)
    number = {v: i for i, v in enumerate(ordered)}
    root = dict(enumerate(range(len(ordered))))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for u, v in rows:
        a, b = sorted((top(number[u]), top(number[v])))
        root[b] = a
    assert {i: top(i) for i in root} == group


def test_tree_finds_all_within_the_radius():
    draw = random.Random(9)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = simhash.BKTree()
    for v in set(values):
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 3)) == sorted(x for x in set(values) if (x ^ v).bit_count() <= 3)


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 560)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "u bigint, v bigint"))
    rows = {r["node"]: r["component"] for r in found.collect()}
    assert rows == {i: 100 for i in range(100, 181)} | {i: 500 for i in range(500, 560)}


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    # Texts without words are one group, as are "one" and "ONE"; repeated rows collapse.
    assert ids == [0, 3, 5, 6, 7, 8, 9, 10, 11, 12]
    assert simhash.keep_one_per_group(odd_docs.limit(0)).count() == 0


def test_null_ids_are_kept_once(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "e f g h"), (None, "e f g h")], "doc_id bigint, text string")
    assert sorted(simhash.keep_one_per_group(docs).collect(), key=str) == [(4, "e f g h"), (None, "a b c d")]


def test_groups_without_ids_or_with_the_same_id_keep_a_row_each(spark):
    first, second, third, fourth = (prose(i, 40) for i in range(4))
    rows = [(None, first), (None, second), (None, second), (7, third), (7, fourth), (8, fourth), (9, "b a"), (9, "B A")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = [(None, first), (None, second), (7, third), (7, fourth), (9, "B A")]
    assert sorted(simhash.keep_one_per_group(docs).collect(), key=str) == sorted(expected, key=str)
