"""Fingerprints, tiles and groups against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from raincanopy.llm.components import connected_components
from raincanopy.llm.simhash import drop_near_copies, near_fingerprints, simhash_components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _groups(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def _texts():
    pick = random.Random(5)
    words = ["rain", "Tree", "Straße", "leaf", "ÉTÉ", "water", "12", "river", "cloud", "park", "root", "a"]
    texts = [" ".join(pick.choices(words, k=pick.choice((1, 2, 3, 8, 80, 300)))) for _ in range(150)]
    for text in texts[:60]:
        changed = text.split()
        changed[pick.randrange(len(changed))] = "moss"
        texts.append(" ".join(changed))
    return [*texts, *texts[:20], None, "", " \n", " ", "long word " * 40_000]


def test_groups_match_all_pairs(documents):
    texts = _texts()
    prints = [_fingerprint(text) for text in texts]
    array = np.array(prints, np.uint64)
    near = np.triu(np.bitwise_count(array[:, None] ^ array[None, :]) <= 2, 1)
    expected = _groups(range(len(texts)), zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True))
    rows = {row.doc_id: row for row in simhash_components(documents(list(enumerate(texts)))).collect()}
    assert {number: row.fingerprint for number, row in rows.items()} == {number: f"{value:016x}" for number, value in enumerate(prints)}
    assert {number: row.component_id for number, row in rows.items()} == expected


@pytest.mark.parametrize(("tile", "tiles_per_part"), [(8, 16), (2, 3)])
def test_tiles_find_every_close_fingerprint(spark, monkeypatch, tile, tiles_per_part):
    monkeypatch.setattr("raincanopy.llm.simhash.TILE", tile)  # many tiles for few fingerprints
    monkeypatch.setattr("raincanopy.llm.simhash.TILES_PER_PART", tiles_per_part)
    pick = random.Random(6)
    values = {0, (1 << 64) - 1}
    values |= {(1 << a) + (1 << b) for a in range(16) for b in range(a)}  # one crowded cell
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(pick.randint(0, 4)):
                value ^= 1 << pick.randrange(64)
    values = np.array(sorted(values), np.uint64)
    near = np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, 1)
    signed = values.view(np.int64).tolist()
    links = [(signed[a], signed[b]) for a, b in zip(*np.nonzero(near), strict=True)]
    frame = spark.createDataFrame([(x,) for x in signed], "print long")
    found = [(row.a, row.b) for row in near_fingerprints(frame, "print").collect()]
    assert _groups(signed, found) == _groups(signed, links)


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(number, number + 1) for number in range(100, 160)]
    star = [(1, other) for other in range(2, 60)]
    odd = [(7, 7), (None, 3), (4, None), (200, 201), (201, 200), (200, 201), (-5, 300)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = dict(connected_components(links, "a", "b").collect())
    expected = {**{n: 100 for n in range(101, 161)}, **{n: 1 for n in range(2, 60)}, 201: 200, 300: -5}
    assert found == expected
    assert connected_components(links.limit(0), "a", "b").count() == 0


def test_one_row_of_each_group_stays(documents):
    long = " ".join(str(number) for number in range(400))
    rows = [(5, long), (3, long), (3, long), (9, long.replace(" ", " \n")), (None, long), (1, "other words here"), (1, "quite another text"), (None, "alone"), (4, None)]
    docs = documents(rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == sorted(
        [(3, long), (1, "other words here"), (1, "quite another text"), (0, "alone"), (4, "")]
    )
    assert drop_near_copies(documents([])).count() == 0
