"""The dataset manifest against a tree built level by level in plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import groupby

import pyarrow.parquet as pq

from fleetspark.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc: dict) -> str:
    return digest(*("-" if doc[f] is None else f"{len(str(doc[f]).encode())}:{doc[f]}" for f in FIELDS))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings before and after it on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i // 16 * 16
            proof.append((nodes[first:i], nodes[i + 1:first + 16]))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def expected(docs: list[dict]) -> set[tuple]:
    order = sorted(docs, key=lambda d: ((d["source"] or "").encode() if d["source"] is not None else b"", d["doc_id"]))
    order.sort(key=lambda d: d["source"] is not None)
    groups = [list(g) for _, g in groupby(order, key=lambda d: d["source"])]
    trees = [tree([leaf(d) for d in g]) for g in groups]
    root, above = tree([subroot for subroot, _ in trees])
    rows = set()
    for group, (subroot, proofs), rest in zip(groups, trees, above):
        for doc, proof in zip(group, proofs):
            changed = dict(doc)
            if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 and doc["text"] is not None:
                changed["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in doc["text"])
            folded = leaf(changed)
            for before, after in proof + rest:
                folded = digest(*before, folded, *after)
            siblings = "".join(n for before, after in proof + rest for n in before + after)
            rows.add((doc["doc_id"], leaf(doc), subroot, root, digest(siblings), folded, folded == root))
    return rows


def write(spark, folder, rows) -> str:
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_proofs_equal_brute_force(spark, odd):
    docs = pq.read_table(os.path.join(odd, "documents.parquet")).to_pylist()
    assert {tuple(r) for r in manifest.document_proofs(spark, odd).collect()} == expected(docs)


def test_trees_of_several_blocks(spark, tmp_path):
    """One source spans two blocks and one just fills a block; sources of one document are mixed in."""
    rows = [(i, f"Text {i}", None, "big", i) for i in range(5000)] + [(i, f"Full {i}", "en", "full", i) for i in range(-5000, -904)]
    rows += [(10_000 + i, None if i % 3 else "AbC É", "de", f"s{i}", None) for i in range(40)] + [(-1, "", "en", None, 0)]
    found = manifest.document_proofs(spark, write(spark, tmp_path / "t", rows)).collect()
    names = [field.split()[0] for field in DOCS.split(", ")]
    assert {tuple(r) for r in found} == expected([dict(zip(names, r)) for r in rows]) and len(found) == len(rows)


def test_positions_address_the_log():
    for leaves in (1, 2, 16, 17, 256, 300):
        levels = manifest.height(0, leaves)
        log = manifest.grow([digest(str(i)).encode() for i in range(leaves)], levels)
        nodes = [digest(str(i)) for i in range(leaves)]
        for level in range(levels + 1):
            assert [log[manifest.position(level, i, leaves)].decode() for i in range(len(nodes))] == nodes
            nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]


def test_empty_and_repeated_rows(spark, tmp_path):
    assert manifest.document_proofs(spark, write(spark, tmp_path / "none", [])).isEmpty()
    twice = [(1, "Same", "en", "a", 4)] * 2 + [(None, "No id", "en", "a", 5)]
    found = manifest.document_proofs(spark, write(spark, tmp_path / "twice", twice)).collect()
    assert len(found) == 3 and len({r.root for r in found}) == 1
