"""Filter audit, manifest and token files against brute force on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.filter_audit import audit_filters, removal_intervals
from panelcast.llm.merkle_manifest import ROW_COLUMNS, proof_digest, verified_manifest
from panelcast.llm.token_blocks import (
    BLOCK_IDS,
    pack_ids,
    read_token_blocks,
    token_documents,
    token_range,
    unpack_ids,
    write_token_blocks,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clean, repetitive, loud, marked and copied texts, with nulls in every column and one repeated row."""
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [clean, clean + " # tag", "short", "", None, "SHOUTED WORDS", "again " * 70, clean.upper(), "Ünïcödé text", " \t\n"]
    found = [(i, texts[i % 10] if i % 3 else f"{texts[i % 10]} {i}", (None, "de", "en", "en", "")[i % 5], (None, "", "web")[i % 3], i or None) for i in range(90)]
    return [*found, (90, "alone", "fr", "web", 5), (None, "short", "en", "web", None), (7, *found[7][1:])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit(1), "part": F.lit(2), "first": F.lit(3)})


def failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), re.search("[#$%&*|]", text))
    return "".join(name for name, failed in zip("ABCD", fails) if failed)


def test_filter_audit_equals_replay_of_every_order(spark, rows, docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 90, 2)] + [(4, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int")
    good, toxic = {5}, {i for i in range(0, 90, 2) if i % 7 == 0}
    seen, alive = set(), defaultdict(list)
    for doc_id, text, _, source, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        failed = failures(text or "") + ("E" if (text or "") in seen else "")
        seen.add(text or "")
        alive[source or ""].append((failed, doc_id in good, doc_id in toxic))
    want, by_filter = {}, Counter()
    for part, members in alive.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                failing = sum(name in m[0] for m in members)
                alone = sum(m[0] == name for m in members)
                want[part, order, step] = (len(left), len(gone), failing - len(gone), alone, sum(m[1] for m in gone), sum(m[2] for m in gone))
                by_filter[part, name] += len(gone)
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_removal_intervals_cover_every_order_once():
    for failed in range(1, 32):
        covered = [rank for _, first, end in removal_intervals(failed) for rank in range(first, end)]
        assert sorted(covered) == list(range(120))


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row: tuple, text: str | None) -> str:
    values = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row)) | {"text": text}
    return digest(*("-" if values[c] is None else f"{len(str(values[c]).encode())}:{values[c]}" for c in ROW_COLUMNS))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a hash tree, and the digests before and after each leaf's node by level."""
    nodes, paths, width = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf, path in enumerate(paths):
            start = (at := leaf // width) // 8 * 8
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 8])))
        nodes, width = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], width * 8
    return nodes[0], paths


def test_manifest_equals_a_tree_built_in_memory(rows, docs):
    changed = docs.withColumn("copy", F.when(F.col("doc_id") % 4 == 1, F.lower("text")).otherwise(F.col("text")))
    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append((row[0] is not None, row[0], row_hash(row, row[1]), row))
    keys = sorted(languages, key=lambda k: (k is not None, k))
    subtrees = {k: tree([leaf for *_, leaf, _ in sorted(languages[k], key=lambda x: (x[0], x[1] or 0, x[2]))]) for k in keys}
    root, tops = tree([subtrees[k][0] for k in keys])
    want = Counter()
    for key, top in zip(keys, tops):
        members = sorted(languages[key], key=lambda x: (x[0], x[1] or 0, x[2]))
        for (_, doc_id, leaf, row), path in zip(members, subtrees[key][1]):
            path = path + top
            text = row[1].lower() if row[1] is not None and doc_id is not None and doc_id % 4 == 1 else row[1]
            node = row_hash(row, text)
            for before, after in path:
                node = digest(before, node, after)
            proof = digest(*(side for step in path for side in step))
            want[doc_id, leaf, subtrees[key][0], root, proof, node, node == root] += 1
    manifest = verified_manifest(changed, "copy").withColumn("proof", proof_digest(F.col("path")))
    got = Counter(map(tuple, manifest.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified").collect()))
    assert got == want
    assert 0 < sum(n for row, n in got.items() if not row[-1]) < 30


def test_manifest_of_one_row_and_of_none(docs):
    one = verified_manifest(docs.where("doc_id = 90")).first()
    assert (one["root"], one["path"], one["verified"]) == (one["leaf"], [], True)
    assert verified_manifest(docs.limit(0)).count() == 0


def test_ids_survive_packing_at_every_width():
    random = np.random.default_rng(1)
    for bits in range(1, 33):
        ids = random.integers(0, 2**bits, 101, dtype=np.uint64).astype(np.uint32)
        packed = pack_ids(ids, bits)
        assert len(packed) == 13 * bits
        for first, length in ((0, 101), (13, 60), (100, 1), (7, 0)):
            assert unpack_ids(packed, bits, first, length).tolist() == ids[first : first + length].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, rows, docs, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long_texts = [(200, "many words " * BLOCK_IDS, None, None, None), (201, "a" + " " * 1_500_000 + "b", None, None, None)]
    write_token_blocks(docs.drop("tree", "part", "first").union(spark.createDataFrame(long_texts, SCHEMA)), f"{scratch}/ids")
    blocks = read_token_blocks(spark, f"{scratch}/ids")
    want, start, every = [], 0, []
    for doc_id, text, *_ in sorted([*rows, *long_texts], key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start, every = start + len(ids), every + ids
    got = sorted(map(tuple, token_documents(blocks).collect()), key=lambda r: r[1])
    assert got == want
    for first, end in ((0, 5), (3, 400), (start - 1_500_010, start - 1_499_000), (start - 3, start + 9), (50, 50)):
        assert token_range(blocks, first, end).tolist() == every[first:end]


def test_token_files_of_an_empty_table(spark, docs, scratch):
    write_token_blocks(docs.limit(0), f"{scratch}/none")
    blocks = read_token_blocks(spark, f"{scratch}/none")
    assert token_documents(blocks).count() == 0 and len(token_range(blocks, 0, 9)) == 0
