"""Digests, places and proofs equal those of trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top of some nodes, and for each node what stands left and right of it at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i - i % 3
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def whole_tree(rows):
    """(doc_id, leaf, subroot, root, proof) of rows with distinct ids per source."""
    sources = defaultdict(list)
    for doc_id, source, text in rows:
        sources[(source is not None, (source or "").encode())].append((doc_id is not None, doc_id or 0, doc_id, digest(field(doc_id), field(source), field(text))))
    trees = [(sorted(sources[name]), *climb([leaf for *_, leaf in sorted(sources[name])])) for name in sorted(sources)]
    root, above = climb([top for _, top, _ in trees])
    for (leaves, top, paths), upper in zip(trees, above, strict=True):
        for (_, _, doc_id, leaf), path in zip(leaves, paths, strict=True):
            yield doc_id, leaf, top, root, digest(*(side for sides in path + upper for side in sides))


def leaves_of(spark, rows, changed="false"):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("place", F.lit("extra"))
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return docs.withColumns({"leaf": leaf, "claimed": F.when(F.expr(changed), merkle.row_digest(F.lit("other"))).otherwise(leaf)})


def made_rows():
    """Sources of one to 1,500 rows, and more sources than one slot array holds."""
    rows = [(i * 37 - 9000, "hot" if i % 2 else f"s{i % 1600}", f"text {i}") for i in range(3000)]
    rows += [(2**62 + i, "sparse", "") for i in (-5, 0, 3, 9)] + [(-(2**40) * i, "sparse", None) for i in range(1, 9)]
    return rows + [(7, "é", "x"), (8, "", "x"), (9, None, "x"), (None, None, None), (None, "s1", "no id"), (11, "\U0001f375", "x"), (12, "ﬁ", "x")]


def test_proofs_equal_plain_trees(spark):
    rows = made_rows()
    got = merkle.prove(leaves_of(spark, rows, "doc_id % 2 = 0")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(whole_tree(rows), key=repr)
    assert all((r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 2 != 0) for r in got)


def test_repeated_ids_share_a_place(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (2, "a", "x"), (2, "a", "other"), (3, "a", "x"), (4, "a", "x")]
    got = merkle.prove(leaves_of(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.folded_root == r.root for r in got)
    assert {r.root for r in merkle.prove(leaves_of(spark, sorted(set(rows)))).collect()} == {r.root for r in got}


def test_one_row_and_no_rows(spark):
    only = merkle.prove(leaves_of(spark, [(5, "a", "x")])).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest()
    assert merkle.prove(leaves_of(spark, [])).count() == 0
