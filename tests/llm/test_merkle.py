"""Dataset proofs against a tree that is built node by node."""

import hashlib
import zlib

from fxlake.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes):
    """The top of the nodes, and the siblings of each on its way up as (before, after)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at // 3 * 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for source in order:
        members = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
        built[source] = (members, *climb([leaf_of(r, r[1]) for r in members]))
    root, upper = climb([built[s][1] for s in order])
    result = []
    for source, above in zip(order, upper):
        members, subroot, paths = built[source]
        for row, path in zip(members, paths):
            odd = row[0] is None or zlib.crc32(str(row[0]).encode()) % 2
            text = row[1] if odd or row[1] is None else row[1].replace("\n", "")
            node = leaf_of(row, text)
            for before, after in path + above:
                node = h(before, node, after)
            proof = h(*(b + a for b, a in path + above))
            result.append((row[0], leaf_of(row, row[1]), subroot, root, proof, node, node == root))
    return sorted(result, key=str)


def proven(spark, rows):
    return sorted((tuple(r) for r in merkle.audited(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_proofs_equal_a_tree_built_node_by_node(spark):
    # Made up: one source that needs three records one below another, some of odd sizes, nulls and repeated rows.
    rows = [(i, f"line {i}\nend", "en", "big", i) for i in range(800)]
    rows += [(i, "a\nb" if i % 3 else None, None, f"s{i % 7}", None) for i in range(1000, 1040)]
    rows += [(None, "x\n", "fr", None, 2), (5000, "", "fr", None, 0), (5000, "", "fr", None, 0), (5001, "é\n" * 9, "de", "é", 18)]
    assert proven(spark, rows) == expected(rows)


def test_one_document_is_its_own_root(spark):
    rows = [(1, "only\n", "en", "a", 5)]
    assert proven(spark, rows) == expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert proven(spark, []) == []


def test_clashing_columns_are_ignored(spark):
    rows = [(i, "a\nb", "en", "a", 3) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    more = df.selectExpr("*", "1 AS tree", "2 AS place", "3 AS digest", "4 AS path", "5 AS `left`")
    assert sorted((tuple(r) for r in merkle.audited(more).collect()), key=str) == expected(rows)
