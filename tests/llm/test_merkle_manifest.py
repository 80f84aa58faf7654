"""Dataset manifests against trees built in plain Python."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

from mailframe.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = (row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    for level in tree[:-1]:
        other = at ^ 1
        yield (level[other] if other < len(level) else ""), at & 1
        at >>= 1


def plain_proofs(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.lang].append((row.doc_id is not None, row.doc_id or 0, leaf(row), row))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda x: x[:3])
        trees[lang] = levels([x[2] for x in groups[lang]])
    top = levels([trees[lang][-1][0] for lang in langs])
    for place, lang in enumerate(langs):
        for at, (_, _, own, row) in enumerate(groups[lang]):
            way = [*siblings(trees[lang], at), *siblings(top, place)]
            changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 7 == 0
            folded = leaf(row, 1) if changed else own
            for other, right in way:
                folded = sha(other, folded) if right else sha(folded, other)
            yield row.doc_id, own, trees[lang][-1][0], top[-1][0], sha(*(x for x, _ in way)), folded, folded == top[-1][0]


def proofs(spark, rows, tmp_path):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("tree", "at", "parent"):  # columns that the operator uses inside
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return merkle_manifest.document_proofs(spark, str(tmp_path)), docs


def test_odd_rows_match_plain_trees(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(0, 9), rng.choice(["en", "de", "é", "en"]), "a", rng.choice([None, i])) for i in range(300)]
    rows += [(None, None, None, None, None), (3, "again", "en", "a", 1), (3, "again", "en", "a", 1), (900, "x" * 100_000, None, "ü", 5), (901, "", "", "", 0), (902, "lone", "fr", None, 1)]
    got, docs = proofs(spark, rows, tmp_path)
    assert Counter(map(tuple, got.collect())) == Counter(plain_proofs(docs.collect()))


def test_short_links_give_the_same_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "SPAN", 2)
    rows = [(i, str(i), "abcdefghi"[i % 9 if i < 30 else 0], "s", 1) for i in range(60)]
    got, docs = proofs(spark, rows, tmp_path)
    assert Counter(map(tuple, got.collect())) == Counter(plain_proofs(docs.collect()))


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    got, _ = proofs(spark, [], tmp_path)
    assert got.collect() == [] and got.columns[0] == "doc_id"
