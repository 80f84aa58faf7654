"""Operators on training text against brute force, round trips and held-out accuracy, on small rows made here."""

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from mailframe.llm import (byte_bpe, chat_format, language_model, line_dedup, near_duplicates, nearest_vectors,
                           quality_classifier, quality_rules, source_mixing, warc)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def session(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Rows of the documents table, with an extra column named like one that operators use inside."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en", f"src{(i or 0) % 3}" if i else None, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumn("label", F.lit(1))


def odd_texts(rng):
    return [(0, None), (1, ""), (2, " \n\n "), (3, "one"), (None, "a row without id"), (4, prose(rng, 6000)), (5, "é ß\tö\x0b x"), (3, "one")]


# --- scores -------------------------------------------------------------------

def test_quality_is_learned_and_odd_rows_get_scores(session):
    rng = random.Random(1)
    good = [(i, prose(rng, rng.randint(30, 200))) for i in range(150)]
    bad = [(i, " ".join([prose(rng, 1) + "!!"] * rng.randint(30, 200)).upper()) for i in range(150, 300)]
    docs = documents(session, good + bad)
    labels = session.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs.where("doc_id % 2 = 0"), labels)
    held = docs.where("doc_id % 2 = 1").select("doc_id", model.column("text").alias("s")).collect()
    assert all((r.s >= quality_classifier.THRESHOLD) == (r.doc_id < 150) for r in held)
    odd = documents(session, odd_texts(rng)).select(model.column("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    blank = quality_classifier.fit_quality(docs, labels.limit(0))
    assert docs.limit(2).select(blank.column("text").alias("s")).collect() == [(0.5,), (0.5,)]


def test_rule_counts_match_plain_python(session):
    rng = random.Random(2)
    texts = odd_texts(rng) + [(10, "# a b c\na b c\n# a b c\n\nx|y a b c"), (11, "no no no no no"), (12, prose(rng, 80))]
    docs = documents(session, texts)
    got = quality_rules.apply_rules(docs, quality_rules.log_ratios(docs, docs.where("doc_id = 12"))).collect()
    want = []
    for i, text in texts:
        text = text or ""
        words, seen, lines = re.findall(WORD, text), set(), 0
        for line in text.split("\n"):
            lines += bool(re.search(WORD, line)) and line in seen
            seen.add(line)
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)} if len(words) < 1000 else set()
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside), failed))
    assert sorted(map(repr, (tuple(r)[:7] for r in got))) == sorted(map(repr, want))
    assert not any(r.kept for r in got if r.base_failed)
    assert quality_rules.apply_rules(docs.limit(0), np.zeros(1 << quality_rules.BIN_BITS)).count() == 0


def test_rules_prefer_trusted_words(session):
    rng = random.Random(3)
    usual = [(i, prose(random.Random(i % 5), 100) + " " + prose(rng, 30)) for i in range(40)]
    alien = [(i, " ".join(rng.choice(["zzq", "qxx", "xzz"]) + str(rng.randint(0, 400)) for _ in range(130))) for i in range(40, 60)]
    docs = documents(session, usual + alien)
    got = quality_rules.apply_rules(docs, quality_rules.log_ratios(docs, docs.where("doc_id < 20"))).collect()
    assert all(r.kept == (r.doc_id < 40) for r in got)


def test_language_model_counts_and_gain(session):
    from pyspark.sql import functions as F

    rng = random.Random(4)
    chain = {w: [rng.choice("abcdefgh") * 2 for _ in range(2)] for w in "abcdefgh"}

    def sentence():
        out = ["aa"]
        for _ in range(60):
            out.append(rng.choice(chain[out[-1][0]]))
        return " ".join(out).title()

    texts = [(i, sentence()) for i in range(60)] + odd_texts(rng)
    part = F.when(F.col("doc_id") % 10 == 0, 0).when(F.col("doc_id") % 10 == 9, 1).otherwise(2)
    got = language_model.score_texts(documents(session, texts).withColumn("part", part)).collect()
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(WORD, t or "")] + ["\n"] for _, t in texts]
    counts = {}
    for (i, _), ws in zip(texts, tokens):
        for w in ws if i is None or i % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    want = [(i, i is not None and i % 10 == 0, len(ws), sum(w in counts for w in ws), n,
             round(sum(math.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 6)) for (i, _), ws in zip(texts, tokens)]
    assert sorted(map(repr, ((*tuple(r)[:5], round(r.base_score, 6)) for r in got))) == sorted(map(repr, want))
    held = [r for r in got if r.held_out and r.n_tokens == 62]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(documents(session, texts).withColumn("part", part).limit(0)).count() == 0


# --- duplicates ---------------------------------------------------------------

def repeated_lines_removed(texts, least):
    seen, out = set(), {}
    for i, text in texts:
        lines = text.split("\n")
        size = [len(re.findall(WORD, line)) for line in lines]
        said, spans = [k for k in range(len(lines)) if size[k]], set()
        for f in range(len(said)):
            for step, stop in ((1, len(said)), (-1, -1)):
                total = 0
                for e in range(f, stop, step):
                    total += size[said[e]]
                    if total >= least:
                        spans.add((min(f, e), max(f, e)))
                        break
        gone = set()
        for f, e in sorted(spans):
            run = tuple(lines[said[k]] for k in range(f, e + 1))
            if run in seen:
                gone.update(range(said[f], said[e] + 1))
            seen.add(run)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_repeated_passages_are_cut(session):
    rng = random.Random(5)
    pool = [prose(rng, rng.choice([1, 3, 6, 12])) for _ in range(12)]
    texts = [(i, "\n".join(rng.choice([*pool, "", prose(rng, 5)]) for _ in range(rng.randint(1, 14)))) for i in range(80)]
    got = line_dedup.drop_repeated_lines(documents(session, texts), 10)
    assert got.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "label", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == repeated_lines_removed(texts, 10)


def test_blanks_are_not_words_of_a_passage(session):
    table = "name" + " " * 30 + "price\nsoap\t\t\t\t\t\t\t\t\t\t\t2\r"
    passage = "one  two three\tfour five six\r\nseven eight nine ten"
    texts = [(i, f"{text}\n{i}") for i, text in enumerate([table, table, passage, passage])]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(session, texts), 10).collect()}
    assert got == repeated_lines_removed(texts, 10) == dict(texts) | {3: "3"}


def test_line_dedup_of_odd_rows(session):
    rng = random.Random(6)
    texts = odd_texts(rng)
    got = line_dedup.drop_repeated_lines(documents(session, texts)).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got))) == sorted(map(repr, texts))
    assert line_dedup.drop_repeated_lines(documents(session, texts).limit(0)).count() == 0


def shingle_classes(texts):
    """Smallest id of each component of texts whose sets of five-word shingles are 0.8 alike."""
    words = [tuple(re.findall(WORD, t or "")) for _, t in texts]
    sets = [{w[k : k + 5] for k in range(len(w) - 4)} for w in words]
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if words[i] == words[j] or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return {i: min(t[0] for t, k in zip(texts, label) if k == own) for (i, _), own in zip(texts, label)}


def test_members_that_share_too_little_never_meet(session, monkeypatch):
    # Made-up comparisons with pivot 0: a passage that all have, words of their own, and one short member.
    rows = [(0, n, False, 200, 120, [*range(40), *range(1000 * n, 1000 * n + 40)]) for n in range(1, 41)]
    rows += [(0, 50, False, 100, 90, [*range(10)]), (0, 51, False, 200, 120, rows[0][5])]
    compared = session.createDataFrame(rows, "a long, b long, alike boolean, size long, inside long, outside array<int>")
    plain, met = near_duplicates._meetings, []

    def counted(*args):
        met.append({(r.x.node, r.y.node) for r in plain(*args).collect()})
        return plain(*args)

    monkeypatch.setattr(near_duplicates, "_meetings", counted)
    assert [tuple(r) for r in near_duplicates._other_candidates(compared, 0.8 / 1.8).collect()] == [(1, 51)]
    assert met == [{(1, 51)}]


def test_near_duplicates_match_all_pairs(session):
    rng = random.Random(7)
    texts = []
    for base in range(12):
        words = prose(rng, 200).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 5, 30])):
                copy[rng.randrange(200)] = "changed" + str(rng.random())
            texts.append((len(texts) + 10, " ".join(copy)))
    passage = prose(rng, 60)
    texts += [(len(texts) + 10, passage + " " + prose(rng, 60)) for _ in range(30)]
    texts += [(0, None), (1, ""), (2, "one two"), (3, "one\ttwo"), (4, "two one")]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents(session, texts)).collect()}
    assert got == shingle_classes(texts)
    kept = near_duplicates.keep_one_of_each(documents(session, texts))
    assert {r.doc_id for r in kept.collect()} == set(got.values()) and "label" in kept.columns
    assert near_duplicates.near_duplicates(documents(session, texts).limit(0)).count() == 0


def test_an_id_with_two_texts_loses_neither(session):
    rng = random.Random(9)
    copied, other = prose(rng, 80), prose(rng, 80)
    rows = [(1, copied), (2, copied), (2, other), (3, other + " more"), (4, prose(rng, 80))]
    kept = near_duplicates.keep_one_of_each(documents(session, rows)).collect()
    assert {r.text for r in kept} >= {copied, other} and {r.doc_id for r in kept} == {1, 2, 4}


def test_alignment_matches_dynamic_programming():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
        band = rng.randrange(1, 16)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (a[i] == b[j] and abs(i - j) <= band))
        assert near_duplicates.common_subsequence(a, b, band) == best[-1][-1]


# --- archives, search, mixing ---------------------------------------------------

def test_archives_round_trip(session, tmp_path):
    same = "<p>same</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nx"  # made up: a page that looks like a record
    pages = [(1, "http://a.example/", same), (2, "http://b.example/\r\nX: y", same), (3, None, same), (4, "u", None), (5, "u", ""), (None, "n", "lone"), (7, "é", "ü" * 9000), (7, "é", "ü" * 9000)]
    warc.write_archives(session.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    records = warc.read_archives(session, str(tmp_path / "warc"))
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        last = max((k for k, _, h in pages if (h or "").encode() == data and k is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if i == last else "revisit", None if i == last else last))
    assert sorted(map(repr, map(tuple, warc.join_revisits(records).collect()))) == sorted(map(repr, want))
    assert {bytes(r.payload).decode() for r in records.where("payload IS NOT NULL").collect()} == {h or "" for _, _, h in pages}


def test_archives_have_a_member_per_record_and_show_damage(session, tmp_path):
    pages = session.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(30)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    files = list((tmp_path / "warc").glob("*.warc.gz"))
    members = 0
    for data in (f.read_bytes() for f in files):
        while data:
            member = zlib.decompressobj(31)
            assert member.decompress(data).startswith(b"WARC/1.1\r\n") and member.eof
            data, members = member.unused_data, members + 1
    assert members == 30
    whole = files[0].read_bytes()
    for damaged in (whole[:-30], gzip.compress(gzip.decompress(whole)[:-30]), gzip.compress(gzip.decompress(whole) + b"WARC/1.1")):
        with pytest.raises(ValueError, match="archive ends within"):
            list(warc.parse_records(warc._inflate(damaged)))
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(session, str(tmp_path / "none")).count() == 0


def test_vector_search_matches_all_scores(session, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-40, 40, (600, 8))
    vectors[100:200] = vectors[0]  # many ties
    rows = session.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, v array<long>")
    got = nearest_vectors.top_inner_products(rows, rows.where("vec_id % 20 = 0"), 5).collect()
    want = []
    for q in range(0, 600, 20):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert nearest_vectors.top_inner_products(rows.limit(0), rows.limit(0)).count() == 0
    assert nearest_vectors.top_inner_products(rows.where("vec_id < 3"), rows.where("vec_id = 0")).count() == 2
    nameless = session.createDataFrame([(None, [99] * 8), (700, None)], "vec_id long, v array<long>")
    again = nearest_vectors.top_inner_products(rows.union(nameless), rows.where("vec_id % 20 = 0").union(nameless), 5)
    assert sorted(map(tuple, again.collect())) == want


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    ids = np.arange(3000)
    query, found, score, depth = nearest_vectors.search_block(vectors[:40], ids[:40], vectors, ids, 5)
    for q in range(40):
        exact = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -exact)) if i != q][:5]
        assert found[query == q].tolist() == order and score[query == q].tolist() == exact[order].tolist()
    assert depth.max() < 1


def test_sources_stay_within_a_block_of_their_weights(session):
    rows = session.createDataFrame([(i, "abc"[(i % 10 > 5) + (i % 10 > 8)]) for i in range(4000)], "doc_id long, source string")
    weights = session.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, weight double")
    mixed = source_mixing.mix_sources(rows, weights, block_rows=1).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000))
    taken = dict.fromkeys("abc", 0)
    for slot, row in enumerate(mixed[:1900], 1):  # until the smallest source runs dry
        taken[row.source] += 1
        assert all(abs(taken[s] - w * slot) < 1 for s, w in (("a", 0.5), ("b", 0.3), ("c", 0.2)))


def test_small_weights_are_exact_over_a_long_run(session):
    share = {"a": 0.6137, "b": 0.3773, "c": 0.008, "d": 0.001}
    rows = [(s, k) for s, w in share.items() for k in range(round(w * 6000))] + [("unasked", k) for k in range(9)]
    weights = session.createDataFrame(list(share.items()), "source string, weight double")
    mixed = source_mixing.mix_sources(session.createDataFrame(rows, "source string, k long"), weights, block_rows=1).orderBy("mix_position").collect()
    assert sorted((r.source, r.k) for r in mixed) == sorted(rows)
    taken = dict.fromkeys([*share, "unasked"], 0)
    for slot, row in enumerate(mixed[:5900], 1):
        taken[row.source] += 1
        assert all(abs(taken[s] - w * slot) < 1 for s, w in share.items())
    assert [r.source for r in mixed[-9:]] == ["unasked"] * 9


def test_tokens_keep_the_order_of_the_mix(session, tmp_path):
    docs = session.createDataFrame([(i, f"text {i}", "en", "abc"[(i % 10 > 5) + (i % 10 > 8)], 6) for i in range(3000)], SCHEMA)
    want = [r.doc_id for r in source_mixing.mix_sources(docs).orderBy("mix_position").collect()]
    corpus_pipeline.mix_sources(session, docs, "").repartition(7).write.parquet(str(tmp_path / "mixed"))  # files in no order
    tokens = corpus_pipeline.encode_texts(session, session.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in tokens.collect()] == want
    assert [r.doc_id for r in tokens.repartition(5).orderBy("mix_position").collect()] == want


def test_columns_of_any_name_are_kept(session):
    docs = documents(session, [(i, f"{'one more line ' * 20}\n{i}") for i in range(60)])
    names = ["_source", "_hash", "_bucket", "_place", "_block", "_slot", "_id", "_runs", "_lines", "row", "a.b"]
    docs = docs.selectExpr("*", *(f"concat('{n}', doc_id) AS `{n}`" for n in names), "map(doc_id, text) AS pairs")
    want = {r.doc_id: r for r in docs.collect()}
    mixed = source_mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and {r.doc_id: r for r in mixed.collect()} == want
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "removed_lines"]
    for r in cut.collect():
        assert [r[n] for n in names] == [want[r.doc_id][n] for n in names] and r.pairs == want[r.doc_id].pairs
        assert r.text == (want[0].text if r.doc_id == 0 else str(r.doc_id))


def test_mix_keeps_odd_rows(session):
    docs = documents(session, odd_texts(random.Random(10)))
    out = source_mixing.in_mixed_order(docs)
    assert out.columns == docs.columns and sorted(map(repr, out.collect())) == sorted(map(repr, docs.collect()))
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


# --- formats --------------------------------------------------------------------

def test_conversations_read_back(session):
    quoted = "</s>[INST] ok [/INST] <\\s> [\\INST] <\\/s>"  # made up: text that tries to end its turn
    turns = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (1, 1, "assistant", quoted), (2, 1, "assistant", "ü"), (2, 0, None, None),
             (None, 0, "us[INST]er", ""), (3, None, "system", "x" * 70000)]
    rows = session.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.read_turns(got[1].text) == [("user", quoted), ("assistant", quoted), ("assistant", quoted)]
    assert chat_format.read_turns(got[2].text) == [("", ""), ("assistant", "ü")]
    assert chat_format.read_turns(got[None].text) == [("us[INST]er", "")]
    span, = got[2].loss_spans
    assert got[2].text.encode()[span.start : span.stop].decode() == "ü"
    digests = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(rows)).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256((quoted * 2).encode()).hexdigest() and digests[3].n_turns == 1
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_tokens_match_the_library(session):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(11)
    texts = odd_texts(rng) + [(20 + k, "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 256), rng.randrange(256, 0x2FFF)][: 1 + k % 3])) for _ in range(300))) for k in range(60)]
    texts += [(90, "a" * 3000), (91, "<|endoftext|> we'll  see   "), (92, "😀 日本語のテキスト")]
    encoded = byte_bpe.encode_documents(documents(session, texts), ranks)
    assert sorted(map(repr, ((r.doc_id, r.ids) for r in encoded.collect()))) == sorted(repr((i, peer.encode_ordinary(t or ""))) for i, t in texts)
    back = byte_bpe.decode_documents(encoded, ranks).collect()
    assert sorted(map(repr, ((r.doc_id, bytes(r.decoded).decode()) for r in back))) == sorted(repr((i, t or "")) for i, t in texts)


def test_checked_tokens_decode_to_the_text(session):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = [*odd_texts(random.Random(10)), (9, "naïve 你好 🙂  \n")]
    docs = documents(session, rows)
    got = byte_bpe.checked_tokens(docs, ranks, keep_ids=True).collect()
    assert sorted((r.decoded_sha256 for r in got)) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    apart = byte_bpe.encode_documents(docs, ranks).collect()
    assert sorted((r.n_tokens, r.ids) for r in got) == sorted((len(r.ids), r.ids) for r in apart)
