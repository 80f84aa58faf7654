"""Personal data against plain regular expressions, and disguises that are led back to the source.

All addresses and numbers are made up for these tests.
"""

import hashlib
import random
import re
import time

import pytest

from mailframe.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, d in enumerate(map(int, reversed(digits))):
        total += d if place % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def brute(text):
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                yield m.start(), rank, f"{kind}:{m.start()}:{m.end()}"


def test_plain_data_match_the_patterns(spark, tmp_path):
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab1.2@@. -+()3\n0") for _ in range(rng.randint(0, 120))) for _ in range(1500)]
    texts += ["x@a.b.c@d.e f@g-h.i é@é.fr", "4539 1488 0343 6467 and 4539-1488-0343-6468", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "+1 (017) 555-7713", None, "", "9" * 50_000]
    rows = list(enumerate(texts)) + [(None, "a@b.c"), (3, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS found", "1 AS id").write.parquet(str(tmp_path / "documents.parquet"))
    got = personal_data.document_findings(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        spans = [s for _, _, s in sorted(brute(text or ""))]
        want.append((doc_id, *(sum(s.startswith(k) for s in spans) for k in PATTERNS), hashlib.sha256(",".join(spans).encode()).hexdigest(), set(spans)))

    def by_id(row):
        return row[0] is None, row[0] or 0

    for g, w in zip(sorted(got, key=by_id), sorted(want, key=by_id), strict=True):
        assert tuple(g)[:6] == w[:6]
        assert w[6] <= set(g.spans.split(",")) | {""}


@pytest.mark.parametrize("text, kind, part", [
    ("Reach john dot doe at example dot com now", "email", "john dot doe at example dot com"),
    ("é: pat.29 [at] mail5 (dot) example [dot] org!", "email", "pat.29 [at] mail5 (dot) example [dot] org"),
    ("my mail: pat at example dot com", "email", "pat at example dot com"),
    ("pаt@exаmple.com", "email", "pаt@exаmple.com"),
    ("so a​b@c​.example it is", "email", "a​b@c​.example"),
    ("call plus one nine eight eight five five five zero one zero one, please", "phone", "plus one nine eight eight five five five zero one zero one"),
    ("+33 un deux trois 45 67 89 0", "phone", "+33 un deux trois 45 67 89 0"),
    ("host 192[.]0[.]2[.]1 is down", "ip", "192[.]0[.]2[.]1"),
    ("one nine two dot zero dot two dot one", "ip", "one nine two dot zero dot two dot one"),
    ("４５３９１４８８０３４３６４６７", "card", "４５３９１４８８０３４３６４６７"),
    ("card 4539 1488 03O3 6465", "card", "4539 1488 03O3 6465"),
])
def test_disguises_are_led_back_to_the_source(text, kind, part):
    found = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [(text[a:b], k) for a, b, k in found] == [(part, kind)]


@pytest.mark.parametrize("text", [
    "Shop at example dot com.", "We met at noon at the dot on the map, one of two.", "+1 (988) 555-2485 one two", "m² and 10 º, plus un point",
    "from pat@example.org dot", "version 1.2.3.999 and 12 34 56"])
def test_ordinary_texts_hide_nothing(text):
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


@pytest.mark.parametrize("part", ["a", "a@", "1", "1.", " ", "one ", "@a.b", "dot ", " at ", "(", "+1 "])
def test_long_repetitive_texts_take_linear_time(part):
    text, start = part * (400_000 // len(part)), time.perf_counter()
    personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert time.perf_counter() - start < 10
