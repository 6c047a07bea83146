"""Personal data against the plain patterns in Python; terms that reveal it."""

import hashlib
import random
import re

from blotter.llm.private_data import find_private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")] if ok else []
    return ",".join(s for *_, s in sorted(spans))


def made_up_texts():
    """Random joins of invented fragments of addresses, numbers and marks."""
    rng = random.Random(8)
    parts = ["a@b.co", "x.y+z@mail-1.example.com", "@", ".", "_q", "-", " ", "1.2.3.4", "256.1.1.1", "0001.02.3.255", "4111 1111 1111 1111", "4111111111111111", "12", "+1 (555) 010-9999", "+", "(", "é😀", "\n", "word", "99999999999999999999", "5"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    return [None, "", *texts, "1" * 30_000, "a" * 50_000, "a@b.c " * 30_000]


def test_matches_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string").repartition(4)
    for r in find_private_data(docs).collect():
        want = expected(texts[r.doc_id])
        base = ",".join(s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS)
        assert (base, r.base_sha256) == (want, hashlib.sha256(want.encode()).hexdigest()), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(re.findall(f"{k}:", want)) for k in PATTERNS]


def test_terms_that_reveal_an_address(spark):
    """A made-up name goes with one made-up address; common words don't."""
    rows = [(i, f"ask Quillon about number{i} at {'Q@mail' if i % 2 else 'q@MAIL'}.example.com please") for i in range(5)]
    rows += [(10 + i, f"please about text {i}") for i in range(300)]
    found = {r.doc_id: r.spans for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("remove:4:11" in found[i] and found[i].count(",") == 1 for i in range(5))
    assert not any(found[i] for i in found if i >= 10)


def test_terms_far_from_the_address(spark):
    """Made-up letters: a long and a short name at the top, the address at the end, the name again between."""
    filler = "please write about text " * 10
    rows = [(i, f"Quillon Bo, {filler}(Quillon) {filler}q@mail.example.com") for i in range(5)]
    rows += [(10 + i, f"{filler}{i}") for i in range(300)]
    found = {r.doc_id: r.spans for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    again = rows[0][1].index("(") + 1
    assert all(found[i].startswith(f"remove:0:7,remove:8:10,remove:{again}:{again + 7},email:") for i in range(5)), found[0]
    assert not any(found[i] for i in found if i >= 10)


def test_empty_table_and_odd_ids(spark):
    schema = "doc_id long, text string"
    assert find_private_data(spark.createDataFrame([], schema)).count() == 0
    rows = find_private_data(spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")], schema)).collect()
    assert [r.spans for r in rows] == ["email:0:5"] * 3
