"""Personal data and secrets against their patterns, applied plainly. All values are made up."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from airwaves.llm import personal_data, secret_scan
from rows import by_id, documents

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def holds(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
        "assign": lambda: len(m[1]) >= 6,
        "access": lambda: len(m[0]) >= 20,
        "hex": lambda: len(m[0]) >= 24,
    }[kind]()


def plain(patterns, text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if holds(kind, m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def noise(seed, pieces):
    rng = random.Random(seed)
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))


def test_personal_data_equals_plain_patterns_on_random_text():
    pieces = ["a", "é", "@", ".", "-", " ", "+", "1", "42", "255", "256", "4111111111111111", "(", ")", "b.c", "x@y.z", "\n", "_%"]
    for seed in range(4000):
        text = noise(seed, pieces)
        got = [s[:3] for s in personal_data.personal_spans(text) if s[0] in PERSONAL]
        assert got == plain(PERSONAL, text), text


def test_secrets_equal_plain_patterns_on_random_text():
    pieces = ["password", "TOKEN", "api_key", "apikey", "\"", "'", " ", ":", "=", "AKIA", "AKIAABCDEFGH", "0f", "deadbeefdeadbeef", "Q7", "é", "-", "ſecret"]
    for seed in range(4000):
        text = noise(seed, pieces)
        assert [s[:3] for s in secret_scan.scan_text(text)[0]] == plain(SECRET, text), text


def test_added_personal_data_needs_a_check_sum_or_context():
    spans = lambda t: [s[0] for s in personal_data.personal_spans(t)]
    assert spans("konto GB82 WEST 1234 5698 7654 32 THE end") == ["iban"]
    assert spans("GB83 WEST 1234 5698 7654 32") == []
    assert spans("her ssn is 078-05-1120") == ["ssn"] and spans("part 078-05-1120") == []
    assert spans("call 555-123-4567") == ["local_phone"] and spans("lot 555-123-4567") == []
    assert spans("phone +1 (017) 555-7713") == ["phone"]


def test_long_runs_take_linear_time():
    for text in ("9" * 300_000, "a" * 300_000, "1." * 150_000, "A" * 300_000, "x@" * 100_000, "+1" * 100_000):
        personal_data.personal_spans(text)
        secret_scan.scan_text(text)


def test_random_tokens_are_found_among_ordinary_ones(spark):
    rng = random.Random(5)
    tokens = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(20)]
    plain_text = ["anOrdinaryIdentifierInSomeProgram", "internationalisierungsbeauftragte", "a-slug-of-some-page-about-horses", "x" * 40]
    docs = documents(spark, [f"so {t} it goes" for t in tokens] + plain_text * 50 + [None, ""], extra="spans certain")
    found = by_id(secret_scan.find_secrets(docs))
    assert len(found) == 222
    assert all([(s["kind"], s["start"], s["end"]) for s in found[i]["spans"]] == [("random", 3, 43)] for i in range(20))
    assert all(found[i]["spans"] == [] for i in range(20, 222))


def test_odd_rows_have_defined_results(spark):
    docs = documents(spark, [None, "", "é 😀 mail a@b.example", "a@b.example"], extra="spans kind")
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 3").selectExpr("null as doc_id", "text", "lang", "source", "n_chars", "spans", "kind"))
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == 6 and sum(len(r["spans"]) for r in rows) == 4
    assert [tuple(s)[:3] for r in rows if r["doc_id"] == 2 for s in r["spans"]] == [("email", 9, 20)]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_reports_have_counts_and_digests(spark, tmp_path):
    from airwaves.llm.queries import scan_personal_data, scan_secrets

    text = "mail a@b.example from 10.0.0.1 with password = hunter22"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    row = scan_personal_data(spark, str(tmp_path)).first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 0, 0)
    assert row["spans"] == "email:5:16,ip:22:30"
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
    assert scan_secrets(spark, str(tmp_path)).first()["spans"] == "assign:36:55"
