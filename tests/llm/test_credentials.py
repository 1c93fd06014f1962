"""Secret spans over small texts; every credential here is made up for the test."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from tessera.llm.credentials import ACCESS, HEX, base_spans, credential_report, find_credentials, linked_spans, weak_spans

KEY, HASH, RANDOM = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "Zx81Kq0vTn52Lw93Rb47"  # made up


@given(st.text("AKI7f0g", max_size=60))
def test_short_forms_equal_the_plain_patterns(text):
    for short, plain, least in ((HEX, r"[0-9a-f]+", 32), (ACCESS, r"AKIA[A-Z0-9]+", 16)):
        assert [m.span() for m in short.finditer(text * 3)] == [m.span() for m in re.finditer(plain, text * 3) if len(m[0]) >= least]


def kinds(text):
    base = base_spans(text)
    return [k for _, k, _ in base], [k for _, k, _ in linked_spans(text, base)]


def test_weak_parts_need_their_complement():
    assert kinds(f"see {RANDOM} and https://db.example.org") == ([], [])
    assert kinds("login: carol and more") == ([], [])
    assert kinds(f"login: carol\n{RANDOM}") == ([], [3, 4])
    assert kinds(f"login: carol {'x ' * 300} {RANDOM}") == ([], [])
    assert kinds(f"{KEY} {RANDOM} https://db.example.org/x") == ([1], [4, 5])
    assert kinds("PassWord = 'short' token:abcdefgh.1") == ([0], [])
    assert kinds("paſsword=abcdefghij") == ([], [])  # a long s is not an s here


def test_ordinary_names_and_addresses_are_not_secrets():
    assert kinds("login: carol / See tests/integration/test_user_login_v2") == ([], [])
    assert kinds("account: carol99 wrote https://news.example.org/health/2020/covid-19-vaccination-programme") == ([], [])
    assert kinds(f"login: carol https://img.example.org/{RANDOM}") == ([], [])
    assert kinds(f"login: carol saved build/output/{RANDOM}") == ([], [])
    assert kinds(f"login: carol https://api.example.org/?k={RANDOM}") == ([], [3, 5, 4])


@given(st.lists(st.sampled_from(["login: carol", KEY, HASH, RANDOM, "secret=abcdefgh1", "https://db.example.org/x", "word " * 9]), max_size=12), st.integers(0, 60))
def test_links_equal_those_of_all_pairs(parts, scope):
    text = "\n".join(parts)
    base, weak = base_spans(text), weak_spans(text)
    near = lambda span, group: any(k in group and max(s - span[2], span[0] - e) <= scope for s, k, e in base + weak)
    groups = {3: [(0, 2, 4)], 4: [(1, 3)], 5: [(1, 3), (0, 2, 4)]}
    free = lambda span: not any(s < span[2] and span[0] < e for s, _, e in base)
    assert linked_spans(text, base, scope) == [w for w in weak if free(w) and all(near(w, g) for g in groups[w[1]])]


def test_report_counts_and_digest(spark, tmp_path):
    text = f"é token=abcdefgh1 {HASH}\n{KEY}"
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in credential_report(spark, str(tmp_path)).collect()}
    listed = f"assign:2:17,hex:18:50,access:51:{51 + len(KEY)}"
    assert (rows[7].n_assign, rows[7].n_access, rows[7].n_hex, rows[7].spans) == (1, 1, 1, listed)
    assert rows[7].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[8].spans == "" and rows[8].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_spans_of_documents(spark):
    rows = [(1, f"é {HASH}"), (2, None), (2, ""), (None, "secret=" + "z" * 50000), (4, "x " * 40000 + KEY)]
    got = {(r.doc_id, len(r.base)): r for r in find_credentials(spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, base int")).collect()}
    assert got[1, 1].base[0].asDict() == {"kind": "hex", "start": 2, "end": 34}
    assert got[None, 1].base[0]["end"] == 50007 and got[4, 1].base[0]["start"] == 80000 and (2, 0) in got
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
