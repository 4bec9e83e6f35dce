"""Tests for secret detection and masking. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re
import time
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    mask_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted_rows

HEX_TOKEN = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = ["Token", "api_key=", "passwd: ", "AKIA", "made0up", *" :=\"'é\n"]


def scan_for_secrets(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (f'😀 token = "{HEX_TOKEN}"', [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)]),
        (
            f"x {HEX_TOKEN[1:]} {FAKE_ACCESS_KEY[:-1]} {FAKE_ACCESS_KEY}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ("a 'API_KEY' : 'abcdef' or passwd=abcde", [("assign", "abcdef")]),
        ("a token=token: abcdefgh", []),
        ("a toKen=abcdefgh, but no to\u212aen=abcdefgh", [("assign", "abcdefgh")]),
    ],
)
def test_detects_secret_patterns(text, wanted):
    assert scan_for_secrets(text) == wanted


@pytest.mark.parametrize(
    "text",
    [
        'db_pass = "Zx9!kq#2"',
        "self.clientSecretValue: str = r'Zx9!kq#2'",
        '{"user": "kim", "private_key": "Zx9!kq#2"}',
        "config['signing-key'] = 'Zx9!kq#2'",
        "authHeader := `Zx9!kq#2`",
        "$login = ['pwd' => 'Zx9!kq#2'];",
        "db:\n  passphrase: Zx9!kq#2  # rotate\n  host: somewhere",
        "export DB_PASS=Zx9!kq#2\n",
        "Server=db;Pwd=Zx9!kq#2;Port=1",
        "<login><passphrase>Zx9!kq#2</passphrase></login>",
        'Don\'t do this: connect(host="db", pwd="Zx9!kq#2")',
        'db.password.prod = "Zx9!kq#2"',
        'pwd = os.getenv("P", "Zx9!kq#2")',
        'pwd = os.environ.get("DB_PWD1") or "Zx9!kq#2"',
        'user, port, pwd = "Kimberly1", 5432, "Zx9!kq#2"',
        'connect(\n    host, pwd="Zx9!kq#2")',
        "db:\n  password: |\n    Zx9!kq#2 \r\n\n  host: Somewhere1",
        'PWD = (\n    """Zx9!kq#2"""\n)',
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text):
    assert scan_for_secrets(text) == [("literal", "Zx9!kq#2")]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ('a = "Zx9!kq#2"\nb = a\nlabel = "Harmless1"\npwd = b', ["Zx9!kq#2"]),
        ('a = "Zx9"; b = "kq#2A"; pwd = a + b', ["Zx9", "kq#2A"]),
        ('a = "Old1old1"\na = "New2new2"\npwd = a\na = "Late3late"', ["New2new2"]),
        ('a, b = "Zx9!kq#2", "Harmless1"\na, b = b, a\npwd = b', ["Zx9!kq#2"]),
        ("V=Zx9!kq#2\nDB_PASS=${V}\n", ["Zx9!kq#2"]),
        ('v = "Zx9!kq#2"\npwd = f"{v}"', ["Zx9!kq#2"]),
    ],
)
def test_detects_secrets_via_constant_propagation(text, wanted):
    assert scan_for_secrets(text) == [("propagated", literal) for literal in wanted]


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/run/db/Login1"',
        'pwd = "changeme"; db_pass = "********"; auth = "<your key here>"',
        'pwd = os.environ["DB_PWD"]\npwd = read_from_vault("Login1")\npwd = other_name',
        'password.prompt.text = "Enter1it"\npassword: |\nhost: Somewhere1',
        'if pwd == "Zx9!kq#2": compass = "North1north"',
        "The key: patience. Here is the pass: it lies high in the mountains.",
    ],
)
def test_no_false_positives_on_benign_code_and_prose(text):
    assert scan_for_secrets(text) == []


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, HEX_TOKEN, FAKE_ACCESS_KEY]), max_size=25
    ).map("".join)
)
def test_patterns_match_reference_scanner(text):
    def skip_chars(pos: int, allowed: str, max_chars: int = len(text)) -> int:
        return pos + min(max_chars, len(text[pos:]) - len(text[pos:].lstrip(allowed)))

    def match_span(kind: str, pos: int) -> tuple[int, int]:
        if kind == "hex":
            return pos, skip_chars(pos, "0123456789abcdef")
        if kind == "access":
            return pos, (
                skip_chars(pos, ascii_uppercase + digits)
                if text.startswith("AKIA", pos)
                else pos
            )
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            operator_pos = skip_chars(skip_chars(pos + len(name), "\"'", 1), " ")
            if text.lower().startswith(name, pos) and text.startswith(
                (":", "="), operator_pos
            ):
                start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                return start, skip_chars(start, ascii_letters + digits + "+/_.=-")
        return pos, pos

    expected = set()
    for kind, min_length in (("assign", 6), ("access", 20), ("hex", 24)):
        pos = 0
        while pos < len(text):
            start, end = match_span(kind, pos)
            expected |= {(start, end, kind)} if end - start >= min_length else set()
            pos = end if end > start else pos + 1
    assert {
        finding[:3] for finding in find_secrets(text) if finding.kind in SECRET_PATTERNS
    } == expected


def test_duplicate_rows_each_get_findings(spark):
    rows = collect_sorted_rows(
        scan_secrets(documents(spark, [FAKE_ACCESS_KEY] * 3, [1, 1, None]))
    )
    assert [len(row["secrets"]) for row in rows] == [1] * 3


def test_adversarial_inputs_scan_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        'a=a+"x";',
        '\\"',
        "k=(",
        "a=",
        's+="x"\n',
        "x=f(",
        "<a>",
        '"""a=',
        "\n-k:",
    ):
        find_secrets(fragment * 10_000)
    for fragment in ("a,", "a,b = c,", " key: |\n ", "a=get("):
        find_secrets(fragment * 10_000)
    assert time.process_time() - start_time < 10


def test_long_option_chain_yields_single_finding():
    text = "-key=" * 50_000 + "Zx9"
    assert scan_for_secrets(text) == [("literal", text[len("-key=") :])]


def test_masks_secrets_and_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'{HEX_TOKEN} and token = "{HEX_TOKEN}", pwd = "Zx9!kq#2"',
    ]
    docs_df = documents(spark, texts)
    *edge_case_rows, secret_row = collect_sorted_rows(
        mask_secrets(scan_secrets(docs_df))
    )
    assert [(r["masked"], r["secrets"]) for r in edge_case_rows] == [
        (text or "", []) for text in EDGE_CASE_TEXTS
    ]
    assert secret_row["masked"] == '[SECRET] and token = "[SECRET]", pwd = "[SECRET]"'
    assert secret_row["n_secrets"] == 4 and secret_row["_result"] == "extra"
    assert not find_secrets(secret_row["masked"])
    assert scan_secrets(documents(spark, [])).count() == 0


def test_job_hashes_pattern_findings_and_lists_all_spans(spark, tmp_path):
    texts = [f'é secret:{HEX_TOKEN} pwd="Zx9!kq#2"', None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    secret_row, null_row = collect_sorted_rows(
        jobs.secret_findings(spark, str(tmp_path))
    )
    assert (secret_row["n_assign"], secret_row["n_access"], secret_row["n_hex"]) == (
        1,
        0,
        1,
    )
    assert secret_row["spans"] == "assign:9:33,hex:9:33,literal:39:47"
    assert (
        secret_row["base_sha256"] == hashlib.sha256(b"assign:9:33,hex:9:33").hexdigest()
    )
    assert (null_row["spans"], null_row["base_sha256"]) == (
        "",
        hashlib.sha256().hexdigest(),
    )


def test_job_counts_and_offsets_match_regex_on_arbitrary_unicode(spark, tmp_path):
    patterns = {
        "assign": (
            "(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"
            "[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
            "[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    special_chars = [*"\0\t\r\x85ſKİ ﻿￿😀\U0010ffff", "é"]
    fragments = [
        *FRAGMENTS,
        *special_chars,
        HEX_TOKEN,
        HEX_TOKEN[1:],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        "SECRET",
        "PassWord",
        "apikey",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    all_unicode_chars = "".join(
        chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000
    )
    texts += [
        None,
        f"{all_unicode_chars} token={HEX_TOKEN} {FAKE_ACCESS_KEY}",
        "\n".join(texts),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    rows = collect_sorted_rows(jobs.secret_findings(spark, str(tmp_path)))
    for text, row in zip(texts, rows, strict=True):
        spans = sorted(
            (match.start(1), pattern_index, kind, match.end(1))
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in patterns] == [
            serialized_spans.count(kind) for kind in patterns
        ]
