"""Test secret scanning and redaction. All keys, tokens and passwords here are fake, and most are randomly generated."""

import base64
import random
import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.secret_scan import SecretScanner
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

SCANNER = SecretScanner()
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE00000"
RANDOM_SECRET = base64.b64encode(random.Random(0).randbytes(24)).decode()
SURROUNDING_TEXTS = (
    "",
    'import os\nclient = Client(region="north", retries=3)\n',
    generate_text("around", 200) + "\n",
)


def find_reference_spans(text: str, group: int = 2) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '\"\n😀",
                "ToKeN",
                "apikey",
                "to\u212aen",
                "AKIA",
                "ABCDEF",
                HEX[:16],
                "123",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regardless_of_novel_findings(fragments):
    text = "".join(fragments)
    assert [
        span for span in SCANNER.spans(text) if span[0] != "novel"
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "around", SURROUNDING_TEXTS, ids=["alone", "in code", "in prose"]
)
def test_detects_random_strings_in_sensitive_context(around):
    rng, detected = random.Random(1), []
    templates = (
        "Authorization: Bearer {}",
        "db://loader:{}@host",
        "signing_key <- '{}'",
        "The password is {}.",
    )
    for _ in range(200):
        secret = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 60))
        )
        text = f"{around}{rng.choice(templates).format(secret)}\n{around}"
        detected.append(
            [text[start:end] for _, start, end in SCANNER.spans(text)] == [secret]
        )
    assert sum(detected) >= 198


@pytest.mark.parametrize(
    "around", SURROUNDING_TEXTS, ids=["alone", "in code", "in prose"]
)
@pytest.mark.parametrize(
    "line",
    [
        "key <- getAccessTokenFromCache()",
        "Bearer YOUR_API_KEY_HERE",
        "auth with settings.default_password",
        "the key is in /etc/service/private_key.pem",
        "new RefreshTokenProviderFactory",
        "session xxxx-xxxx-xxxx-xxxx-xxxx",
        "the key to incomprehensibilities",
        f"checksum {RANDOM_SECRET}",
        f"the key\n{RANDOM_SECRET}",
        "def Qzx_wvK_jhpRm_fgTb():\n    return key or self.Qzx_wvK_jhpRm_fgTb()",
    ],
)
def test_ignores_identifiers_placeholders_and_strings_outside_sensitive_context(
    around, line
):
    assert SCANNER.spans(f"{around}{line}\n{around}") == []


@pytest.mark.parametrize(
    "around", SURROUNDING_TEXTS, ids=["alone", "in code", "in prose"]
)
@pytest.mark.parametrize(
    ("line", "secret"),
    [
        ("db://loader:{}@host", "Xk29fLq0Zr"),
        ("db://loader:{}@host/name", "x7#Kq@9z&L"),
        ("pwd={}", "Xk29fLq0Zr7b"),
        ("connect(pwd={})", "x7#Kq@9z"),
        ("/login?pwd={}&user=ann", "Xk29fLq0"),
        ('password = "{}"', "x7#Kq@9zLm2&Tb4!Rw"),
        ('password = "{}"', "Xk29fLq0Zr7bW3nV8#q@9z"),
        ("'passphrase': '{}',", 'x7 "Kq;9zLm'),
    ],
)
def test_detects_full_span_of_short_and_punctuated_secrets(around, line, secret):
    text = f"{around}{line.format(secret)}\n{around}"
    assert [
        text[start:end] for kind, start, end in SCANNER.spans(text) if kind == "novel"
    ] == [secret]


@pytest.mark.parametrize(
    "line",
    [
        "pwd=changeme",
        "pwd=Xk29fLq",
        "key = user_name",
        "pwd: <password>",
        "key: überprüfung",
        "http://a:8080/Xq7/z@b",
    ],
)
def test_ignores_plain_words_too_short_values_and_ports(line):
    assert SCANNER.spans(line) == []


@pytest.mark.parametrize(
    "line",
    ["key = self.key", "pwd = getpass()", "keys = text.split()", 'key = row["id"]'],
)
def test_ignores_code_that_fetches_credentials(line):
    assert SCANNER.spans(line) == []


def test_whole_matches_include_key_name_and_enforce_min_value_length():
    scanner = SecretScanner(SCANNER.dictionary, whole_matches=True)
    assert scanner.spans(f'😀 Token = "{HEX}" passwd:1234567') == [
        ("assign", 2, 43),
        ("hex", 11, 43),
    ]


def test_detects_repeated_secrets_and_private_key_blocks():
    assert len(SCANNER.spans(f"Bearer {RANDOM_SECRET}\n" * 3)) == 3
    key_lines = [
        base64.b64encode(random.Random(seed).randbytes(48)).decode()
        for seed in range(3)
    ]
    text = "\n".join(
        [
            "-----BEGIN MADE-UP PRIVATE KEY-----",
            *key_lines,
            "-----END MADE-UP PRIVATE KEY-----",
        ]
    )
    assert [text[start:end] for _, start, end in SCANNER.spans(text)] == key_lines


def test_corpus_trained_scanner_ignores_known_identifiers_but_detects_secrets(spark):
    corpus_scanner = SecretScanner.for_corpus(
        create_documents_df(
            spark, enumerate([f"Zwirbel quokka Vyxthorp {RANDOM_SECRET}"] * 5)
        )
    )
    line = "key Zwirbel_quokka_Vyxthorp"
    assert (len(SCANNER.spans(line)), corpus_scanner.spans(line)) == (1, [])
    assert len(corpus_scanner.spans(f"key {RANDOM_SECRET}")) == 1


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = generate_text("long", 100_000)
    expected_redactions = {
        f'😀 token = "{HEX}" and {ACCESS}{HEX}': '😀 token = "<SECRET>" and <SECRET>',
        f"{long_text} bearer {RANDOM_SECRET}": f"{long_text} bearer <SECRET>",
        "passwd:1234567 PASSWD:12345678": "passwd:1234567 PASSWD:<SECRET>",
    }
    rows = [*make_edge_case_rows(), *enumerate(expected_redactions)]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "spans")
    scanner = SecretScanner.for_corpus(docs_df)
    expected_spans = [(doc_id, scanner.spans(text or "")) for doc_id, text in rows]
    assert to_multiset(
        scanner.with_spans(docs_df).select("doc_id", "spans")
    ) == to_multiset(expected_spans)
    assert dict(expected_spans)[0] == [
        ("assign", 11, 43),
        ("hex", 11, 43),
        ("access", 49, 75),
        ("hex", 60, 97),
    ]

    redacted_df = scanner.redact(docs_df)
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [(doc_id, expected_redactions.get(text, text)) for doc_id, text in rows]
    )
    assert_conflicting_columns_preserved(redacted_df, "spans")
    assert (
        SecretScanner.for_corpus(docs_df.limit(0))
        .with_spans(docs_df.limit(0))
        .isEmpty()
    )
