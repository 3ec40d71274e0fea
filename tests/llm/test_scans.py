"""Tests for secret and PII detection. All credentials, addresses, accounts and numbers are synthetic."""

import math
import random
import re
import string
from collections import Counter
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import make_documents_df, edge_case_rows
from tests.support import assert_same_rows, get_executed_plan
from touchline.llm.corpus import read_corpus_table
from touchline.llm.personal_data import DETECTORS, IBAN_COUNTRIES, scan_personal_data
from touchline.llm.queries import personal_data_findings, secret_findings
from touchline.llm.secret_scan import max_window_entropy, scan_secrets


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *" \n:=\"'._-+@()😀é0159aF",
    *(
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "token=",
        "AKIA",
        "Q7W8E9R1",
        "0123abcd9876",
    ),
    *("a@b.c", "x.y", "1.2.", "255", "256", "0000000000007"),
    *(
        "4111 1111 ",
        "1111-1111",
        "4111111111111111",
        "+1 (555) ",
        "555-0100",
        "10.0.0.1",
    ),
]
SCANS = [(scan_secrets, SECRET_RULES), (scan_personal_data, PII_RULES)]
QUERIES = [(secret_findings, SECRET_RULES), (personal_data_findings, PII_RULES)]


def reference_spans(text, rules):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def looks_random(match):
    value = match[0]
    allow_list_pattern = (
        r"[0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[a-z]*([A-Z][a-z]{2,})+[0-9]{0,4}"
        r"|.*(?i:abcdefgh|01234567|example|placeholder|changeme|dummy|redacted|xxxxxx).*"
    )
    is_word_sequence = all(
        re.fullmatch("([A-Z]?[a-z]+|[A-Z]+)?[0-9]{0,4}", word)
        for word in re.split("[/_-]", value)
    )
    charset_thresholds = {
        "[0-9a-f]+|[0-9A-F]+": 3.0,
        "([0-9a-z]+|[0-9A-Z]+)=*": 3.55,
        ".*": 3.8,
    }
    threshold = next(
        bits
        for pattern, bits in charset_thresholds.items()
        if re.fullmatch(pattern, value)
    )
    max_entropy = max(
        entropy(value[start : start + 20]) for start in range(len(value) - 19)
    )
    return (
        max_entropy >= threshold
        and not is_word_sequence
        and not re.fullmatch(allow_list_pattern, value)
    )


def is_vouched_for(kind, match):
    context = (
        f"{match.string[: match.start()][-40:]} {match.string[match.end() :][:40]}"
    )
    (detector,), context_words = (d for d in DETECTORS if d.kind == kind), set(
        re.findall(r"\w+", context.lower())
    )
    negative_words = (
        "version build release invoice order serial isbn sku tracking example dummy"
    )
    return context_words & set(
        detector.supporting_words.split()
    ) and not context_words & set(negative_words.split())


def leaves_one(match):
    iban = match[0].replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


IBAN_PATTERNS = (
    f"{code}[0-9]{{2}}( ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
    for code in codes.split()
)
EXTENDED_RULES = {
    secret_findings: {"entropy": (r"[A-Za-z0-9+/_-]{20,}={0,2}", looks_random)},
    personal_data_findings: {
        "iban": (
            f"(?<![A-Za-z0-9])({'|'.join(IBAN_PATTERNS)})(?![A-Za-z0-9])",
            leaves_one,
        ),
        "ssn": (
            r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])",
            partial(is_vouched_for, "ssn"),
        ),
        "localphone": (
            r"(?<![0-9+])(?<![0-9+][ .(-])(?<![0-9+][ .(-]{2})(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
            r"[0-9]{3}[ .-][0-9]{4}(?!-?[0-9])",
            partial(is_vouched_for, "localphone"),
        ),
    },
}


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def collect_spans(spark, scan, texts, **options):
    rows = (
        scan(make_documents_df(spark, list(enumerate(texts))), **options)
        .sort("doc_id")
        .collect()
    )
    return [
        [(kind, texts[doc_id][start:end], score) for kind, start, end, score in spans]
        for doc_id, spans in rows
    ]


@pytest.mark.parametrize(("scan", "rules"), SCANS)
def test_rule_spans_match_regex_reference(spark, scan, rules):
    rng = random.Random(1)
    rows = [
        *edge_case_rows(),
        *((doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(3000)),
    ]
    rows.append((3000, "".join(rng.choices(FRAGMENTS, k=200_000))))
    actual = scan(make_documents_df(spark, rows)).collect()
    expected = [(doc_id, reference_spans(text, rules)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(rules)
    assert_same_rows(
        [
            (row.doc_id, [span[:3] for span in row.spans if span.kind in rules])
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("scan", "expected"),
    [
        (scan_secrets, {"7": {"hex"}}),
        (scan_personal_data, {"b.": {"email"}, "1.": {"ip"}}),
    ],
)
def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark, scan, expected):
    templates = {
        "7": "{}",
        "7 ": "{}",
        "z": "{}@",
        "b.": "a@{}",
        "Word_": "{}",
        "1.": "+{}",
    }
    actual = collect_spans(
        spark,
        scan,
        [
            template.format(unit * (300_000 // len(unit)))
            for unit, template in templates.items()
        ],
    )
    assert {
        unit: {span[0] for span in spans}
        for unit, spans in zip(templates, actual)
        if spans
    } == expected
    assert scan(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("query", "rules"), QUERIES)
def test_queries_match_reference_without_python_udfs_or_shuffle(
    spark, medium_data, query, rules
):
    expected = []
    for doc in read_corpus_table(spark, medium_data).collect():
        spans = reference_spans(doc.text, rules)
        counts, all_spans = Counter(span[0] for span in spans), reference_spans(
            doc.text, rules | EXTENDED_RULES[query]
        )
        digest = sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *(counts[kind] for kind in rules),
                digest,
                format_spans(all_spans),
            )
        )
    findings = query(spark, medium_data)
    assert findings.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in rules),
        "base_sha256",
        "spans",
    ]
    assert_same_rows(findings, expected)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(findings))


@pytest.mark.parametrize(("query", "rules"), QUERIES)
def test_extended_rule_spans_match_reference_with_dense_matches(
    spark, tmp_path, query, rules
):
    rng = random.Random(5)
    fragments = [
        "SSN:",
        "call",
        "order",
        "BIC",
        "100",
        "é😀",
        "some plain words",
        "123-45-6789",
        "666-45-6789",
    ]
    fragments += [
        "(212) 555-0100",
        "BE68 5390 0754 7034",
        "BE69 5390 0754 7034",
        "AT611904300234573201",
        "10.0.0.1",
    ]
    fragments += [
        "k9Zp2Xw7Lm4Vb8Rt1Yc6Hn3==",
        "QuickBrownFoxJumpsOverLazyDog",
        "9f6c14b74d08e89b42d3a456",
        "212.555.0100",
    ]
    rows = [
        (n, rng.choice([" ", ", "]).join(rng.choices(fragments, k=15)))
        for n in range(500)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, format_spans(reference_spans(text, rules | EXTENDED_RULES[query])))
        for doc_id, text in rows
    ]
    assert all(
        any(kind in spans for _, spans in expected) for kind in EXTENDED_RULES[query]
    )
    assert_same_rows(query(spark, str(tmp_path)).select("doc_id", "spans"), expected)


def test_incremental_entropy_matches_brute_force_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab01Z+/"[: rng.randint(1, 7)], k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    texts += [
        "",
        *(
            "a" * prefix_length + "0123456789+/" + "a" * 4000
            for prefix_length in (4084, 4085, 4095, 4096)
        ),
    ]
    expected = [
        max((entropy(text[i : i + 12]) for i in range(len(text) - 11)), default=None)
        for text in texts
    ]
    actual = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", max_window_entropy(F.col("text"), 12)
    )
    assert_same_rows(actual, list(enumerate(expected)))


def test_entropy_rule_detects_random_keys_in_each_charset(spark):
    rng = random.Random(3)
    alphabets = [
        string.digits + letters
        for letters in ("ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    actual = collect_spans(spark, scan_secrets, [f"use {key} here" for key in keys])
    detected = [
        ("entropy", key) in [span[:2] for span in spans]
        for key, spans in zip(keys, actual)
    ]
    assert min(sum(detected[start : start + 200]) for start in (0, 200, 400)) >= 190


def test_sliding_window_detects_padded_key_and_allow_list_suppresses_false_positives(
    spark,
):
    padded_key = "q" * 200 + "k9Zp2Xw7Lm4Vb8Rt1Yc6Hn3" + "q" * 200
    non_secrets = [
        "123e4567-e89b-42d3-a456-9f6c14b74d08",
        "usr/local/share/quickbrownfox/jumps_v2",
        "QuickBrownFoxJumpsOverLazyDog",
        "Donaudampfschifffahrtsgesellschaft",
        "k9Zp2Xw7Lm4Vb8EXAMPLERt1Yc6Hn3",
    ]
    actual = collect_spans(
        spark, scan_secrets, [padded_key, "password = changeme", *non_secrets]
    )
    assert [[span[0] for span in spans] for spans in actual] == [
        ["entropy"],
        ["assign"],
        *[[]] * len(non_secrets),
    ]
    assert (
        collect_spans(spark, scan_secrets, non_secrets[-1:], allow_list=())[0][0][0]
        == "entropy"
    )


def test_pii_checksum_validation_and_context_scoring(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": [("iban", "BE68 5390 0754 7034", 1.0)],
        "IBAN ES91 2100 0418 4502 0005 1332 EUR": [
            ("iban", "ES91 2100 0418 4502 0005 1332", 1.0)
        ],
        "IBAN: AT611904300234573201 100 euros": [("iban", "AT611904300234573201", 1.0)],
        "SSN: 123-45-6789, 234-56-7890": [
            ("ssn", "123-45-6789", 0.6),
            ("ssn", "234-56-7890", 0.6),
        ],
        "IBAN: DE88370400440532013000.": [],
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.7)],
        "my credit 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 1.0)],
        "my credit 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.2)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "Call (212) 555-0100": [("localphone", "(212) 555-0100", 0.6)],
        "Call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 0.9)],
        "sizes 212 555 0100": [],
    }
    assert (
        dict(zip(cases, collect_spans(spark, scan_personal_data, list(cases)))) == cases
    )
