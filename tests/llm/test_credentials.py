"""Test credential scanning. All keys, passwords and hosts in this module are fake."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from hedgerow.llm.credentials import (
    DETECTORS,
    ENDPOINT,
    SECRET,
    CredentialScanner,
    Detector,
)
from tests.llm import samples
from tests.llm.samples import documents

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_SECRET = "madeUp0/" * 5
HEX_SECRET = "0123456789abcdef" * 2
URL = "postgres://db.example.com:5432/shop"
LOGIN_URL = "postgres://admin:madeUpPass99@db.example.com:5432/shop"
TOKEN_URL = "https://api.example.com/v1?token=nope12"

CASES = {
    "😀é PassWord\" = 'made-up1' x": [("assign", "PassWord\" = 'made-up1")],
    f"apikey:{HEX_SECRET}": [("assign", f"apikey:{HEX_SECRET}"), ("hex", HEX_SECRET)],
    f"x{HEX_SECRET[1:]}x {ACCESS_KEY_ID[:15]} password=madeup7": [],
    f"x{HEX_SECRET}x\n\n{ACCESS_KEY_ID[:16]}": [
        ("hex", HEX_SECRET),
        ("access", ACCESS_KEY_ID[:16]),
    ],
    # The first match is too short, but it consumes the key name of the second.
    "token=secret: made-up-value": [],
    "token=abc then token=made-up-value": [("assign", "token=made-up-value")],
    "paſſword=made-up-value": [],
    BARE_SECRET: [],
    f"{URL} and user=nobody": [],
    f"{ACCESS_KEY_ID} {BARE_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("bare_key", BARE_SECRET),
    ],
    f"{BARE_SECRET}{' ' * 200}{ACCESS_KEY_ID}": [
        ("bare_key", BARE_SECRET),
        ("access", ACCESS_KEY_ID),
    ],
    f"{BARE_SECRET}{' ' * 201}{ACCESS_KEY_ID}": [("access", ACCESS_KEY_ID)],
    f"{ACCESS_KEY_ID}\n \n{BARE_SECRET}": [("access", ACCESS_KEY_ID)],
    f"Use {URL}.\nuser: nobody\npasswd: nope1": [
        ("url", URL),
        ("login", "user: nobody"),
        ("short_assign", "passwd: nope1"),
    ],
    f"host=db.example.com:22 {HEX_SECRET}": [
        ("host", "host=db.example.com:22"),
        ("hex", HEX_SECRET),
    ],
    LOGIN_URL: [("url", LOGIN_URL), ("url_password", "://admin:madeUpPass99@")],
    TOKEN_URL: [("url", TOKEN_URL), ("short_assign", "token=nope12")],
    f"https://docs.example.com/{BARE_SECRET}": [],
    "user: nobody\nhost: example.com\npassword: m@de!Up#2024": [
        ("login", "user: nobody"),
        ("host", "host: example.com"),
        ("short_assign", "password: m@de!Up#2024"),
    ],
}


def test_reports_strong_matches_always_and_weak_matches_only_when_linked(spark):
    rows = CredentialScanner().find(documents(spark, CASES)).collect()
    assert {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    } == CASES


def brute_force_links(text, max_gap):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n *\n", text)]
    matches = (
        (rank, detector, match)
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text)
    )
    spans = sorted(
        (m.start(), rank, m.end(), detector)
        for rank, detector, m in matches
        if re.search(detector.condition, m[0])
    )
    linked = set()
    for a, b in product(spans, repeat=2):
        gap = max(a[0] - b[2], b[0] - a[2])
        crosses_paragraph = any(
            (a[0] < offset) != (b[0] < offset) for offset in paragraph_breaks
        )
        valid_position = gap >= 0 or (a[3].in_addresses and b[3].role == ENDPOINT)
        if (
            a[3].role == SECRET != b[3].role
            and gap <= max_gap
            and valid_position
            and not crosses_paragraph
        ):
            linked |= {a, b}
    return [
        (span[3].kind, span[0], span[2], span in linked)
        for span in spans
        if span in linked or not span[3].weak
    ]


def test_interval_join_matches_brute_force(spark):
    fragments = [
        ACCESS_KEY_ID,
        BARE_SECRET,
        HEX_SECRET,
        URL,
        LOGIN_URL,
        TOKEN_URL,
        "user=nobody",
        "secret: 'a!b#'",
    ]
    fragments += ["\n\n", " " * 25, *[" é "] * 6]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 20))
        for seed in range(400)
    ]
    rows = sorted(CredentialScanner(reach=30).find(documents(spark, texts)).collect())
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        brute_force_links(text, 30) for text in texts
    ]


def test_finds_every_match_in_credential_dense_text(spark):
    (row,) = (
        CredentialScanner()
        .find(documents(spark, [f"é {ACCESS_KEY_ID} {BARE_SECRET}\n" * 20_000]))
        .collect()
    )
    assert Counter((row.text[s.start : s.end], s.linked) for s in row.secrets) == {
        (ACCESS_KEY_ID, True): 20_000,
        (BARE_SECRET, True): 20_000,
    }


def test_login_and_endpoint_detectors_run_only_on_texts_with_candidate_secrets(spark):
    # The condition is an invalid regex, so the job fails whenever this detector finds a match.
    failing_detector = Detector("tripwire", ENDPOINT, "example", "(", weak=True)
    scanner = CredentialScanner(detectors=(*DETECTORS, failing_detector))
    rows = sorted(
        scanner.find(documents(spark, [URL, f"{URL} {ACCESS_KEY_ID}"])).collect()
    )
    assert [len(row.secrets) for row in rows] == [0, 1]
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE.PATTERN"):
        scanner.find(documents(spark, [f"{URL} {HEX_SECRET}"]))


def test_handles_edge_case_rows(spark):
    edge_case_df = samples.edge_case_documents(spark).replace(
        samples.COPIED, ACCESS_KEY_ID, "text"
    )
    rows = CredentialScanner().find(edge_case_df).collect()
    expected = [(i, int(text == samples.COPIED)) for i, text in samples.EDGE_CASE_ROWS]
    assert Counter((row.doc_id, len(row.secrets)) for row in rows) == Counter(expected)
    assert samples.preserves_extra_columns(rows)
