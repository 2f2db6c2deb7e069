"""Tests that pseudonyms are valid, consistent, key-dependent and reversible. All identifiers and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm.kernels.feistel import step
from tapeloom.llm.kernels.identifiers import replace_identifiers
from tapeloom.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_dicts, collect_tuples

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "1987-06-05": "date",
    "29.02.2000": "date",
    "25/12/1999": "date",
    "1987/06/05": "date",
    "6/5/1987": "date",
    "25-12-1999": "date",
    "5 June 1987": "date",
    "05-MAY-1987": "date",
    "September 30, 2001": "date",
    "Feb. 3 1964": "date",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "00:00:5E:00:53:AF": "mac",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0123": "phone",
    "Ada.Lö.42@mail.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "2023-02-30",
    "192.0.2.256",
    "1.2.3.4.5",
]
INVALID_IDENTIFIERS += [
    "31 June 1987",
    "13/13/1987",
    "May 1987",
    "2001::db8::1",
    "1230:45:10",
    "12:30:45",
    "face::add",
]

FORWARD, BACKWARD = (
    partial(step, b"made-up key", direction=direction) for direction in (1, -1)
)


def to_pseudonym(value: str) -> str:
    return replace_identifiers(value, FORWARD)[0]


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_step_is_invertible_permutation_without_fixed_points(size):
    permuted = [FORWARD("test", number, size) for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(
        mapped != number and BACKWARD("test", mapped, size) == number
        for number, mapped in enumerate(permuted)
    )


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_pseudonym_is_valid_and_preserves_format(value):
    pseudonymized, spans = replace_identifiers(f"see {value}.", FORWARD)
    assert spans == [
        {"kind": VALID_IDENTIFIERS[value], "start": 4, "end": 4 + len(value)}
    ]
    assert value not in pseudonymized and shape(pseudonymized) == shape(f"see {value}.")
    assert replace_identifiers(pseudonymized, BACKWARD) == (f"see {value}.", spans)


@pytest.mark.parametrize(
    "value", [*INVALID_IDENTIFIERS, "3.14", "the secret: happiness"]
)
def test_invalid_identifiers_are_unchanged(value):
    assert replace_identifiers(value, FORWARD) == (value, [])


def test_adjacent_identifiers_are_all_replaced():
    for first in VALID_IDENTIFIERS:
        for second in VALID_IDENTIFIERS:
            kinds = [
                span["kind"]
                for span in replace_identifiers(f"{first} {second}", FORWARD)[1]
            ]
            assert kinds == [VALID_IDENTIFIERS[first], VALID_IDENTIFIERS[second]], (
                first,
                second,
            )


def test_pseudonym_is_consistent_across_formats():
    assert to_pseudonym("4111-1111-1111-1111").replace("-", "") == to_pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", to_pseudonym("+1 (212) 555-0147")) == "1" + to_pseudonym(
        "212-555-0147"
    ).replace("-", "")
    assert to_pseudonym("ADA@EXAMPLE.COM").lower() == to_pseudonym("ada@example.com")
    assert datetime.strptime(
        to_pseudonym("05.06.1987"), "%d.%m.%Y"
    ) == datetime.fromisoformat(to_pseudonym("1987-06-05"))


@pytest.mark.parametrize(
    "secret, pattern",
    [
        ('token = "00ff17ab00ff17ab"', 'token = "[0-9a-f]{16}"'),
        ("AKIA" + "MADEUP" * 2 + "TEST", "AKIA[A-Z]{16}"),
    ],
)
def test_secret_pseudonym_preserves_prefix_and_charset(secret, pattern):
    pseudonym = to_pseudonym(secret)
    assert (
        re.fullmatch(pattern, pseudonym)
        and pseudonym != secret == replace_identifiers(pseudonym, BACKWARD)[0]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.ip_addresses(v=4))
def test_ipv4_pseudonym_is_valid_and_reversible(address):
    pseudonym = ipaddress.ip_address(to_pseudonym(str(address)))
    assert pseudonym != address and replace_identifiers(str(pseudonym), BACKWARD)[
        0
    ] == str(address)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.sampled_from(
        [
            "{0:%d/%m/%Y}",
            "{0.month}/{0.day}/{0.year}",
            "{0.day} {0:%B %Y}",
            "{0:%b %d, %Y}",
        ]
    ),
)
def test_date_pseudonym_preserves_format_and_is_reversible(day, date_format):
    original = date_format.format(day)
    pseudonym = to_pseudonym(original)
    assert (
        pseudonym != original
        and shape(pseudonym) == shape(original)
        and replace_identifiers(pseudonym, BACKWARD)[0] == original
    )


def test_document_pseudonyms_are_consistent_per_secret_and_reversible(spark):
    identifiers = " and ".join(VALID_IDENTIFIERS)
    rows = [
        *edge_case_rows(),
        (1, identifiers),
        (2, f"{generate_text(1, 30_000)} {'x' * 100_000} {identifiers}"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "pii")
    pseudonymized = pseudonymize(docs, "one secret")
    result = {row["doc_id"]: row for row in collect_dicts(pseudonymized)}
    assert_clashing_columns_kept(result.values())
    assert result[2]["text"].endswith(result[1]["text"]) and len(
        result[2]["pii"]
    ) == len(VALID_IDENTIFIERS)
    assert (result[9001]["text"], result[9001]["pii"], result[9002]["pii"]) == (
        None,
        [],
        [],
    )
    assert collect_tuples(
        restore(pseudonymized, "one secret"), "doc_id", "text"
    ) == collect_tuples(docs, "doc_id", "text")
    assert (
        pseudonymize(docs, "another secret").filter("doc_id = 1").first().text
        != result[1]["text"]
    )
    assert pseudonymize(make_documents(spark, []), "one secret").isEmpty()
