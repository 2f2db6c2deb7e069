"""Detect, validate and pseudonymize personal identifiers (PII) while preserving their formats."""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from tapeloom.llm.kernels import dates

# Maps (domain, number, size) one-to-one to another number in range(size).
PermuteFn = Callable[[str, int, int], int]

# If several kinds match at the same position, the first listed takes precedence. Access keys are matched by provider prefix.
_IDENTIFIER_PATTERN = re.compile(
    r"""
      (?i:password|passwd|secret|token|api[_-]?key)["']?\ ?[=:]\ ?["']?(?P<secret>[A-Za-z0-9+/_-]{8,}+)(?![\w.]*@)
    | \b(?:AKIA|ASIA|gh[opsu]_|sk_live_|xox[bp]-)(?P<access_key>[A-Za-z0-9-]{16,})
    | (?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,})
    | (?<![\w:-])(?=[0-9A-Fa-f]{2,4}[:-])(?:
        (?P<mac>[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5}))
      | (?P<ipv6>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})
      )(?![:.-]?\w)(?!::)
    | (?<!\w)(?<![0-9][.-])(?=[0-9A-Z(+])(?:
        (?P<iban>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\ [A-Z0-9]{4}){3,7}(?:\ [0-9]{1,3})?))
      | (?P<card>[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))
      | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
      | (?P<date>DATE)
      | (?P<ipv4>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
      | (?P<phone>(?:\+?1[ .-])?(?:\([0-9]{3}\)\ ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}
                 | \+[0-9](?:(?!\ (?:DATE))[ .()-]{0,2}[0-9]){7,14}(?![/:]\w))
      )(?![.-]?[0-9])(?:(?!\w)|(?=T[0-9]))
    """.replace("DATE", dates.PATTERN),
    re.VERBOSE,
)
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_]|-..-|AKIA|ASIA|xox")

_DIGIT_CLASSES = [string.digits]
# Hexadecimal letters have separate classes so that a hexadecimal secret stays hexadecimal.
_SECRET_CLASSES = [
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
]
_OCTET_CLASSES = [
    [str(n) for n in range(low, high)] for low, high in [(0, 10), (10, 100), (100, 256)]
]
_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
# Longer values are permuted in chunks of this many symbols to keep the cost linear in their length.
_SYMBOLS_PER_CHUNK = 256


def replace_identifiers(text: str, step: PermuteFn) -> tuple[str, list[dict]]:
    """Replace each valid identifier with a pseudonym of the same length; return the new text and the replaced spans."""
    spans = []

    def replace_match(match: re.Match) -> str:
        kind = match.lastgroup
        replacement = _REPLACERS[kind](match[kind], step)
        if replacement is None:
            return match[0]
        spans.append({"kind": kind, "start": match.start(kind), "end": match.end(kind)})
        return text[match.start() : match.start(kind)] + replacement

    return (
        _IDENTIFIER_PATTERN.sub(replace_match, text)
        if _PREFILTER_PATTERN.search(text)
        else text
    ), spans


def _permute_symbols(
    symbols: Sequence[str],
    classes: Sequence[Sequence[str]],
    domain: str,
    step: PermuteFn,
) -> list[str]:
    """Permute symbols as a mixed-radix number. Each symbol stays in its class; symbols in no class are unchanged."""
    result = list(symbols)
    indexed_alphabets = [
        (position, alphabet)
        for position, symbol in enumerate(symbols)
        for alphabet in classes
        if symbol in alphabet
    ]
    for chunk_start in range(0, len(indexed_alphabets), _SYMBOLS_PER_CHUNK):
        chunk = indexed_alphabets[chunk_start : chunk_start + _SYMBOLS_PER_CHUNK]
        number = 0
        size = 1
        for position, alphabet in chunk:
            number = number * len(alphabet) + alphabet.index(symbols[position])
            size = size * len(alphabet)
        number = step(f"{domain}/{chunk_start}", number, size)
        for position, alphabet in reversed(chunk):
            number, index = divmod(number, len(alphabet))
            result[position] = alphabet[index]
    return result


def _permute_preserving_case(
    value: str, letters: str, domain: str, step: PermuteFn
) -> str:
    """Permute digits and ``letters`` case-insensitively, preserving the case at each position."""
    lowercased = [symbol.lower() if symbol.isascii() else symbol for symbol in value]
    permuted = _permute_symbols(lowercased, [string.digits, letters], domain, step)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, permuted)
    )


def _compute_luhn_check_digit(payload: str) -> str:
    digits = [int(symbol) for symbol in reversed(payload) if symbol.isdigit()]
    return str(
        -sum(
            digit if position % 2 else sum(divmod(2 * digit, 10))
            for position, digit in enumerate(digits)
        )
        % 10
    )


def _replace_card(value: str, step: PermuteFn) -> str | None:
    if _compute_luhn_check_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + "".join(
        _permute_symbols(value[1:-1], _DIGIT_CLASSES, "card", step)
    )
    return payload + _compute_luhn_check_digit(payload)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(symbol, 36)) for symbol in f"{account}{country}00" if symbol != " "
    )
    return f"{98 - int(number) % 97:02}"


def _replace_iban(value: str, step: PermuteFn) -> str | None:
    country, account = value[:2], value[4:]
    if _compute_iban_check_digits(country, account) != value[2:4]:
        return None
    account = "".join(
        _permute_symbols(account, [string.digits, string.ascii_uppercase], "iban", step)
    )
    return country + _compute_iban_check_digits(country, account) + account


def _replace_ssn(value: str, step: PermuteFn) -> str | None:
    invalid_ssn_pattern = re.compile(r"^(000|666|9)|-00-|-0000")
    if invalid_ssn_pattern.search(value):
        return None
    while invalid_ssn_pattern.search(
        value := "".join(_permute_symbols(value, _DIGIT_CLASSES, "ssn", step))
    ):
        pass
    return value


def _replace_date(value: str, step: PermuteFn) -> str | None:
    day, date_format = dates.read(value)
    if day is None or not _FIRST_DAY <= day < _END_DAY:
        return None
    while True:
        day = _FIRST_DAY + timedelta(
            step("date", (day - _FIRST_DAY).days, (_END_DAY - _FIRST_DAY).days)
        )
        # Cycle-walk until the formatted date parses back with the same shape and field order.
        if dates.read(formatted := date_format.write(day))[1] == date_format:
            return formatted


def _replace_ipv4(value: str, step: PermuteFn) -> str | None:
    octets = value.split(".")
    if not all(octet in _OCTET_CLASSES[len(octet) - 1] for octet in octets):
        return None
    return ".".join(_permute_symbols(octets, _OCTET_CLASSES, "ipv4", step))


def _replace_ipv6(value: str, step: PermuteFn) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _permute_preserving_case(value[4:], "abcdef", "ipv6", step)


def _replace_mac(value: str, step: PermuteFn) -> str:
    return _permute_preserving_case(value, "abcdef", "mac", step)


def _replace_phone(value: str, step: PermuteFn) -> str:
    national_start = [
        position for position, symbol in enumerate(value) if symbol.isdigit()
    ][-10:][0]
    return value[:national_start] + "".join(
        _permute_symbols(value[national_start:], _DIGIT_CLASSES, "phone", step)
    )


def _replace_email(value: str, step: PermuteFn) -> str:
    prefix, dot, tld = value.rpartition(".")
    return (
        _permute_preserving_case(prefix, string.ascii_lowercase, "email", step)
        + dot
        + tld
    )


def _replace_secret(value: str, step: PermuteFn) -> str | None:
    if value.isalpha() and len(value) < 16 and value[1:].islower():
        return None
    return "".join(_permute_symbols(value, _SECRET_CLASSES, "secret", step))


_REPLACERS = {
    "secret": _replace_secret,
    "access_key": _replace_secret,
    "email": _replace_email,
    "iban": _replace_iban,
    "card": _replace_card,
    "ssn": _replace_ssn,
    "date": _replace_date,
    "ipv4": _replace_ipv4,
    "ipv6": _replace_ipv6,
    "mac": _replace_mac,
    "phone": _replace_phone,
}
