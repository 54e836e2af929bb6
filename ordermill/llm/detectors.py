"""Detectors for personal data (PII) and secrets: regex patterns, validators and context keywords."""

import ipaddress
from collections.abc import Callable
from typing import NamedTuple


class Detector(NamedTuple):
    """A detection rule for one type of personal data.

    Attributes:
        hint: a cheap RE2 prefilter that matches every text that ``pattern`` matches.
        pattern: finds leftmost, non-overlapping candidate spans, in the syntax of the ``regex`` package.
            ``(*SKIP)`` resumes after a run that failed to match, which keeps the search linear on very long words.
        confirms: the checksum or range validator that a candidate span must pass.
        score: the confidence in a validated span before adjusting for context.
        context: lowercase keywords that raise the confidence of a nearby span.
        is_base: whether a validated span is reported regardless of its score.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    is_base: bool = False


def _digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card_number(span: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _digits(span)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(span: str) -> bool:
    """Check for 15 to 34 characters with a valid IBAN mod-97 checksum."""
    compact = span.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_cpf(span: str) -> bool:
    """Check for a Brazilian taxpayer number (CPF) with two valid mod-11 check digits."""
    digits = _digits(span)
    check_digits = [
        sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) * 10 % 11 % 10
        for n in (9, 10)
    ]
    return digits[9:] == check_digits and len(set(digits)) > 1


def is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def is_phone_number(span: str) -> bool:
    return 9 <= len(_digits(span)) <= 15


def looks_random(span: str) -> bool:
    return (
        any(map(str.isdigit, span))
        and any(map(str.isalpha, span))
        and len(set(span)) >= 6
    )


# Keywords that make any nearby span less likely to be personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy isbn placeholder release sample serial sku test version".split()
)

_CARD_WORDS = "amex card carte cartão credit debit kreditkarte mastercard tarjeta visa"
_HOST_WORDS = "address client host ip server"
_PHONE_WORDS = (
    "call cell fax mobile phone tel telefon telefone telephone teléfono téléphone"
)
_SECRET_WORDS = "access credentials key login passwd password secret token"

DETECTORS = (
    Detector(
        kind="email",
        hint="@",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        confirms=bool,
        score=0.9,
        context="contact correo courriel email mail write",
        is_base=True,
    ),
    Detector(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=is_ipv4,
        score=0.6,
        context=_HOST_WORDS,
        is_base=True,
    ),
    Detector(
        kind="card",
        hint=r"(?:[0-9][ -]?){12}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=is_card_number,
        score=0.7,
        context=_CARD_WORDS,
        is_base=True,
    ),
    Detector(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=is_phone_number,
        score=0.7,
        context=_PHONE_WORDS,
        is_base=True,
    ),
    Detector(
        kind="iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirms=is_iban,
        score=0.85,
        context="account bank compte conta cuenta iban konto",
    ),
    # Digits next to a card or phone number, such as an expiry date, extend the match and make validation fail.
    # Standard digit groupings show where the number ends. Five or more four-digit groups are treated as tabular data.
    Detector(
        kind="grouped_card",
        hint=r"(?:[0-9][ -]?){15}",
        pattern=(
            r"(?<![\w.-])(?=[3-6])(?:[0-9]{15,16}|[0-9]{4}(?:-[0-9]{4}){3}"
            r"|(?<![0-9]{4} )[0-9]{4}(?: [0-9]{4}){3}(?! [0-9]{4}\b))(?![\w-])"
        ),
        confirms=is_card_number,
        score=0.6,
        context=_CARD_WORDS,
    ),
    Detector(
        kind="grouped_phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-]?[0-9]{4}(?![0-9])",
        confirms=is_phone_number,
        score=0.6,
        context=_PHONE_WORDS,
    ),
    Detector(
        kind="cpf",
        hint=r"[0-9]{3}-[0-9]{2}|[0-9]{11}",
        pattern=r"\b(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})\b",
        confirms=is_cpf,
        score=0.45,
        context="contribuinte cpf documento",
    ),
    Detector(
        kind="ssn",
        hint=r"[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Detector(
        kind="local_phone",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![\w-])",
        confirms=is_phone_number,
        score=0.4,
        context=_PHONE_WORDS,
    ),
    Detector(
        kind="ipv6",
        hint=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirms=is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
    Detector(
        kind="access_key",
        hint=r"A[KS]IA|gh[opsu]_",
        pattern=r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\b",
        confirms=bool,
        score=0.85,
        context=_SECRET_WORDS,
    ),
    Detector(
        kind="secret",
        hint=r"""(?i)(?:key|passwd|password|secret|token)["']? ?[=:]""",
        pattern=r"""(?i)(?:api_?key|passwd|password|secret|token)["']? ?[=:] ?["']?\K[^\s"',;]{8,}+""",
        confirms=looks_random,
        score=0.55,
        context=_SECRET_WORDS,
    ),
)
