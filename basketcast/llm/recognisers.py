"""PII recognisers, each combining a regex for candidate spans, a validator and context words."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order serial sku tracking version".split()
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Finds the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Rejected matches are not retried. The span is the pattern's capture group, if it has one. The base ``score`` is
    raised by nearby ``context`` words and lowered by negative context words. If ``certain`` is set, spans are
    reported regardless of score. ``hint`` is an RE2 prefilter used to skip most texts cheaply; it must match every
    text that contains a valid match.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            start, end = match.span(match.re.groups)
            if self.is_valid(text[start:end]):
                context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
                nearby_words = set(_LETTERS.findall(context_text.lower()))
                score = self.score + CONTEXT_BONUS * (
                    not nearby_words.isdisjoint(self.context.split())
                )
                score -= CONTEXT_PENALTY * (
                    not nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(self.kind, start, end, round(min(max(score, 0.0), 1.0), 2))


def find_spans(
    text: str, recognisers: Sequence[Recogniser], min_score: float
) -> list[Span]:
    """Return PII spans sorted by start offset, then by recogniser order.

    Unless its recogniser is ``certain``, a span is dropped if it scores below ``min_score`` or is contained in an
    earlier span.
    """
    candidates = [
        (span, recogniser.certain)
        for recogniser in recognisers
        for span in recogniser.find(text)
    ]
    spans, max_end = [], 0
    for span, certain in sorted(candidates, key=lambda candidate: candidate[0].start):
        if certain or (span.score >= min_score and span.end > max_end):
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN checksum (ISO 7064), moving the first four characters to the end and mapping A-Z to 10-35."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _make_digit_validator(
    min_len: int, max_len: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda text: min_len <= len(
        digits := _extract_digits(text)
    ) <= max_len and check(digits)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 125 > 0 and bool(
            _extract_digits(text)
        )
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    return passes_mod_97(text.replace(" ", ""))


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return (
        len(set(text)) >= 8
        and bool(_extract_digits(text))
        and bool(_LETTERS.search(text))
    )


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_IP_ADDRESS_WORDS = "address client host ip login server"
_CARD_WORDS = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
# Match card numbers with no separators or standard grouping, excluding longer runs such as a list of years.
_CARD_PATTERN = (
    r"(?<![\w.])[2-6][0-9]{13,18}(?!\w)|(?<![\w.])(?<![0-9]{4}[ -])"
    r"[2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?!\w|[ -][0-9]{4})"
)

# To avoid quadratic matching time, the email and IPv4 patterns never restart inside a run that failed to match. The
# email pattern does this by also consuming runs without a domain, which its validator then rejects.
RECOGNISERS = (
    Recogniser(
        kind="email",
        hint="@",
        pattern=r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        is_valid=lambda text: "@" in text,
        score=0.9,
        context="contact correo courriel email mail",
        certain=True,
    ),
    Recogniser(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        is_valid=_is_ipv4,
        score=0.6,
        context=_IP_ADDRESS_WORDS,
        certain=True,
    ),
    Recogniser(
        kind="card",
        hint=r"[0-9](?:[ -]?[0-9]){13}",
        pattern=r"[0-9](?:[ -]?[0-9])+",
        is_valid=_make_digit_validator(14, 19, passes_luhn),
        score=0.7,
        context=_CARD_WORDS,
        certain=True,
    ),
    Recogniser(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_make_digit_validator(10, 15),
        score=0.7,
        context=_PHONE_WORDS,
        certain=True,
    ),
    # Fallbacks for when the two patterns above consume an adjacent number (e.g. an expiry date) and fail validation.
    Recogniser(
        kind="adjoined_card",
        hint=r"[0-9](?:[ -]?[0-9]){14}",
        pattern=_CARD_PATTERN,
        is_valid=_make_digit_validator(14, 19, passes_luhn),
        score=0.55,
        context=_CARD_WORDS,
    ),
    Recogniser(
        kind="adjoined_phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?=\.? \(?[0-9])",
        is_valid=_make_digit_validator(10, 15),
        score=0.55,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        kind="iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        is_valid=_is_iban,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recogniser(
        kind="ssn",
        hint="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recogniser(
        kind="local_phone",
        hint=r"[0-9](?:[ ()./-]{0,2}[0-9]){6}",
        pattern=r"(?<![\w+])\(?[0-9](?:[ ()./-]{0,2}[0-9])+",
        is_valid=_make_digit_validator(7, 12),
        score=0.25,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        kind="ipv6",
        hint="[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        is_valid=_is_ipv6,
        score=0.6,
        context=_IP_ADDRESS_WORDS,
    ),
    Recogniser(
        kind="secret",
        hint=r"""[=:] ?["']?[A-Za-z0-9_+/-]{16}""",
        pattern=r"""[=:] ?["']?(?!/)([A-Za-z0-9_+/-]{16,}={0,2})""",
        is_valid=_looks_random,
        score=0.25,
        context="apikey bearer credential key passwd password secret token",
    ),
)
