"""Parsers that expand an anchor match into a PII span.

Each parser takes a text with ASCII letters lowercased and an anchor within it, and returns
(start, end, is_valid) for the parsed span. The next match of the same kind starts after that end.
"""

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

Reading = tuple[int, int, bool]
CharPredicate = Callable[[str], bool]


class Anchor(NamedTuple):
    start: int
    end: int
    floor: int

    @property
    def nothing(self) -> Reading:
        """An empty result at `floor`, the end of the previous span, so no text is consumed."""
        return self.floor, self.floor, False


def _one_of(characters: str) -> CharPredicate:
    return frozenset(characters).__contains__


_ALPHANUMERIC = string.ascii_lowercase + string.digits
_is_digit = _one_of(string.digits)
_is_alphanumeric = _one_of(_ALPHANUMERIC)
_is_mailbox_char = _one_of(_ALPHANUMERIC + "._%+-")
_is_host_label_char = _one_of(_ALPHANUMERIC + "-")
_is_ipv6_char = _one_of(_ALPHANUMERIC + ":.")
_is_handle_char = _one_of(_ALPHANUMERIC + "_")
_is_phone_char = _one_of(string.digits + " ().-")
_is_url_char = _one_of(_ALPHANUMERIC + "-._~:/?#@!$&*+,;=%")
_is_secret_char = _one_of(_ALPHANUMERIC + "-._~+/=!@#$%^&*")
_is_separator_char = _one_of(" \t:=#.\"'")

# Words allowed between a keyword and its value, and URL query keys that identify a user.
_FILLER_WORDS = ("number", "no", "nr")
_PII_KEYS = {"email", "user", "username", "uid", "session", "sid", "token", "password"}


def email(text: str, anchor: Anchor) -> Reading:
    return _parse_email_address(text, anchor, _is_mailbox_char, _is_host_label_char)


def international_email(text: str, anchor: Anchor) -> Reading:
    """Parse an address with non-ASCII letters, which `email` matches partially at best.

    Only cased letters are accepted, as caseless scripts often put no space around an address.
    """
    start, end, is_valid = _parse_email_address(
        text,
        anchor,
        lambda char: _is_mailbox_char(char) or char.islower() or char.isupper(),
        lambda char: _is_host_label_char(char) or char.islower() or char.isupper(),
    )
    return start, end, is_valid and not text[start:end].isascii()


def handle(text: str, anchor: Anchor) -> Reading:
    """Parse an @handle in prose. Reject likely code: one that starts a line or is called."""
    end = _skip_while(text, anchor.end, _is_handle_char)
    before = text[max(anchor.start - 2, 0) : anchor.start]
    after = text[end : end + 2]
    in_prose = before[1:] == " " and not before[0].isspace()
    token_continues = (
        after[:1] == "("
        or after[:1].isalpha()
        or (after[:1] == "." and after[1:].isalnum())
    )
    is_valid_name = 3 <= end - anchor.end <= 30 and text[anchor.end].isalpha()
    return anchor.start, end, in_prose and is_valid_name and not token_continues


def ip_address(text: str, anchor: Anchor) -> Reading:
    end = first_octet_end = _skip_while(text, anchor.start, _is_digit)
    for _ in range(3):
        if text[end : end + 1] != "." or not _is_digit(text[end + 1 : end + 2]):
            return anchor.start, first_octet_end, False
        end = _skip_while(text, end + 1, _is_digit)
    octets = [octet.lstrip("0") or "0" for octet in text[anchor.start : end].split(".")]
    return (
        anchor.start,
        end,
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def ipv6_address(text: str, anchor: Anchor) -> Reading:
    """Parse an IPv6 address.

    Requires at least three groups and a digit, which excludes most slices and scoped names in code.
    """
    start = _skip_back_while(text, anchor, _is_alphanumeric)
    first_group = text[start : anchor.start]
    has_valid_start = 0 < len(first_group) <= 4 or text.startswith("::", start)
    if not has_valid_start or first_group.strip(string.hexdigits):
        return start, anchor.end, False
    value = text[start : _skip_while(text, anchor.end, _is_ipv6_char)].rstrip(".")
    value = value if value.endswith("::") else value.removesuffix(":")
    num_groups = sum(map(bool, value.split(":"))) + ("." in value)
    return (
        start,
        start + len(value),
        num_groups >= 3 and bool(_extract_digits(value)) and _is_ipv6(value),
    )


def card_number(text: str, anchor: Anchor) -> Reading:
    end = _skip_groups(text, anchor.start, _is_digit, " -")
    digits = _extract_digits(text[anchor.start : end])
    return anchor.start, end, 13 <= len(digits) <= 19 and _passes_luhn(digits)


def international_phone(text: str, anchor: Anchor) -> Reading:
    if not _is_digit(text[anchor.end : anchor.end + 1]):
        return anchor.nothing
    number = _read_phone_candidate(text, anchor.end)
    return (
        anchor.start,
        anchor.end + len(number),
        9 <= len(_extract_digits(number)) <= 15,
    )


def personal_url(text: str, anchor: Anchor) -> Reading:
    """Parse a URL that contains credentials or a query key that identifies a user."""
    url_tail = text[anchor.end : _skip_while(text, anchor.end, _is_url_char)].rstrip(
        ".,;:!?"
    )
    location, _, query = url_tail.partition("?")
    query_keys = {
        pair.partition("=")[0] for pair in query.split("&") if pair.partition("=")[2]
    }
    has_pii = "@" in location.partition("/")[0] or not query_keys.isdisjoint(_PII_KEYS)
    return anchor.start, anchor.end + len(url_tail), has_pii


def _keyword_parser(
    parse: Callable[[str, int, str], tuple[int, bool]],
) -> Callable[..., Reading]:
    """Wrap `parse(text, start, gap)` as a parser for the value that follows a keyword anchor.

    `start` is the offset of the value, and `gap` is the text between the keyword and the value.
    """

    def parse_from_anchor(text: str, anchor: Anchor) -> Reading:
        start = _skip_while(text, anchor.end, _is_separator_char)
        if text[anchor.start - 1 : anchor.start].isalnum() or start == anchor.end:
            return anchor.nothing
        for filler in _FILLER_WORDS:
            filler_end = start + len(filler)
            if text.startswith(filler, start) and _is_separator_char(
                text[filler_end : filler_end + 1]
            ):
                start = _skip_while(text, filler_end, _is_separator_char)
        end, is_valid = parse(text, start, text[anchor.end : start])
        return start, end, is_valid

    return parse_from_anchor


@_keyword_parser
def local_phone(text: str, start: int, gap: str) -> tuple[int, bool]:
    number = _read_phone_candidate(text, start)
    return start + len(number), 7 <= len(_extract_digits(number)) <= 15


@_keyword_parser
def iban(text: str, start: int, gap: str) -> tuple[int, bool]:
    """Parse an IBAN, consuming groups until the mod-97 checksum passes."""
    candidate, position = "", start
    while (end := _skip_while(text, position, _is_alphanumeric)) > position:
        candidate += text[position:end]
        if len(candidate) > 34 or not (
            candidate[:2].isalpha() and candidate[2:4].isdigit()
        ):
            break
        digits = "".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])
        if len(candidate) >= 15 and int(digits) % 97 == 1:
            return end, True
        position = end + text.startswith(" ", end)
    return start, False


@_keyword_parser
def account_number(text: str, start: int, gap: str) -> tuple[int, bool]:
    end = _skip_groups(text, start, _is_digit, " -")
    return end, 8 <= len(_extract_digits(text[start:end])) <= 20


@_keyword_parser
def social_security_number(text: str, start: int, gap: str) -> tuple[int, bool]:
    end = _skip_groups(text, start, _is_digit, " -")
    digits = _extract_digits(text[start:end])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    in_valid_range = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return end, len(digits) == 9 and in_valid_range


@_keyword_parser
def secret(text: str, start: int, gap: str) -> tuple[int, bool]:
    """Parse an assigned value of at least eight characters with both letters and digits."""
    if "=" not in gap and ":" not in gap:
        return start, False
    value = text[start : _skip_while(text, start, _is_secret_char)].rstrip(".")
    has_letters_and_digits = any(map(_is_digit, value)) and any(map(str.isalpha, value))
    return start + len(value), len(value) >= 8 and has_letters_and_digits


def _parse_email_address(
    text: str,
    anchor: Anchor,
    is_mailbox_char: CharPredicate,
    is_label_char: CharPredicate,
) -> Reading:
    start = _skip_back_while(text, anchor, is_mailbox_char)
    end = _skip_groups(text, anchor.end, is_label_char, ".")
    if start == anchor.start or "." not in text[anchor.end : end]:
        return anchor.nothing
    return start, end, True


def _read_phone_candidate(text: str, start: int) -> str:
    return text[start : _skip_while(text, start, _is_phone_char)].rstrip(" ().-")


def _skip_while(text: str, position: int, predicate: CharPredicate) -> int:
    while position < len(text) and predicate(text[position]):
        position += 1
    return position


def _skip_back_while(text: str, anchor: Anchor, predicate: CharPredicate) -> int:
    position = anchor.start
    while position > anchor.floor and predicate(text[position - 1]):
        position -= 1
    return position


def _skip_groups(
    text: str, start: int, predicate: CharPredicate, separators: str
) -> int:
    """Return the end offset of groups of matching characters joined by single separators."""
    end = _skip_while(text, start, predicate)
    while (
        start < end < len(text) - 1
        and text[end] in separators
        and predicate(text[end + 1])
    ):
        end = _skip_while(text, end + 1, predicate)
    return end


def _extract_digits(value: str) -> str:
    return "".join(filter(_is_digit, value))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
