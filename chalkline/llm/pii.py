"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, plus signs, colons, digits, URL
schemes and keywords such as "iban". Each anchor triggers its registered parsers, which expand to the
boundaries of a value and validate it. No PII kind rescans a range, so a scan runs in linear time.
"""

import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm import pii_parsers as parsers
from chalkline.llm.batches import TextFunction, map_text_batches
from chalkline.llm.frames import unpack_with_text, pack_row

# Maps each PII kind to its parser and lowercase anchors. Spans are returned in this order.
_PARSERS_BY_KIND = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, string.digits),
    "card": (parsers.card_number, string.digits),
    "phone": (parsers.international_phone, ["+"]),
    "intl_email": (parsers.international_email, ["@"]),
    "ipv6": (parsers.ipv6_address, [":"]),
    "handle": (parsers.handle, ["@"]),
    "url": (
        parsers.personal_url,
        ["http://", "https://", "ftp://", "sftp://", "ssh://"],
    ),
    "local_phone": (
        parsers.local_phone,
        ["tel", "phone", "telephone", "mobile", "fax"],
    ),
    "iban": (parsers.iban, ["iban"]),
    "account": (
        parsers.account_number,
        ["account", "acct", "konto", "compte", "cuenta"],
    ),
    "ssn": (parsers.social_security_number, ["ssn", "social security"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class PiiScanner:
    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, (parse, anchors) in _PARSERS_BY_KIND.items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), anchor_parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        # Lowercase only ASCII letters to preserve character offsets.
        text = text.encode().lower().decode()
        scan_offsets = dict.fromkeys(_PARSERS_BY_KIND, 0)
        spans_by_kind = defaultdict(list)
        for last_index, (anchor_length, anchor_parsers) in self._automaton.iter(text):
            anchor_start = last_index + 1 - anchor_length
            for kind, parse in anchor_parsers:
                if anchor_start >= scan_offsets[kind]:
                    start, end, is_valid = parse(
                        text,
                        parsers.Anchor(
                            anchor_start, last_index + 1, scan_offsets[kind]
                        ),
                    )
                    scan_offsets[kind] = end
                    if is_valid:
                        spans_by_kind[kind].append(Span(kind, start, end))
        return [
            span for kind in _PARSERS_BY_KIND for span in spans_by_kind.get(kind, ())
        ]

    def masked(self, text: str) -> str:
        """Mask repeatedly until no PII is found, since masking a value can expose an adjacent one."""
        while spans := self.spans(text):
            parts, cursor = [], 0
            for kind, start, end in sorted(
                spans, key=lambda span: (span.start, -span.end)
            ):
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            text = "".join([*parts, text[cursor:]])
        return text


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add `pii`, an array of (kind, start, end) with code point offsets, ordered by kind and start.

    Spans of the same kind never overlap, but spans of different kinds may. Null and empty texts have
    no spans. Rows are scanned independently, so null ids and duplicate rows are allowed.

    Long texts are not truncated. An existing `pii` column is overwritten, all other columns pass
    through, and empty input produces empty output.
    """
    return docs.withColumn(
        "pii", map_text_batches(_make_scanner_factory(PiiScanner.spans), _SPANS_TYPE)
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span with its kind, such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged into one mask. Null texts and texts without spans are unchanged.
    """
    masked_text = map_text_batches(
        _make_scanner_factory(PiiScanner.masked), pa.string()
    )
    return unpack_with_text(
        docs.select(pack_row(), "text"), F.when(F.isnotnull("text"), masked_text)
    )


def _make_scanner_factory(
    method: Callable[[PiiScanner, str], object],
) -> Callable[[], TextFunction]:
    def create_batch_scanner() -> TextFunction:
        scanner = PiiScanner()
        return lambda texts: [method(scanner, text) for text in texts]

    return create_batch_scanner
