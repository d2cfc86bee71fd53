"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score.

Arrow's linear-time regex engine first prefilters the texts to those a pattern could match. Only those are
converted to Python strings. The patterns never backtrack over a run, so long texts also take linear time.
"""

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.llm.documents import text_or_empty, unique_column_name, with_text

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5
# Context words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "invoice isbn order part serial sku tracking version".split()
)
# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>, redacted string"


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def passes_luhn(found: str) -> bool:
    """Validate the Luhn checksum used by payment cards and Canadian social insurance numbers."""
    digits = _extract_digits(found)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(found: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    account = found.replace(" ", "")
    return (
        len(account) >= 15
        and int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97
        == 1
    )


def _is_iban(found: str) -> bool:
    """Validate an IBAN. Spaced candidates must also have their country's length, as 1 in 97 passes by chance."""
    countries = IBAN_COUNTRIES_BY_LENGTH.get(len(found.replace(" ", "")), "").split()
    return (" " not in found or found[:2] in countries) and passes_mod_97(found)


def _is_card(found: str) -> bool:
    return 13 <= len(_extract_digits(found)) <= 19 and passes_luhn(found)


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_ipv6(found: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(found)) >= 2**125
    except ValueError:
        return False


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_not_plain_word(found: str) -> bool:
    return not found.rstrip(".,;!?").isalpha()


def _looks_random(found: str) -> bool:
    return 2 <= len(_extract_digits(found)) < len(found) and len(set(found)) >= 8


@dataclass(frozen=True)
class Recognizer:
    """Detection settings for one PII type.

    ``hint`` is a cheap RE2 prefilter that must match every text that ``pattern`` matches. A match validated by
    ``confirms`` gets ``score`` as its base score. If ``certain`` is set, it is always reported; otherwise it must
    reach the minimum score and cover text that earlier recognizers did not. Set ``in_groups`` for numbers written
    in digit groups, which can merge with adjacent numbers: matching is then retried from each group and with
    trailing groups dropped, so the pattern must have a bounded length.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False
    in_groups: bool = False


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip login server"
_SECRET_CONTEXT_WORDS = "api apikey auth bearer key passwd password secret token"
# Documented access key prefixes of widely used services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[abp]-"
# Card number formats: no separators, 4-4-4-4 or 4-6-5. First groups that look like a year are excluded.
_CARD_PATTERNS = (
    "[0-9]{15,16}",
    r"(?:2[2-7]|[3-6][0-9])[0-9]{2}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    r"3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5}",
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact correo courriel email mail",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _HOST_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){13}",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        True,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto",
        in_groups=True,
    ),
    # The next two match the standard formats, so they also detect a number directly adjacent to another.
    Recognizer(
        "card_number",
        "(?:[0-9][ -]?){15}",
        rf"\b(?:{'|'.join(_CARD_PATTERNS)})\b",
        passes_luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
        in_groups=True,
    ),
    Recognizer(
        "phone_number",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?:\+1 ?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        bool,
        0.5,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_ssn,
        0.5,
        "security social ssn",
    ),
    Recognizer(
        "sin",
        "[0-9][ -][0-9]{3}[ -][0-9]",
        r"\b[0-9]{3}([ -])[0-9]{3}\1[0-9]{3}\b",
        passes_luhn,
        0.3,
        "assurance insurance nas sin",
        in_groups=True,
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        bool,
        0.9,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "access_key",
        _KEY_PREFIXES,
        rf"\b(?:{_KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        bool,
        0.8,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "password",
        "(?i)passw|pwd",
        r"""(?i)(?:password|passwd|pwd)["']? ?[=:] ?["']?\K[^\s"']{6,}+""",
        _is_not_plain_word,
        0.6,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        "[A-Za-z0-9_-]{20}",
        "[A-Za-z0-9_-]{20,}+",
        _looks_random,
        0.3,
        _SECRET_CONTEXT_WORDS,
    ),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end, score), ordered by recognizer, then start.

    Offsets are zero-based code point positions with an exclusive end. Spans of the same kind never overlap, but
    spans of different kinds may. Each row is scanned independently and in full, so duplicate rows get the same
    spans. Null or empty text has no spans. Null IDs are preserved, other columns are ignored regardless of name,
    and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _findings_column(recognizers, min_score)["spans"].alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder. Text without spans, including null, is left unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")
    scanned_df = docs.withColumn(
        redacted_col, _findings_column(recognizers, min_score)["redacted"]
    )
    return with_text(scanned_df, F.coalesce(redacted_col, "text")).drop(redacted_col)


def _findings_column(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii(texts: pa.Array) -> pa.Array:
        recognizers_by_row = defaultdict(list)
        for recognizer in recognizers:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.hint)
            ).to_pylist():
                recognizers_by_row[row].append(recognizer)
        spans = [()] * len(texts)
        redacted = [None] * len(texts)
        for row, row_recognizers in recognizers_by_row.items():
            text = texts[row].as_py()
            if row_spans := _detect_spans(text, row_recognizers, min_score):
                spans[row], redacted[row] = row_spans, _redact(text, row_spans)
        fields = [
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["spans", "redacted"])

    return detect_pii(text_or_empty())


def _detect_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in _score_candidate_spans(text, recognizer):
            if recognizer.certain or (
                span.score >= min_score and 0 in covered[span.start : span.end]
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _score_candidate_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for start, end in _find_validated_matches(text, recognizer):
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(regex.findall(r"\p{L}+", context.lower()))
        context_signal = bool(words.intersection(recognizer.context.split())) - bool(
            words & NEGATIVE_CONTEXT_WORDS
        )
        score = round(recognizer.score + CONTEXT_WEIGHT * context_signal, 6)
        yield Span(recognizer.kind, start, end, min(max(score, 0.0), 1.0))


def _find_validated_matches(
    text: str, recognizer: Recognizer
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of non-overlapping matches that pass validation, from left to right."""
    last_end = 0
    for match in regex.finditer(
        recognizer.pattern, text, overlapped=recognizer.in_groups
    ):
        candidates = (
            _iter_truncated_matches(match[0], recognizer.pattern)
            if recognizer.in_groups
            else [match[0]]
        )
        if match.start() >= last_end and (
            valid_match := next(filter(recognizer.confirms, candidates), None)
        ):
            last_end = match.start() + len(valid_match)
            yield match.start(), last_end


def _iter_truncated_matches(found: str, pattern: str) -> Iterator[str]:
    """Yield the matched text, dropping one trailing group at a time while it still matches the pattern."""
    while regex.fullmatch(pattern, found):
        yield found
        found = found.rpartition(" ")[0]


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
