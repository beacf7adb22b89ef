"""Detect and redact personal data (PII) using regex matching, checksum validation and context-word scoring.

All logic is built from column expressions, so there is no shuffle and no Python runs on the executors.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from metercast.functions.arrays import generate_array
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import null_to_zero

# Confidence scores range from 0 to 100.
MIN_SCORE = 50
CUE_BONUS, DOUBT_PENALTY = 30, 20
CONTEXT_CHARS = 40

# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "dummy",
)
# Country codes grouped by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: int, start_byte: long, end_byte: long>>"
# A packed offset stores a byte count in its high 32 bits and a character count in its low 32 bits.
_HALF_BITS = 32


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data.

    Spans are the leftmost matches of ``pattern`` that pass the ``confirms`` validator. ``score`` is the base score,
    boosted when a context word from ``cues`` is nearby. ``pattern`` only runs on texts matching the prefilter ``hint``.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: int
    cues: tuple[str, ...]
    hint: str = "[0-9]"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride each round to avoid quadratic time on long arrays."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, null_to_zero(get(acc, i - stride)))
        )

    def scan(numbers: Column) -> Column:
        rounds = ceil(log2(size(numbers) + 1)).cast("int")
        return aggregate(
            generate_array(rounds, lambda power: F.pow(2, power).cast("int")),
            numbers,
            apply_stride,
        )

    return _let(values, scan)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check the IBAN checksum: move the first four characters to the end, map letters to 10-35, and expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: _let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _has_valid_ipv4_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_valid_ipv6_groups(match: Column) -> Column:
    """Check that an IPv6 address has all eight groups, or three to seven groups and a single ``::``."""
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("(?=::)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_valid_ssn(match: Column) -> Column:
    """Reject Social Security numbers with area 000, 666 or 900-999, group 00, or serial 0000."""
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _iban_pattern() -> str:
    alternatives = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(alternatives)})(?!\w)"


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "host", "address", "client", "login")

# Quantifiers are possessive and matches start only at token boundaries. This does not change the matches, but keeps
# matching linear and the stack shallow for tokens of any length.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        90,
        ("email", "mail", "contact", "courriel", "correo"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_ipv4_octets,
        70,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        _make_card_validator(16, 19),
        80,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, 70, _PHONE_CONTEXT_WORDS
    ),
)
# The last three are prone to false positives, so they reach MIN_SCORE only when a context word is nearby.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        90,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w|:[\w:])",
        _has_valid_ipv6_groups,
        60,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _make_card_validator(13, 15),
        35,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        35,
        ("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+)-])(?<![0-9)][ .])(?:\([0-9]{2,5}\) ?)?[0-9]{2,}+(?:[ .-][0-9]{2,}+)*+(?!\w)",
        _has_phone_length,
        25,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    # Padding falls inside the window only where the text ends, so a truncated word never matches as a context word.
    space = lit(" ")
    window_size = lit(CONTEXT_CHARS + 1)
    context_window = concat(
        right(concat(space, before), window_size),
        space,
        left(concat(after, space), window_size),
    )

    def compute_score(context: Column) -> Column:
        has_positive, has_negative = (
            context.rlike(rf"(?iu)\PL(?:{'|'.join(words)})\PL")
            for words in (recognizer.cues, NEGATIVE_CONTEXT_WORDS)
        )
        return (
            recognizer.score
            + CUE_BONUS * has_positive.cast("int")
            - DOUBT_PENALTY * has_negative.cast("int")
        )

    return least(_let(context_window, compute_score), lit(100))


def _find_recognizer_spans(recognizer: Recognizer, text: Column) -> Column:
    """Return one recognizer's validated spans, with offsets from a cumulative sum of match and gap lengths."""

    def pack_lengths(substring: Column) -> Column:
        return shiftleft(octet_length(substring).cast("long"), _HALF_BITS) + F.length(
            substring
        )

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        offsets = {"start": end - pack_lengths(match), "end": end}
        fields = {
            "kind": lit(recognizer.kind),
            **{name: offset % (1 << _HALF_BITS) for name, offset in offsets.items()},
            "score": _score_match(recognizer, before, after),
            **{
                f"{name}_byte": shiftright(offset, _HALF_BITS)
                for name, offset in offsets.items()
            },
        }
        return when(recognizer.confirms(match), struct(*alias_columns(fields)))

    def locate_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(
                matches, lambda match, i: pack_lengths(gaps[i]) + pack_lengths(match)
            ),
            operator.add,
        )
        return array_compact(
            transform(
                ends, lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1])
            )
        )

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            _let(
                split(text, recognizer.pattern),
                lambda gaps: locate_spans(matches, gaps),
            ),
        )

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_matched)


def find_personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the spans described in :func:`with_personal_data` for any text column."""
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def run_recognizers(has_hint: Column) -> Column:
        spans_by_kind = [
            when(
                has_hint[hints.index(recognizer.hint)],
                _find_recognizer_spans(recognizer, text),
            )
            for recognizer in recognizers
        ]
        return flatten(
            array_compact(array(*spans_by_kind).cast(f"array<{_SPANS_SCHEMA}>"))
        )

    return F.filter(
        _let(array(*map(text.rlike, hints)), run_recognizers),
        lambda span: span["score"] >= min_score,
    )


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``personal_data``: the spans ``(kind, start, end, score, start_byte, end_byte)`` in ``text``.

    Spans are sorted by kind, in ``recognizers`` order, and then by start. Offsets are in code points and UTF-8 bytes,
    with exclusive ends; spans of different kinds may overlap. A match that fails validation is dropped, and its
    substrings are not retried. A recognizer's ``cues`` and the ``NEGATIVE_CONTEXT_WORDS`` affect the score within
    ``CONTEXT_CHARS`` of a span, stopping at the adjacent match of the same kind. At the default ``min_score``,
    negative context never filters out a span from the ``BASE_RECOGNIZERS``.

    Null and empty texts have no spans. Each input row, including duplicates, yields one output row, and empty input
    yields none. All other columns pass through, preserving nulls. Texts are scanned in full, with no limit on length
    or span count.
    """
    return docs.withColumn(
        "personal_data", find_personal_data_spans(col("text"), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each :func:`with_personal_data` span in ``text`` with a label such as ``[EMAIL]``, keeping all rows.

    Overlapping spans share the label of the earliest span; if two start together, the longer one is used. Null text
    stays null.
    """

    def build_sort_key(span: Column) -> Column:
        return struct(
            *alias_columns(
                {
                    "start": span["start_byte"],
                    "shortness": -span["end_byte"],
                    "kind": span["kind"],
                }
            )
        )

    def replace_spans(spans: Column, max_ends: Column, data: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substr(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def render_gap_and_label(span: Column, i: Column) -> Column:
            prev_end = null_to_zero(get(max_ends, i - 1))
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), label),
            )

        return concat_ws(
            "",
            transform(spans, render_gap_and_label),
            slice_text(null_to_zero(array_max(max_ends)), F.length(data)),
        )

    def redact(spans: Column) -> Column:
        max_ends = _prefix_scan(
            transform(spans, lambda span: -span["shortness"]), greatest
        )
        data = text.cast("binary")
        return _let(
            struct(*alias_columns({"reach": max_ends, "data": data})),
            lambda bound: replace_spans(spans, bound.reach, bound.data),
        )

    text = col("text")
    spans = sort_array(
        transform(
            find_personal_data_spans(text, recognizers, min_score), build_sort_key
        )
    )
    return docs.withColumn("text", when(text.isNotNull(), _let(spans, redact)))
