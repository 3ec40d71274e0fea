"""Detect personal data (PII) in text using only Spark built-in functions.

For each kind, a regular expression finds candidate spans, a checksum or range check validates them, and context words
raise or lower their score. The patterns use possessive quantifiers and match only at the start of a run of their
characters, so they run in linear time and avoid stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import select_id_and_text
from touchline.llm.spans import find_spans, concat_and_sort_spans, let

# Spans of these kinds are reported regardless of their score.
CORE_KINDS = ("email", "ip", "card", "phone")

CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.3
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version build release invoice order serial isbn sku tracking example dummy"
)

# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES = {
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


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of ten."""

    def luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return (
            F.when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check the mod-97 checksum of an IBAN without spaces.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)) <= 19, passes_luhn(_extract_digits(value))
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    iban = F.replace(value, F.lit(" "), F.lit(""))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of personal data.

    Only texts containing `marker` are searched. Spans validated by `confirm` get `score` as their base score.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    confirm: Callable[[Column], Column] = lambda _: F.lit(True)
    marker: str = ""

    def spans(self, text: Column, min_score: float) -> Column:
        def has_context_word(match: Column, words: str) -> Column:
            context = F.concat_ws(" ", match["before"], match["after"])
            return context.rlike(rf"(?iu)\b(?:{'|'.join(words.split())})\b").cast("int")

        def score_match(match: Column) -> Column:
            raw_score = (
                self.score
                + _CONTEXT_BOOST * has_context_word(match, self.supporting_words)
                - _CONTEXT_PENALTY * has_context_word(match, _NEGATIVE_CONTEXT_WORDS)
            )
            clamped = F.round(F.greatest(F.least(raw_score, F.lit(1.0)), F.lit(0.0)), 2)
            return F.when(
                self.confirm(match["value"]),
                let(clamped, lambda score: F.when(score >= min_score, score)),
            )

        matched_spans = find_spans(
            text, self.kind, self.pattern, score_match, CONTEXT_CHARS
        )
        return F.when(text.contains(self.marker), matched_spans).otherwise(F.array())


def _build_iban_pattern() -> str:
    """Build the IBAN regex.

    A match ends at its country's IBAN length, which excludes any trailing code or amount. Unlisted countries fall back
    to the generic IBAN format.
    """
    countries_by_length = {
        length: codes.replace(" ", "|") for length, codes in IBAN_COUNTRIES.items()
    }
    length_patterns = (
        f"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in countries_by_length.items()
    )
    unlisted_country = f"(?<!(?:{'|'.join(countries_by_length.values())})..)"
    fallback_pattern = unlisted_country + "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{'|'.join([*length_patterns, fallback_pattern])})(?![A-Za-z0-9])"


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)

DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "email mail contact write courriel correo",
        marker="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.5,
        "ip address host server client login",
        _is_ip_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.7,
        "card credit debit visa karte carte tarjeta",
        _is_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        _is_phone_number,
        marker="+",
    ),
    Detector(
        "iban",
        _build_iban_pattern(),
        0.8,
        "iban account bank transfer konto compte cuenta",
        _is_iban,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        "ssn social security taxpayer",
        _is_social_security_number,
        marker="-",
    ),
    Detector(
        "localphone",
        r"(?=[(2-9])(?<![0-9+][ .(-]{0,2})(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!-?[0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def personal_data_spans(
    text: Column, threshold: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return the validated personal data spans in a non-null text, sorted by start offset and then detector order.

    Scores range from 0 to 1. Spans of the `CORE_KINDS` are always reported. IBANs, social security numbers and phone
    numbers without a country code are reported only if their score reaches `threshold`; by default, the last two need
    a supporting word nearby to do so. Spans of different kinds may overlap.
    """
    return concat_and_sort_spans(
        [
            detector.spans(text, 0.0 if detector.kind in CORE_KINDS else threshold)
            for detector in detectors
        ]
    )


def scan_personal_data(
    docs: DataFrame, threshold: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and the `spans` found by `personal_data_spans` for each input row.

    A null or empty text has no spans, and long texts are scanned in full in linear time. Null and duplicate ids are
    passed through. Empty input returns an empty result. Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id",
        personal_data_spans(F.col("text"), threshold, detectors).alias("spans"),
    )
