"""Personal data in texts, found with built-in column functions only.

Regular expressions propose spans. Checksums confirm those that have one: the
Luhn check for card numbers, the remainder modulo 97 for bank accounts. What
has no checksum starts with a lower score, which a telling word near the span,
on the same line, raises over the threshold, such as "phone" by a bare number.

Kinds: email, ip, card and phone (international, with a leading +) need no
context. iban, ssn and local_phone are further kinds.

Spans are folded in blocks of bounded size, each over its own part of the text,
so the time for a text with very many spans grows with its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats (++) never give back what they matched, so long runs of word signs or digits are
# read once. The look-behinds let a match begin only where the leftmost match can begin.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 14 to 19 digits, and no further digit on either side that the same number could take in.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Countries by the length of their account numbers. It tells where a number ends when capitals or digits follow.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTHS = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_COUNTRIES.items())
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN_LENGTHS})(?![A-Za-z0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-]?[0-9])"

THRESHOLD = 0.5
_CONTEXT_SCORE = 0.4
_CONTEXT_LENGTH = 100
_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """What proposes a span of one kind, confirms it, and the words around it that speak for it."""

    name: str
    pattern: str
    score: float
    hint: str
    confirm: object = None
    context: str | None = None


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right last digit by Luhn's rule."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number, its first four signs moved to the end and letters read as 10 to 35, leaves 1."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(add(rest, sign))) == 1


KINDS = (
    Kind("email", EMAIL, 0.9, "@"),
    Kind("ip", IP, 0.9, ".", lambda found: found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")),
    Kind("card", CARD, 0.9, "", lambda found: passes_luhn(_digits(found))),
    Kind("phone", PHONE, 0.9, "+", lambda found: F.length(_digits(found)).between(10, 15)),
    Kind("iban", IBAN, 0.9, "", passes_mod_97),
    Kind("ssn", SSN, 0.2, "-", None, r"\bssn|social security"),
    Kind("local_phone", LOCAL_PHONE, 0.2, "", None, r"\b(?:phone|tel|telephone|mobile|fax|call)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where the value is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _by_block(items: Column, start: Column, advance: Callable, work: Callable) -> Column:
    """The results of `work(block, start)` over blocks of `items`, where `advance(start, item)` leads to the next start."""

    def over(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_items) - 1, F.lit(0)) / _BLOCK).cast("int"))
        return F.transform(numbers, lambda number: F.slice(all_items, number * _BLOCK + 1, F.lit(_BLOCK)))

    def follow(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(block, F.element_at(starts, -1), advance)))

    def apply(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(start), follow)
        return F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), work)

    return _once(_once(items, over), apply)


def _spans_of(text: Column, kind: Kind, order: int) -> Column:
    """All confirmed spans of one kind, as structs of start, order, end, kind and score."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")

    def advance(at: Column, pair: Column) -> Column:
        return at + F.length(pair["before"]) + F.length(pair["found"])

    def spans_in(block: Column, begin: Column) -> Column:
        """The spans of a block that begins at `begin`, with telling words looked up in the text around the block."""
        around = F.greatest(begin - _CONTEXT_LENGTH, F.lit(0))

        def fold(near: Column) -> Column:
            def place(state: Column, pair: Column) -> Column:
                start = state["at"] + F.length(pair["before"])
                end = start + F.length(pair["found"])
                score = F.lit(kind.score)
                if kind.context:
                    first = F.greatest(start - _CONTEXT_LENGTH, F.lit(0))
                    before = F.substring(near, first - around + 1, start - first)
                    after = F.substring(near, end - around + 1, F.lit(_CONTEXT_LENGTH))
                    told = before.rlike(rf"(?i)(?:{kind.context})[^\n]*$") | after.rlike(rf"(?i)^[^\n]*(?:{kind.context})")
                    score = score + F.when(told, _CONTEXT_SCORE).otherwise(0.0)
                span = F.struct(
                    start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")
                )
                fits = score >= THRESHOLD
                if kind.confirm is not None:
                    fits = fits & kind.confirm(pair["found"])
                return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

            return F.aggregate(block, F.struct(begin.alias("at"), nothing.alias("spans")), place, lambda state: state["spans"])

        if not kind.context:
            return fold(text)
        length = F.aggregate(block, begin, advance) - around + _CONTEXT_LENGTH
        return _once(F.substring(text, around + 1, length), fold)

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("found"))
    spans = F.flatten(_by_block(pairs, F.lit(0), advance, spans_in))
    # Cheap tests keep texts without such a span from being cut up.
    worth = text.rlike(kind.pattern) if not kind.hint else text.contains(kind.hint) & text.rlike(kind.pattern)
    return F.when(worth, spans).otherwise(nothing)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a whole text, by start, then kind as listed in KINDS.

    An array of structs: `start` and `end` count characters (end exclusive),
    `order` is the place of the kind. Spans of different kinds may overlap. A
    null or empty text gives an empty array.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(whole, kind, order) for order, kind in enumerate(KINDS)]))


def span_list(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are replaced as one."""

    def advance(at: Column, span: Column) -> Column:
        return F.greatest(at, span["end"])

    def replaced(block: Column, begin: Column) -> Column:
        """The text from `begin` to the end of the block's spans."""

        def fold(part: Column) -> Column:
            def replace(state: Column, span: Column) -> Column:
                kept = F.substring(part, state["at"] - begin + 1, span["start"] - state["at"])
                begun = F.concat(state["text"], kept, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
                return F.struct(
                    advance(state["at"], span).alias("at"),
                    F.when(span["start"] >= state["at"], begun).otherwise(state["text"]).alias("text"),
                )

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("text")), replace, lambda state: state["text"])

        return _once(F.substring(text, begin + 1, F.aggregate(block, begin, advance) - begin), fold)

    end = F.array_max(F.transform(spans, lambda span: span["end"]))
    parts = F.array_join(_by_block(spans, F.lit(0), advance, replaced), "")
    return F.when(F.size(spans) > 0, F.concat(parts, F.substring(text, end + 1, F.length(text)))).otherwise(text)


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with personal data in `text_col` replaced by its kind; all other columns and null texts stay."""
    spans = "_personal_spans"
    return (
        docs.withColumn(spans, personal_spans(F.col(text_col)))
        .withColumn(text_col, redacted(F.col(text_col), F.col(spans)))
        .select(*docs.columns)
    )
