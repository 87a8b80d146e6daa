"""Find personal data in documents: where it is, what it is and how sure that is.

Regular expressions propose spans, checksums (Luhn for payment cards, mod-97 for
bank accounts) and value ranges confirm them, and words nearby raise or lower
the score. Everything runs as built-in column functions.

The patterns are written so that no text can make them slow: runs are matched
possessively and only from their beginning, and groups never recurse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.quality_rules import let

#: Characters before and after a match in which context words count.
NEARBY = 40
#: Least score of a span that only its context can confirm.
LEAST_SCORE = 0.5

#: Values added up one by one in a running sum.
BLOCK = 256

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Countries by the length of their account numbers.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_END = "(?![A-Za-z0-9])"
_LISTED_ACCOUNT = "(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in _ACCOUNT_LENGTHS.items()) + f"){_END}"
#: A number of its country's length, so that it ends before the next word; any other run ends where such a number begins.
_ACCOUNT = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_LISTED_ACCOUNT}|[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!{_LISTED_ACCOUNT}))?[A-Z0-9]){{11,30}}+{_END})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """Whether 16 to 19 digits pass the Luhn check."""

    def total(digits: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(digits))
        doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
        return F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + F.when(i % 2 == 0, doubled(value(i))).otherwise(value(i)))

    return let(_digits(match), lambda d: F.when(F.length(d).between(16, 19), total(d) % 10 == 0).otherwise(False))


def _passes_mod_97(match: Column) -> Column:
    """Whether an account number leaves 1 when its rearranged digits are divided by 97."""
    compact = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def remainder(account: Column) -> Column:
        def step(rest: Column, i: Column) -> Column:
            c = F.ascii(F.substring(account, i, F.lit(1)))
            return F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97)

        return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), step)

    return let(turned, lambda a: F.when(F.length(a).between(15, 34), remainder(a) == 1).otherwise(False))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``certain`` kinds are kept once they pass ``valid``; others need a score of
    ``LEAST_SCORE``, which starts at ``score`` and moves with the words nearby.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = True


KINDS = [
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server",
    ),
    Kind("card", "[0-9](?:[ -]?[0-9])++", _passes_luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind(
        "iban",
        _ACCOUNT,
        _passes_mod_97,
        0.9,
        "iban|account|bank",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.4,
        "ssn|social|security|identity",
        certain=False,
    ),
    Kind(
        "credential",
        r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?i:password|passwd|token|secret|api_?key) ?[=:] ?[\"']?[A-Za-z0-9+/_.-]{8,}+)",
        lambda m: m.rlike("[0-9]"),
        0.8,
        "login|access|aws|auth",
    ),
]


def _running_sum(values: Column) -> Column:
    """Sums of each array prefix: within blocks of ``BLOCK`` values, and of the blocks before."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def sums(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda b: total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        before = let(blocks, lambda all_: F.transform(all_, lambda _, b: total(F.slice(all_, F.lit(1), b))))
        within = lambda i: total(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1))
        return let(before, lambda done: F.transform(v, lambda _, i: within(i) + F.get(done, F.floor(i / BLOCK).cast("int"))))

    return let(values, sums)


def spans_of(text: Column, kind: Kind) -> Column:
    """``array<struct<kind, start, end, score>>``, in characters, the end exclusive."""

    def located(matches: Column) -> Column:
        def placed(gaps: Column) -> Column:
            before = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(matches, i - 1))).otherwise(0))

            def spans(starts: Column) -> Column:
                def span(match: Column, i: Column) -> Column:
                    nearby = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(NEARBY)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(NEARBY))))
                    score = F.round(F.lit(kind.score) + F.when(nearby.rlike(kind.context), 0.2).otherwise(0.0), 2)
                    return F.struct(
                        F.lit(kind.name).alias("kind"), F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(match)).alias("end"),
                        score.alias("score"), kind.valid(match).alias("valid"),
                    )

                return F.filter(F.transform(matches, span), lambda s: s["valid"] & (F.lit(kind.certain) | (s["score"] >= LEAST_SCORE)))

            return let(_running_sum(before), spans)

        none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double,valid:boolean>>")
        return F.when(F.size(matches) == 0, none).otherwise(let(F.split(text, kind.pattern, -1), placed))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and one column of spans per kind.

    Spans of a kind are the leftmost matches that do not overlap. A NULL text
    has none; rows are independent, so repeated rows and NULL keys stay.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct(*keep).alias("row"), *(spans_of(text, kind).alias(kind.name) for kind in KINDS))
