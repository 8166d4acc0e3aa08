"""Personal data in text: patterns propose, checksums confirm, nearby words weigh in.

Every kind has a pattern, an optional check of the match (number ranges, Luhn,
mod 97) and a starting score.  Words such as "phone" or "iban" close to a match
raise its score, words such as "example" or "order" lower it; a match counts
from ``ACCEPT``.  The known kinds (e-mail addresses, IP addresses, payment
cards, international phone numbers) start high enough that nearby words never
drop them; account numbers and national ids need their check or their context.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.llm.secrets import span_report
from normalform.llm.spans import let, matches

ACCEPT = 0.5
RAISE, LOWER = 0.3, 0.2
CONTEXT = 40
AGAINST = "example|sample|order|version|serial"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The Luhn check: from the right, every second digit counts double, its digits added."""
    values = F.transform(F.sequence(F.lit(1), F.length(number)),
                         lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int"))
    total = F.aggregate(F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(
        d * 2 - F.when(d > 4, 9).otherwise(0))), F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The IBAN check: first four characters moved behind, letters as 10 to 35, remainder 1."""
    compact = F.regexp_replace(account, "[^A-Z0-9]", "")
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.left(compact, F.lit(4)))
    rest = F.aggregate(
        F.transform(F.split(turned, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1),
        F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


def _count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda m: F.length(digits(m)).between(low, high)


_LOCAL = "[A-Za-z0-9._%+-]"
#: kind: pattern, check, starting score, words that raise the score.  Possessive
#: repeats and look-behinds only keep long runs of characters from being retried.
RULES: dict[str, tuple[str, Callable[[Column], Column] | None, float, str]] = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              None, 0.9, "mail|contact|write"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
           0.8, "ip|host|server|address"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++",
             lambda m: F.when(_count(14, 19)(m), passes_luhn(digits(m))).otherwise(False), 0.8, "card|visa|credit"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _count(10, 15), 0.8, "phone|call|tel|mobile|fax"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
             passes_mod97, 0.7, "iban|account|bank|konto"),
    "national_id": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, "ssn|social security|national id"),
}
KNOWN = ["email", "ip", "card", "phone"]


def personal_spans(text: Column) -> Column:
    """Personal data of a text: an array of ``kind, start, end, score``; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def spans(kind: str) -> Column:
        pattern, check, score, words = RULES[kind]
        found = matches(text, pattern, CONTEXT)

        def scored(m: Column) -> Column:
            near = F.lower(F.concat_ws(" ", m["before"], m["after"]))
            value = (F.lit(score) + F.when(near.rlike(rf"\b({words})"), RAISE).otherwise(0.0)
                     - F.when(near.rlike(rf"\b({AGAINST})\b"), LOWER).otherwise(0.0))
            return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            value.alias("score"))

        confirmed = F.filter(found, lambda m: check(m["match"])) if check else found
        return let(F.transform(confirmed, scored), lambda all_spans: F.filter(
            all_spans, lambda s: s["score"] >= ACCEPT))

    return F.concat(*map(spans, RULES))


def personal_data_per_document(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each known kind, a digest of their places, and all spans."""
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *span_report("found", KNOWN, list(RULES)))
