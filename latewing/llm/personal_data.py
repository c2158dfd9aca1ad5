"""Personal data in texts: patterns propose spans, checksums and context decide.

Each kind of data has a pattern, a check of what it found and a score. Words
that go with the kind raise the score when they stand near a span; spans below
the accepted score are dropped. All of it is column expressions. The patterns
never go back over what they have read, so time grows with the length of the
text whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = 0.5
# What a context word adds to a score, and how many characters around a span are searched for one.
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 60
# Lengths are added up in runs of this size, so that no long list is copied for each of its entries.
RUN = 64
MARK = "\u0001"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``check`` gets the text of a span, ``context`` is a pattern for lower-case text."""

    name: str
    pattern: str
    score: float
    context: str
    check: Callable[[Column], Column] = lambda found: F.lit(True)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid_card(found: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""
    number = digits(found)
    return F.length(number).between(13, 19) & F.call_function("luhn_check", F.left(number, F.lit(19)))


def valid_iban(found: Column) -> Column:
    """15 to 34 characters which, with the first four moved to the end and letters read as 10 to 35, leave 1 modulo 97."""
    plain = F.left(F.replace(found, F.lit(" "), F.lit("")), F.lit(35))
    moved = F.concat(F.substring(plain, 5, 31), F.left(plain, F.lit(4)))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


# Patterns start where a run of their characters does, or where the last match ended.
EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    r"e-?mail|contact|write|kontakt|correo|courriel",
)
IP = Kind(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    0.6,
    r"\bip\b|address|host|server|client|login",
    lambda found: found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"),
)
CARD = Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.7, r"card|visa|credit|debit|karte|tarjeta|carte", valid_card)
PHONE = Kind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    r"phone|\btel|call|mobile|\bfax|telefon|tel[eé]fono",
    lambda found: F.length(digits(found)).between(9, 15),
)
IBAN = Kind(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    0.6,
    r"iban|account|bank|konto|cuenta|compte",
    valid_iban,
)
# Numbers written like many others; only the words around them tell.
NATIONAL_PHONE = Kind(
    "national_phone", r"(?<![0-9][ .-])(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", 0.2, PHONE.context
)
SOCIAL_SECURITY = Kind(
    "social_security",
    r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    0.2,
    r"\bssn\b|social security",
)
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, NATIONAL_PHONE, SOCIAL_SECURITY)


def _summed(lengths: Column, start: Column) -> Column:
    """``start``, and what it comes to with each further length."""
    return F.aggregate(lengths, F.array(start), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def _length_runs(parts: Column) -> Column:
    """The lengths of a list of texts, cut into runs."""
    runs = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda k: F.transform(F.slice(parts, k * RUN + 1, F.lit(RUN)), lambda part: F.length(part)))


def _starts(runs: Column) -> Column:
    """For each length in a list of runs, the sum of all lengths before it."""
    totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, n: total + n))
    placed = F.arrays_zip(runs.alias("run"), F.slice(_summed(totals, F.lit(0)), 1, F.size(runs)).alias("start"))
    return F.flatten(F.transform(placed, lambda r: F.slice(_summed(r["run"], r["start"]), 1, F.size(r["run"]))))


def _spans(parts: Column, starts: Column, kind: Kind) -> Column:
    """Accepted spans of a text that is cut before and after every match, so that each second part is one."""
    placed = F.transform(
        F.arrays_zip(parts.alias("part"), starts.alias("start")),
        lambda p, i: F.struct(p["part"].alias("part"), p["start"].alias("start"), i.alias("i")),
    )
    matches = F.filter(placed, lambda p: (p["i"] % 2 == 1) & kind.check(p["part"]))

    def scored(p: Column) -> Column:
        around = F.concat_ws(" ", F.right(F.get(parts, p["i"] - 1), F.lit(CONTEXT_CHARS)), F.left(F.get(parts, p["i"] + 1), F.lit(CONTEXT_CHARS)))
        bonus = F.when(F.lower(around).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            p["start"].alias("start"),
            (p["start"] + F.length(p["part"])).alias("end"),
            F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"),
        )

    return F.filter(F.transform(matches, scored), lambda s: s["score"] >= ACCEPTED)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` for every row of ``docs``: the personal data in its text.

    A span has its ``kind``, its ``start`` and ``end`` in characters (end
    exclusive) and its ``score``. Spans are listed by kind, in the order of
    ``kinds``, then by start. Those of one kind don't overlap; those of
    different kinds may. Null and empty texts have no spans. Repeated rows and
    null ids are kept.
    """
    # A character that no pattern takes marks the cuts, so the text may not hold it.
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), MARK, "\u0002")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Columns of their own for each step, as an expression is evaluated wherever it is used.
    step = lambda name, make: [make(i, kind).alias(f"{name}{i}") for i, kind in enumerate(kinds)]
    cuts = step("parts", lambda i, kind: F.split(F.regexp_replace("text", kind.pattern, f"{MARK}$0{MARK}"), MARK))
    rows = rows.select("id", *cuts)
    rows = rows.select("*", *step("runs", lambda i, kind: _length_runs(F.col(f"parts{i}"))))
    rows = rows.select("*", *step("starts", lambda i, kind: _starts(F.col(f"runs{i}"))))
    spans = [_spans(F.col(f"parts{i}"), F.col(f"starts{i}"), kind) for i, kind in enumerate(kinds)]
    return rows.select("id", F.concat(*spans).alias("spans"))
