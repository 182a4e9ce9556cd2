"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

Everything is built-in column functions.  Positions are code points, the end
exclusive, and come from adding up the lengths of matches and of the text
between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40
SPAN = "array<struct<kind: string, start: int, end: int, score: double>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn checksum."""
    numbers = F.transform(F.split(F.reverse(digits(text)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an account number's letters and digits leave 1 when divided by 97, its first four moved last."""
    plain = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def joined(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), joined) == 1


@dataclass(frozen=True)
class Kind:
    """``pattern`` matches whole runs only; ``needs`` is a character without which no match is tried."""

    name: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] | None = None
    needs: str = ""


#: The patterns loop possessively, which neither backtracks nor recurses on long texts.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|contact|write", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address",
         lambda t: ~F.rlike(t, F.lit(r"(?:^|\.)0*+(?:[1-9][0-9]{3,}|[3-9][0-9][0-9]|2[6-9][0-9]|25[6-9])(?:\.|$)")), needs="."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])", 0.8, "card|visa|credit|payment", luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax",
         lambda t: F.length(digits(t)).between(8, 15), needs="+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?+[A-Z0-9]{4}){2,7}+(?: ?+[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", 0.8,
         "iban|account|bank|transfer", mod_97),
    Kind("local_phone", r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", 0.3, "phone|call|tel|mobile|fax"),
)


def passages(text: Column, pattern: str) -> Column:
    """The text cut into passages of about as many matches as there are passages.

    Each has its matches with the ``gap`` before them, where it starts (``at``)
    and the text ``around`` it with its context.  Positions are then counted,
    and finds gathered, within a passage, so a text of very many matches takes
    little longer for each than one of few.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["hit"]), F.lit(0))

    def cut(pieces: Column) -> Column:
        many = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pieces), many), lambda first: F.slice(pieces, first, many))

    def placed(parts: Column) -> Column:
        none = F.array().cast("array<int>")
        ends = F.aggregate(parts, none, lambda ends, part: F.array_append(ends, F.aggregate(
            part, F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)), lambda total, p: total + length(p))))
        return once(ends, lambda ends: F.transform(parts, lambda part, i: around(part, F.when(i > 0, F.get(ends, i - 1)).otherwise(0), F.get(ends, i))))

    def around(part: Column, start: Column, end: Column) -> Column:
        return F.struct(part.alias("pieces"), start.alias("at"), F.substr(
            text, F.greatest(start - CONTEXT, F.lit(0)) + 1, end - start + 2 * CONTEXT).alias("around"))

    return once(pieces, lambda pieces: once(cut(pieces), placed))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans_of(kind: Kind, text: Column, min_score: float) -> Column:
    """The confirmed matches of one kind in order, scored up by a context word close to them."""
    none = F.array().cast(SPAN)

    def found(passage: Column) -> Column:
        skipped = F.greatest(passage["at"] - CONTEXT, F.lit(0))

        def add(state: Column, piece: Column) -> Column:
            start = state["at"] + F.length(piece["gap"])
            end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
            near = F.lower(F.concat_ws(
                " ", F.substr(passage["around"], F.greatest(start - CONTEXT, F.lit(0)) - skipped + 1, F.least(start, F.lit(CONTEXT))),
                F.substr(passage["around"], end - skipped + 1, F.lit(CONTEXT))))
            score = F.lit(kind.score) + F.when(F.rlike(near, F.lit(rf"\b(?:{kind.context})")), 0.3).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
            valid = kind.valid(piece["hit"]) if kind.valid else F.lit(True)
            confirmed = F.when(piece["hit"].isNotNull() & valid, F.filter(F.array(span), lambda s: s["score"] >= min_score))
            return F.struct(end.alias("at"), F.when(F.size(confirmed) > 0, F.concat(state["found"], confirmed))
                            .otherwise(state["found"]).alias("found"))

        return F.aggregate(passage["pieces"], F.struct(passage["at"].alias("at"), none.alias("found")), add, lambda state: state["found"])

    finds = F.flatten(F.transform(passages(text, kind.pattern), found))
    return F.when(F.contains(text, F.lit(kind.needs)) & F.rlike(text, F.lit(kind.pattern)), finds).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, min_score: float = 0.5) -> DataFrame:
    """``docs`` with column ``spans``: kind, start, end and score of each find, by kind, then start.

    Finds of different kinds may overlap.  A null or empty text has none.  An
    input column named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[spans_of(kind, text, min_score) for kind in kinds]))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
