"""Case-note text: the templated note, its key terms and every span of each term.

All of it are column expressions, so no note leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clauses of a case note, in order: label and source column.
NOTE_CLAUSES = (("Adverse event", "adverse_event"), ("Drug", "drug_name"),
                ("Indication", "indication"), ("Outcome", "outcome"))
# Text printed for a missing value, and the text that never counts as a key term.
MISSING_TEXT = "nan"
# Columns whose values are the key terms of a note, in order.
TERM_COLUMNS = ("adverse_event", "drug_name", "indication")


def note(clauses=NOTE_CLAUSES, missing: str = MISSING_TEXT) -> Column:
    """'Adverse event: E. Drug: D. Indication: I. Outcome: O.'

    A null value prints as ``missing``; a clause whose value is the empty
    string is left out.
    """
    parts = []
    for label, column in clauses:
        value = F.col(column)
        parts.append(F.when(value == F.lit(""), F.lit(None))
                     .otherwise(F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit(missing)))))
    return F.concat(F.concat_ws(". ", *parts), F.lit("."))


def key_terms(columns=TERM_COLUMNS, skip: str = MISSING_TEXT) -> Column:
    """The term values in order, without null, empty or ``skip`` values; repeats kept."""
    arr = F.array(*[F.col(c) for c in columns])
    return F.filter(arr, lambda t: t.isNotNull() & (t != F.lit("")) & (t != F.lit(skip)))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(text: Column, term: Column) -> Column:
    """All 1-based positions of ``term`` in ``text``, overlapping ones included.

    Each step looks for the next place after the last. There are as many as places that
    don't overlap, unless the term can overlap itself: then its start recurs in it.
    """
    length = F.char_length(term)
    apart = F.floor((F.char_length(text) - F.char_length(F.replace(text, term, F.lit("")))) / length)
    locate = lambda part, whole, start: F.call_function("locate", part, whole, start)
    overlaps = (F.left(term, F.lit(1)) == F.right(term, F.lit(1))) | (locate(F.left(term, F.lit(2)), term, F.lit(2)) > 0)
    steps = F.when(apart > 0, F.sequence(F.lit(1), F.when(overlaps, apart * length).otherwise(apart).cast("int")))
    following = lambda last: F.array_append(last, locate(term, text, F.coalesce(F.try_element_at(last, F.lit(-1)), F.lit(0)) + 1))
    walk = F.aggregate(steps, F.array().cast("array<int>"),
                       lambda found, _: F.when(F.array_contains(found, 0), found).otherwise(following(found)))
    return F.filter(F.coalesce(walk, F.array().cast("array<int>")), lambda place: place > 0)


def term_spans(text: Column, terms: Column) -> Column:
    """ARRAY<STRUCT<start INT, end INT, term STRING>> of every occurrence of each term in ``text``, ignoring case.

    Starts are 0-based character offsets, ``end = start + length of the term``, and
    ``term`` is the value as stored; sorted by start, then term order. Overlaps are included.
    """
    def spans(low: Column) -> Column:
        span = lambda place, term, i: F.struct((place - 1).alias("start"), i, (place - 1 + F.char_length(term)).alias("end"), term.alias("term"))
        of_term = lambda term, i: F.transform(_named(F.lower(term), lambda needle: _places(low, needle)), lambda place: span(place, term, i))
        return F.sort_array(F.flatten(F.transform(terms, of_term)))

    return F.transform(_named(F.lower(text), spans),
                       lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["term"].alias("term")))
