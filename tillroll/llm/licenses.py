"""Licence recognition by sentences and rules (German, Manabe and Inoue, 2010), in SQL functions only.

A text is cut into sentences, and those without a legal word are dropped. The rest are normalised
and mapped to the identifiers of known licence sentences. Ordered rules then match runs of
identifiers, and each uses up what it matches, so three BSD clauses are not also two.

Everything happens within a row: there is no shuffle, and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_rules import (
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALISATION_RULES,
    Rule,
)

UNKNOWN = "unknown"

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|--++|;++|%++)"
_ABBREVIATION_PATTERN = r"\b(v|ver|inc|ltd|corp|co)\.(?=\s)"
# A single line break ends nothing, because licence headers are wrapped.
_SENTENCE_END_PATTERN = r"[.!?][\"')]?\s|\n[ \t\r]*+\n"


class Catalogue(NamedTuple):
    """What can be recognised. ``license_rules`` explains the parts and holds the defaults."""

    legal_stems: Sequence[str] = LEGAL_STEMS
    sentences: Mapping[str, str] = SENTENCE_PATTERNS
    rules: Sequence[Rule] = RULES


def scan(docs: DataFrame, catalogue: Catalogue = Catalogue()) -> DataFrame:
    """One row for each row of ``docs``, repeats and null ids included, with what its whole text declares.

    - ``licenses``: the distinct licences in order of appearance, by SPDX name where there is one.
    - ``terms``: the strictest class among them, or null if there is none.
    - ``sentence_ids``: the legal sentences in order, ``unknown`` for those that are not known.
    - ``unknown_sentences``: how many of those there are, to find texts that need a human reader.

    A text that is null, empty or without legal words gets empty lists.
    """
    text = F.col("text")
    prose = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""), _ABBREVIATION_PATTERN, "$1"
    )
    sentences = F.split(prose, _SENTENCE_END_PATTERN)
    legal = F.filter(
        sentences, lambda sentence: _contains_any(sentence, catalogue.legal_stems)
    )
    identifiers = F.transform(
        legal,
        lambda sentence: _match_sentence_ids(
            _normalise_sentence(sentence), catalogue.sentences
        ),
    )
    found = F.when(
        _contains_any(text, catalogue.legal_stems), F.flatten(identifiers)
    ).otherwise(F.array())
    return (
        docs.select("doc_id", F.lower(F.make_valid_utf8("text")).alias("text"))
        .select("doc_id", found.alias("sentence_ids"))
        .withColumn("licenses", _apply_rules(F.col("sentence_ids"), catalogue.rules))
        .select(
            "doc_id",
            "licenses",
            _strictest_terms(F.col("licenses"), catalogue.rules).alias("terms"),
            "sentence_ids",
            F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN)).alias(
                "unknown_sentences"
            ),
        )
    )


def _contains_any(text: Column, stems: Sequence[str]) -> Column:
    return reduce(lambda found, stem: found | text.contains(stem), stems, F.lit(False))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column, known: Mapping[str, str]) -> Column:
    """The identifiers in a sentence. Lines without a full stop run together, so there can be several."""
    wordings = F.regexp_extract_all(
        sentence, F.lit(rf"\b(?:{'|'.join(known.values())})(?![\w.])"), 0
    )

    def name_of(wording: Column) -> Column:
        names = (
            F.when(wording.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in known.items()
        )
        return F.coalesce(*names)

    names = F.array_join(F.transform(wordings, name_of), " ")
    return F.split(F.regexp_replace(names, "^$", UNKNOWN), " ")


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Rewrite each run of identifiers that a rule matches as ``<licence>``, then read those off."""
    sequence = F.array_join(sentence_ids, " ")
    for rule in rules:
        sequence = F.regexp_replace(
            sequence, rf"(?<!\S)(?:{rule.sentences})(?!\S)", f"<{rule.license}>"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^<>]+)>"), 1))


def _strictest_terms(licenses: Column, rules: Sequence[Rule]) -> Column:
    def any_with(terms) -> Column:
        names = sorted({rule.license for rule in rules if rule.terms == terms})
        return F.when(F.arrays_overlap(licenses, F.lit(names)), terms.name.lower())

    return F.coalesce(
        *map(
            any_with,
            sorted({rule.terms for rule in rules if rule.license}, reverse=True),
        )
    )
