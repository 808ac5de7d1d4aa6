"""Finding licence statements through a positional index of their rarest words.

The corpus tells how rare each word of the templates is. The index lists, for the rarest words of
every template's first key phrase, where in that phrase they stand. Each such word in a file votes
for the place at which the phrase would then start. Where all of a template's indexed words agree,
its key phrases are verified and the surrounding words are scored.

Everything is a built-in expression. The index is as large as the templates and is part of the plan,
so no text or word is shuffled.
"""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import typed_literal
from holdfast.llm.documents import let, with_struct_fields
from holdfast.llm.license_templates import SEPARATOR, TEMPLATES, LicenseTemplate

N_INDEXED_WORDS = 2
MIN_NOTICE_SCORE = 0.4

# A notice may have one word more or fewer on either side for every so many of its own.
_WORDS_PER_SLACK = 4

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_TYPE = """array<struct<
    label: string, is_name: boolean, n_indexed: int, phrase: array<string>, before: int, after: int,
    other_phrases: array<string>, terms: array<struct<word: string, share: double>>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """By rare word, the templates and offsets at which it stands; by template, what to verify."""

    postings: Mapping[str, list[dict]]
    entries: list[dict]


def build_license_index(
    corpus: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    n_indexed: int = N_INDEXED_WORDS,
) -> LicenseIndex:
    """Index the templates by the words with the highest inverse document frequency in ``corpus``.

    These belong to a mandatory phrase, so their choice changes the work and never loses a match. Of
    equally rare words the longer and then the earlier is taken, as in an empty corpus.
    """
    idf = _compute_idf(
        corpus, {word for template in templates for word in template.words}
    )
    postings, entries = defaultdict(list), []
    for number, template in enumerate(templates):
        phrase, *other_phrases = template.key_phrases
        rarest = sorted(enumerate(phrase), key=lambda at: (-idf[at[1]], -len(at[1])))[
            :n_indexed
        ]
        for offset, word in rarest:
            postings[word].append({"template": number, "offset": offset})
        slack = len(template.words) // _WORDS_PER_SLACK
        distinct = sorted(set(template.words))
        weight = sum(idf[word] for word in distinct)
        entries.append(
            {
                "label": template.label,
                "is_name": template.is_name,
                "n_indexed": len(rarest),
                "phrase": phrase,
                "before": template.n_leading_words + slack,
                "after": len(template.words) - template.n_leading_words + slack,
                "other_phrases": [f" {' '.join(words)} " for words in other_phrases],
                "terms": [
                    {"word": f" {word} ", "share": idf[word] / weight}
                    for word in distinct
                ],
            }
        )
    return LicenseIndex(postings, entries)


def with_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = MIN_NOTICE_SCORE
) -> DataFrame:
    """Append ``n_words`` and ``licenses``, every match in the whole text in order of its place.

    A match has the ``word``, counted from 0, at which its first key phrase starts, the template's
    ``label`` and ``is_name``, and a ``score``: the share of the template's words, weighted by
    rarity, that stand around it. A notice needs ``min_score``. All matches at one place are listed.

    Null and empty texts have no words and no matches. Each row is scanned by itself, repeated or
    not, and a column with the name of a result is replaced.
    """
    entries = typed_literal(index.entries, _ENTRIES_TYPE)

    def scan(words: Column) -> Column:
        candidates = let(
            _lookup_postings(words, index),
            lambda votes: _intersect_postings(votes, entries),
        )
        matches = F.transform(
            candidates,
            lambda at: _verify_match(
                words, at["start"], entries[at["template"]], min_score
            ),
        )
        licenses = F.sort_array(F.array_compact(matches))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), licenses.alias("licenses")
        )

    # Unlike a projection, a generator is not copied into later filters and computed again.
    scanned = F.explode(F.transform(F.array(_words()), scan))
    return with_struct_fields(docs, scanned, ["n_words", "licenses"])


def _words() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATOR), "")


def _compute_idf(corpus: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Smoothed IDF over all documents, which are counted along as holding the empty word."""
    held = F.array_intersect(
        _words(), typed_literal(sorted(vocabulary), "array<string>")
    )
    words = corpus.select(F.explode_outer(F.array_append(held, "")).alias("word"))
    n_docs = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + n_docs[""]) / (1 + n_docs[word])) for word in vocabulary
    }


def _lookup_postings(words: Column, index: LicenseIndex) -> Column:
    """For every posting of every indexed word, the template and where it would start; sorted."""
    postings = typed_literal(index.postings, _POSTINGS_TYPE)

    def votes_of(place: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = place - posting["offset"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.transform(postings[words[place]], vote)

    places = F.transform(
        words, lambda word, place: F.when(word.isin(*index.postings), place)
    )
    return F.sort_array(F.flatten(F.transform(F.array_compact(places), votes_of)))


def _intersect_postings(votes: Column, entries: Column) -> Column:
    """Intersect the postings: keep a vote if it starts a run of one from each indexed word."""

    def starts_full_run(vote: Column, place: Column) -> Column:
        return vote == F.get(votes, place + entries[vote["template"]]["n_indexed"] - 1)

    return F.filter(
        votes, lambda vote, place: (vote["start"] >= 0) & starts_full_run(vote, place)
    )


def _verify_match(
    words: Column, start: Column, entry: Column, min_score: float
) -> Column:
    """The match of a template whose first key phrase may begin at ``start``, or null."""

    def match(nearby: Column) -> Column:
        def add(total: Column, term: Column) -> Column:
            return total + F.when(
                nearby.contains(term["word"]), term["share"]
            ).otherwise(0.0)

        score = F.round(F.aggregate(entry["terms"], F.lit(0.0), add), 6)
        has_phrases = F.forall(
            entry["other_phrases"], lambda phrase: nearby.contains(phrase)
        )
        found = F.struct(
            start.cast("bigint").alias("word"),
            entry["label"].alias("label"),
            entry["is_name"].alias("is_name"),
            score.alias("score"),
        )
        return F.when(has_phrases & (entry["is_name"] | (score >= min_score)), found)

    first = F.greatest(start - entry["before"], F.lit(0))
    window = F.array_join(
        F.slice(words, first + 1, start + entry["after"] - first), " "
    )
    has_phrase = F.slice(words, start + 1, F.size(entry["phrase"])) == entry["phrase"]
    return F.when(has_phrase, let(F.concat(F.lit(" "), window, F.lit(" ")), match))
