from random import Random

import pytest

from holdfast.llm.license_templates import TEMPLATES, LicenseTemplate
from holdfast.llm.licenses import build_license_index, with_licenses
from holdfast.llm.queries import license_scan
from holdfast.llm.queries_sql import LICENSE_NAMES
from tests.llm import corpus
from tests.support import assert_same_rows


def detect_licenses(spark, texts, templates=TEMPLATES):
    docs = corpus.make_numbered_documents(spark, texts)
    return corpus.collect_ordered_column(
        with_licenses(docs, build_license_index(docs, templates)), "licenses"
    )


def test_license_names_match_sql(spark, source, tmp_path):
    rng = Random(5)
    fragments = [
        "CC",
        "by",
        "mit",
        "License",
        "apache",
        "gnu general",
        "public",
        "licenseé",
        "MİT",
        "3",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n-_ ") for _ in range(30))
        for _ in range(200)
    ]
    texts += [*corpus.EDGE_CASE_TEXTS, "cc by " * 5000, "GNU General Public License"]
    for corpus_dir in (
        source,
        corpus.write_corpus(tmp_path, documents=enumerate(texts)),
    ):
        expected = corpus.query_corpus(corpus_dir, LICENSE_NAMES)
        assert_same_rows(
            license_scan(spark, corpus_dir).select(expected.columns), expected
        )


def test_each_template_matches_its_own_text_at_correct_offset(spark):
    texts = [
        f"{corpus.generate_text(1, 20)} {template.wording} end"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, detect_licenses(spark, texts)):
        assert (
            20 + template.n_leading_words,
            template.label,
            template.is_name,
            1.0,
        ) in matches


def test_notice_match_tolerates_edits_but_requires_key_phrases(spark):
    template_text = "You {may freely copy} this small work and pass it to others {without any warranty}"
    texts = [
        "You may freely copy this rather small work, and hand it to others without any warranty.",
        "You may freely copy this small work and pass it to others with a warranty.",
        "You freely may copy this small work and pass it on to others without any warranty.",
        f"You may freely copy this small work {corpus.generate_text(1, 50)} without any warranty.",
    ]
    (fuzzy_match,), *other_matches = detect_licenses(
        spark, texts, [LicenseTemplate("own", template_text)]
    )
    assert fuzzy_match.word == 1 and 0.8 < fuzzy_match.score < 1
    assert other_matches == [[], [], []]


def test_distinguishes_versions_and_variants(spark):
    texts = [
        "Licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License",
        "(CC BY-NC-SA 4.0)",
        "The Apache helicopter needs no license.",
    ]
    assert [
        {match.label for match in matches} for matches in detect_licenses(spark, texts)
    ] == [
        {"gpl", "gpl-3.0"},
        {"lgpl"},
        {"cc-by", "cc-by-nc", "cc-by-nc-sa"},
        set(),
    ]


def test_indexes_rarest_words_in_corpus(spark):
    docs = corpus.make_numbered_documents(
        spark, ["general public", "general license", "public gnu", "general"]
    )
    assert set(build_license_index(docs, TEMPLATES[:1]).postings) == {"gnu", "license"}


def test_scans_edge_case_rows_without_python_udf_or_shuffle(spark):
    empty_df = corpus.documents(spark, [])
    index = build_license_index(empty_df)
    assert with_licenses(empty_df, index).collect() == []
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, "MIT License")] * 2)
    )
    scanned_df = with_licenses(docs, index)
    corpus.assert_preserves_other_columns(scanned_df, "n_words")
    assert [row.licenses[0].label for row in scanned_df.collect()] == ["mit", "mit"]
    assert not any(
        node in corpus.get_physical_plan(scanned_df)
        for node in ("Python", "Exchange", "from_json")
    )


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("vague", "some rights {} reserved")
