import re

import pytest

from roster_analytics.llm import licenses
from roster_analytics.llm.license_templates import (
    LICENSE_WORDING,
    REQUIRED_PHRASES,
    standard_templates,
)
from roster_analytics.llm.licenses import bands_needed, find_licenses
from roster_analytics.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_texts_df,
)
from tests.support.tables import assert_same_rows, get_executed_plan, read_stored_rows

TEMPLATES = [(name, text) for name, texts in LICENSE_WORDING.items() for text in texts]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", f" {text or ''} ".lower())


def brute_force_match(text):
    doc_shingles, best_scores = shingles(text), {}
    for name, template in TEMPLATES:
        if (
            containment := len(doc_shingles & shingles(template))
            / len(shingles(template))
        ) >= 0.8:
            if all(
                normalise_text(phrase) in normalise_text(text)
                for phrase in REQUIRED_PHRASES.get(template, ())
            ):
                best_scores[name] = max(containment, best_scores.get(name, 0))
    return best_scores


def test_every_template_matches_brute_force_at_every_offset(spark):
    texts = []
    for seed, (_, template) in enumerate(TEMPLATES):
        words = template.split()
        altered = " ".join(
            [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]]
        )
        for variant in (template, template.upper().replace(" ", "\n * "), altered):
            texts += [
                f"{generate_text(seed, offset)} {variant} {generate_text(offset, offset * 9)}"
                for offset in range(8)
            ]
    expected = [
        (i, *match)
        for i, text in enumerate(texts)
        for match in brute_force_match(text).items()
    ]
    assert_same_rows(
        find_licenses(make_texts_df(spark, texts), standard_templates(spark)), expected
    )
    assert any(containment < 1 for _, _, containment in expected)


def test_standard_notice_matches_only_its_own_license(spark):
    def make_gnu_notice(kind, version):
        return (
            "This program is free software: you can redistribute it and/or modify\n"
            f" * it under the terms of the GNU {kind} Public License as published by\n"
            f" * the Free Software Foundation; {version}.\n"
            " * See the GNU General Public License for more details."
        )

    version_or_later = (
        "either version {} of the License, or (at your option) any later version".format
    )
    notices = [
        ("GPL-2.0", make_gnu_notice("General", version_or_later(2))),
        ("GPL-3.0", make_gnu_notice("General", version_or_later(3))),
        (
            "GPL-2.0",
            make_gnu_notice(
                "General", "either version 2, or (at your option) any later version"
            ),
        ),
        ("GPL-2.0", make_gnu_notice("General", "version 2 of the License")),
        ("GPL-3.0", make_gnu_notice("General", "version 3")),
        ("AGPL-3.0", make_gnu_notice("Affero General", version_or_later(3))),
        ("LGPL", make_gnu_notice("Lesser General", version_or_later(3))),
        ("LGPL", make_gnu_notice("Lesser General", version_or_later(2.1))),
        ("LGPL", make_gnu_notice("Library General", version_or_later(2))),
        (
            "Apache-2.0",
            'Licensed under the Apache License, Version 2.0 (the "License")',
        ),
        (
            "MPL-2.0",
            "is subject to the terms of the Mozilla Public License, v. 2.0. If a copy",
        ),
        (
            "CC-BY-4.0",
            "licensed under a Creative Commons Attribution 4.0 International License",
        ),
        (
            "CC0-1.0",
            "the author has waived all copyright and related or neighboring rights to it",
        ),
    ]
    df = make_texts_df(
        spark,
        [
            f"{generate_text(0, 30)} {text} {generate_text(1, 30)}"
            for _, text in notices
        ],
    )
    result_df = find_licenses(df, standard_templates(spark)).select("doc_id", "license")
    assert_same_rows(
        result_df, [(doc_id, name) for doc_id, (name, _) in enumerate(notices)]
    )


def test_job_matches_brute_force_without_python_udfs(spark, corpus_dir):
    documents = read_stored_rows(corpus_dir, "documents")
    scores_by_doc = {row["doc_id"]: brute_force_match(row["text"]) for row in documents}
    expected = [
        (doc_id, len(scores), ",".join(sorted(scores)), max(scores.values(), default=0))
        for doc_id, scores in scores_by_doc.items()
    ]
    result_df = document_licenses(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert any(scores_by_doc.values())
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_handles_edge_case_rows_and_templates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{generate_text(0, 100_000)} keep this secret")] * 2,
    ]
    df = make_documents_df(spark, rows, license="mine", words="mine", start="mine")
    template_rows = [("own", "Keep this secret"), ("short", "x"), ("null", None)] * 2
    templates_df = spark.createDataFrame(template_rows, "license string, text string")
    assert_same_rows(find_licenses(df, templates_df), [(None, "own", 1.0)])
    assert find_licenses(df, templates_df.limit(0)).isEmpty()


def test_band_count_and_broadcast_size_limit(spark, monkeypatch):
    assert (
        (7 / 8) ** (bands := bands_needed(1 / 8, 1e-6)) <= 1e-6 < (7 / 8) ** (bands - 1)
    )
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 100)
    with pytest.raises(ValueError):
        find_licenses(make_texts_df(spark, []), standard_templates(spark))
