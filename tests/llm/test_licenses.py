"""Tests for license matching and inheritance, using synthetic files and published license texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import substring

from quarterline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    FULL_LICENSE_TEXTS,
)
from quarterline.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    collect_rows_by_key,
)

MIT_FILE = """Copyright (c) 2020 Somebody
All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
GPL_HEADER = """# A tool.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

import tools
"""


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark):
    files = [
        ("a/LICENSE", MIT_FILE, ("MIT", "own", 0)),
        ("a/src/deep/main.py", "print(1)", ("MIT", "inherited", 0)),
        ("a/src/tool.py", GPL_HEADER, ("GPL-2.0", "own", 2)),
        (
            "a/vendor/COPYING.txt",
            "Apache License\n  Version 2.0",
            ("Apache-2.0", "own", 3),
        ),
        ("a/vendor/LICENSE", "See the other file.", ("Apache-2.0", "inherited", 3)),
        ("a//vendor/./x/lib.c", None, ("Apache-2.0", "inherited", 3)),
        ("a/vendored/lib.c", "", ("MIT", "inherited", 0)),
        ("a/secret/LICENSE.md", "Ask us first.", (None, "inherited", 7)),
        ("a/secret/key.c", "int x;", (None, "inherited", 7)),
        ("b/license.py", "The license of the version is public.", (None, None, None)),
        (
            "b/long",
            f"{generate_text(1, 9000)}\nLicensed under CC BY-NC 4.0.",
            ("CC-BY-NC-4.0", "own", 10),
        ),
        (None, "All rights reserved.", (ALL_RIGHTS_RESERVED, "own", 11)),
        (None, "Mit freundlichen Grüßen", (None, None, None)),
        (
            "c/line",
            f"{generate_text(2, 40)}. Released under the MIT License. The end",
            ("MIT", "own", 13),
        ),
    ]
    rows = [(doc_id, path, text) for doc_id, (path, text, _) in enumerate(files)]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    licenses_df = (
        scan_licenses(files_df)
        .orderBy("doc_id")
        .select("license", "basis", "evidence_id")
    )
    assert licenses_df.collect() == [expected for *_, expected in files]


def published(license_id):
    return max((text for key, text in FULL_LICENSE_TEXTS if key == license_id), key=len)


def test_full_license_texts_are_detected_and_inherited(spark):
    def fill_copyright_holder(license_id):
        text = published(license_id).replace(
            "<year> <owner>", "2020 Acme. All rights reserved."
        )
        return text.replace("the copyright holder", "Acme Widgets Inc.").replace(
            "HOLDER", "OWNER"
        )

    agpl_title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n"
    non_commercial_text = published("CC-BY-4.0").replace(
        "Attribution 4", "Attribution-NonCommercial 4"
    )
    cases = [
        *FULL_LICENSE_TEXTS,
        ("Apache-2.0", published("Apache-2.0").split("APPENDIX")[0]),
        ("BSD-2-Clause", fill_copyright_holder("BSD-2-Clause")),
        ("BSD-3-Clause", fill_copyright_holder("BSD-3-Clause")),
        (
            "BSD-3-Clause",
            fill_copyright_holder("BSD-3-Clause") + "\nThe icons:\nMIT License\n",
        ),
        # Synthetic texts: the license's own title with the body of a closely related license.
        ("AGPL-3.0", agpl_title + published("GPL-3.0").split("\n\n", 1)[1]),
        ("CC-BY-NC-4.0", non_commercial_text),
    ]
    rows = [(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(cases)]
    rows += [
        (len(cases) + i, f"{i}/main.c", generate_text(i, 30)) for i in range(len(cases))
    ]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    actual = [
        row.license for row in scan_licenses(files_df).orderBy("doc_id").collect()
    ]
    assert actual == [license_id for license_id, _ in cases] * 2


def test_single_keyword_does_not_match_a_license(spark):
    texts = [
        "Komm doch\nmit",
        "ISC",
        *(f"license {generate_text(seed, 30)}" for seed in range(20)),
    ]
    actual = collect_rows_by_key(scan_licenses(as_documents(spark, enumerate(texts))))
    assert {row.license for row in actual.values()} == {None}


def brute_force_max_cosines(texts, template_texts):
    """Return each text's highest TF-IDF cosine similarity to a template sharing two or more words.

    Use the full text's score if it meets the threshold, otherwise score its passages as well.
    """

    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    doc_freqs = Counter(word for text in texts for word in set(tokenize(text)))

    def vectorize(text):
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[word])))
            for word, count in Counter(tokenize(text)).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def split_passages(text):
        paragraphs = re.split(r"(?m)^\W*?\n", text)
        return [*re.split(r"\. |\n", text), *text.split("\n"), *paragraphs, text]

    def compute_max_cosine(vector):
        return max(
            sum(vector[word] * template[word] for word in shared_words)
            * (len(shared_words) > 1)
            for template in template_vectors
            for shared_words in [vector.keys() & template.keys()]
        )

    def score_text(text):
        full_score = compute_max_cosine(vectorize(text))
        return (
            full_score
            if full_score >= 0.75
            else max(map(compute_max_cosine, map(vectorize, split_passages(text))))
        )

    template_vectors = list(map(vectorize, template_texts))
    return list(map(score_text, texts))


def test_cosine_similarity_uses_corpus_wide_idf(spark):
    rng = random.Random(8)
    templates = [
        template for template in TEMPLATES if template[0] != ALL_RIGHTS_RESERVED
    ]

    def add_noise(template_text):
        separators = [
            *[" "] * 12,
            "\n",
            "\n\n",
            ". ",
            " often ",
            f" {generate_text(rng.random(), 1, 60)} ",
        ]
        return "".join(word + rng.choice(separators) for word in template_text.split())

    texts = [add_noise(template_text) for _, template_text in templates * 2]
    files_df = as_documents(spark, enumerate(texts))
    actual = {
        doc_id: row.similarity
        for doc_id, row in collect_rows_by_key(
            scan_licenses(files_df, templates)
        ).items()
    }
    cosines = brute_force_max_cosines(
        texts, [template_text for _, template_text in templates]
    )
    expected = {
        doc_id: pytest.approx(c) if c >= 0.75 else None
        for doc_id, c in enumerate(cosines)
    }
    assert 20 < list(actual.values()).count(None) < len(texts) - 20
    assert actual == expected


def test_edge_case_texts_have_no_license(odd_documents):
    actual = collect_rows_by_key(
        scan_licenses(odd_documents.withColumn("path", substring("text", 1, 5)))
    )
    assert {doc_id: row.license for doc_id, row in actual.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents).collect() == []
