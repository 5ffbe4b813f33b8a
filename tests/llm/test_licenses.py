from random import Random

import pytest

from rentloom.llm import licenses
from rentloom.llm.license_templates import LicenseTemplate
from tests.llm.corpus import documents, with_conflicting_columns


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = Random(percent)
    vocabulary = [f"w{n}" for n in range(24)]
    weights = [1 / (n + 3) for n in range(24)]
    tokenized_templates = [
        rng.choices(vocabulary[:18], k=size) for size in (1, 3, 4, 5, 8, 9, 17)
    ]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(0, 70)) for _ in range(60)]
    expected = []
    for label, template_words in enumerate(tokenized_templates):
        stride = next(
            size for size in (1, 2, 4, 8, 16, 32) if size >= len(template_words)
        )
        for doc_id, words in enumerate(texts):
            for start in range(0, len(words), stride):
                n_shared = len(
                    set(template_words) & set(words[start : start + 2 * stride])
                )
                if 100 * n_shared >= percent * len(set(template_words)):
                    expected.append((doc_id, start, str(label), n_shared))
    templates = [
        LicenseTemplate("any", str(n), " ".join(template_words))
        for n, template_words in enumerate(tokenized_templates)
    ]
    matches_df = licenses.find_license_matches(
        documents(spark, list(map(" ".join, texts))), templates, percent
    )
    assert sorted(
        map(tuple, matches_df.select("doc_id", "start", "label", "n_shared").collect())
    ) == sorted(expected)


def test_scan_returns_best_match_per_license_family(spark):
    expected_labels = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        " * Redistribution and use in source and binary\n * forms, with or without changes, are permitted provided\n"
        " * that these conditions are met. ALL RIGHTS RESERVED": [
            "all-rights-reserved",
            "bsd",
        ],
        "all " + "other " * 20 + "rights " + "other " * 20 + "reserved": [],
        "": [],
    }
    docs = with_conflicting_columns(
        documents(
            spark,
            [*expected_labels, None, "All rights reserved."],
            [None, 1, 1, 2, 3, None],
        ),
        "known",
        "notices",
    )
    rows = licenses.scan_licenses(docs.union(docs)).collect()
    actual_labels = sorted([notice.label for notice in row.notices] for row in rows)
    assert actual_labels == sorted(
        [*expected_labels.values(), [], ["all-rights-reserved"]] * 2
    )
    assert {notice.containment for row in rows for notice in row.notices} == {
        1.0,
        16 / 19,
    }


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="have words"):
        licenses.scan_licenses(
            documents(spark, ["a"]), [LicenseTemplate("x", "x", "...")]
        )


def test_match_requires_license_name_and_version(spark):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Mozilla Public License, Version 2.0": ["mpl-2.0"],
        "Licensed under the Eclipse Public License, Version 2.0": ["epl-2.0"],
        "Licensed under the GNU General Public License, Version 2.0": ["gpl-2.0"],
        "licensed under the GNU Lesser General Public License, version 2.1": [
            "lgpl-2.1"
        ],
        "licensed under the GNU Affero General Public License, version 3": ["agpl-3.0"],
        "Licensed under CC BY-SA 3.0": ["cc-by-sa-3.0"],
        "a Creative Commons Attribution-NonCommercial 4.0 International License": [
            "cc-by-nc-4.0"
        ],
        "Licensed under the Artistic License, Version 2.0": [],
        "Licensed under CC BY-SA 2.0": [],
        "The drug was licensed under rules set by the agency; 4 of 10 patients scored 0": [],
    }
    rows = (
        licenses.scan_licenses(documents(spark, list(expected_labels)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                expected_labels,
                ([notice.label for notice in row.notices] for row in rows),
            )
        )
        == expected_labels
    )
