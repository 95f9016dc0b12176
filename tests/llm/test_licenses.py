import random
import re
import textwrap

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.license_notices import LICENSE_FAMILIES
from fleetpulse.llm.licenses import find_notices, fit_license_model, scan_licenses
from tests.comparison import assert_same_rows, collect_records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

# Synthetic paragraphs whose wording does not appear in the training data.
UNSEEN_LICENSE_TEXTS = {
    "Copyright 2030 Nobody. This library is released under the MIT licence, see COPYING.": "MIT",
    "The code is licensed under the Apache License 2.0": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our tool is distributed under the GNU General Public License v3.": "GPL",
    "Our tool is distributed under the GNU Lesser General Public License v3.": "LGPL",
    "Photo licensed under CC BY 4.0": "CC-BY",
    "Photo licensed under CC BY-SA 2.0": "CC-BY-SA",
    "Photo licensed under CC BY-NC-ND 2.0": "CC-BY-NC",
    "© Nobody Inc. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Frobnicator Community License.": "unknown",
    "Licensed under the Zope Public License 2.1": "unknown",
    "My brother teaches physics at MIT.": "none",
    "The cat slept under the table and the work was done.": "none",
    "You need a license to fish in this public lake.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_license_model(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(f"The {generate_prose(rng, 9)} of a" for _ in range(200)),
            ],
        )
    )


def test_classifies_unseen_texts_without_python_udfs(spark, model):
    result_df = scan_licenses(documents(spark, list(UNSEEN_LICENSE_TEXTS)), model)
    assert (
        dict(zip(UNSEEN_LICENSE_TEXTS, (row[1] for row in sorted(rows(result_df)))))
        == UNSEEN_LICENSE_TEXTS
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents(
        spark,
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy"
        ],
    )
    [notice] = collect_records(find_notices(docs, model))
    assert (notice["predicted"], notice["confirmed"], notice["family"]) == (
        "MIT",
        False,
        "unknown",
    )


def test_hard_wrapped_passages_match_only_their_own_family(spark, model):
    cases = [
        (
            textwrap.fill(
                passage, width, initial_indent=prefix, subsequent_indent=prefix
            ),
            family,
        )
        for family in ("MIT", "BSD", "ISC", "Apache", "MPL", "GPL", "LGPL", "AGPL")
        for passage in LICENSE_FAMILIES[family].passages
        for width, prefix in ((80, ""), (72, " * "), (40, "# "), (20, ""))
    ]
    actual = sorted(
        rows(scan_licenses(documents(spark, [text for text, _ in cases]), model))
    )
    assert [
        (text, row[2])
        for (text, family), row in zip(cases, actual)
        if row[2] != [family]
    ] == []


def test_notice_is_not_attributed_to_adjacent_lines(spark, model):
    passage = LICENSE_FAMILIES["MIT"].passages[0]
    texts = [
        "Released under the MIT License.\nLicensed under the Zope Public License 2.1\nMy brother teaches at MIT.",
        f"All rights reserved.\n{textwrap.fill(passage, 80)}\nYou need a license to fish in this public lake.",
        "\n\n".join(textwrap.wrap(passage, 80)),
    ]
    notices_df = (
        find_notices(documents(spark, texts), model)
        .where("confirmed")
        .select("doc_id", "paragraph_no", "family")
    )
    assert sorted(rows(notices_df)) == [
        (0, 0, "MIT"),
        (1, 0, "proprietary"),
        (1, 1, "MIT"),
        (1, 2, "MIT"),
    ]


def test_handles_edge_case_rows(spark, model):
    filler = generate_prose(random.Random(2), 100_000)
    notice = "Released under the MIT License."
    records = [
        *EDGE_CASE_TEXTS,
        f"{filler} {notice}\n\n{filler}\nAll rights reserved.",
        {"doc_id": None, "text": notice},
    ]
    records += [{"doc_id": 99, "text": text} for text in (notice, notice, "plain")]
    result_df = scan_licenses(documents(spark, records), model).select(
        "doc_id", "families", "notices.paragraph_no"
    )
    expected = [(doc_id, [], []) for doc_id in (*range(8), 99)] + [
        (doc_id, ["MIT"], [0]) for doc_id in (None, 99, 99)
    ]
    assert_same_rows(rows(result_df), [*expected, (8, ["MIT", "proprietary"], [0, 3])])
    assert (
        rows(
            scan_licenses(
                documents(spark, []),
                fit_license_model(documents(spark, []), examples_per_class=8),
            )
        )
        == []
    )


def test_scan_finds_all_corpus_notices_without_false_positives(spark, typical):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    texts = rows(queries.read(spark, typical, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in texts
    ]
    assert sorted(
        rows(queries.license_scan(spark, typical).select("doc_id", "families"))
    ) == sorted(expected)
