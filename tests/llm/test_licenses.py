"""Tests for license detection, inheritance in a file tree, and similarity against dense vectors."""

import re
import textwrap
from collections import Counter
from math import log, log1p

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldmill.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from yieldmill.llm.licenses import scan_licenses

# All files and authors are synthetic test data.
FILE_SCHEMA = "file_id long, path string, text string"
FULL_TEXTS = {t.license: t.text.strip() for t in COMMON_TEMPLATES if len(t.text) > 150}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
COPYRIGHT = "Copyright (c) 2020 Jane Roe. All rights reserved.\n"


def scan(spark, rows, **options):
    files_df = spark.createDataFrame(rows, FILE_SCHEMA).withColumns(
        {"license": F.lit(0), "key": F.lit(0)}
    )
    return scan_licenses(files_df, **options).collect()


def test_detects_license_notices_anywhere_in_file(spark):
    filler_text = "Nothing to see in this line.\n" * 50_000
    cases = {
        f"{filler_text}Released under the MIT License.": "MIT",
        "Some text.\nLicensed under the Apache License, Version 2.0.\nMore.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Photo: CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "# GPLv3": "GPL-3.0",
        "// SPDX-License-Identifier: BSD-3-Clause\nint x;": "BSD-3-Clause",
        COPYRIGHT: ALL_RIGHTS_RESERVED,
        "She lost her driving license while studying at MIT for a year.": None,
        "The license of this work is not known.": None,
        "Sie kommt mit.": None,
    }
    for license_id, text in FULL_TEXTS.items():
        cases[textwrap.indent(COPYRIGHT + text, "# ") + "\nimport os\n" * 300] = (
            license_id
        )
        cases[f"/* {COPYRIGHT}{text.upper()} */" + "\nint x;" * 300] = license_id
    actual = scan(spark, [(n, f"{n}/file", text) for n, text in enumerate(cases)])
    assert [row.own_license for row in sorted(actual)] == list(cases.values())


def test_files_inherit_from_nearest_recognised_license_file(spark, many_partitions):
    tree = {
        "repo/LICENSE": (
            COPYRIGHT + FULL_TEXTS["MIT"].replace(". ", ".\n\n"),
            "MIT",
            "repo/LICENSE",
        ),
        "repo/a.py": ("", "MIT", "repo/LICENSE"),
        "repo/x/y/z/b.py": (None, "MIT", "repo/LICENSE"),
        "repo/x/LICENSE": ("To be decided.", "MIT", "repo/LICENSE"),
        "repo/x/own.py": ("# License: ISC", "ISC", "repo/x/own.py"),
        "repo/x/license.py": ("# License: ISC", "ISC", "repo/x/license.py"),
        "repo/vendor/COPYING.txt": (
            FULL_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "repo/vendor/COPYING.txt",
        ),
        "repo/vendor//deep/c.c": ("int c;", "GPL-2.0", "repo/vendor/COPYING.txt"),
        "repo/vendored/d.c": ("int d;", "MIT", "repo/LICENSE"),
        "repository/e.c": ("int e;", None, None),
        None: ("int f;", None, None),
    }
    actual = scan(
        spark,
        [(n, path, text) for n, (path, (text, *_)) in enumerate(tree.items())] * 2,
    )
    expected = {(path, *result): 2 for path, (_, *result) in tree.items()}
    assert (
        Counter((row.path, row.license, row.license_path) for row in actual) == expected
    )


def test_bare_spdx_identifier_overrides_inherited_license(spark):
    tree = {
        "repo/LICENSE": ("License: ISC", "ISC"),
        "repo/a/LICENSE": ("Apache-2.0\n", "Apache-2.0"),
        "repo/a/code.c": ("int a;", "Apache-2.0"),
        "repo/b/COPYING": ("MIT", "MIT"),
        "repo/b/code.c": ("int b;", "MIT"),
        "repo/c/LICENSE": ("Nutzung nur mit Genehmigung.", "ISC"),
        "repo/bsd.c": ("// BSD-3-Clause\nint c;", "BSD-3-Clause"),
        "repo/mpl.py": ("# MPL-2.0\nimport os", "MPL-2.0"),
    }
    actual = scan(
        spark, [(n, path, text) for n, (path, (text, _)) in enumerate(tree.items())]
    )
    assert {row.path: row.license for row in actual} == {
        path: v[1] for path, v in tree.items()
    }


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        LicenseTemplate("A", "license to copy and copy and share"),
        LicenseTemplate("B", "license to read"),
    ]
    notice = "my license to share and copy"

    def vectorize(text):
        counts = Counter(re.findall(r"\w+", text))
        idf = {"license": log1p(1), "to": log1p(1), "my": 1.0}
        terms = "license to copy and share my".split()
        weights = [
            (1 + log(counts[t])) * idf.get(t, log1p(2)) if counts[t] else 0
            for t in terms
        ]
        return weights / np.linalg.norm(weights)

    (actual,) = scan(spark, [(None, "file", notice)], templates=templates)
    assert actual.license == "A"
    assert actual.similarity == pytest.approx(
        vectorize(notice) @ vectorize(templates[0].text), abs=1e-6
    )


def test_matches_template_without_common_license_keywords(spark):
    templates = [
        LicenseTemplate("Closed", "Proprietary and confidential"),
        LicenseTemplate("Own", "Do not copy"),
    ]
    texts = [
        "# PROPRIETARY AND CONFIDENTIAL",
        "Do not copy!",
        "She did not say a word to anyone.",
    ]
    actual = scan(
        spark, [(n, "file", text) for n, text in enumerate(texts)], templates=templates
    )
    assert [row.license for row in sorted(actual)] == ["Closed", "Own", None]


def test_only_license_files_match_across_paragraphs_even_with_null_ids(spark):
    templates = [LicenseTemplate("A", "license one two three four five")]
    rows = [
        (None, path, "license\n\none two three four five")
        for path in ("a/LICENSE", "b/notes")
    ]
    actual = scan(spark, rows, templates=templates)
    assert {row.path: row.license for row in actual} == {
        "a/LICENSE": "A",
        "b/notes": None,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
