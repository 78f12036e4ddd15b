"""Licence names are found at word level, and licence expressions are evaluated by precedence."""

import pytest

from larder.llm.licences import evaluate, scan_licences

SCHEMA = "doc_id long, text string, score string, labels int"


def test_places_and_labels(spark):
    rows = [
        (1, "Released under the MIT-License, mit license", "", 1),
        (2, "Licensed under CC BY-NC 4.0.", "", 1),
        (3, "permit license; the GNU  General\nPublic License v3 and the Apache License.", "", 1),
        (4, "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nx", "", 1),
        (5, None, None, None),
        (5, "", "", 1),
        (6, "Creative Commons Attribution-ShareAlike 4.0; SPDX-License-Identifier: MIT. See LICENSE", "", 1),
        (7, "Creative Commons Attribution 4.0", "", 1),
        (None, "cc by cc by " * 30_000, "", 1),
    ]
    found = {(r.doc_id, r.n_words): tuple(r)[2:] for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        (1, 7): (2, 3, 5, "mit", "mit", None, 0.8),
        (2, 7): (1, 2, 2, "cc-by", "cc-by,cc-by-nc", None, 0.9),
        (3, 12): (2, 3, 10, "apache,gpl", "apache,gpl", None, 0.8),
        (4, 14): (0, None, None, "", "apache,gpl,mit", 0, 1.0),
        (5, 0): (0, None, None, "", "", None, 0.0),
        (6, 12): (0, None, None, "", "cc-by-sa,mit", 0, 1.0),
        (7, 5): (0, None, None, "", "cc-by", None, 0.9),
        (None, 120_000): (60_000, 0, 119_998, "cc-by", "cc-by", None, 0.8),
    }
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "expression, value",
    [
        ("mit", ({"mit"}, 0)),
        ("gpl-3.0-or-later or mit and apache-2.0", ({"gpl", "mit", "apache"}, 0)),
        ("(gpl-3.0-or-later or mit) and agpl-3.0", ({"gpl", "mit", "agpl"}, 2)),
        ("gpl-2.0-only with classpath-exception-2.0", ({"gpl"}, 1)),
        ("gpl-2.0+ with x and mit", ({"gpl", "mit"}, 1)),
        ("mit */ int main", ({"mit"}, 0)),
        ("licenseref-own", ({"licenseref-own"}, 3)),
        ("", None),
        ("mit or", None),
        ("(mit", None),
        ("and mit", None),
    ],
)
def test_expressions(expression, value):
    assert evaluate(expression) == value
