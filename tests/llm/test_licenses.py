"""Licence notices in lines, wrapped, in prose and as whole texts."""

from __future__ import annotations

import textwrap

import pytest
from pyspark.sql import functions as F

from supplylens.llm.license_texts import FULL_TEXTS, NOTICES
from supplylens.llm.licenses import LicenseScanner, license_notices

PROSE = "The river was cold that night, and nobody in the village would say where the boats had gone. "


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(NOTICES, FULL_TEXTS)


def test_every_template_is_found_in_prose(scanner):
    for name, wordings in NOTICES.items():
        for wording in wordings:
            found = scanner.scan(PROSE * 3 + wording + " " + PROSE * 3)
            assert [x.license for x in found] == [name], wording
            assert found[0].different == 0


@pytest.mark.parametrize("name", list(FULL_TEXTS))
def test_whole_texts_are_found(scanner, name):
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(FULL_TEXTS[name].replace("COPYRIGHT HOLDERS", "AUTHOR"), 70))
    text = f"{PROSE}\nCopyright (c) 2020 Some Body\n{wrapped}\n{PROSE * 4}"
    found = scanner.scan(text)
    assert [x.license for x in found] == [name]
    assert text[found[0].start : found[0].end].count("\n") == wrapped.count("\n")


def test_notices_wrapped_and_reworded(scanner):
    cases = {
        "All of this is licensed by us under the\n  MIT\n  License, since 2019.": "MIT",
        "You may use it (Apache License, Version 2.0), he said.": "Apache-2.0",
        "It is under the GNU Lesser General Public License, version 3, for now.": "LGPL-3.0",
        "The photographs are CC BY-NC 4.0 and the text is not.": "CC-BY-NC-4.0",
    }
    for text, name in cases.items():
        assert [x.license for x in scanner.scan(PROSE + text + PROSE)] == [name], text
    for text in ("He lost his driving licence on the way.", "It is in the public domain of ideas.", "A license to use it, 3 times."):
        assert scanner.scan(PROSE + text + PROSE) == []


def test_several_notices_and_odd_rows(spark):
    both = "Released under the MIT License.\n" + PROSE + "\nLicensed under CC BY 4.0.\n"
    rows = [(1, both), (1, both), (None, "x\n\nReleased under CC0 1.0."), (3, None), (4, ""), (5, PROSE * 2000 + both)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit("own"), "notice": F.lit(0)})
    got = sorted(((r.doc_id or 0, r.line, r.license) for r in license_notices(table).collect()))
    assert got == [(0, 2, "CC0-1.0")] + [(1, 0, "MIT")] * 2 + [(1, 2, "CC-BY-4.0")] * 2 + [(5, 0, "MIT"), (5, 2, "CC-BY-4.0")]
    assert license_notices(table.limit(0)).isEmpty()
