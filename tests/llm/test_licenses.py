"""Licence scan on whole texts and lines in several spellings."""

import json
import textwrap
from importlib import resources

from tabforge.llm.licenses import NAMES, known_licenses, license_scan

KNOWN = json.loads(resources.files("tabforge.llm").joinpath("known_licenses.json").read_text("utf-8"))
MIT = KNOWN["MIT"]
TEXTS = [
    None, "", "Some text.\nReleased under the MIT License.", "released under the MIT LICENCE", "Not released under the MIT License.",
    "Licensed under the Apache License, Version 2.0\nx\nLicensed under CC BY-NC 4.0.\n\nLicensed under CC BY-NC 4.0.",
    MIT[5], "MIT License\n\nCopyright (c) 1999 A. Person\nAll in one, © 2001\n\n" + MIT[4].replace("sublicense", "sub-licence").replace(" to ", "\nto "),
    MIT[4] + " And more.", "word " * 50_000,
]


def test_wordings_are_recognised(spark, table):
    got = {r.doc_id: tuple(r)[1:] for r in license_scan(table(TEXTS), known_licenses(spark)).collect()}
    none = (None, [], 0)
    assert got[None] == got[2] == got[5] == got[9] == got[10] == none
    assert got[3] == (None, ["MIT"], 1)
    assert got[4] == ("MIT", ["MIT"], 1)
    assert got[6] == (None, ["Apache-2.0", "CC-BY-NC-4.0"], 3)
    assert got[7][0] == "MIT"


def test_copyright_lines_and_spellings_do_not_matter(spark, table):
    text = "MIT License\n\nCopyright (c) 1999 A. Person\n\n" + MIT[4].replace("sublicense", "sub-licence")
    assert license_scan(table([text]), known_licenses(spark)).first().license == "MIT"


def test_whole_texts_in_any_line_width(spark, table):
    """Whole texts of known length, so that a notice cannot pass for one."""
    least = {
        "MIT": 900, "ISC": 600, "BSD-2-Clause": 1_100, "BSD-3-Clause": 1_300, "Apache-2.0": 10_000, "GPL-2.0": 17_000, "GPL-3.0": 34_000,
        "LGPL-2.0": 25_000, "LGPL-2.1": 26_000, "LGPL-3.0": 7_000, "MPL-2.0": 16_000, "CC0-1.0": 7_000, "CC-BY-SA-4.0": 19_000,
    }
    whole = {name: max(KNOWN[name], key=len) for name in least}
    assert all(len(whole[name]) >= n for name, n in least.items())

    def wrapped(text, width):
        # Copyright notices keep their own lines.
        parts, words = [], []
        for line in [*text.split("\n"), ""]:
            if line.strip().startswith(("Copyright (C)", "Copyright [yyyy]")) or not line.strip():
                parts += [*textwrap.wrap(" ".join(words), width, break_long_words=False, break_on_hyphens=False), line]
                words = []
            else:
                words.append(line.strip())
        return "\n".join(parts)

    texts = [(name, t) for name, text in whole.items() for t in (text, *(wrapped(text, n) for n in (37, 50, 64, 71, 100_000)))]
    texts += [(name, whole[name].partition("END OF TERMS")[0]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1")]
    got = {r.doc_id: r.license for r in license_scan(table([t for _, t in texts]), known_licenses(spark)).collect()}
    missed = [(name, (i - 1) % 6) for i, (name, _) in enumerate(texts, 1) if got[i] != name]
    assert not missed


def test_every_license_has_the_same_notices(spark, table):
    lines = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This project is licensed under {}."]
    texts = ["x\n" + "\n".join(line.format(names[0]) for line in lines) + f"\nSPDX-License-Identifier: {name}" for name, names in NAMES.items()]
    got = {r.doc_id: (r.notices, r.n_notices) for r in license_scan(table(texts), known_licenses(spark)).collect()}
    assert got == {i: ([name], 5) for i, name in enumerate(NAMES, 1)}


def test_empty_table_and_plan(spark, table):
    found = license_scan(table(["x"]).limit(0), known_licenses(spark))
    assert found.count() == 0
    plan = license_scan(table(TEXTS), known_licenses(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
