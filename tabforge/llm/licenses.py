"""Licence scan by digests of canonical texts.

A text and each of its lines are brought to a canonical form, so that wordings
that mean the same licence become equal, and the digest of the whole form is
looked up among those of known licences.  Nothing matches by a part of a text.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal, as pairs (found, written instead), applied in order to lower-cased text.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("organisation", "organization"),
    ("modelled", "modeled"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("judgement", "judgment"),
    ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
    ("non-commercial", "noncommercial"),
    ("&", " and "),
    ("https://", "http://"),
    ("version 2.0", "version 2"),
    ("version 3.0", "version 3"),
]
# Words after "copyright" or "(c)" at the start of a line that continue a sentence, so the line is no copyright notice.
PROSE = (
    "holders?|owners?|ownership|notices?|laws?|and|or|interests?|the|on|are|if|licen[cs]es?|statements?|patent|permission|treaty"
    "|doctrines|including|resulting|then|also|like|disclaimer|line|more|those|you|under"
)
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|\(c\))"
    rf"(?![^\p{{L}}\p{{N}}\n]*(?:$|(?:{PROSE})\b))|©)[^\n]*$"
)
# Names by which notices call each licence.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "This project is licensed under {}"]
# Addresses that the GNU licences have been published with.
ADDRESS = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA +02110-1301 +USA")
OTHER_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", ""]
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Canonical form, line by line: lower case, no copyright lines, one spelling, words between single blanks."""
    lower = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    spelled = _replaced(lower, EQUIVALENT_SPELLINGS)
    return F.trim(F.regexp_replace(F.regexp_replace(spelled, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n"))


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def _whole(lines: Column) -> Column:
    # Spellings of several words may have been cut by a line break.
    pairs = [tuple(re.sub(r"\W+", " ", side) for side in pair) for pair in EQUIVALENT_SPELLINGS]
    joined = F.array_join(F.filter(lines, lambda line: line != ""), " ")
    return F.md5(_replaced(joined, [pair for pair in pairs if " " in pair[0].strip()]))


def _notices(license: str) -> list[str]:
    """The lines by which a work names ``license``."""
    ids = [license, f"{license}-only", f"{license}-or-later"] if "GPL" in license else [license]
    return [notice.format(name) for notice in NOTICES for name in NAMES[license]] + [f"SPDX-License-Identifier: {i}" for i in ids]


def _editions(text: str) -> set[str]:
    """``text`` as it is published: with each address, and with or without the instructions after its terms."""
    found = {text, *(ADDRESS.sub(address, text) for address in OTHER_ADDRESSES)}
    terms = {t.partition(END_OF_TERMS)[0] for t in found if END_OF_TERMS in t}
    return found | terms | {t + END_OF_TERMS for t in terms}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license, digest)`` of the texts in ``known_licenses.json`` and of the notices that name a licence."""
    known = json.loads(resources.files("tabforge.llm").joinpath("known_licenses.json").read_text("utf-8"))
    rows = [(name, edition) for name, texts in known.items() for text in texts for edition in sorted(_editions(text))]
    rows += [(name, notice) for name in NAMES for notice in _notices(name)]
    return spark.createDataFrame(rows, "license string, text string").select(
        "license", _whole(F.split(canonical(F.col("text")), "\n")).alias("digest")
    ).distinct()


def license_scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, license, notices, n_notices)`` for each row of ``docs``.

    ``license`` names the licence whose text the whole document is, ``notices``
    the licences that single lines name, sorted, and ``n_notices`` counts these
    lines.  Null and empty texts match nothing.  Repeated rows are judged one by one.  ``known`` is the
    fixed list of licences, which every task receives.
    """
    lines = F.split(canonical(F.coalesce(F.col(text_col), F.lit(""))), "\n")
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), lines.alias("lines"))
    # Place 0 holds the digest of the whole text, the others those of its lines.
    digests = F.concat(F.array(_whole(F.col("lines"))), F.transform("lines", F.md5))
    places = rows.select("row_id", "doc_id", F.posexplode(digests).alias("place", "digest"))
    found = places.join(F.broadcast(known), "digest", "left").where("place = 0 or license is not null")
    line = F.when(F.col("place") > 0, F.col("license"))
    return (
        found.groupBy("row_id")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(line)).alias("notices"),
            F.count(line).alias("n_notices"),
        )
        .drop("row_id")
    )
