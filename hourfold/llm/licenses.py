"""Licence scans: whole texts and single notices, joined to known ones by a canonical digest.

Uses DataFrame functions only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.llm.tables import read_table

# One-line notices and the licence or claim that each states.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]
# Headings that may stand above the full texts.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
}
# Differences between copies in circulation, each as a pattern and what else may stand there.
WORDINGS = [
    (r"https?://", "http://"),
    (r"https?://", "https://"),
    (r"(?is)\n[^\n]*\bhow to (?:apply|use) th(?:e|is|ese) [^\n]*\n.*", "\n"),  # the appendix for authors
    (r"(?is)\n\s*end of terms and conditions\s*\Z", "\n"),
    (r"\n *Copyright \[yyyy\][^\n]*", ""),  # filled in, it is a copyright line
    (r"51 Franklin Street, Fifth Floor,(\s+)Boston,(\s+)MA(\s+)02110-1301", r"59 Temple Place, Suite 330,\1Boston,\2MA\g<3>02111-1307"),
    (r"(?m)^[123]\. (Redistributions|Neither)", r"* \1"),
    (r"(?i)the copyright holders and contributors", "the copyright holder and contributors"),
    (r"(?i)the copyright holder or contributors", "the copyright owner or contributors"),
    (r"name of the copyright holder", "name of the University"),
    (r"(?i)the copyright (?:holders?|owner)(?= (?:and|or) contributors)", "the regents"),
    (r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " "),  # paragraphs without line breaks
]


def wordings(text: str) -> set[str]:
    """The text in all combinations of its known wordings."""
    found = {text}
    for pattern, other in WORDINGS:
        found |= {re.sub(pattern, other, x) for x in found}
    return found


def known_texts(spark: SparkSession) -> DataFrame:
    """license_id and text: the notices, and the full texts in license_texts/ in their wordings, with and without a heading."""
    texts = {f.stem: f.read_text("utf-8") for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    full = [(name, f"{title}\n{rights}\n{wording}") for name, text in texts.items() for wording in sorted(wordings(text))
            for title in ["", *TITLES.get(name, [])] for rights in (["", "All rights reserved."] if name in TITLES else [""])]
    return spark.createDataFrame(NOTICES + full, "license_id string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case words in one spelling, without copyright and empty lines."""
    def line(raw: Column) -> Column:
        plain = F.regexp_replace(raw, r"licenc", "licens")
        plain = F.regexp_replace(plain, r"is(e[ds]?|ing|ations?)\b", "iz$1")
        return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}©]+", " "))
    lines = F.transform(F.split(F.lower(text), r"[\r\n]+"), line)
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(r"^(copyright|©|c) (.* )?\d{4}\b|^copyright (c|©|by)\b"))


def digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def license_scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, text_digest, license_id if the whole text is a known one, and notices found in its lines.

    known: license_id and text, a table of at most some thousand texts, which is broadcast. Texts are
    equal if their canonical words are: case, punctuation, line breaks, copyright lines and British or
    American spelling don't count. notices has the sorted distinct license_ids of single lines. Where
    known texts are equal, the smallest license_id counts. A text without words has a null digest and
    no licence; every input row gives one row.
    """
    texts = known.select("license_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    by_digest = texts.groupBy(digest(F.col("lines")).alias("text_digest")).agg(F.min("license_id").alias("license_id"))
    single = texts.where(F.size("lines") == 1).groupBy(F.col("lines")[0].alias("line")).agg(F.min("license_id").alias("license_id"))
    by_line = F.create_map(*[F.lit(value) for row in single.collect() for value in row]) if not single.isEmpty() else F.lit(None).cast("map<string,string>")

    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    scanned = lines.select("doc_id", F.when(F.size("lines") > 0, digest(F.col("lines"))).alias("text_digest"),
                           F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda x: by_line[x]), F.isnotnull))).alias("notices"))
    return scanned.join(F.broadcast(by_digest), "text_digest", "left").select("doc_id", "text_digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark, folder: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return license_scan(read_table(spark, folder, "documents"), known_texts(spark))
