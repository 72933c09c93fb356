"""Licences of files: from licence texts, headers and statements of their own, else from the nearest licence file above.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import staged

#: Names and identifiers by which texts call common licences. A GNU licence named without a version may be any.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "GNU LGPL v3", "LGPLv3", "LGPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "GNU LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD-2-Clause"],
    "ISC": ["ISC License", "ISC"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal public domain dedication", "CC0"],
}
FORMS = ("{}", "Licensed under {}", "Licensed under the {}", "License: {}", "SPDX-License-Identifier: {}")
#: Statements by which files name each licence.
TEMPLATES = {licence: [form.format(name) for name in names for form in FORMS] for licence, names in NAMES.items()}

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this
program. If not, see <https://www.gnu.org/licenses/>."""
#: Notices that stand at the head of source files.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "GPL-3.0": GNU_NOTICE.format("GNU General Public License", 3),
    "GPL-2.0": GNU_NOTICE.format("GNU General Public License", 2),
    "LGPL-3.0": GNU_NOTICE.format("GNU Lesser General Public License", 3),
    "LGPL-2.1": GNU_NOTICE.format("GNU Lesser General Public License", 2.1),
    "AGPL-3.0": GNU_NOTICE.format("GNU Affero General Public License", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
#: Full licence texts, a file each.
TEXTS = Path(__file__).with_name("licence_texts")
#: Lines that hold a licence's title only: one file may hold several licences.
TITLE = (
    r"(?im)^(?=[ \t#*/]*(?:the )?(?:mit|apache|mozilla public|bsd [23]-clause|isc|gnu (?:lesser |affero )?general public) license"
    r"(?:,? *(?:version|v\.?)? *[\d.]+| *\(mit\))?[ \t\r]*$)"
)
STATEMENT = r"(?i)\b((?:un)?licen[cs]ed?|copyright|spdx|cc0|cc[ -]by|creative commons|[al]?gpl(v?\d.*)?|redistribution|public domain)\b"
#: Every statement has one of these; texts without any needn't be cut into lines.
STATEMENT_WORDS = ("licen", "copyright", "spdx", "cc0", "cc by", "cc-by", "creative commons", "gpl", "redistribution", "public domain")
#: A line that names licences by their identifiers, several of them joined by AND or OR.
SPDX = r"(?i)^.*spdx-license-identifier:"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.\w+)?$"
MIN_SIMILARITY = 0.5
#: Rarity of a term that no template has.
COMMON_TERM = 0.5


def _terms(text: Column) -> Column:
    """Pairs of neighbouring words: "MIT" in "MIT License" is a licence, in "licensed to MIT" it isn't.

    The word "version" is left out, so that a number stands next to the name that it belongs to.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: ~w.isin("", "version", "v"))
    before_last = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(before_last, F.slice(words, 2, 1 << 30), lambda w, after: F.concat_ws(" ", w, after))


def _once(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of(value)``, with ``value`` computed once, however often ``of`` names it."""
    return F.transform(F.array(value), of)[0]


def _weighted(texts: DataFrame) -> DataFrame:
    """``texts`` with ``entries``: the different terms of ``text`` and their weights before rarity counts (``tf``)."""

    def entries(terms: Column) -> Column:
        # Among the sorted terms, each one's number is the distance from its first place to that of the next.
        places = F.when(F.size(terms) > 0, F.sequence(F.lit(1), F.size(terms))).otherwise(F.expr("CAST(array() AS array<int>)"))
        firsts = F.filter(places, lambda i: (i == 1) | (F.get(terms, i - 1) != F.get(terms, i - 2)))

        def weigh(firsts: Column) -> Column:
            after = F.concat(F.slice(firsts, 2, 1 << 30), F.array(F.size(terms) + 1))
            tf = lambda i, end: F.struct(F.get(terms, i - 1).alias("term"), (1 + F.log((end - i).cast("double"))).alias("tf"))
            return F.zip_with(firsts, F.slice(after, F.lit(1), F.size(firsts)), tf)

        return _once(firsts, weigh)

    return texts.withColumn("entries", _once(F.array_sort(_terms(F.col("text"))), entries)).drop("text")


def most_similar(texts: DataFrame, key: str, templates: dict[str, list[str]]) -> DataFrame:
    """The most similar licence of each ``text``, by cosine of TF-IDF vectors; ``key`` tells the texts apart.

    A licence is as similar as the best of its templates. Terms are weighed
    by their rarity among the licences; one that no template has counts as a
    common one: names and years say little. Texts less similar than
    ``MIN_SIMILARITY`` to all of them are left out; of equally similar
    licences the first by name counts.

    A text's own terms are weighed within its row. Only those that a
    template has leave it, added up per template before they are shuffled.
    """
    spark = texts.sparkSession
    rows = [(i, licence, text) for i, (licence, text) in enumerate((k, t) for k in sorted(templates) for t in templates[k])]
    known = _weighted(spark.createDataFrame(rows, "template int, licence string, text string"))
    known = known.select("template", "licence", F.explode("entries").alias("e")).select("template", "licence", "e.term", "e.tf")
    size = float(len(templates))
    idf = known.groupBy("term").agg(F.log((size + 1) / (F.countDistinct("licence") + 0.5)).alias("idf"))
    known = known.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    own = F.struct("template", "licence", (F.col("weight") / F.col("norm")).alias("own"))
    known = known.join(norms, "template").groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(own).alias("templates"))

    common = F.lit(COMMON_TERM * COMMON_TERM)
    square = lambda total, e: total + common * e["tf"] * e["tf"]
    found = _weighted(texts.select(key, "text")).withColumn("square", F.aggregate("entries", F.lit(0.0), square))
    met = found.select(key, "square", F.explode("entries").alias("e")).select(key, "square", "e.term", "e.tf")
    met = met.join(F.broadcast(known), "term")
    # What the known terms add to the text's squared length goes along as a template without a licence.
    length = F.struct(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("licence"), F.lit(0.0).alias("own"))
    met = met.select(key, "square", "tf", "idf", F.explode(F.concat("templates", F.array(length))).alias("t"))
    part = F.when(F.col("t.template") < 0, F.col("tf") * F.col("tf") * (F.col("idf") * F.col("idf") - common)).otherwise(
        F.col("tf") * F.col("idf") * F.col("t.own")
    )
    sums = met.groupBy(key, "square", "t.template", "t.licence").agg(F.sum(part).alias("sum"))
    per_text = sums.groupBy(key).agg(
        (F.max("square") + F.max(F.when(F.col("template") < 0, F.col("sum")))).alias("square"),
        F.collect_list(F.when(F.col("template") >= 0, F.struct("sum", "licence"))).alias("sums"),
    )
    near = F.transform("sums", lambda s: F.struct((-F.round(s["sum"] / F.sqrt("square"), 9)).alias("d"), s["licence"].alias("licence")))
    best = per_text.select(key, F.array_min(near).alias("b")).filter(F.col("b.d") <= -MIN_SIMILARITY)
    return best.select(key, F.col("b.licence").alias("licence"), (-F.col("b.d")).alias("similarity"))


def _single(lines: Column) -> Column:
    """``lines`` with an SPDX expression of several licences cut into a line for each of them."""

    def cut(line: Column) -> Column:
        names = F.split(F.regexp_replace(F.regexp_replace(line, SPDX, ""), r"[()]|(?i)\bWITH\s+\S+", " "), r"(?i)\s(?:AND|OR)\s")
        each = F.transform(names, lambda name: F.concat(F.lit("SPDX-License-Identifier: "), F.trim(name)))
        return F.when(line.rlike(SPDX), each).otherwise(F.array(line))

    return F.flatten(F.transform(lines, cut))


def match_statements(statements: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The licence that each distinct ``statement`` names, and its ``similarity``."""
    return most_similar(statements.select("statement", F.col("statement").alias("text")).distinct(), "statement", templates)


def full_templates() -> dict[str, list[str]]:
    """The full text of each licence and the notice that files under it carry."""
    full = {licence: [notice] for licence, notice in NOTICES.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        full.setdefault(path.stem, []).append(path.read_text("utf-8"))
    return full


def match_notices(notices: DataFrame) -> DataFrame:
    """``path`` and ``licence`` of each ``notice`` that is a licence's text or usual header.

    Some licences share most of their text, so a title that names a licence
    and its version decides between them.
    """
    parts = notices.select("path", F.explode(F.split("notice", TITLE)).alias("text")).withColumn("id", F.sha2("text", 256))
    texts = parts.select("id", "text").distinct()
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    title = F.array_join(F.slice(lines, 1, 2), " ")
    bodies = most_similar(texts, "id", full_templates()).select("id", F.col("licence").alias("body"))
    titles = most_similar(texts.join(bodies, "id").select("id", title.alias("text")), "id", TEMPLATES)
    titles = titles.filter(~F.col("licence").endswith("-or-later")).select("id", F.col("licence").alias("title"))
    found = parts.select("path", "id").join(bodies, "id").join(titles, "id", "left")
    return found.select("path", F.coalesce("title", "body").alias("licence")).distinct()


def _header(text: Column) -> Column:
    """The comment at the head of a file, or its first paragraph."""
    text = F.regexp_replace(text, r"^\s+", "")
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*(#|//|--|;|%|$)")), False).cast("int")
    comment = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0))), "\n"))
    return (
        F.when(text.startswith("/*"), F.substring_index(text, "*/", 1))
        .when(text.startswith("<!--"), F.substring_index(text, "-->", 1))
        .when(text.startswith('"""'), F.substring_index(text, '"""', 2))
        .when(text.rlike("^(#|//|--|;|%)"), comment)
        .otherwise(F.substring_index(text, "\n\n", 1))
    )


def scan_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Each file's ``licences`` and their ``origin``: ``own``, ``inherited`` or null without any.

    ``files`` has ``path`` (with / between directories) and ``text``. A file
    takes the licences whose text or usual notice it holds (a licence file
    anywhere, others at their head) and those that its other lines state. A file without one inherits
    from the licence files (LICENSE, COPYING, ...) of the nearest directory
    at or above its own that has any. Files without a path inherit nothing;
    rows that repeat a path share its licences.
    """
    may_state = functools.reduce(Column.__or__, [F.lower("text").contains(word) for word in STATEMENT_WORDS])
    notice = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(_header(F.col("text")))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(STATEMENT)), F.trim))
    stated = files.filter(may_state).filter("path IS NOT NULL").select("path", notice.alias("notice"), lines.alias("lines"))
    stated = staged(stated, "licence-statements")
    files = staged(files.drop("text"), "licence-files")  # no later step reads the texts
    noticed = staged(match_notices(stated), "licence-notices")
    # The lines of a notice that was recognised may name other licences in passing.
    known = noticed.select("path", F.lit(True).alias("known")).distinct()
    outside = F.filter("lines", lambda line: F.col("known").isNull() | ~F.contains("notice", line))
    other = stated.join(known, "path", "left").select("path", F.explode(_single(outside)).alias("statement"))
    own = other.join(match_statements(other, templates), "statement").select("path", "licence").union(noticed)
    own = own.groupBy("path").agg(F.array_sort(F.collect_set("licence")).alias("licences"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")

    granted = own.filter(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("above"), F.explode("licences").alias("l"))
    granted = granted.groupBy("above").agg(F.array_sort(F.collect_set("l")).alias("granted"))
    folders = files.filter("path IS NOT NULL").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    above = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
    nearest = above.groupBy("folder").agg(F.max_by("granted", F.length("above")).alias("granted"))

    columns = files.columns
    rows = files.select(F.struct(*columns).alias("file"), "path", folder.alias("folder"))
    rows = rows.join(own, "path", "left").join(nearest, "folder", "left")
    origin = F.when(F.col("licences").isNotNull(), "own").when(F.col("granted").isNotNull(), "inherited")
    return rows.select(
        *[F.col("file")[c].alias(c) for c in columns], F.coalesce("licences", "granted").alias("licences"), origin.alias("origin")
    )
