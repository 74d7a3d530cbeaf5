"""Find the licence of every file of a source tree.

A file's notices are its lines, paragraphs and comments that speak of licences
or copyright, and the whole of a licence file.  They are compared with usual
notices, standard headers and full licence texts by the cosine of their TF-IDF
vectors, which are kept as rows of (notice, word, weight) and meet the
templates in a join on the word.  An SPDX tag says the licence by itself.  A file without a notice of its own is under the licence file of its
nearest directory upwards, found by joining all its ancestor directories with
those that have one.  Everything is built-in SQL expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

_GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public License
as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version."""
_GNU_REST = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. You should have received a copy
of the GNU {0}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""


def _gnu(kind: str, version: str) -> list[str]:
    """The one-line notice, and the standard header with and without its later paragraphs."""
    header = _GNU.format(kind, version)
    return [f"This work is licensed under the GNU {kind}General Public License, version {version}", header, header + _GNU_REST.format(kind)]


# Notices and headers in their usual wording, by SPDX licence identifier; the full texts lie in TEXTS.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""],
    "MIT": ["Released under the MIT License"],
    "GPL-3.0": _gnu("", "3"),
    "GPL-2.0": _gnu("", "2"),
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", *_gnu("Lesser ", "3")[1:]],
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License"],
    "BSD-2-Clause": ["Licensed under the 2-Clause BSD License"],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, version 2.0", """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
}
TEXTS = Path(__file__).parent / "license_texts"
NOTICE = r"(?i)licen[cs]|copyright|spdx|public domain|redistribution and use|permission is hereby granted"
# Comments of any length, and neighbouring lines that are comments each.
COMMENTS = r"(?sm)/\*.*?\*/|<!--.*?-->|(?:^[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+\n?+)++"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"
LEAST_COSINE = 0.6


def notice_words(line: Column) -> Column:
    """Lower-case words and numbers of a notice; a number keeps its points."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _weights(terms: DataFrame, rarity: DataFrame, key: str) -> DataFrame:
    """(key, word, weight), each key's weights having length 1."""
    weighted = terms.groupBy(key, "word").agg((1 + F.log(F.count("*"))).alias("n")).join(rarity, "word").withColumn("weight", F.col("n") * F.col("rarity"))
    lengths = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, key).select(key, "word", (F.col("weight") / F.col("length")).alias("weight"))


def all_templates() -> list[tuple[str, str]]:
    """(licence, text) of every usual notice, header and full text."""
    full = [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    return [(name, text) for name, texts in TEMPLATES.items() for text in texts] + full


def _notices(path: Column, text: Column) -> Column:
    """All stretches of a file that may be a notice, as arrays of words in one string each."""
    whole = F.when(_name(path).rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0)), whole)
    return F.array_distinct(F.transform(F.filter(parts, lambda x: x.rlike(NOTICE)), lambda x: F.array_join(notice_words(x), " ")))


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(path, license, score, found_in) of every distinct path of ``files``, which has path and text.

    ``found_in`` is the file whose notice counts: the file itself, or the
    licence file of its nearest ancestor directory.  Of several notices the
    closest to a template counts, ties by licence name, and an SPDX tag before
    all others, without "-only", "-or-later" and "+"; of several licence
    files in a directory, the closest and then the first by path.  Without
    either, or with a null path, the other columns are null.
    """
    spark = files.sparkSession
    templates = all_templates() if templates is None else templates
    speaking = files.where(F.col("text").rlike(NOTICE) & F.col("path").isNotNull())
    # equal notices are compared once, however many files have them
    words = speaking.select("path", F.explode(_notices(F.col("path"), F.col("text"))).alias("said")).distinct()
    # long notices go by a hash, not to be copied with each of their words
    words = words.withColumn("notice", F.xxhash64("said"))
    words = stored(words, "license_notices")
    notices = words.groupBy("notice", "said").agg(F.count("*").alias("files"))
    terms = notices.select("notice", "files", F.explode(F.split("said", " ")).alias("word"))

    kinds = spark.createDataFrame([(f"{k} {i}", v) for i, (k, v) in enumerate(templates)], "license string, text string")
    kind_terms = kinds.select("license", F.explode(notice_words(F.col("text"))).alias("word"))
    # how rare a word is among all notices and templates
    uses = terms.select("notice", "files", "word").distinct().select("word", "files")
    uses = uses.unionByName(kind_terms.distinct().select("word", F.lit(1).cast("bigint").alias("files")))
    total = notices.agg((F.coalesce(F.sum("files"), F.lit(0)) + len(templates)).alias("total"))
    rarity = uses.groupBy("word").agg(F.sum("files").alias("df")).join(F.broadcast(total)).select("word", (F.log((1 + F.col("total")) / F.col("df")) + 1).alias("rarity"))
    rarity = stored(rarity, "license_words")
    near = _weights(terms.drop("files"), rarity, "notice").join(F.broadcast(_weights(kind_terms, rarity, "license").withColumnRenamed("weight", "other")), "word")
    near = near.groupBy("notice", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("score")).where(F.col("score") >= LEAST_COSINE)
    near = near.select("notice", F.substring_index("license", " ", 1).alias("license"), F.least(F.round("score", 9), F.lit(1.0)).alias("score"))
    best = near.groupBy("notice").agg(F.min(F.struct((-F.col("score")).alias("rank"), "license")).alias("best"))
    tags = speaking.select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1))).alias("tag"))
    tags = tags.select("path", F.struct(F.lit(-1.0).alias("rank"), F.regexp_replace("tag", r"(-only|-or-later|\+)(?=[ \t)]|$)", "").alias("license")).alias("best"), F.lit(0).alias("order"))
    own = words.join(best, "notice").select("path", "best", F.lit(1).alias("order")).unionByName(tags)
    own = own.groupBy("path").agg(F.min(F.struct("order", "best")).alias("first")).select("path", F.col("first.best").alias("best"))
    own = stored(own.select("path", F.col("best.license").alias("license"), (-F.col("best.rank")).alias("score")), "license_files")

    name, folder = _name(F.col("path")), F.regexp_replace("path", r"/?[^/]*$", "")
    heads = own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(F.min(F.struct((-F.col("score")).alias("rank"), "path", "license")).alias("head"))
    paths = files.select("path").distinct()
    rest = paths.join(own, "path", "left_anti").where("path is not null")
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = rest.select("path", F.explode(F.array_distinct(above)).alias("folder"))
    nearest = above.join(heads, "folder").groupBy("path").agg(F.max_by("head", F.length("folder")).alias("head"))
    given = nearest.select("path", F.col("head.license").alias("license"), (-F.col("head.rank")).alias("score"), F.col("head.path").alias("found_in"))
    found = own.withColumn("found_in", F.col("path")).unionByName(given)
    return paths.join(found, "path", "left")
