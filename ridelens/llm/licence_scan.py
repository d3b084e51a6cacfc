"""Licences in texts, by canonical forms of whole known texts."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import sized_broadcast

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
_LATER = """as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

#: Known texts by SPDX identifier: short licences in full, and the notices that name a licence.
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_WARRANTY}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

{_WARRANTY}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *[("BSD-2-Clause", _BSD.format(*marks, "")) for marks in (("", ""), ("1. ", "2. "))],
    *[("BSD-3-Clause", _BSD.format(*marks[:2], marks[2] + _NO_ENDORSEMENT)) for marks in (("", "", ""), ("1. ", "2. ", "3. "))],
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"{licence}-{number}-or-later", _GNU.format(kind) + _LATER.format(version)) for licence, kind, number, version in (
        ("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Library ", "2.0", "2"), ("LGPL", "Lesser ", "2.1", "2.1"),
        ("LGPL", "Lesser ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3"))],
    *[(f"GPL-{version}.0-only", f"{_GNU.format('')}version {version} as published by the Free Software Foundation.")
      for version in (2, 3)],
]
#: Longer licences in full, each in a file named after its identifier.
LICENCE_FILES = Path(__file__).with_name("licences")
#: What may follow a licence's terms in its file, and may be left out of copies.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: A known text of so many words can't turn up by chance, so it is found anywhere, within a sentence too.
LEAST_RUN = 12

#: Spellings that licences are written in alike, as pattern and replacement in lower case.
SPELLINGS = [(r"licenc", "licens"), (r"is(e[drs]?|ing|ations?)\b", "iz$1"), (r"(dge|gg?e)ment", "$1ment"),
             (r"our(s|ed|able)?\b", "or$1"), (r"https:", "http:"), (r"per cent", "percent")]


#: Lines that say whose the rights are, and a first line that is only a licence's title.
OWNER_LINES = (r"(?m)^[^\w\n]*(?:copyright[^\S\n]*(?:\(c\)|©|[0-9]{4}|[\[<{]|by\b)|\(c\)[^\S\n]*(?:copyright|[0-9]{4}))[^\n]*$"
               r"|^[^\w\n]*©[^\n]*$|^[^\w\n]*all rights reserved[^\w\n]*$")
TITLE = r"\A[^\p{L}\p{N}]*(?:(?!under |this |a )[\w.-]+ ){1,5}license(?: \([^)\n]*\))?[^\p{L}\p{N}\n]*\n"
#: An owner's name of any length. It holds no word that every known text has one of, so none is taken for a name.
OWNER = r"(?:(?!licens|permission|redistribut|neither the name|software is|in no event).)+?"
#: Names of owners within a licence's terms, in words without punctuation.
NAMES = [(rf"neither the names? of {OWNER} n?or the names of (?:its|any|their) contributors",
          "neither the name of the owner nor the names of its contributors"),
         (rf"software is provided by {OWNER} as is", "software is provided by the owner as is"),
         (rf"in no event shall {OWNER} be liable", "in no event shall the owner be liable")]


def respelled(text: Column) -> Column:
    """Lower case with one spelling of each word, without copyright lines."""
    text = F.regexp_replace(F.lower(text), OWNER_LINES, "")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return F.regexp_replace(text, r"(?<=\w)[-‐‑](?=\w)", "")


def words_only(text: Column) -> Column:
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, name in NAMES:
        text = F.regexp_replace(text, pattern, name)
    return text


def digest(text: Column) -> Column:
    """SHA-256 of a respelled text without punctuation and with single spaces between words."""
    return F.sha2(words_only(text), 256)


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find known texts that a row, or a paragraph, line or sentence of it, equals, and longer ones anywhere in it.

    ``known`` has the columns ``licence`` and ``text`` and some thousand rows at most.

    Returns one row per id and licence found: ``id_col``, ``licence``,
    ``whole_text`` (whether the row as a whole is that text, but for a title and
    copyright lines) and ``n_places``. Texts are compared in canonical form. A text
    that is part of a longer one found there doesn't count again. Null and empty
    texts hold none, and empty known texts aren't searched for. Repeated rows add up;
    rows without an id are found under the id null. Other columns are ignored.
    """
    forms = known.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select(
        "licence", words_only(F.regexp_replace(respelled(F.col("text")), TITLE, "")).alias("form")).where(
            "form <> ''").distinct()
    digests = forms.select("licence", F.sha2("form", 256).alias("digest"))
    # Whatever holds a known text holds its longest word, so only such texts and parts are compared.
    longest = F.array_sort(F.transform(F.split("form", " "), lambda w: F.struct(-F.length(w), w.alias("word"))))
    clues = [row["word"] for row in forms.select(longest[0]["word"].alias("word")).distinct().collect()]
    clue = "|".join(sorted(clues)) or "$^"
    texts = docs.select(F.col(id_col).alias("id"), respelled(F.col(text_col).cast("string")).alias("text")).where(
        F.col("text").rlike(clue)).withColumn("body", words_only(F.regexp_replace("text", TITLE, "")))

    # Each word has a space of its own on both sides, so that texts next to each other are both found.
    def spaced(form: Column) -> Column:
        return F.concat(F.lit(" "), F.replace(form, F.lit(" "), F.lit("  ")), F.lit(" "))

    run = F.struct((-F.length("form")).alias("order"), spaced(F.col("form")).alias("form"), F.sha2("form", 256).alias("digest"))
    runs = forms.where(F.size(F.split("form", " ")) >= LEAST_RUN).agg(F.array_sort(F.collect_set(run)).alias("runs"))

    def take_out(state: Column, known_run: Column) -> Column:
        left = F.replace(state["left"], known_run["form"], F.lit("|"))
        n = ((F.length(state["left"]) - F.length(left)) / (F.length(known_run["form"]) - 1)).cast("int")
        places = F.array_repeat(F.struct(F.lit(4).alias("scope"), known_run["digest"].alias("digest")), n)
        return F.when(F.contains(state["left"], known_run["form"]), F.struct(
            left.alias("left"), F.concat(state["found"], places).alias("found"))).otherwise(state)

    start = F.struct(spaced(F.col("body")).alias("left"), F.array().cast("array<struct<scope:int,digest:string>>").alias("found"))

    def units(scope: int, boundary: str) -> Column:
        parts = F.filter(F.split("text", boundary), lambda t: t.rlike(clue))
        return F.transform(parts, lambda t: F.struct(F.lit(scope).alias("scope"), digest(t).alias("digest")))

    whole = F.array(F.struct(F.lit(0).alias("scope"), F.sha2("body", 256).alias("digest")))
    every = F.concat(whole, units(1, r"\n\s*\n"), units(2, r"\n"), units(3, r"(?<=[.!?])\s+|\n"),
                     F.aggregate("runs", start, take_out)["found"])
    found = (texts.crossJoin(F.broadcast(runs)).select("id", F.explode(every).alias("unit")).select("id", "unit.*")
             .join(sized_broadcast(digests), "digest").groupBy("id", "licence")
             .agg(F.min("scope").alias("scope"), *[F.count_if(F.col("scope") == k).alias(f"n{k}") for k in range(5)]))
    return found.select(F.col("id").alias(id_col), "licence", (F.col("scope") == 0).alias("whole_text"),
                        F.greatest(*[f"n{k}" for k in range(5)]).alias("n_places"))


def known_licences(spark: SparkSession) -> DataFrame:
    """Known texts as rows of ``licence`` and ``text``; the files' terms also count without what follows them."""
    rows = list(KNOWN_TEXTS)
    for file in sorted(LICENCE_FILES.glob("*.txt")):
        text = file.read_text("utf-8")
        rows += [(file.stem, part) for part in {text, text.partition(TERMS_END)[0], text.partition(TERMS_END)[0] + TERMS_END}
                 if part in text]
    return spark.createDataFrame(pa.table(dict(zip(("licence", "text"), map(list, zip(*rows))))))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that all documents are or hold, in full or by a notice."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark))
