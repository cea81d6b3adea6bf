"""Finding licence notices in documents, with DataFrame functions only.

Lines, and runs of neighbouring lines, are compared with licence notices by
the Dice coefficient of their word pairs, so a notice is found whether or not
it is wrapped. Most documents are passed over early: one without any of a few
telling words of the notices shares too few pairs with each of them.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

#: What short notices call a licence, by SPDX identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "0BSD": ["the Zero-Clause BSD License", "the BSD Zero Clause License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "the 3-Clause BSD License", "the BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0"],
    "EUPL-1.2": ["the European Union Public Licence, version 1.2", "the EUPL 1.2"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal License"],
}
GNU = [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for short, kind, version in GNU:
    number = version.removesuffix(".0")
    NAMES[f"{short}-{version}-only"] = [f"the GNU {kind} Public License, version {number}", f"the GNU {short} v{number}", f"the {short}v{number}"]
    NAMES[f"{short}-{version}-or-later"] = [f"the GNU {kind} Public License, version {number} or later"]
for short, kind in CREATIVE_COMMONS.items():
    NAMES[f"CC-{short}-4.0"] = [f"CC {short} 4.0", f"a Creative Commons {kind} 4.0 International License", f"the Creative Commons {kind} 4.0 International License"]
    NAMES[f"CC-{short}-3.0"] = [f"CC {short} 3.0", f"a Creative Commons {kind} 3.0 Unported License"]

SHORT_NOTICES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This project is licensed under {}.",
                 "This project is licensed under the terms of {}.", "This software is released under {}."]

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:")
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE "
    "IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
    "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE.")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_REST = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
    "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_ISC_KEEP = ", provided that the above copyright notice and this permission notice appear in all copies."
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_KEEP = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
_BSD_REST = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_APACHE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
_APACHE_REST = (
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
    "implied. See the License for the specific language governing permissions and limitations under the License.")
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: Notices by SPDX identifier: those of file headers and licence files, then short ones.
NOTICES = [
    ("MIT", _MIT_GRANT), ("MIT", _MIT_GRANT + _MIT_REST),
    ("ISC", _ISC_GRANT + _ISC_KEEP), ("ISC", _ISC_GRANT + _ISC_KEEP + _ISC_REST), ("0BSD", _ISC_GRANT + "."), ("0BSD", _ISC_GRANT + "." + _ISC_REST),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _BSD_GRANT), ("BSD-2-Clause", _BSD_GRANT + _BSD_KEEP + _BSD_REST), ("BSD-3-Clause", _BSD_GRANT + _BSD_KEEP + _BSD_NAMES + _BSD_REST),
    ("Apache-2.0", _APACHE), ("Apache-2.0", _APACHE + _APACHE_REST),
    ("MPL-2.0", _MPL), ("MPL-2.0", _MPL + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
                "https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
                "https://www.boost.org/LICENSE_1_0.txt)"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
             "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
                  "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
]
for short, kind, version in GNU:
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    for thing in ("program", "library") if short == "LGPL" else ("program",):
        NOTICES += [
            (f"{short}-{version}-or-later", f"This {thing} is free software: {terms} as published by the Free Software Foundation, either version "
                                            f"{version.removesuffix('.0')} of the License, or (at your option) any later version."),
            (f"{short}-{version}-only", f"This {thing} is free software: {terms} version {version.removesuffix('.0')} as published by the Free Software Foundation."),
        ]
NOTICES += [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
NOTICES += [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in SHORT_NOTICES]


#: Words of ordinary prose, which tell little about a document.
COMMON = frozenset("a all and any are as at be by for from in is it of on or that the this to under with you work project file use can".split())


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in their order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat_ws(" ", a, b))


def _wording_pairs(wording: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", wording.lower())
    return list(zip(words, words[1:]))


def telling_words(wordings: list[str], least: float) -> list[str]:
    """Words of which every text has one whose Dice coefficient with one of the wordings is ``least`` or more.

    Such a text shares at least least / (2 - least) of the wording's pairs;
    fewer than that are left without a chosen word.
    """
    chosen: set[str] = set()
    for wording in wordings:
        pairs = set(_wording_pairs(wording))
        needed = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        for word in sorted({word for pair in pairs for word in pair}, key=lambda w: (w not in chosen, w in COMMON, -len(w), w)):
            if sum(chosen.isdisjoint(pair) for pair in pairs) < needed:
                break
            chosen.add(word)
    return sorted(chosen)


def scan_licences(docs: DataFrame, least: float = 0.8, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, line_no, licence, dice) of every line or run of lines that resembles a notice; line numbers start at 0.

    ``line_no`` is the first line of a run. A run has at most (2 - least) /
    least times the words of the notice. It gets its most similar notice; equal
    ones are ordered by name. Of overlapping runs the one that shares the most
    pairs with its notice counts. Texts without two words (null, empty) give no
    rows; repeated rows give repeated results.
    """
    notices = notices or NOTICES
    known = docs.sparkSession.createDataFrame(notices, "licence string, wording string").withColumn("notice_words", normalised_words(F.col("wording"))) \
        .withColumn("notice_pairs", F.array_distinct(word_pairs(F.col("notice_words")))).withColumn("notice_size", F.size("notice_pairs")) \
        .withColumn("needed", F.ceil(F.col("notice_size") * least / (2 - least) - 1e-9)) \
        .withColumn("most_words", F.floor(F.size("notice_words") * (2 - least) / least).cast("int")).drop("wording", "notice_words").filter("notice_size > 0")
    text = F.col("text").cast("string")
    telling = F.array(*map(F.lit, telling_words([wording for _, wording in notices], least)))
    held = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).filter(F.arrays_overlap(normalised_words(text), telling))

    by_line = held.select("row", "doc_id", F.transform(F.split("text", "\n", -1), normalised_words).alias("lines"))
    words = by_line.select("row", "doc_id", F.flatten("lines").alias("words"),
                           F.flatten(F.transform("lines", lambda line, at: F.transform(line, lambda _: at))).alias("line_of"))
    # Where each line that has words begins, and the end of the last one.
    bounds = F.filter(F.sequence(F.lit(0), F.size("words")), lambda at: (at == 0) | (at == F.size("words")) | (F.get("line_of", at) != F.get("line_of", at - 1)))
    paired = words.withColumn("bounds", bounds).withColumn("pairs", word_pairs(F.col("words"))).drop("words")
    # A document is compared with each notice by the few pairs that it shares with any of them.
    every = sorted({" ".join(pair) for _, wording in notices for pair in _wording_pairs(wording)})
    reduced = paired.withColumn("known_pairs", F.array_intersect("pairs", F.split(F.lit("\n".join(every)), "\n")))
    met = reduced.join(F.broadcast(known), F.size(F.array_intersect("known_pairs", "notice_pairs")) >= F.col("needed"))

    def window(at: Column) -> Column:
        begin = F.get("bounds", at)
        reach = F.greatest(begin + F.col("most_words"), F.get("bounds", at + 1))
        return F.struct(begin.alias("begin"), reach.alias("reach"), F.slice("pairs", begin + 1, reach - begin - 1).alias("window"))

    # Only windows with enough pairs leave the document's row, which may be large.
    opened = F.filter(F.transform(F.sequence(F.lit(0), F.size("bounds") - 2), window),
                      lambda w: F.size(F.array_intersect(w["window"], F.col("notice_pairs"))) >= F.col("needed"))
    placed = F.transform(opened, lambda w: F.struct(
        w["begin"].alias("begin"), w["window"].alias("window"), F.get("line_of", w["begin"]).alias("line_no"),
        F.filter("bounds", lambda end: (end > w["begin"]) & (end <= w["reach"])).alias("ends")))
    windows = met.select("row", "doc_id", "licence", "notice_pairs", "notice_size", F.explode(placed).alias("w")).select(
        "row", "doc_id", "licence", "notice_pairs", "notice_size", "w.*")
    runs = windows.select("*", F.explode("ends").alias("end")).withColumn("run", F.array_distinct(F.slice("window", 1, F.col("end") - F.col("begin") - 1))) \
        .withColumn("shared", F.size(F.array_intersect("run", "notice_pairs"))) \
        .withColumn("dice", 2 * F.col("shared") / (F.size("run") + F.col("notice_size"))).filter(F.col("dice") >= least)
    named = runs.groupBy("row", "doc_id", "line_no", "begin", "end").agg(F.min(F.struct((-F.col("dice")).alias("less"), "licence", "shared")).alias("best"))
    ranked = named.select("row", "doc_id", F.struct((-F.col("best.shared")).alias("fewer"), "best.less", "begin", "end", "line_no", "best.licence").alias("run")) \
        .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    apart = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, run: F.when(
        F.exists(kept, lambda other: (other["begin"] < run["end"]) & (run["begin"] < other["end"])), kept).otherwise(F.concat(kept, F.array(run))))
    return ranked.select("doc_id", F.explode(apart).alias("run")).select("doc_id", "run.line_no", "run.licence", (-F.col("run.less")).alias("dice"))
