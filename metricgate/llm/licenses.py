"""Licence texts and notices in documents, found by the likeness of their word pairs.

Every passage of a document is compared with licence templates: twice the shared
word pairs over the word pairs of both (the Dice coefficient). A passage as alike
as wanted holds at least one of a template's longest pairs, which picks the
documents to look at; one walk over the shared pairs then finds the best passage.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.llm.text_columns import hashed, let, runs
from metricgate.sources.tables import table_path

MIN_LIKENESS = 0.8

# Public licence texts and the short notices by which works name their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""),
    ("LGPL-3.0", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your
option) any later version."""),
    ("AGPL-3.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero
General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your
option) any later version."""),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((name, files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8"))
      for name in ("BSD", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")),
]


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without signs."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def word_pairs(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order; a single word stands for itself."""
    return runs(hashed(words), 2)


def best_passage(found: Column, length: Column, min_likeness: float) -> Column:
    """``first`` and ``last`` place of the passage most like a template with ``length`` pairs.

    ``found`` has the places of the template's pairs in order. A passage starts anew where the
    pairs between them outweigh the shared ones, as no likeness above the limit can follow.
    """
    half = min_likeness / 2

    def step(state: Column, match: Column) -> Column:
        strays = match["at"] - state["start"] - state["n"]
        anew = (state["n"] == 0) | (strays * half > (1 - half) * state["n"]) | (strays * half > (1 - min_likeness) * length)
        now = F.struct(F.when(anew, match["at"]).otherwise(state["start"]).alias("start"),
                       F.when(anew, 1).otherwise(state["n"] + 1).alias("n"),
                       F.when(anew, 0).otherwise(strays).alias("strays"))
        return let(now, lambda s: let(
            2.0 * F.least(s["n"], length) / (s["n"] + s["strays"] + length), lambda like: F.struct(
                s["start"].alias("start"), s["n"].alias("n"), F.greatest(like, state["best"]).alias("best"),
                F.when(like > state["best"], s["start"]).otherwise(state["first"]).alias("first"),
                F.when(like > state["best"], match["at"]).otherwise(state["last"]).alias("last"))))

    zero = F.lit(0)
    return F.aggregate(found, F.struct(zero.alias("start"), zero.alias("n"), F.lit(0.0).alias("best"),
                                       zero.alias("first"), zero.alias("last")), step)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``doc_id`` and ``licenses``, an array of (license, likeness), the most alike first.

    Only documents with a licence have a row, one for each id. A licence found more than once has its
    best likeness. ``templates`` is a list in code, so what is broadcast does not grow with the data.
    """
    spark = documents.sparkSession
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in templates])
    known, anchors = [], set()
    for number, row in enumerate(spark.range(1).select(F.inline(rows)).select(
            "license", plain_words(F.col("template")).alias("words")).withColumn("pairs", word_pairs(F.col("words"))).collect()):
        letters = {pair: sum(map(len, row["words"][i:i + 2])) for i, pair in enumerate(row["pairs"])}
        # A passage alike enough can lack fewer pairs than these.
        lacking = int(len(letters) * (2 - 2 * min_likeness) / (2 - min_likeness) + 1e-9)
        anchors.update(sorted(letters, key=lambda pair: (-letters[pair], pair))[:lacking + 1])
        known += [(pair, number, row["license"], len(letters), len(row["pairs"])) for pair in letters]
    known = spark.createDataFrame(known, "pair long, template int, license string, pairs int, length int")
    wanted = F.split(F.lit(",".join(map(str, sorted(anchors)))), ",").cast("array<bigint>")
    texts = documents.select("doc_id", word_pairs(plain_words(F.coalesce("text", F.lit("")))).alias("own")).where(
        F.arrays_overlap("own", wanted))
    # Rows with the same id stay apart by their text.
    matches = (texts.select("doc_id", F.xxhash64("own").alias("key"), F.posexplode("own").alias("at", "pair"))
               .join(F.broadcast(known), "pair").groupBy("doc_id", "key", "template", "license", "pairs", "length")
               .agg(F.collect_set(F.struct("at", "pair")).alias("found")))

    def alike(found: Column, best: Column) -> Column:
        inside = F.filter(found, lambda m: m["at"].between(best["first"], best["last"]))
        return let(inside, lambda m: let(F.size(F.array_distinct(m["pair"])), lambda both: 2 * both / (
            both + best["last"] - best["first"] + 1 - F.size(m) + F.col("pairs"))))

    likeness = let(F.array_sort("found"), lambda found: let(
        best_passage(found, F.col("length"), min_likeness), lambda best: alike(found, best)))
    matches = (matches.select("doc_id", "license", likeness.alias("likeness")).where(F.col("likeness") >= min_likeness)
               .groupBy("doc_id", "license").agg(F.max("likeness").alias("likeness")))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("likeness")).alias("rank"), "license", "likeness")))
    return matches.groupBy("doc_id").agg(F.transform(
        ranked, lambda r: F.struct(r["license"].alias("license"), r["likeness"].alias("likeness"))).alias("licenses"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it holds, the likeliest of them and its likeness."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return documents.select("doc_id").join(find_licenses(documents), "doc_id", "left").select(
        "doc_id", F.get("licenses", F.lit(0))["license"].alias("license"),
        F.get("licenses", F.lit(0))["likeness"].alias("likeness"), "licenses")
