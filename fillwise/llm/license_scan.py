"""Licence texts, headers and notices in documents, by Dice similarity of word bigrams to known ones.

Runs of consecutive words are compared wherever they begin and end, across line breaks and
inside long lines. A run can only reach the wanted similarity when enough of the known text's
bigrams lie close together, so few places are ever compared.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage

#: Parts of a notice's length in which places are measured; more than any notice has words.
SCALE = 1 << 24

#: SPDX identifier and the usual wording of a one-line notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Distributed under the BSD 2-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]

#: SPDX identifier and the header that source files carry.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    *[(f"{short}-{version}.0-or-later", f"""This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}
        for more details. You should have received a copy of the GNU {name} along with this program. If not, see
        https://www.gnu.org/licenses/.""")
      for short, name, version in (("GPL", "General Public License", 2), ("GPL", "General Public License", 3),
                                   ("LGPL", "Lesser General Public License", 3), ("AGPL", "Affero General Public License", 3))],
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]


def known_texts() -> list[tuple[str, str]]:
    """Notices, headers and the full licence texts of the folder ``licences``, with their SPDX identifiers."""
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    return NOTICES + HEADERS + [(f.stem, f.read_text("utf-8")) for f in files]


def _bigrams(text: str) -> Column:
    """Line (from 0) and hash of every two neighbouring words of a text, in order; null for a null text."""
    plain = f"regexp_replace(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}\\n]+', ' ')"
    words = f"""flatten(transform(split({plain}, '\\n'), (l, n) ->
        transform(filter(split(l, ' '), w -> w <> ''), w -> struct(n AS line, w AS word))))"""
    return F.expr(f"""transform(array({words}), w -> zip_with(slice(w, 1, greatest(size(w) - 1, 0)), slice(w, 2, greatest(size(w) - 1, 0)),
        (a, b) -> struct(a.line AS line, xxhash64(a.word, b.word) AS gram, length(a.word) + length(b.word) AS letters)))[0]""")


def _known_bigrams(notices: DataFrame, similarity: float) -> DataFrame:
    """Each bigram of each notice: how often it is there (times), the notice's bigrams (size), and whether it is an anchor.

    A run that is similar enough has ``need`` bigrams of the notice, so it has one of any ``size - need + 1`` of them.
    The longest ones, which are rare in other texts, are the anchors.
    """
    whole = Window.partitionBy("notice")
    return (notices.select("license_id", F.xxhash64("license_id", "notice").alias("notice"), F.explode(_bigrams("notice")).alias("b"))
            .groupBy("license_id", "notice", "b.gram", "b.letters").agg(F.count(F.lit(1)).alias("times"))
            .withColumn("size", F.sum("times").over(whole))
            .withColumn("need", F.ceil(F.col("size") * (similarity / (2 - similarity)) - 1e-9))
            .withColumn("anchor", F.sum("times").over(whole.orderBy(F.desc("letters"), "gram").rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("times") <= F.col("size") - F.col("need")).drop("letters"))


def _best_ends(runs: DataFrame, hits: DataFrame, similarity: float, forward: bool) -> DataFrame:
    """Move the other end of each run (row, notice, at) to where the run is most similar to its notice.

    Returns row, notice, at (the end found), line, shared and similarity.
    """
    reach = F.floor(F.col("size") * ((2 - similarity) / similarity) + 1e-9) - 1
    first, last = (F.col("at"), F.col("at") + reach) if forward else (F.greatest(F.col("at") - reach, F.lit(0)), F.col("at"))
    runs = (runs.select("row", "notice", "at", first.alias("first"), last.alias("last"), "size")
            .withColumn("stretch", F.explode(F.expr("sequence(first div size, last div size)"))).drop("size"))
    run = Window.partitionBy("row", "notice", "at")
    order = F.col("pos") if forward else -F.col("pos")
    return (hits.join(runs, ["row", "notice", "stretch"]).where("pos BETWEEN first AND last")
            .withColumn("nth", F.row_number().over(Window.partitionBy("row", "notice", "at", "gram").orderBy(order)))
            .withColumn("shared", F.sum(F.expr("IF(nth <= times, 1, 0)")).over(run.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("similarity", F.expr("2 * shared / (abs(pos - at) + 1 + size)"))
            .groupBy("row", "notice", "license_id", "size", F.col("at").alias("other"))
            .agg(F.max_by(F.struct(F.col("pos").alias("at"), "line", "shared", "similarity"), F.struct("similarity", "shared")).alias("best"))
            .select("row", "notice", "license_id", "size", "other", "best.*"))


def license_notices(docs: DataFrame, notices: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Runs of words in ``docs`` (doc_id, text) that match one of ``notices`` (license_id, notice).

    Case and punctuation are ignored. The similarity of a run and a notice is the Dice coefficient of
    their bigrams, each counted as often as it occurs, so a run has at most (2 - similarity) / similarity times as many
    bigrams as the notice. In every stretch of a text as long as the notice, the place from which most of its
    bigrams follow is tried; the run's end, then its beginning, move to where it is most similar. Of
    overlapping runs the one that shares most bigrams with its notice stays, then the more similar one,
    then the smaller license_id. Returns doc_id, line (from 0) where the run begins, license_id and
    similarity; a line on which several runs begin has a row for each license_id. Notices of one word, and null texts, match nothing.
    Repeated rows are reported once, very long texts are read whole, and other columns are ignored. The bigrams of
    ``notices``, a table of some hundred texts, are sent to every task.
    """
    known = stage(_known_bigrams(notices.where("notice IS NOT NULL").distinct(), similarity), "known-bigrams")
    anchors = [r.gram for r in known.where("anchor").select("gram").distinct().collect()]
    texts = (docs.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("row"), _bigrams("text").alias("grams"))
             .where(F.arrays_overlap(F.col("grams.gram"), F.lit(anchors) if anchors else F.expr("array(CAST(NULL AS BIGINT))"))))
    found = (texts.select("row", F.posexplode("grams").alias("pos", "b")).select("row", F.col("pos").cast("long").alias("pos"), "b.line", "b.gram")
             .join(F.broadcast(known.drop("anchor")), "gram"))
    text = Window.partitionBy("row", "notice")
    # Places in units of the notice's length, so that one frame fits notices of any length.
    ahead = text.orderBy("scaled").rangeBetween(Window.unboundedPreceding, SCALE - 1)
    hits = stage(found.repartition("row", "notice").distinct()
                 .withColumn("stretch", F.expr("pos div size")).withColumn("scaled", F.expr(f"pos * {SCALE} div size"))
                 .withColumn("follow", F.count(F.lit(1)).over(ahead) - F.row_number().over(text.orderBy("scaled")) + 1)
                 .withColumn("most", F.max("follow").over(text)).where("most >= need"), "notice-bigrams")
    starts = (hits.where("follow >= need").groupBy("row", "notice", "size", "stretch")
              .agg(F.max_by("pos", F.struct("follow", -F.col("pos"))).alias("at")))
    hits = hits.select("row", "notice", "license_id", "size", "stretch", "pos", "line", "gram", "times")
    ends = _best_ends(starts, hits, similarity, True).select("row", "notice", "size", "at").distinct()
    runs = (_best_ends(ends, hits, similarity, False).where(F.col("similarity") >= similarity)
            .select("row", F.struct((-F.col("shared")).alias("shared"), (-F.col("similarity")).alias("similarity"), "license_id",
                                    F.col("at").alias("begin"), F.col("other").alias("end"), "line").alias("run")))
    # Runs that overlap, directly or through others, are settled together.
    order = Window.partitionBy("row").orderBy("run.begin", "run.end", "run")
    before = F.max("run.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    groups = (runs.withColumn("new", F.when(F.col("run.begin") <= before, 0).otherwise(1))
              .withColumn("group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("row", "group").agg(F.sort_array(F.collect_list("run")).alias("runs")))
    kept = F.expr("""aggregate(runs, filter(runs, r -> false), (kept, r) ->
        IF(exists(kept, k -> k.begin <= r.end AND r.begin <= k.end), kept, concat(kept, array(r))))""")
    return (groups.select("row.doc_id", F.explode(kept).alias("run"))
            .groupBy("doc_id", "run.line", "run.license_id").agg(F.max(-F.col("run.similarity")).alias("similarity")))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text, header and notice in the documents table."""
    notices = spark.createDataFrame(known_texts(), "license_id string, notice string")
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"), notices)
