"""Spelling variants: words of a corpus that differ by one letter, grouped under the commonest form.

Every distinct word is laid into two tries, one read forwards and one backwards, whose nodes
are numbered.  A word is then a row of number pairs: the node of its first letters and the
node of its last ones.  Where a pair leaves out one letter of a word, it meets

* the same pair of another word that leaves out its letter there: one letter was replaced;
* the pair that cuts a shorter word in two without a gap: one letter was inserted or deleted.

So neighbours come from one grouping by two integers, without comparing words.  A group holds
at most one whole word and one word per letter of the alphabet.

Numbering needs sorted words only: a word shares the nodes of its common start with the word
before it and opens new ones after that.  Nodes that reach over the border of two partitions
are named by the first border they cross, which every task can tell from the first and last
words of the partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.text import extended
from tallyframe.sources.workspace import materialize

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times commoner a neighbour must be to count as the right form.
RATIO = 2

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of Latin letters in the texts, A-Z lower-cased; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def common_start(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def borders(ends: list[tuple[int, str, str]]) -> dict[int, tuple[str, list[tuple[int, int]], str, int]]:
    """What each partition must know of the nodes it shares, from (partition, first word, last word) in order.

    Per partition: its first word, (depth, border) for the nodes shared with partitions before
    it, where nodes up to ``depth`` cross that border first; its last word, and the depth down
    to which its nodes go on in the next partition.
    """
    ends = sorted(ends)
    across = [0, *(common_start(ends[k - 1][2], ends[k][1]) for k in range(1, len(ends))), 0]
    within = [common_start(first, last) for _, first, last in ends]
    found, open_borders = {}, []
    for k, (part, first, last) in enumerate(ends):
        # Borders crossed by the nodes of this partition's first word: the deeper a node, the later its first border.
        reach = min(within[k - 1], across[k]) if k else 0
        open_borders = [(min(depth, reach), border) for depth, border in open_borders if border and depth]
        open_borders = [x for i, x in enumerate(open_borders) if not i or x[0] > open_borders[i - 1][0]]
        if across[k] > (open_borders[-1][0] if open_borders else 0):
            open_borders.append((across[k], k))
        found[part] = (first, list(open_borders), last, across[k + 1])
    return found


def trie_nodes(words: DataFrame) -> DataFrame:
    """``words`` in order of the distinct column ``word``, with ``rank`` and ``nodes``.

    ``rank`` grows with the word in code-point order.  ``nodes`` numbers the trie nodes of its
    first 0, 1, 2, ... letters: equal numbers for equal starts, different ones otherwise.
    """
    ranked = materialize(words.repartitionByRange("word").sortWithinPartitions("word"))
    ranked = ranked.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("rank"))
    ends = ranked.groupBy("part").agg(F.min("word"), F.max("word")).collect()
    known = words.sparkSession.sparkContext.broadcast(borders([tuple(r) for r in ends]))

    place = {part: k for k, part in enumerate(sorted(r[0] for r in ends))}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes, counter = None, [0], 0
        for batch in batches:
            rows = []
            for word, part in zip(batch.column("word").to_pylist(), batch.column("part").to_pylist(), strict=True):
                first, shared_before, last, shared_after = known.value[part]
                if before is None:
                    before, counter = "", part << 40
                    for depth, border in shared_before:
                        nodes += [-(border << 32 | at) for at in range(len(nodes), depth + 1)]
                    same = len(nodes) - 1
                else:
                    same = common_start(before, word)
                    del nodes[same + 1 :]
                # Nodes that the next partition goes on with are named by the border to it.
                onward = min(common_start(word, last), shared_after)
                border = place[part] + 1
                nodes += [-(border << 32 | at) for at in range(same + 1, onward + 1)]
                new = len(word) + 1 - len(nodes)
                nodes += range(counter + 1, counter + new + 1)
                counter, before = counter + new, word
                rows.append(list(nodes))
            yield pa.record_batch([*batch.columns, pa.array(rows, pa.list_(pa.int64()))], [*batch.schema.names, "nodes"])

    return ranked.mapInArrow(number, extended(ranked.schema, "nodes array<bigint>")).drop("part")


def neighbours(words: DataFrame) -> DataFrame:
    """(rank, word, n, n_near, best) of distinct (word, n) rows.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter;
    ``best`` is the commonest of them as (n, -rank), of equally common ones the first in
    code-point order; null where there is none.
    """
    forward = materialize(trie_nodes(words))
    backward = trie_nodes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.reverse("nodes").alias("ends"))
    both = forward.join(backward, "word").select("rank", "n", "nodes", "ends", F.split("word", "").alias("letters"))
    whole = F.transform(F.arrays_zip(F.col("nodes").alias("start"), F.col("ends").alias("end")), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit("whole").alias("kind")))
    # Leaving out any letter of a run of equal ones gives the same word; only the first one meets whole words.
    in_run = lambda i: (i > 0) & (F.get("letters", i) == F.get("letters", i - 1))
    kind = lambda i: F.when(in_run(i), "same gap").otherwise("gap")
    size = F.size("nodes") - 1
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(F.get("nodes", i).alias("start"), F.get("ends", i + 1).alias("end"), kind(i).alias("kind")))
    pairs = both.select("rank", "n", F.inline(F.concat(whole, gaps)))
    met = pairs.groupBy("start", "end").agg(F.collect_list(F.struct("n", (-F.col("rank")).alias("order"), "kind")).alias("met")).filter(F.size("met") > 1)
    fits = lambda x, y: (x["order"] != y["order"]) & F.when(x["kind"] == "whole", y["kind"] == "gap").when(y["kind"] == "whole", x["kind"] == "gap").otherwise(True)
    near = F.transform("met", lambda x: F.struct((-x["order"]).alias("rank"), F.filter("met", lambda y: fits(x, y)).alias("near")))
    each = met.select(F.inline(near)).filter(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda y: F.struct(y["n"].alias("n"), y["order"].alias("order"))))
    found = each.select("rank", F.size("near").alias("n_near"), best.alias("best")).groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    return forward.select("rank", "word", "n").join(found, "rank", "left")


def roots(links: DataFrame) -> DataFrame:
    """(rank, root) of (rank, form) links without circles, following them to the last.

    Each round doubles the steps taken, so a chain of k links takes about log2(k) of them.
    """
    reached = materialize(links.select("rank", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        step = materialize(reached.join(further, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        reached = step.select("rank", "root")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word among (word) rows.

    Words of fewer letters or occurrences are left out, null ones too.  A word's ``form`` is its
    commonest neighbour, if that is at least RATIO times as common; ``root`` follows forms to the
    last and is the word itself where there is none.  An empty table gives no rows.
    """
    counted = occurrences.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
    words = materialize(neighbours(materialize(counted)))
    taken = F.when(F.col("best.n") >= RATIO * F.col("n"), F.col("best"))
    linked = words.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-taken["order"]).alias("form"), taken["n"].alias("form_n"))
    ends = roots(linked.filter("form is not null"))
    named = lambda column: words.select(F.col("rank").alias(column), F.col("word").alias(f"{column}_word"))
    full = linked.join(ends, "rank", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
    return full.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of (doc_id, text) rows."""
    return spelling_variants(word_occurrences(docs))
