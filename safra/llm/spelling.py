"""Spelling variants: words of a corpus that differ by one letter from a far more frequent word.

All words form a trie, held as a table of edges. A frontier of states (word, changed spelling, depth, node) is joined with that table level by level. A state that has used its one edit goes on only where the trie has the
word's next letter, and one that reaches the end of another word has found a neighbour. The trie also holds every word
backwards. Since one edit leaves the first or the second half of a word as it is, each walk can start in the middle.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.llm.tasks import map_batches, stored

RUN = re.compile("[A-Za-zÀ-ÿ]{7,}")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SHORTEST = 7
# Longer words (mostly text without spaces) would need a level for every letter; `_long_neighbours` compares them.
LONGEST = 40
LEAST_USES = 2
RATIO = 10
# States that every task may hold at once. More are shuffled.
STATES_TO_SEND = 500_000


def word_runs(documents: DataFrame) -> DataFrame:
    """How often each text has each run of at least `SHORTEST` Latin letters: `doc_id, word, uses`, A-Z in lower case.

    Null texts have none. Columns other than `doc_id` and `text` are ignored.
    """

    def step(batches):
        for batch in batches:
            rows, words, uses = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                found: Counter = Counter()
                for word, n in Counter(RUN.findall(text or "")).items():
                    found[word.lower() if word.isascii() else word.translate(LOWER)] += n
                rows += [row] * len(found)
                words += found.keys()
                uses += found.values()
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(words, pa.string()), pa.array(uses, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "word", "uses"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step, f"doc_id {kind}, word string, uses long")


def count_words(runs: DataFrame) -> DataFrame:
    """Words of at least `SHORTEST` letters that occur at least twice in all texts together: `word, n`."""
    counts = runs.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.sum("uses").alias("n"))
    return counts.where(F.col("n") >= LEAST_USES)


def _node(text: Column, depth: Column) -> Column:
    return F.xxhash64(F.substr(text, F.lit(1), depth))


def _letter(text: Column, place: Column | int) -> Column:
    return F.substr(text, F.lit(place) if isinstance(place, int) else place, F.lit(1))


def _next(text: Column, place: Column) -> Column:
    """The two letters from `place` on, or what is left of the text."""
    return F.substr(text, place, F.lit(2))


def _walk(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States that can take their next letter, one level further down."""
    letter = _letter(F.col("made"), F.col("depth") + 1)
    states = states.withColumn("node", _node(F.col("made"), F.col("depth"))).withColumn("letter", letter)
    onward = F.array_contains("ahead", _next(F.col("made"), F.col("depth") + 2))
    return states.join(edges, ["node", "letter"]).where(onward).select("text", "made", (F.col("depth") + 1).alias("depth"))


def _short_neighbours(words: DataFrame) -> DataFrame:
    both = F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("text")
    depth, text, size = F.col("depth"), F.col("text"), F.char_length("text")
    # One row for each place in the second half of a word, dealt by node: they make the trie and start the frontier.
    paths = (
        words.select(both)
        .select("text", F.explode(F.sequence(F.floor(size / 2).cast("int"), size)).alias("depth"))
        .withColumn("node", _node(text, depth))
        .repartition("node")
    )
    # `ahead` has the next two letters that can follow an edge, or fewer where a word ends.
    edges = (
        paths.withColumn("letter", _letter(text, depth + 1))
        .groupBy("node", "letter")
        .agg(F.collect_set(_next(text, depth + 2)).alias("ahead"))
        .where("letter != ''")
    )
    # Put in a letter, or replace one by a later letter. The other edits are these, seen from the other word.
    places = paths.withColumn("own", _letter(text, depth + 1)).withColumn("here", _next(text, depth + 1)).withColumn("next", _next(text, depth + 2))
    put_in = F.array_contains("ahead", F.col("here"))
    replaced = (F.col("letter") > F.col("own")) & (F.col("own") != "") & F.array_contains("ahead", F.col("next"))
    made = lambda n: F.concat(F.substr(text, F.lit(1), depth), "letter", F.substr(text, depth + n))
    states = stored(
        places.join(edges, "node")
        .where((F.col("letter") != F.col("own")) & (put_in | replaced))
        .select("text", F.explode(F.array(F.when(put_in, made(1)), F.when(replaced, made(2)))).alias("made"), (depth + 1).alias("depth"))
        .where("made is not null")
    )
    edges, found = stored(edges), []
    ended = F.col("depth") == F.char_length("made")
    while count := states.count():
        found.append(states.where(ended))
        under_way = states.where(~ended)
        states = stored(_walk(F.broadcast(under_way) if count <= STATES_TO_SEND else under_way, edges))
    turned = lambda name: F.when(F.startswith("text", F.lit("<")), F.reverse(F.substring(name, 2, LONGEST + 1))).otherwise(F.substring(name, 2, LONGEST + 1))
    ends = reduce(DataFrame.unionByName, found, states)
    return ends.select(turned("text").alias("word"), turned("made").alias("near"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours among long words: those that share a half are compared letter by letter."""
    size, of = F.char_length("word"), F.col("shorter")
    halves = F.array(F.substr("word", F.lit(1), F.floor(of / 2).cast("int")), F.reverse(F.substr(F.reverse("word"), F.lit(1), F.floor((of - 1) / 2).cast("int"))))
    keyed = lambda lengths: words.select("word", F.explode(lengths).alias("shorter")).select("word", "shorter", F.posexplode(halves).alias("side", "half"))
    others = keyed(F.array(size, size - 1)).withColumnRenamed("word", "near")
    return (
        keyed(F.array(size)).join(others, ["shorter", "side", "half"]).where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    )


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways round: `word, near`."""
    size = F.char_length("word")
    pairs = _short_neighbours(words.where(size <= LONGEST)).unionByName(_long_neighbours(words.where(size >= LONGEST)))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word of `word, n`: `word, n, n_near, form, form_n, root`.

    `n_near` counts the words one letter away. The most frequent of them (equal ones: the first in code-point order) is
    the word's form if it occurs at least ten times as often, else the form is null. `root` is the form's form and so
    on; a word without a form is its own root. `word` must be distinct and not null; an empty table gives no rows.
    """
    words = words.select("word", "n").checkpoint()
    of_near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    known = neighbours(words).join(of_near, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= RATIO * F.col("n")
    formed = words.join(known, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    # Every step to a form multiplies the frequency, so a few doublings of the steps reach all roots.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return formed.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
