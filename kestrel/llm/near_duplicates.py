"""Link documents whose sets of word n-grams are nearly equal, without missing a pair.

The join works on a token-group matrix. A document's set is cut by hash into so many parts that two sets
within the threshold must agree in at least one of them; the parts are the tokens of the matrix. Similar
sets form groups, the matrix holds the union of each group's tokens, and the number of tokens that a set
shares with a group's union bounds how similar it can be to any member. Only groups that pass the bound are
opened, and there the sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.components import connected_components
from kestrel.llm.storage import read_table, stored
from kestrel.llm.textscan import U64, Spans, find_words, mix, text_chunks, word_values

# Sizes of sets are handled in ranges; each starts at this multiple of the one before.
_RANGE = 1.4
# At most about this many sets are compared with as many others in one task.
_BLOCK = 2000
# About so many cells of a matrix are filled in or compared at a time.
_CELLS = 1 << 21
# So many times a set is cut anew before its empty parts count as well.
_CUTTINGS = 6


def _shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for chunk in text_chunks(column):
        found = find_words(chunk)
        spans = Spans(word_values(chunk, found, lower=True))
        grams, bounds = spans.windows(words), found.bounds
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= words:
                yield np.unique(grams[first : last - words + 1])
            elif last > first:
                yield spans.hash(np.array([first]), np.array([last]))
            else:
                yield grams[:0]


def _identity(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    total = np.add.reduce(mix(shingles ^ U64(0x5851F42D4C957F2D)), dtype=np.uint64) + U64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


class _Parts:
    """Cuts sets into parts so that sets within ``percent`` similarity share at least one.

    Within the threshold two sets differ in ``differing`` shingles at most, so of ``differing + spare`` parts
    they agree in ``spare`` or more. Where a set has fewer empty parts than that, one of these parts has
    shingles in it, and its hash finds the pair. Empty parts are the same in unrelated sets; a set with too
    many is cut anew by other hashes, as its partner then is too.

    Calling it gives the parts, and how many of them a similar set has at least.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        # First size of each range; a partner is never further away than the next range.
        step = max(_RANGE, 100 / percent + 0.01)
        self.lows = [1]
        while self.lows[-1] < 1 << 40:
            self.lows.append(int(self.lows[-1] * step) + 1)
        self.spares = [self._spare(k) for k in range(len(self.lows) - 1)]

    def _differing(self, k: int) -> int:
        return 2 * (self.lows[k + 1] - 1) * (100 - self.percent) // (100 + self.percent)

    def _spare(self, k: int) -> int:
        """A little more than the empty parts that the smallest sets of range ``k`` are likely to have."""
        differing, smallest, spare = self._differing(k), self.lows[k] * self.percent / 100, 2
        for _ in range(50):
            count = differing + spare
            empty = count * (1 - 1 / count) ** smallest
            wanted = int(empty + 2 * empty**0.5) + 1
            if wanted <= spare or count > 2 * differing + 8:
                break
            spare = wanted
        return spare

    def _of_range(self, shingles: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        differing, spare = self._differing(k), self.spares[k]
        if not differing:
            return shingles[:0], spare  # only equal sets are similar here
        count = differing + spare
        cuts = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
        found = []
        for cutting in range(_CUTTINGS):
            if cutting:
                shingles = np.sort(mix(shingles + U64(cutting)))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
            ends = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
            place = mix(np.arange(count, dtype=np.uint64) + U64((k << 40) + (cutting << 32)))
            parts = mix(sums[ends[1:]] - sums[ends[:-1]] + place)
            filled = ends[1:] > ends[:-1]
            found.append(parts[filled])
            empty = count - int(filled.sum())
            if empty < spare:
                break
        else:
            found.append(parts[~filled])
        # A partner may have stopped at an earlier cutting, where one part in common is certain.
        return np.concatenate(found), spare - empty if len(found) == 1 else 1

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        if not len(shingles):
            return shingles, 1
        own = int(np.searchsorted(self.lows, len(shingles), side="right")) - 1
        largest = int(np.searchsorted(self.lows, len(shingles) * 100 // self.percent, side="right")) - 1
        parts, shared = zip(*[self._of_range(shingles, k) for k in range(own, largest + 1)])
        return np.concatenate(parts), min(shared)


def _list_array(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = list(_shingle_sets(batch.column("text"), words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("copy"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_identity(s) for s in sets], pa.int64()),
            ],
            names=["doc_id", "copy", "n_shingles", "set_id"],
        )


def _part_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The parts of each different set; of equal sets, a task sends one."""
    parts = _Parts(percent)
    sent: set[int] = set()
    for batch in _slices(batches):
        new = {i: s for s in _shingle_sets(batch.column("text"), words) if (i := _identity(s)) not in sent}
        sent.update(new)
        cut = [parts(s) for s in new.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(new, pa.int64()), pa.array([n for _, n in cut], pa.int32()), _list_array([p for p, _ in cut])],
            names=["set_id", "least", "parts"],
        )


def _member_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = list(_shingle_sets(batch.column("text"), words))
        rows = pa.RecordBatch.from_arrays(
            [batch.column("set_id"), batch.column("places"), _list_array(sets)], names=["set_id", "places", "shingles"]
        )
        # Of several texts under one id, only that of the wanted set counts.
        yield rows.filter(pa.array([_identity(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist())], pa.bool_()))


def _similar(rows: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar, as a square matrix of booleans.

    ``rows`` and ``tokens`` say which set has which token, in order of tokens. Products and comparisons are made for a
    strip of sets at a time, so that beside the counts of shared tokens only small matrices are in memory.
    """
    n, n_tokens = len(sizes), int(tokens[-1]) + 1 if len(tokens) else 0
    shared = np.zeros((n, n), dtype=np.float32)  # from the diagonal to the right
    linked = np.zeros((n, n), dtype=bool)
    width, height = max(1, _CELLS // max(1, n)), max(1, _CELLS // 2 // max(1, n))
    for first in range(0, n_tokens, width):
        low, high = np.searchsorted(tokens, [first, first + width])
        matrix = np.zeros((n, min(width, n_tokens - first)), dtype=np.float32)
        matrix[rows[low:high], tokens[low:high] - first] = 1
        for top in range(0, n, height):
            shared[top : top + height, top:] += matrix[top : top + height] @ matrix[top:].T
    for top in range(0, n, height):
        common = shared[top : top + height, top:].astype(np.int64)
        strip = 100 * common >= percent * (sizes[top : top + height, None] + sizes[None, top:] - common)
        linked[top : top + height, top:] = strip
        linked[top:, top : top + height] = strip.T
    return linked


def _linked_rows(table: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of an opened group, as stars: each set and the smallest set it is connected with."""
    table = table.combine_chunks()
    ids = table["set_id"].to_numpy()
    lists = table["shingles"].chunk(0) if table.num_rows else None
    sizes = lists.value_lengths().to_numpy() if lists is not None else np.zeros(0, np.int64)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    rows = np.repeat(rank, sizes)
    ids, sizes = ids[order], sizes[order].astype(np.int64)
    # Shingles of a single set can't be shared.
    _, tokens, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = counts[tokens] > 1
    rows, tokens = rows[common], (np.cumsum(counts > 1) - 1)[tokens[common]]
    by_token = np.argsort(tokens, kind="stable")
    rows, tokens = rows[by_token], tokens[by_token]
    label = np.arange(len(ids))
    linked = _similar(rows, tokens, sizes, percent)
    while True:
        lower = np.array([label[row].min() if row.any() else i for i, row in enumerate(linked)])
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[label[moved]]})


def _group_comparison(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        return _linked_rows(table, percent)

    return compare


def _visits(parts: DataFrame) -> DataFrame:
    """Which groups each set must be compared with: set_id, group, and the tokens that they have in common.

    A set must share as many tokens with a group's union as it would at least with a similar member.
    """
    same = Window.partitionBy("token")
    tokens = (
        parts.select("set_id", "least", F.explode("parts").alias("token"))
        .withColumns({"first": F.min("set_id").over(same), "last": F.max("set_id").over(same)})
        .where("first < last")
        .select("set_id", "least", "token", "first")
    )
    tokens = stored(tokens.distinct(), "shared-tokens")
    groups = tokens.groupBy("set_id").agg(F.min("first").alias("group"))
    matrix = tokens.join(groups, "set_id").select("token", "group").distinct()
    overlap = tokens.join(matrix, "token").groupBy("set_id", "group", "least").agg(F.count("*").alias("tokens"))
    return overlap.where("tokens >= least").select("set_id", "group", "tokens")


def _first_places(visits: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Where sets are compared first, and a function that places those which must be compared again.

    A large group is cut into blocks, and the set that has most in common with the group, its pivot, joins each of
    them. Sets that are connected with the pivot are one component then and needn't be compared with each other. Only
    the others are compared with the sets of all blocks, so the work grows with the group and not with its square.
    """
    groups = visits.groupBy("group").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"), F.max_by("set_id", F.struct("tokens", "set_id")).alias("pivot"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = visits.join(stored(groups, "groups"), "group").withColumn("low", block).select("set_id", "group", "blocks", "pivot", "low")
    large = placed.where("blocks > 1")
    pivots = large.select(F.col("pivot").alias("set_id"), "group", "low").distinct()
    home = placed.select("set_id", "group", "low").union(pivots).withColumn("high", F.col("low"))

    def rest(roots: DataFrame) -> DataFrame:
        root = lambda of: roots.select(F.col("node").alias(of), F.col("component").alias(f"{of}_root"))
        rooted = large.join(root("set_id"), "set_id", "left").join(root("pivot"), "pivot", "left")
        apart = F.coalesce("set_id_root", "set_id") != F.coalesce("pivot_root", "pivot")
        apart = stored(rooted.where(apart).select("set_id", "group", "blocks"), "apart")
        again = apart.groupBy("group").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("again"))
        part = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("again")).cast("int")
        everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low")
        visitors = apart.join(again, "group").select("set_id", "group", everywhere, part.alias("high"))
        hosts = large.join(again, "group").select("set_id", "group", "low", F.explode(F.sequence(F.lit(0), F.col("again") - 1)).alias("high"))
        return visitors.union(hosts)

    return home, rest


def link_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by n-gram sets of at least ``percent`` Jaccard similarity.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. A set holds the distinct runs of
    ``words`` words (separated by ASCII white space, A-Z as a-z); a shorter text is one run. No pair is missed.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest doc_id reachable over
    links. A text without words has no links, and a row without an id gets no component. Sets are compared by
    64-bit hashes of their runs.
    """
    return _linked_texts(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def _linked_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``link_near_duplicates`` with ``copy``, a hash of the text, and ``component``, which names the group."""
    texts = docs.select("doc_id", "text")
    sets = stored(
        texts.withColumn("copy", F.xxhash64("text")).mapInArrow(
            partial(_set_rows, words=words), "doc_id long, copy long, n_shingles long, set_id long"
        ),
        "shingle-sets",
    )
    named = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    parts = texts.where("doc_id IS NOT NULL").select("text").mapInArrow(
        partial(_part_rows, words=words, percent=percent), "set_id long, least int, parts array<long>"
    )
    visits = stored(_visits(parts), "group-visits")

    def links(placed: DataFrame, label: str) -> DataFrame:
        """Links among the sets that are placed together (set_id, group, low, high)."""
        # Texts meet all places of their set at once, so the long lists of shingles move only to be compared.
        places = placed.groupBy("set_id").agg(F.collect_set(F.struct("group", "low", "high")).alias("places"))
        wanted = stored(firsts.join(places, "set_id"), label)
        # The sets to compare grow with the documents, so they are never sent to all tasks.
        members = texts.join(wanted.hint("merge"), "doc_id").mapInArrow(
            partial(_member_rows, words=words),
            "set_id long, places array<struct<group:long,low:int,high:int>>, shingles array<long>",
        )
        together = members.select("set_id", "shingles", F.inline("places")).groupBy("group", "low", "high")
        return together.applyInArrow(_group_comparison(percent), "a long, b long")

    home, rest = _first_places(visits)
    found = stored(links(home, "compared-sets"), "set-links")
    roots = connected_components(found)
    placed = stored(rest(roots), "unsettled-sets")
    if not placed.isEmpty():
        roots = connected_components(found.union(links(placed, "compared-again")))
    roots = roots.withColumnRenamed("node", "set_id")
    rooted = firsts.join(roots, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = rooted.join(least, "component").select("set_id", "component", "component_id")
    return sets.select("doc_id", "copy", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "copy", "n_shingles", "component", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without an id and texts without words stay. Different texts with one id are judged apart; of those with
    the smallest id of their group one stays.
    """
    linked = _linked_texts(docs, words, percent).where("doc_id IS NOT NULL AND n_shingles > 0")
    texts = linked.groupBy("doc_id", "component", "copy").agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    first = F.min("copy").over(Window.partitionBy("doc_id", "component"))
    # The texts with something to drop.
    decided = stored(
        texts.withColumn("spare", (F.col("component_id") < F.col("doc_id")) | (F.col("copy") > first))
        .where("spare OR copies > 1")
        .select("doc_id", "copy", "spare"),
        "spare-documents",
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Rows that are there several times; where ids are unique, none.
    several = stored(decided.where("NOT spare").select("doc_id", "copy"), "repeated-documents")
    number = F.row_number().over(Window.partitionBy("doc_id", "copy").orderBy("row.text"))
    repeated = rows.join(several, ["doc_id", "copy"], "left_semi").withColumn("number", number).where("number = 1")
    return rows.join(decided.hint("merge"), ["doc_id", "copy"], "left_anti").select("row.*").union(repeated.select("row.*"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its set of 3-word runs, and the group of documents at least 90 % similar."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), words=3, percent=90)
