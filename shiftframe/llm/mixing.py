"""Mix overlapping sources to target sizes, repeating as little text as possible.

Documents are summed up by membership pattern, the set of sources they belong
to.  A min-cost flow sends the patterns' tokens to the sources' quotas; each
further pass over a pattern costs more than the one before.  Whole passes take
every document of a pattern, the rest takes documents in a seeded order: long
ones first, so that short ones can make up for what these miss.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.session import materialize

#: Parts of a pattern, by seeded hash, whose sums place its documents in one order.
BUCKETS = 1024
#: Least sizes of the classes in which documents are drawn, from long to short.
CLASSES = (4096, 512, 64, 0)
#: Patterns that the flow is solved for at most; each is one row on the driver.
MOST_PATTERNS = 100_000


def share_out(sizes: dict, weights: dict, most: float) -> dict:
    """Targets that add up to all sizes, in proportion to the weights, none over ``most`` times its size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    left, free, targets = float(sum(sizes.values())), set(sizes), {}
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] > most * sizes[s] * total}
        if not over:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: float(most * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        free -= over
    return targets


def route(capacity: dict[str, int], sources: dict[str, list], quotas: dict, passes: int) -> dict[str, int]:
    """Tokens to take from each pattern: a maximum flow to the quotas of least cost.

    A pattern's n-th pass costs more than any earlier pass of another, and only
    what enters a pattern costs, so cheapest paths come first when the passes are
    filled in turn.  A path may move tokens of other patterns between their sources.
    """
    room = {s: int(round(q)) for s, q in quotas.items()}
    taken: dict[str, int] = defaultdict(int)
    sent: dict[tuple, int] = defaultdict(int)
    feeders: dict = defaultdict(set)
    for _ in range(passes):
        for pattern in sorted(capacity):
            fresh = capacity[pattern]
            while fresh > 0:
                # Breadth first from the pattern to a source with room.
                came = {("pattern", pattern): None}
                todo, end = deque(came), None
                while todo and end is None:
                    kind, at = node = todo.popleft()
                    if kind == "pattern":
                        after = [("source", s) for s in sources[at]]
                    elif room.get(at, 0) > 0:
                        end = node
                        break
                    else:
                        after = [("pattern", p) for p in feeders[at] if sent[p, at] > 0]
                    for x in after:
                        if x not in came:
                            came[x] = node
                            todo.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(path[i + 1][1], path[i][1]) for i in range(1, len(path) - 1, 2)]
                flow = min([fresh, room[end[1]], *(sent[x] for x in back)])
                for i in range(0, len(path), 2):
                    sent[path[i][1], path[i + 1][1]] += flow
                    feeders[path[i + 1][1]].add(path[i][1])
                for x in back:
                    sent[x] -= flow
                room[end[1]] -= flow
                fresh -= flow
                taken[pattern] += flow
    return dict(taken)


def mix(docs: DataFrame, quotas: dict, sources_col: str = "sources", size_col: str = "size",
        id_col: str = "doc_id", passes: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``: how often the mix takes each document, 0 to ``passes``.

    ``sources_col`` is an array of the sources a document belongs to, a null
    among them being a source of its own; ``quotas`` gives tokens by source.
    Documents of no source or without a quota are not taken.  Each pattern's
    tokens come within half a short document of what the flow asks for, as long
    as it has enough short ones.  The same rows
    and seed give the same mix; rows alike in id and size may stand for each
    other.  Carry only the columns that are needed: rows are sorted once.
    """
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), F.array()))))
    rows = docs.drop("copies").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copies"]).alias("row"),
        F.col(sources_col).alias("sources"), pattern.alias("pattern"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"))
    kind = F.coalesce(*[F.when(F.col("size") >= least, i) for i, least in enumerate(CLASSES)])
    rows = rows.withColumn("class", kind).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))

    # The place of each document among its pattern and class, in seeded order: what
    # comes before its bucket, and what comes before it in the bucket.
    group = ["pattern", "class"]
    inside = Window.partitionBy(*group, "bucket").orderBy("draw", "size")
    rows = materialize(rows.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    sums = rows.groupBy(*group, "bucket").agg(F.sum("size").alias("size"), F.first("sources").alias("sources"))
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    # A document is in if its middle lies before the cut.
    placed = (rows.join(before, [*group, "bucket"])
              .withColumn("middle", F.col("before") + F.col("upto") - F.col("size") / 2))

    found = (sums.groupBy(*group).agg(F.sum("size").alias("size"), F.first("sources").alias("sources"))
             .limit(MOST_PATTERNS + 1).collect())
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources and lengths")
    sizes: dict[str, int] = defaultdict(int)
    for r in found:
        sizes[r.pattern] += r.size
    taken = route(sizes, {r.pattern: sorted(set(r.sources or []), key=str) for r in found}, quotas, passes)

    def table(cuts: list[tuple]) -> DataFrame:
        return F.broadcast(docs.sparkSession.createDataFrame(cuts, "pattern string, class int, whole int, cut double"))

    cuts, owed = [], defaultdict(float)
    for number in range(len(CLASSES)):
        these = []
        for r in (r for r in found if r["class"] == number):
            whole, rest = divmod(taken.get(r.pattern, 0), max(1, sizes[r.pattern]))
            owed[r.pattern] += rest * r.size / max(1, sizes[r.pattern])
            these.append((r.pattern, number, whole, min(owed[r.pattern], float(r.size))))
        cuts += these
        if these:
            got = placed.join(table(these), group).filter("middle < cut").groupBy("pattern").agg(F.sum("size").alias("n"))
            for r in got.collect():
                owed[r.pattern] -= r.n
    return placed.join(table(cuts), group).select(
        "row.*", (F.col("whole") + (F.col("middle") < F.col("cut")).cast("int")).alias("copies"))


def weigh_in_turn(sizes: dict, weights: tuple[int, ...] = (5, 2, 1)) -> dict:
    """Weights for sources in code point order, null last, from a short list that repeats."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(order)}
