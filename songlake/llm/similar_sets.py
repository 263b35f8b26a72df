"""Group sets that are alike, from hash buckets that they share.

Comparing all pairs of a bucket would grow with the square of its size.
Instead each bucket names a leader, the member that meets most others, and all
members are compared with it alone; those that it matches are linked through
it.  Jaccard distance obeys the triangle inequality, so a matched member that
is close to the leader cannot match one that is far from it, and most buckets
are settled at once.  Where a doubt is left, each member outside the bucket's
largest class tries a few members of that class.  Such rounds go on as long as
they link a good share of those that try.  Members that are still undecided
then are joined on their rarest elements, which finds every match that is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch

# Members that an undecided one tries in a round, and the share of them that
# must be linked for another round.
TRIES = 4
WORTH_A_ROUND = 0.1


def components(links: DataFrame, scratch: Scratch, tag: str) -> DataFrame:
    """(node, class) of every node in ``links`` (a, b): the least node it reaches."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.store(both, f"{tag}-edges")
    names = [f"{tag}-labels-0"]
    labels = scratch.store(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("class")), names[0])
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("class").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("class").alias("old"), F.least("class", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("class").alias("next"))
        step = step.join(further, "via").select("node", "old", F.least("via", "next").alias("class"))
        names.append(f"{tag}-labels-{len(names)}")
        step = scratch.store(step, names[-1])
        moved = step.where(F.col("class") < F.col("old")).take(1)
        scratch.drop(names[-2])
        labels = step.select("node", "class")
        if not moved:
            scratch.drop(f"{tag}-edges")
            return labels


def merge_classes(labels: DataFrame, links: DataFrame, scratch: Scratch, tag: str) -> DataFrame:
    """``labels`` (node, class) after the classes that ``links`` (a, b) connect are joined."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = labels.join(ends, "node", "full").select("node", F.coalesce("class", "node").alias("class"))
    nodes = scratch.store(nodes, f"{tag}-nodes")
    of_a, of_b = (nodes.select(F.col("node").alias(x), F.col("class").alias(f"of_{x}")) for x in "ab")
    between = links.join(of_a, "a").join(of_b, "b").where("of_a != of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()
    joined = components(between, scratch, tag).select(F.col("node").alias("class"), F.col("class").alias("least"))
    merged = scratch.store(nodes.join(joined, "class", "left").select("node", F.coalesce("least", "class").alias("class")), f"{tag}-merged")
    scratch.drop(f"{tag}-nodes")
    return merged


def _compare(pairs: DataFrame, sets: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Stored (node, leader, distance) of the given pairs."""
    pairs = scratch.store(pairs.select("node", "leader").distinct(), f"{name}-pairs")
    mine = sets.select("node", F.col("elements").alias("mine"))
    leading = pairs.select(F.col("leader").alias("node")).distinct()
    theirs = sets.join(leading, "node", "left_semi").select(F.col("node").alias("leader"), F.col("elements").alias("theirs"))
    common = F.size(F.array_intersect("mine", "theirs"))
    distance = 1 - common / (F.size("mine") + F.size("theirs") - common)
    checked = pairs.join(mine, "node").join(theirs, "leader").select("node", "leader", distance.alias("distance"))
    checked = scratch.store(checked, name)
    scratch.drop(f"{name}-pairs")
    return checked


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with their classes, in the buckets that hold several classes."""
    placed = members.join(labels, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return placed.join(mixed.select("bucket"), "bucket").select("bucket", "node", "class")


def _rare_matches(members: DataFrame, sets: DataFrame, scratch: Scratch, threshold: float) -> DataFrame:
    """(node, leader) pairs of different classes, all matches among them.

    With elements in one common order, two sets that match share one among the
    first few of each; in the order from rare to common few others do.  The
    smaller set needs fewer of its elements than the larger one.
    """
    nodes = scratch.store(members.select("node", "class").distinct(), "rest")
    words = sets.join(nodes, "node").select("node", "class", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    words = scratch.store(words, "rest-elements")
    counts = scratch.store(words.groupBy("element").agg(F.count("*").alias("often")), "rest-counts")
    order = F.sort_array(F.collect_list(F.struct("often", "element"))).alias("order")
    ordered = words.join(counts, "element").groupBy("node", "class", "n").agg(order)
    reach = (F.col("n") - F.ceil(F.col("n") * threshold - 1e-6) + 1).cast("int")
    first = ordered.select("node", "class", "n", F.posexplode(F.slice("order", 1, reach)).alias("place", "at"))
    first = scratch.store(first.where("at.often > 1").select("node", "class", "n", "place", "at.element"), "rest-first")
    a, b = first.alias("a"), first.alias("b")
    needed = (F.col("a.n") + F.col("b.n")) * (threshold / (1 + threshold)) - 1e-6
    fits = (
        (F.col("a.element") == F.col("b.element"))
        & (F.col("a.class") != F.col("b.class"))
        & (F.struct("a.n", "a.node") < F.struct("b.n", "b.node"))
        & (F.col("a.n") >= F.col("b.n") * threshold - 1e-6)
        # No more elements can be shared than follow the first shared one.
        & (F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= needed)
    )
    short = F.col("place") <= F.col("n") - F.ceil(F.col("n") * (2 * threshold / (1 + threshold)) - 1e-6)
    return a.where(short).join(b, fits).select(F.col("a.node").alias("node"), F.col("b.node").alias("leader"))


def similar_classes(signed: DataFrame, scratch: Scratch, threshold: float = 0.8, sets_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(node, class) of all nodes that a chain of matches connects to another.

    ``signed`` is a stored table: node, elements (distinct integers) and
    buckets; repeated rows of a node are equal and count once.  Two nodes match
    if they share a bucket and their sets' Jaccard similarity is ``threshold``
    or more.  Where most nodes meet no other, ``signed`` can do without the
    elements: ``sets_of`` then makes (node, elements), once for each node of the
    (node) table that it is given.
    """
    far = 1 - threshold + 1e-9
    spread_out = signed.select("node", "buckets").dropDuplicates(["node"]).select("node", F.explode("buckets").alias("bucket"))
    spread_out = scratch.store(spread_out, "places")
    shared = scratch.store(spread_out.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    met = scratch.store(spread_out.join(shared, "bucket"), "met")
    scratch.drop("places")
    meets = scratch.store(met.groupBy("node").agg(F.sum("n").alias("meets")), "meets")
    # Only sets that share a bucket are ever compared.
    if sets_of is None:
        sets = signed.select("node", "elements").join(meets, "node", "left_semi").dropDuplicates(["node"])
    else:
        sets = sets_of(meets.select("node"))
    sets = scratch.store(sets, "compared")
    leaders = met.join(meets, "node").groupBy("bucket").agg(F.max_by("node", F.struct("meets", "node")).alias("leader"))
    led = scratch.store(met.join(scratch.store(leaders, "leaders"), "bucket").where("node != leader").select("bucket", "node", "leader"), "led")
    checked = _compare(led, sets, scratch, "checked-0")

    def matches(checked: DataFrame) -> DataFrame:
        return checked.where(F.col("distance") <= far).select(F.col("node").alias("a"), F.col("leader").alias("b"))

    labels = components(matches(checked), scratch, "classes-0")
    away = scratch.store(led.join(checked, ["node", "leader"]).select("bucket", "node", "distance"), "away")
    doubts = away.groupBy("bucket").agg(F.min(F.when(F.col("distance") > far, F.col("distance"))).alias("nearest")).where("nearest IS NOT NULL")
    left = away.join(scratch.store(doubts, "doubts"), "bucket").where(F.col("distance") >= F.col("nearest") - far)
    members = scratch.store(_undecided(left.select("bucket", "node"), labels), "members-0")
    scratch.drop("shared", "met", "meets", "leaders", "led", "away", "doubts", "checked-0")
    turn, going = 0, True
    while going and members.take(1):
        turn += 1
        draw = F.xxhash64("node", "bucket", F.lit(turn))  # each bucket draws other members
        crowds = members.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.min_by("node", draw).alias("leader"))
        largest = crowds.groupBy("bucket").agg(F.max(F.struct("n", "class", "leader")).alias("top"))
        largest = scratch.store(largest.select("bucket", "top.class", "top.leader").withColumnRenamed("class", "led_by"), f"leaders-{turn}")
        outside = members.join(largest, "bucket").where(F.col("class") != F.col("led_by"))
        tries = outside.groupBy("node", F.pmod("bucket", F.lit(TRIES)).alias("turn")).agg(F.min_by("leader", draw).alias("leader"))
        checked = _compare(tries, sets, scratch, f"checked-{turn}")
        tried, linked = checked.agg(F.count_distinct("node"), F.count_distinct(F.when(F.col("distance") <= far, F.col("node")))).first()
        going = linked > WORTH_A_ROUND * tried
        if linked:
            labels = merge_classes(labels, matches(checked), scratch, f"classes-{turn}")
            members = scratch.store(_undecided(members.select("bucket", "node"), labels), f"members-{turn}")
        scratch.drop(f"leaders-{turn}", f"checked-{turn}")
    if members.take(1):
        checked = _compare(_rare_matches(members, sets, scratch, threshold), sets, scratch, "checked-rest")
        scratch.drop("rest", "rest-elements", "rest-counts", "rest-first")
        if checked.where(F.col("distance") <= far).take(1):
            labels = merge_classes(labels, matches(checked), scratch, "classes-rest")
    scratch.drop("compared")
    return labels
