"""Exact counts of the item sets that many baskets share, for baskets of any size.

Every basket counts in full, in one of three ways:

* An ordinary basket lists its subsets, of which it has a few thousand at most.
* An oversized one, such as a wholesaler's day, would have billions and is never gathered into one
  row. Its sets grow one item at a time, and only from sets already known to be frequent (Agrawal
  and Srikant, 1994).
* Each item spares its largest oversized baskets, in which it produces no sets at all. They are
  fewer than a frequent set needs, so the smallest basket of each such set is spared by none of its
  items. Only the sets found elsewhere are then looked up in the spared baskets.
"""

import itertools
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tillroll.operators.joins import salted_join, get_shuffle_partitions, union_all
from tillroll.operators.ranking import top_per_group, with_position
from tillroll.sources.scratch import stage

# A basket is oversized if it has more subsets than this of the largest size wanted.
_SUBSET_BUDGET = 2048

# How many of an oversized basket's sets one task extends.
_SETS_PER_TASK = 256


@dataclass(frozen=True)
class Baskets:
    """Stored baskets, prepared for finding sets of up to `max_size` items."""

    contents: DataFrame
    count: int
    max_size: int
    oversized: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, max_size: int, subset_budget: int = _SUBSET_BUDGET
    ) -> Self:
        """Baskets from non-null (`basket`, `item`) rows. Repeated rows count once."""
        if max_size < 2:
            raise ValueError("A set has at least two items")
        too_many = (
            n for n in itertools.count(1) if math.comb(n, max_size) > subset_budget
        )
        is_oversized = col("basket_size") >= next(too_many)
        contents = stage(rows.select("basket", "item").distinct())
        sizes = contents.groupBy("basket").agg(F.count("*").alias("basket_size"))
        count, oversized_count = sizes.agg(F.count("*"), count_if(is_oversized)).first()
        oversized = stage(sizes.filter(is_oversized)) if oversized_count else None
        return cls(contents, count, max_size, oversized)

    def item_counts(self) -> DataFrame:
        """For each `item`, the number of `baskets` that hold it."""
        return self.contents.groupBy("item").agg(F.count("*").alias("baskets"))

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """The sorted `items` and number of `baskets` of each frequent set of two or more."""
        if min_baskets < 1:
            raise ValueError("A frequent set must be in at least one basket")
        if self.oversized is None:
            listed = _explode_subsets(self.contents, 2, self.max_size)
            counts = listed.groupBy("items").agg(F.count("*").alias("baskets"))
            return counts.filter(col("baskets") >= min_baskets)

        frequent = self.item_counts().filter(col("baskets") >= min_baskets)
        # Rare items first leave fewest sets to try.
        codes = stage(
            with_position(frequent, [], [asc("baskets"), asc("item")], "code")
        )
        largest_first = [desc("basket_size"), asc("basket")]
        by_size = with_position(self.oversized, [], largest_first, "rank")
        coded = salted_join(self.contents, codes, ["item"], "baskets", ["basket"])
        coded = salted_join(
            coded, stage(by_size), ["basket"], "basket_size", ["code"], "left"
        )
        coded = stage(coded.select("basket", "basket_size", "rank", "code", "baskets"))
        return _decode_itemsets(
            _mine_frequent_itemsets(coded, self.max_size, min_baskets), codes
        )


def _explode_subsets(ordinary: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """One row for each basket and subset of `min_size` to `max_size` of its items."""
    rows = ordinary.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    picks = [f"pick_{number}" for number in range(max_size)]
    for number, pick in enumerate(picks):
        # Once large enough, a subset may end by picking null, after which nothing is left.
        choices = col("rest") if number < min_size else concat("rest", array(lit(None)))
        rows = rows.select(
            *picks[:number], "rest", posexplode(choices).alias("place", pick)
        )
        rows = rows.withColumn(
            "rest", F.slice("rest", col("place") + 2, F.size("rest"))
        )
    return rows.select(array_compact(array(*picks)).alias("items"))


def _exclude_oversized_baskets(coded: DataFrame, min_baskets: int) -> DataFrame:
    """The rows that produce sets, with their item's `spared` baskets by rank, smallest first."""
    largest = top_per_group(
        coded.dropna(subset="rank"), ["code"], [asc("rank")], min_baskets - 1
    )
    ranks = sort_array(collect_list("rank"), asc=False).alias("spared")
    spared = stage(largest.groupBy("code", "baskets").agg(ranks))
    return (
        salted_join(
            coded.drop("baskets"), spared, ["code"], "baskets", ["basket"], "left"
        )
        .withColumn("spared", coalesce("spared", array()))
        .filter(isnull("rank") | ~array_contains("spared", col("rank")))
        .select("basket", "basket_size", struct("code", "spared").alias("item"))
    )


def _mine_frequent_itemsets(
    coded: DataFrame, max_size: int, min_baskets: int
) -> DataFrame:
    """The `codes` and `baskets` of all frequent sets, found one size after the other.

    A set carries the `spared` list that reaches down to the smallest basket. That one list names
    every basket which holds the set without producing it.
    """
    contents = stage(_exclude_oversized_baskets(coded, min_baskets))
    ordinary = contents.filter(isnull("basket_size"))
    grown = contents.filter(isnotnull("basket_size")).select(
        array("item.code").alias("codes"), "item.spared", "basket", "basket_size"
    )
    levels = []
    for size in range(2, max_size + 1):
        if levels:
            grown = stage(
                salted_join(grown, levels[-1], ["codes"], "baskets", ["basket"], "semi")
            )
        grown = _extend_itemsets(grown, size)
        listed = _explode_subsets(ordinary, size, size).select(
            "items.code", array_max("items.spared")
        )
        found = (
            grown.select("codes", "spared")
            .union(listed)
            .groupBy("codes", "spared")
            .count()
        )
        hopeful = stage(found.filter(col("count") + F.size("spared") >= min_baskets))
        counts = hopeful.select("codes", "count").union(
            _match_oversized_baskets(hopeful, coded, size)
        )
        totals = counts.groupBy("codes").agg(F.sum("count").alias("baskets"))
        levels.append(stage(totals.filter(col("baskets") >= min_baskets)))
    return union_all(levels)


def _match_oversized_baskets(sets: DataFrame, coded: DataFrame, size: int) -> DataFrame:
    """A row of `codes` and a count of 1 for each spared basket that holds all items of a set."""
    place = ["rank", "code"]
    asked = sets.select("codes", explode("spared").alias("rank"))
    asked = asked.withColumn("code", explode("codes"))
    held = stage(asked.groupBy(*place).count().join(coded, place, "semi"))
    hits = salted_join(asked, held, place, "count", spread_by=["codes"]).groupBy(
        "codes", "rank"
    )
    return hits.count().filter(col("count") == size).select("codes", lit(1))


def _extend_itemsets(sets: DataFrame, size: int) -> DataFrame:
    """Unite the sets of a basket that differ only in their last item, in blocks of even work."""
    blocks = ceil(col("basket_size") / _SETS_PER_TASK)
    stem = F.slice("codes", 1, size - 2).alias("stem")
    last = element_at("codes", -1)
    lower = sets.select("*", stem, (last % blocks).alias("block"))
    higher = sets.select(
        "basket",
        stem,
        explode(sequence(lit(0), blocks - 1)).alias("block"),
        last.alias("addition"),
        col("spared").alias("its_spared"),
    )
    keys = ["basket", "stem", "block"]
    # Both sides look small on disk, but the join multiplies them. It must neither be broadcast
    # nor have its tasks merged.
    return (
        lower.repartition(get_shuffle_partitions(sets), *keys)
        .join(higher.hint("merge"), keys)
        .filter(last < col("addition"))
        .select(
            concat("codes", array("addition")).alias("codes"),
            greatest("spared", "its_spared").alias("spared"),
            "basket",
            "basket_size",
        )
    )


def _decode_itemsets(sets: DataFrame, codes: DataFrame) -> DataFrame:
    names = codes.select("code", "item", col("baskets").alias("item_baskets"))
    members = sets.withColumn("code", explode("codes"))
    members = salted_join(members, names, ["code"], "item_baskets", spread_by=["codes"])
    items = sort_array(collect_list("item")).alias("items")
    return members.groupBy("codes", "baskets").agg(items).select("items", "baskets")
