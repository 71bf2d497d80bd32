"""Sample a corpus to match hierarchical mixture weights, such as by domain, language and source.

The token budget is allocated top-down: each node splits its budget among its children by weight. If a child cannot
meet its budget within the maximum number of epochs, the shortfall is redistributed to its siblings, and only what
exceeds their combined capacity is redistributed at the level above. Each leaf is then sampled in seeded random order,
epoch by epoch, until its budget is met. Ids and counts are shuffled; documents are filtered within their partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.offsets import sum_before
from skytally.llm.row_marks import mark_records
from skytally.operators.skew import Lookup
from skytally.workspace import materialize, materialize_and_sum

# Each leaf's cutoff is refined using progressively more leading bits of the sort key, to keep window partitions small.
_SLICE_BITS = (8, 16)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that identifies a node, and node weights relative to their siblings.

    Unlisted and null keys get ``other_weight``. A weight of 0 excludes the node.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def weight_of(self, name: Column) -> Column:
        weights = F.lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        weight_map = F.map_from_arrays(
            F.lit(list(self.weights)).cast("array<string>"), weights
        )
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.other_weight))
        )


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture levels in top-down order, plus a budget: ``tokens`` if set, else a ``share`` of the corpus's tokens."""

    levels: Sequence[MixtureLevel]
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (level.other_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.tokens or 0, *weights) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch, and no negative weight or budget."
            )

    def path(self) -> Column:
        keys = (
            F.col(level.key) if isinstance(level.key, str) else level.key
            for level in self.levels
        )
        return F.array(*(key.cast("string") for key in keys))

    def draw(self, doc_id_col: str, epoch_col: str, *salt_cols: str) -> Column:
        """Return a seeded sort key that varies by epoch and salt. Documents are sampled in ascending key order."""
        return F.xxhash64(
            F.lit(self.seed), F.col(epoch_col).cast("long"), doc_id_col, *salt_cols
        )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    token_count: Column | None = None,
    with_epoch: bool = True,
) -> DataFrame:
    """Return each row of ``docs`` (doc_id, ...) once per zero-based ``epoch`` in which it is sampled.

    ``token_count`` is the row size and defaults to the word count of its text. Each leaf contributes the shortest
    prefix of its sampling order that meets its budget, so it overshoots by less than one document and never truncates
    one. If the corpus cannot meet the budget, all of it is repeated ``max_epochs`` times.

    A null key forms its own node. Null and empty texts have size 0 and are included if they fall within the prefix;
    a leaf with only such texts yields no rows. Rows with null or duplicate ids, including exact duplicates, are sampled
    independently. Other columns pass through, but ``with_epoch`` overwrites an existing ``epoch`` column. Empty input
    yields no rows.
    """
    size = (
        word_count("text")
        if token_count is None
        else F.greatest(token_count.cast("long"), F.lit(0))
    )
    marked = mark_records(docs)
    sizes = _with_derived_columns(marked, path=recipe.path(), tokens=size)
    sizes = materialize(sizes.select("path", "record.doc_id", "mark", "tokens"))
    budgets = allocate_leaf_budgets(sizes, recipe).filter(F.col("budget") > 0)
    epoch_plan = Lookup(
        budgets.selectExpr(
            "path", "budget div tokens AS whole_epochs", "budget % tokens AS rest"
        ),
        "path",
    )

    last_epoch = epoch_plan.join_to(sizes).withColumn(
        "draw", recipe.draw("doc_id", "whole_epochs", "mark")
    )
    for bits in _SLICE_BITS:
        bucketed = last_epoch.withColumn("slice", F.shiftright("draw", 64 - bits))
        last_epoch = Lookup(
            _find_budget_cutoffs(bucketed, "slice"), "path", "slice"
        ).join_to(bucketed.drop("rest"))
    cutoffs = Lookup(
        epoch_plan.rows.drop("rest").join(
            _find_budget_cutoffs(last_epoch, "draw").drop("rest"), "path", "left"
        ),
        "path",
    )

    records = cutoffs.join_to(_with_derived_columns(marked, path=recipe.path()))
    in_last_epoch = F.when(
        recipe.draw("record.doc_id", "whole_epochs", "mark") <= F.col("draw"), 1
    ).otherwise(0)
    records = records.withColumn(
        "reads", (F.col("whole_epochs") + in_last_epoch).cast("int")
    ).filter(F.col("reads") > 0)
    records = records.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("reads") - 1))
    )
    if with_epoch:
        records = records.withColumn(
            "record", F.col("record").withField("epoch", F.col("epoch"))
        )
    return records.select("record.*")


def allocate_leaf_budgets(sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return each leaf's ``path``, total ``tokens`` and allocated ``budget``, given rows of (path, tokens)."""
    leaves, available_tokens = materialize_and_sum(
        sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")), F.col("tokens")
    )
    weights = F.array(
        *(
            level.weight_of(F.col("path")[depth])
            for depth, level in enumerate(recipe.levels)
        )
    )
    capacity = F.when(
        F.array_min(weights) > 0, F.col("tokens") * recipe.max_epochs
    ).otherwise(0)
    eligible_leaves = leaves.withColumn("capacity", capacity).filter(
        F.col("capacity") > 0
    )

    total_budget = (
        available_tokens * recipe.share if recipe.tokens is None else recipe.tokens
    )
    parents = None
    for depth, level in enumerate(recipe.levels):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(F.sum("capacity").alias("capacity"))
        weight = level.weight_of(F.col("path")[depth])
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        nodes = (
            nodes.withColumn("budget", F.lit(float(total_budget)))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = _allocate_sibling_budgets(nodes).withColumnRenamed("path", "parent")
    budgets = parents.select(
        F.col("parent").alias("path"), F.round("budget").cast("long").alias("budget")
    )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _with_derived_columns(marked: DataFrame, **columns: Column) -> DataFrame:
    """Add columns to marked records, using expressions that reference record fields as top-level columns."""
    temp_col = "_" * (1 + max(map(len, marked.schema["record"].dataType.names)))
    flattened = marked.select("record.*", F.struct("record", "mark").alias(temp_col))
    return flattened.select(
        f"{temp_col}.*", *(column.alias(name) for name, column in columns.items())
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate sibling budgets by water-filling: proportional to weight and capped at capacity.

    Siblings are sorted in the order they saturate. Each yields a candidate water level that assumes exactly the
    preceding siblings are saturated. The actual level is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    reverse_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    water_level = (F.col("budget") - sum_before("capacity", saturation_window)) / F.sum(
        "weight"
    ).over(reverse_window)
    allocation = F.least(
        F.col("capacity").cast("double"),
        F.col("weight") * F.max("level").over(sibling_window),
    )
    return nodes.withColumn("level", water_level).select(
        "path", allocation.alias("budget")
    )


def _find_budget_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """For each path, find the ``order_col`` value where cumulative tokens reach ``rest``, and the budget left before it."""
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn(
        "rest",
        F.col("rest")
        - sum_before("tokens", Window.partitionBy("path").orderBy(order_col)),
    )
    return totals.filter(
        (F.col("rest") > 0) & (F.col("rest") <= F.col("tokens"))
    ).select("path", order_col, "rest")
