"""Incremental connected components, computed by hooking and pointer jumping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.corpus import stored
from reelfit.operators.lookup import Lookup, join_lookups


@dataclass(frozen=True, eq=False)
class Components:
    """Mapping from each non-root ``node`` to its ``root``, the smallest node in its component."""

    roots: Lookup | None = None

    def label(
        self, df: DataFrame, node_col: str = "node", root_col: str = "root"
    ) -> DataFrame:
        """Set ``root_col`` to the root of ``node_col``. An isolated node is its own root."""
        if self.roots is None:
            return df.withColumn(root_col, F.col(node_col))
        root_lookup = Lookup(
            self.roots.table.toDF(node_col, "found_root"), node_col, self.roots.max_rows
        )
        joined_df = join_lookups(df, root_lookup)
        return joined_df.withColumn(root_col, F.coalesce("found_root", node_col)).drop(
            "found_root"
        )

    def merge(self, edges_df: DataFrame) -> Components:
        """Return the components after adding a materialized table of edges from ``a`` to ``b``.

        Each iteration hooks every root onto its smallest neighbor. Two iterations at least halve
        the number of roots that still have an edge, so even long chains converge quickly.
        """
        components = self
        while True:
            root_pairs_df = components.label(
                components.label(edges_df, "a", "a"), "b", "b"
            )
            cross_edges_df = root_pairs_df.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            if cross_edges_df.isEmpty():
                return components
            parents_df = cross_edges_df.groupBy(F.col("b").alias("node")).agg(
                F.min("a").alias("root")
            )
            components = components._followed_by(resolve_roots(parents_df))

    def _followed_by(self, other: Components) -> Components:
        if self.roots is None:
            return other
        relabeled_df = other.label(self.roots.table, "root", "root")
        return _components_from_roots(
            stored(relabeled_df.unionByName(other.roots.table))
        )


def _components_from_roots(roots_df: DataFrame) -> Components:
    return Components(Lookup(roots_df.select("node", "root"), "node", roots_df.count()))


def resolve_roots(parents_df: DataFrame) -> Components:
    """Resolve each ``node``'s parent pointer (``root``) to its final root by pointer jumping."""
    forest = _components_from_roots(stored(parents_df))
    while True:
        grandparents_df = forest.label(forest.roots.table, "root", "next")
        if grandparents_df.filter("next != root").isEmpty():
            return forest
        forest = _components_from_roots(
            stored(grandparents_df.selectExpr("node", "next AS root"))
        )
