"""Reason codes: the features that raise a customer's score under the boosted model.

Each split on the path from a tree's root to a leaf changes the expected output, and that change is
attributed to the split feature. The model's baseline plus the contributions from all trees equals
the customer's log-odds exactly. Contributions depend only on the leaves, so they are precomputed
once per leaf and looked up for each customer.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from holdfast.functions.literals import double_literal_sql
from holdfast.models.churn import BOOSTED, ChurnModel, with_probability
from holdfast.operators.ordering import CONTACT_BUDGET, select_top_risk
from holdfast.session import materialize

N_REASONS = 3

# The margin (the weighted sum of the tree outputs) is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


@dataclass(frozen=True)
class LeafCredits:
    """The baseline log-odds and the feature contributions per tree and leaf (left to right)."""

    baseline: float
    by_tree: list[list[Counter]]

    @classmethod
    def of(cls, model: ChurnModel, nodes_df: DataFrame) -> "LeafCredits":
        """Compute contributions from MLlib's saved node table.

        The table is safe to collect because the model's hyperparameters bound its size.
        """
        trees = defaultdict(dict)
        for row in nodes_df.select("treeID", "nodeData.*").collect():
            trees[row.treeID][row.id] = row
        weights = [
            _LOG_ODDS_PER_MARGIN * w for w in model.classifiers[BOOSTED].treeWeights
        ]
        features = model.preprocessor.features
        return cls(
            sum(weight * trees[i][0].prediction for i, weight in enumerate(weights)),
            [
                list(_iter_leaf_contributions(trees[i], 0, weight, features))
                for i, weight in enumerate(weights)
            ],
        )

    @property
    def features(self) -> list[str]:
        """The features that any tree splits on."""
        return sorted(
            {name for leaves in self.by_tree for leaf in leaves for name in leaf}
        )

    def sql(self, feature: str) -> str:
        """Build SQL for a feature's total contribution from ``leaves``, the leaf index per tree."""
        lookups = [
            f"array({', '.join(double_literal_sql(leaf[feature]) for leaf in leaves)})[leaves[{tree_index}]]"
            for tree_index, leaves in enumerate(self.by_tree)
            if any(feature in leaf for leaf in leaves)
        ]
        return " + ".join(lookups) or "0D"


def with_leaves(customers: DataFrame, model: ChurnModel) -> DataFrame:
    """Add ``churn_probability`` and ``leaves`` (leaf index per tree) to feature-engineered rows."""
    classifier = model.classifiers[BOOSTED].copy().setLeafCol("leaves")
    scored_df = with_probability(
        model.preprocessor.with_vector(customers), classifier
    ).drop("features")
    return scored_df.withColumn(
        "leaves", vector_to_array(scored_df["leaves"]).cast("array<int>")
    )


def reason_codes(
    customers: DataFrame,
    model: ChurnModel,
    contributions: LeafCredits,
    budget: float = CONTACT_BUDGET,
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """Return the top reason codes for the highest-risk ``budget`` fraction of customers.

    A customer with no positive contribution gets a single row with null reason columns.
    """
    features = contributions.features or model.preprocessor.features
    scored_df = with_leaves(customers, model).select(
        "customer_id", "churn_probability", "leaves", *features
    )
    candidates_sql = ", ".join(
        f"struct({contributions.sql(name)} AS added, '{name}' AS feature, string(`{name}`) AS value)"
        for name in features
    )
    top_reasons_sql = (
        f"slice(sort_array(array({candidates_sql}), false), 1, {n_reasons})"
    )
    return (
        select_top_risk(materialize(scored_df, "leaves"), budget)
        .selectExpr(
            "customer_id",
            "risk_rank",
            "churn_probability",
            f"{top_reasons_sql} AS strongest",
        )
        .selectExpr("*", "posexplode_outer(strongest) AS (place, candidate)")
        .filter("candidate.added > 0 OR place = 0")
        .selectExpr("*", "if(candidate.added > 0, candidate, NULL) AS reason")
        .selectExpr(
            "customer_id",
            "risk_rank",
            "churn_probability",
            "nvl2(reason, place + 1, NULL) AS reason_rank",
            "reason.feature",
            "reason.value AS feature_value",
            "reason.added AS log_odds_added",
        )
    )


def _iter_leaf_contributions(
    nodes: Mapping[int, Row], node_id: int, weight: float, features: Sequence[str]
) -> Iterator[Counter]:
    """Yield the feature contributions along the path from ``node_id`` to each leaf below it."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Counter()
        return
    for child_id in (node.leftChild, node.rightChild):
        delta = weight * (nodes[child_id].prediction - node.prediction)
        for contributions in _iter_leaf_contributions(
            nodes, child_id, weight, features
        ):
            contributions[features[node.split.featureIndex]] += delta
            yield contributions
