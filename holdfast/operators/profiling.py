"""Data profiling of the raw customer extract: counts, missing values, distributions and cohorts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from holdfast.functions import risk
from holdfast.functions.literals import typed_literal
from holdfast.operators.quantiles import compute_grouped_medians
from holdfast.operators.reshaping import unpivot_features, explode_expressions
from holdfast.schemas import MEASURE_SCHEMA

HISTOGRAM_BINS = 40
HISTOGRAM_FEATURES = (
    "tenure_months",
    "monthly_charges",
    "num_support_calls",
    "days_since_last_activity",
    "nps_score",
    "num_logins_30d",
)
CORRELATED_FEATURES = (
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_support_calls",
    "days_since_last_activity",
    "num_logins_30d",
    "nps_score",
)

# SQL predicates for the exposed group and the comparison group of each key churn driver.
EXPOSURES = {
    "contract_type": (risk.MONTHLY_CONTRACT, "contract_type = 'annual'"),
    "days_since_last_activity": (risk.INACTIVE, f"NOT {risk.INACTIVE}"),
    "num_support_calls": (risk.HIGH_SUPPORT, f"NOT {risk.HIGH_SUPPORT}"),
    "nps_score": (risk.LOW_NPS, f"NOT {risk.LOW_NPS}"),
    "tenure_months": (risk.LONG_TENURE, f"NOT {risk.LONG_TENURE}"),
}


def dataset_overview(customers: DataFrame) -> DataFrame:
    """Count rows, churned and active customers, and columns by data type."""
    type_classes = {
        "integer": IntegralType,
        "float": FractionalType,
        "text": StringType,
    }
    dtypes = [field.dataType for field in customers.schema]
    return customers.selectExpr(
        "count(*) AS n_rows",
        "ifnull(sum(churned), 0) AS n_churned",
        "avg(churned) AS churn_rate",
        "count_if(churned = 0) AS n_active",
        f"{len(dtypes)} AS n_columns",
        *(
            f"{sum(isinstance(dtype, type_class) for dtype in dtypes)} AS n_{name}_columns"
            for name, type_class in type_classes.items()
        ),
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Count nulls per column, omitting columns that have none."""
    return (
        rows.selectExpr(
            *(f"count(*) - count(`{name}`) AS `{name}`" for name in rows.columns)
        )
        .unpivot([], None, "column_name", "n_missing")
        .filter("n_missing > 0")
    )


def churn_rate_by(
    customers: DataFrame,
    dimensions: Sequence[str] = ("contract_type", "customer_segment"),
) -> DataFrame:
    """Compute the churn rate per category of each dimension in one scan, highest first."""
    return (
        customers.unpivot("churned", list(dimensions), "dimension", "category")
        .filter("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(F.avg("churned").alias("churn_rate"))
        .orderBy("dimension", F.desc("churn_rate"), "category")
    )


def class_histograms(
    customers: DataFrame,
    features: Sequence[str] = HISTOGRAM_FEATURES,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Build feature histograms for churned and active customers, each class over its own range."""
    keys = ["feature", "churned"]
    labelled = customers.filter("churned IN (0, 1)")
    values = unpivot_features(labelled, ["churned"], features).filter(
        "value IS NOT NULL"
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    class_bounds = values.groupBy(*keys).agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
        F.count("*").alias("n_values"),
    )
    bin_index = (
        f"least(int(floor(try_divide({bins} * (value - low), high - low))), {bins - 1})"
    )
    group_cols = [*keys, "low", "high", "n_values"]
    return (
        values.join(F.broadcast(class_bounds), keys)
        .groupBy(*group_cols, F.expr(f"{bin_index} AS bin"))
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"low + bin * (high - low) / {bins} AS lo",
            f"low + (bin + 1) * (high - low) / {bins} AS hi",
            "ifnull(counts[bin], 0) AS n",
            f"try_divide(ifnull(counts[bin], 0) / n_values, (high - low) / {bins}) AS density",
        )
    )


def correlation_matrix(
    customers: DataFrame, columns: Sequence[str] = (*CORRELATED_FEATURES, "churned")
) -> DataFrame:
    """Compute the lower triangle of the correlation matrix, excluding nulls pairwise."""
    return _compute_correlations(
        customers, [(col_a, col_b) for col_b, col_a in combinations(columns, 2)]
    )


def label_correlations(
    customers: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Rank features by their absolute correlation with churn."""
    correlations = _compute_correlations(
        customers, [(name, "churned") for name in features]
    )
    sort_key = "struct(ifnull(-abs(correlation), 1), col_a, correlation)"
    return correlations.selectExpr(
        f"posexplode(sort_array(collect_list({sort_key}))) AS (place, found)"
    ).selectExpr(
        "found.col_a AS feature", "found.correlation", "place + 1 AS strength_rank"
    )


def count_cohorts(customers: DataFrame, cohorts: risk.Cohorts) -> DataFrame:
    """Count overlapping cohorts in one scan. Return one row per cohort, in order, even if empty."""

    def build_counts_struct(name: str, predicate: str) -> Column:
        label = f"if({predicate}, churned, NULL)"
        return F.struct(
            F.lit(name).alias("cohort"),
            F.expr(f"count_if({predicate}) AS n_customers"),
            F.expr(f"count({label}) AS n_labelled"),
            F.expr(f"sum({label}) AS n_churners"),
        )

    return customers.agg(
        F.array(
            *(
                build_counts_struct(name, predicate)
                for name, predicate in cohorts.items()
            )
        ).alias("cohorts"),
        F.count("churned").alias("all_labelled"),
        F.sum("churned").alias("all_churners"),
    ).select(F.inline("cohorts"), "all_labelled", "all_churners")


def signal_analysis(
    customers: DataFrame, cohorts: risk.Cohorts = risk.EXPLORATION_COHORTS
) -> DataFrame:
    """Return each risk signal cohort's size and churn rate versus the average, highest rate first."""
    churn_rate = "try_divide(n_churners, n_labelled)"
    return (
        count_cohorts(customers, cohorts)
        .selectExpr(
            "cohort AS signal",
            f"{churn_rate} AS churn_rate",
            f"try_divide({churn_rate}, try_divide(all_churners, all_labelled)) AS vs_average",
            "n_customers",
        )
        .orderBy(F.desc("churn_rate"), "signal")
    )


def compute_risk_ratios(customers: DataFrame) -> DataFrame:
    """Compute the ratio of each exposed group's churn rate to that of its comparison group."""
    driver_structs = ", ".join(
        f"""struct('{column}' AS driver,
                   count_if({exposed}) AS n_exposed,
                   count_if({comparison}) AS n_comparison,
                   avg(if({exposed}, churned, NULL)) AS exposed_rate,
                   avg(if({comparison}, churned, NULL)) AS comparison_rate)"""
        for column, (exposed, comparison) in EXPOSURES.items()
    )
    return (
        customers.filter("churned IN (0, 1)")
        .selectExpr(f"inline(array({driver_structs}))")
        .selectExpr("*", "try_divide(exposed_rate, comparison_rate) AS risk_ratio")
    )


def profile_segments(
    customers: DataFrame,
    segments: DataFrame,
    features: Sequence[str] = tuple(MEASURE_SCHEMA),
) -> DataFrame:
    """Compute each feature's mean, exact median and ratio to the overall mean, per segment."""
    labels = segments.select("customer_id", "segment_label").dropna()
    values = unpivot_features(
        customers.join(labels, "customer_id"), ["segment_label"], features
    )
    means = customers.selectExpr(*(f"avg(`{name}`) AS `{name}`" for name in features))
    overall_means = unpivot_features(means, [], features).withColumnRenamed(
        "value", "overall"
    )
    return (
        compute_grouped_medians(values, ["segment_label", "feature"])
        .join(F.broadcast(overall_means), "feature")
        .selectExpr(
            "segment_label",
            "feature",
            "n_values",
            "mean_value",
            "median_value",
            "try_divide(mean_value, overall) AS vs_average",
        )
    )


def _compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant.

    Constant columns are detected by min and max, since merged variances may not be exactly 0.
    """
    x_exprs, y_exprs = (
        [f"double(`{name}`)" for name in names] for names in zip(*pairs)
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    clamped = f"if(abs({pearson}) > 1, signum({pearson}), {pearson})"
    correlations = (
        explode_expressions(
            rows.selectExpr("*", f"array({', '.join(y_exprs)}) AS _ys"),
            ["_ys"],
            x_exprs,
        )
        .selectExpr("entry AS pair", "value AS x", "_ys[entry] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {clamped}, NULL) AS correlation"
            )
        )
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(pair, correlation))) AS by_pair"
            )
        )
    )
    all_pairs = F.posexplode(typed_literal(list(pairs), "array<array<string>>")).alias(
        "pair", "names"
    )
    return correlations.select("by_pair", all_pairs).selectExpr(
        "names[0] AS col_a", "names[1] AS col_b", "by_pair[pair] AS correlation"
    )
