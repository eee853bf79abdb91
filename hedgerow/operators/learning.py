"""Lightweight models for imputing missing input values.

Both models are fitted from grouped aggregates and predict each row without using its own label,
so their error on the labelled rows is a held-out error.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

NUM_FOLDS = 5
# Keeps the normal equations solvable when there are fewer rows than features.
RIDGE_PENALTY = 0.01
# Shrinkage strength: a district's offset gets half weight at this many training rows.
DISTRICT_PRIOR = 5.0


def estimate_counts(
    df: DataFrame, key: str, label: str, features: Sequence[str], district: str
) -> DataFrame:
    """Add an ``estimate`` of the count ``label`` from a log-linear regression with shrunken per-district offsets.

    ``features`` are SQL expressions. Rows are assigned to folds by hashing ``key``, and each row is
    predicted by the model trained on the other folds. Zero counts are excluded from training.
    """
    terms = ["1D", *features]
    fold_expr = f"int(pmod(xxhash64({key}), {NUM_FOLDS})) AS _fold"
    features_df = df.selectExpr(
        "*", fold_expr, f"array({', '.join(terms)}) AS _x", f"ln({label}) AS _y"
    )
    features_df = scratch.checkpoint(features_df, "features")
    train_df = features_df.where("_y IS NOT NULL")
    fold_predictions = f"array({', '.join(_fit_fold_models(train_df, len(terms)))})"

    district_offsets = (
        train_df.selectExpr(
            district,
            "_fold",
            "_y",
            f"posexplode({fold_predictions}) AS (model, fitted)",
        )
        .where("model != _fold")
        .groupBy(F.xxhash64(district, "model").alias("_level"))
        .agg(F.expr(f"sum(_y - fitted) / (count(*) + {DISTRICT_PRIOR}D) AS _offset"))
    )
    joined = skew_join(
        features_df.withColumn("_level", F.xxhash64(district, "_fold")),
        district_offsets,
        "_level",
    )
    estimate_expr = f"round(least(exp({fold_predictions}[_fold] + coalesce(_offset, 0D)), 1e18D), 1)"
    return joined.selectExpr(*df.columns, f"{estimate_expr} AS estimate")


def _fit_fold_models(train_df: DataFrame, num_terms: int) -> list[str]:
    """Return a SQL prediction expression per fold, fitted by ridge regression on all other folds.

    Only one small matrix per fold is collected to the driver.
    """
    terms = [f"_x[{index}]" for index in range(num_terms)]
    cross_products = F.expr(
        f"array({', '.join(f'sum({a} * {b})' for a in terms for b in [*terms, '_y'])})"
    )
    fold_sums = np.zeros((NUM_FOLDS, num_terms, num_terms + 1))
    for fold, values in train_df.groupBy("_fold").agg(cross_products).collect():
        fold_sums[fold] = np.reshape(values, (num_terms, num_terms + 1))

    model_exprs = []
    for fold in range(NUM_FOLDS):
        train_sums = np.delete(fold_sums, fold, axis=0).sum(axis=0)
        weights = np.linalg.solve(
            train_sums[:, :num_terms] + RIDGE_PENALTY * np.eye(num_terms),
            train_sums[:, num_terms],
        )
        model_exprs.append(
            " + ".join(
                f"{term} * {weight}D" for term, weight in zip(terms, weights.tolist())
            )
        )
    return model_exprs


def evaluate_held_out_errors(df: DataFrame, label: str, estimate: str) -> dict:
    """Return the mean absolute error of the stored estimates and of a baseline that predicts the median label."""
    labelled = df.where(F.isnotnull(label))
    median = labelled.agg(F.percentile_approx(label, 0.5)).scalar()
    predictions = {"model_error": F.col(estimate), "baseline_error": median}
    errors = (
        F.avg(F.abs(prediction - F.col(label))).alias(name)
        for name, prediction in predictions.items()
    )
    return labelled.agg(F.count("*").alias("held_out"), *errors).first().asDict()


def predict_by_vote(
    df: DataFrame, label: str, contexts: Sequence[Sequence[str]]
) -> DataFrame:
    """Add a ``predicted`` label and its ``confidence`` by leave-one-out plurality vote within each context.

    A context is a list of SQL expressions that splits the rows into small groups. Each context
    gives a prediction with confidence ``votes / (voters + 1/2)``, and the most confident one is
    used. The whole table acts as a final context, so a prediction is null only if no other row has
    a label. Excluding a row's own vote only requires the top two labels of each group.
    """
    context_keys = {
        f"_context{index}": F.expr(f"xxhash64({', '.join(context)})")
        for index, context in enumerate(contexts)
    }
    keyed_df = scratch.checkpoint(
        df.withColumns(context_keys | {"_everyone": F.lit(0)}), "voters"
    )
    vote_counts = {
        key: keyed_df.where(F.isnotnull(label)).groupBy(key, label).count()
        for key in (*context_keys, "_everyone")
    }
    top_labels = {
        key: _top_labels(vote_counts[key], key, label) for key in context_keys
    }
    top_labels["_everyone"] = F.broadcast(
        _global_top_labels(vote_counts["_everyone"], label)
    )

    predictions = keyed_df.selectExpr(
        "*", "CAST(NULL AS STRING) AS predicted", "0D AS confidence"
    )
    for key, top_labels_df in top_labels.items():
        # Excluding a row's own vote can drop the top label to second place; ties go to the smaller label.
        top_votes = f"_first_votes - int(_first <=> {label})"
        use_second = f"_first <=> {label} AND (_second_votes > {top_votes} OR _second_votes = {top_votes} AND _second < _first)"
        confidence_expr = f"IF({use_second}, _second_votes, {top_votes}) / (_votes - int({label} IS NOT NULL) + 0.5D)"
        predictions = predictions.join(top_labels_df, key, "left").selectExpr(
            *keyed_df.columns,
            f"IF({confidence_expr} > confidence, IF({use_second}, _second, _first), predicted) AS predicted",
            f"greatest({confidence_expr}, confidence) AS confidence",
        )
    return predictions.drop(*top_labels)


def _global_top_labels(vote_counts: DataFrame, label: str) -> DataFrame:
    """Return the ``_top_labels`` row for the whole table, using a top two and a sum to avoid a single-task sort."""
    top_two = _top_labels(
        vote_counts.orderBy(F.desc("count"), label).limit(2), "_everyone", label
    ).drop("_votes")
    return top_two.join(
        vote_counts.groupBy("_everyone").agg(F.sum("count").alias("_votes")),
        "_everyone",
    )


def _top_labels(vote_counts: DataFrame, key: str, label: str) -> DataFrame:
    """Return the total votes and the top two labels with their vote counts for each context key."""
    window_spec = f"PARTITION BY {key} ORDER BY count DESC, {label}"
    ranked = vote_counts.selectExpr(
        key,
        f"sum(count) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _votes",
        f"{label} AS _first",
        "count AS _first_votes",
        f"lead({label}) OVER ({window_spec}) AS _second",
        f"lead(count) OVER ({window_spec}) AS _second_votes",
        f"row_number() OVER ({window_spec}) AS _place",
    )
    return ranked.where("_place = 1").drop("_place")
