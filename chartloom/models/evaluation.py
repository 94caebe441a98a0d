"""Exact classification metrics for any number of models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from chartloom.operators.keyed import union_all
from chartloom.operators.ordering import running_total

HIT_THRESHOLD = 0.5
METRICS = ("auc_score", "precision", "recall", "f1_score", "rmse")


def classification_metrics(
    scored: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    """Evaluate `predicted_probability` against the boolean `label_column`, grouped by `keys`.

    Rows with a null prediction or label are counted but not evaluated. ROC AUC is the fraction
    of (positive, negative) pairs ranked correctly, with ties counting as half. It is computed
    from a running count over the distinct probabilities, so the pairs are never materialised.
    """
    probability = expr(f"if({label_column} is null, null, predicted_probability) as p")
    counts = scored.groupBy(*keys, probability).agg(
        expr("count(1) as n"),
        expr(f"count_if(predicted_probability is not null and {label_column}) as yes"),
        expr(
            f"count_if(predicted_probability is not null and not {label_column}) as no"
        ),
    )
    totals = (
        running_total(counts, keys, ["p"], "no", "no_so_far")
        .groupBy(*keys)
        .agg(
            expr("sum(n) as predictions"),
            expr("sum(yes) as hits"),
            expr("sum(no) as others"),
            expr("sum(yes * (no_so_far - no / 2)) as ordered_pairs"),
            expr(f"sum(if(p >= {HIT_THRESHOLD}, yes, 0)) as true_alarms"),
            expr(f"sum(if(p >= {HIT_THRESHOLD}, yes + no, 0)) as alarms"),
            expr("sum(yes * (1 - p) * (1 - p) + no * p * p) as squared_error"),
        )
    )
    return totals.selectExpr(
        *keys,
        "predictions",
        "hits + others as evaluated",
        "hits",
        "try_divide(ordered_pairs, double(hits) * others) as auc_score",
        "try_divide(true_alarms, alarms) as precision",
        "try_divide(true_alarms, hits) as recall",
        "try_divide(2 * true_alarms, alarms + hits) as f1_score",
        "sqrt(try_divide(squared_error, hits + others)) as rmse",
    )


def compare_models(examples: DataFrame, scores: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's test metrics and validation AUC, with the shared split statistics."""
    held_out = union_all(
        scored.filter("split != 'train'").selectExpr(
            f"'{name}' as model_type", "split", "is_hit", "predicted_probability"
        )
        for name, scored in scores.items()
    )
    metrics_by_split = classification_metrics(
        held_out, ["model_type", "split"], "is_hit"
    )
    metrics = metrics_by_split.groupBy("model_type").agg(
        *(
            expr(f"max(if(split = 'test', {metric}, null)) as {metric}")
            for metric in METRICS
        ),
        expr("max(if(split = 'validation', auc_score, null)) as validation_auc"),
    )
    split_stats = examples.selectExpr(
        "count(1) as examples",
        "count_if(split = 'train') as train_rows",
        "count_if(split = 'test') as test_rows",
        "min(if(split = 'train', label_date, null)) as train_start_date",
        "max(if(split = 'train', label_date, null)) as train_end_date",
    )
    models = split_stats.select(explode(lit(list(scores))).alias("model_type"), "*")
    return models.join(metrics, "model_type", "left")
