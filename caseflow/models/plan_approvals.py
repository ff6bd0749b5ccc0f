"""Infer unrecorded plan approvals and estimate their dates.

This is a positive-unlabeled problem: a case with no recorded approval may still have had one. Two
types of evidence are used. A *proxy* (column ``trace``) is a movement that is almost certainly the
approval but was missed by the rules because its text or date is missing. The *pattern* consists of
a case's other movement types, the days from filing to their first occurrence, and their order. It is scored
as in Elkan and Noto, "Learning Classifiers from Only Positive and Unlabeled Data" (2008).
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where, median, percentile
from caseflow.models.traits import (
    HOLDOUT_CONDITION,
    held_out_auc,
    categorical_feature,
    with_probability,
)
from caseflow.operators.frames import aggregate_by, union_all
from caseflow.operators.joins import LookupTable, splittable_join
from caseflow.plans.gold.milestones import CATEGORY_MILESTONES
from caseflow.plans.gold.populations import IS_RECOVERY
from caseflow.plans.silver.cases import with_legal_regime
from caseflow.plans.silver.classification import classify
from caseflow.plans.silver.event_rules import PLAN_APPROVAL
from caseflow.storage.workspace import materialize

log = logging.getLogger(__name__)

# A movement type is a proxy if it records the approval in at least this fraction of the cases that have it.
TRACE_THRESHOLD = 0.5
# The interquartile range (IQR) of the lag from a movement type to the approval is smoothed toward a wide prior,
# weighted as PRIOR_CASE_COUNT cases, so types seen in few approved cases don't look more reliable than they are.
PRIOR_SPREAD_DAYS = 1000
PRIOR_CASE_COUNT = 5

_FILING = "filing"
_MASKED = "pmod(xxhash64(numero_processo), 5) = 0"
_IS_APPROVAL = CATEGORY_MILESTONES["marco_homologacao"]


def infer_approvals(cases: DataFrame, movements: DataFrame) -> DataFrame:
    """Return one row per recovery case with its plan approval probability and estimated approval date.

    ``evidencia`` is ``registro`` (recorded), ``vestigio`` (proxy) or ``padrao`` (pattern). The features behind
    ``escore_padrao`` exclude the case's own approval, so ``held_out`` rows can be used to evaluate the model.
    ``data_estimada`` is null unless an approval is inferred. ``movements`` must already be cleaned.
    """
    history = materialize(
        _first_occurrences(cases, classify(movements, [PLAN_APPROVAL.as_rule()]))
    )
    enriched = LookupTable(_movement_type_stats(history), ["kind"]).join_to(
        history, spread_by=["numero_processo"]
    )
    scored = with_probability(
        materialize(_evidence_per_case(enriched)), "recorded", "escore_padrao"
    )

    # Scale the odds of a recorded approval by the ratio of unrecorded to recorded approvals.
    rate = _estimate_recording_rate(scored)
    score = F.col("escore_padrao")
    pattern_probability = F.least(
        F.lit(1.0), F.try_divide(score, 1 - score) * (1 - rate) / rate
    )
    probability = F.when(F.col("recorded"), 1.0).otherwise(
        F.coalesce("trace", pattern_probability)
    )
    return scored.withColumn("probability", probability).selectExpr(
        "numero_processo",
        "held_out",
        "approved_on AS data_homologacao_plano",
        "CASE WHEN recorded THEN 'registro' WHEN trace IS NOT NULL THEN 'vestigio' ELSE 'padrao' END AS evidencia",
        "escore_padrao",
        "round(probability, 6) AS probabilidade",
        "NOT recorded AND probability >= 0.5 AS homologacao_inferida",
        "if(homologacao_inferida AND isnotnull(estimate), greatest(estimate, data_ajuizamento), NULL) AS data_estimada",
    )


def evaluate_masked_approvals(cases: DataFrame, movements: DataFrame) -> DataFrame:
    """Mask the recorded approvals of a fifth of the cases, run inference and return one row of metrics.

    ``ocultadas`` counts the masked approvals and ``encontradas`` those recovered. ``outras`` counts the cases
    that never had a recorded approval and ``outras_inferidas`` those with an inferred one. The mean absolute
    error in days is reported alongside that of a baseline that predicts the median time from filing.
    """
    filing_dates = cases.select("numero_processo", "data_ajuizamento")
    classified = classify(movements, [PLAN_APPROVAL.as_rule()]).withColumn(
        "approval", F.expr(_IS_APPROVAL)
    )
    approvals = splittable_join(
        classified.filter("approval"), filing_dates, ["numero_processo"]
    )
    actuals = materialize(
        aggregate_by(
            approvals, *filing_dates.columns, approved_on=F.min("data_movimento")
        )
    )
    actuals = actuals.withColumn("days", F.datediff("approved_on", "data_ajuizamento"))
    (median_days,) = actuals.filter(f"NOT {_MASKED}").agg(median("days")).first()

    unmasked_dfs = [
        classified.filter("approval IS NOT TRUE"),
        approvals.filter(f"NOT {_MASKED}"),
    ]
    inferred = infer_approvals(
        cases, union_all(df.select(*movements.columns) for df in unmasked_dfs)
    )
    error = F.abs(F.datediff("data_estimada", "approved_on"))
    return aggregate_by(
        inferred.filter("data_homologacao_plano IS NULL").join(
            actuals, "numero_processo", "left"
        ),
        ocultadas=F.count("approved_on"),
        encontradas=count_where("approved_on IS NOT NULL AND homologacao_inferida"),
        outras=count_where("approved_on IS NULL"),
        outras_inferidas=count_where("approved_on IS NULL AND homologacao_inferida"),
        erro_medio_dias=F.round(F.avg(error), 1),
        erro_do_palpite_dias=F.round(
            F.avg(F.when(error.isNotNull(), F.abs(F.col("days") - F.lit(median_days)))),
            1,
        ),
    )


def _first_occurrences(cases: DataFrame, classified: DataFrame) -> DataFrame:
    """Return one row per recovery case and movement type, plus a synthetic filing movement for every case."""
    per_type = aggregate_by(
        classified,
        "numero_processo",
        "movimento_codigo",
        first_day=F.min("data_movimento"),
        approved_on=F.expr(f"min(CASE WHEN {_IS_APPROVAL} THEN data_movimento END)"),
        worded_as_approval=count_where(_IS_APPROVAL) > 0,
        worded_otherwise=count_where(_IS_APPROVAL) < F.count("*"),
    ).withColumn("kind", categorical_feature("code", "movimento_codigo"))
    recoveries = with_legal_regime(cases).filter(IS_RECOVERY)
    recoveries = recoveries.selectExpr(
        "numero_processo", "data_ajuizamento", f"{HOLDOUT_CONDITION} AS held_out"
    )
    filings = recoveries.selectExpr(
        "*",
        f"'{_FILING}' AS kind",
        "data_ajuizamento AS first_day",
        "true AS worded_otherwise",
    )
    movements = recoveries.join(per_type.drop("movimento_codigo"), "numero_processo")
    return movements.unionByName(filings, allowMissingColumns=True)


def _movement_type_stats(history: DataFrame) -> DataFrame:
    """Compute how often each movement type is the approval, and the median and smoothed IQR of its lag to approval."""
    train_df = history.filter("NOT held_out")
    approvals = aggregate_by(train_df, "numero_processo", approval=F.min("approved_on"))
    lags = train_df.join(approvals, "numero_processo").withColumn(
        "days", F.datediff("approval", "first_day")
    )
    iqr = percentile("days", 0.75) - percentile("days", 0.25)
    case_count = F.count("days")
    return aggregate_by(
        lags,
        "kind",
        share=count_where("worded_as_approval") / (F.count("*") + 1),
        lag=median("days"),
        spread=(case_count * iqr + PRIOR_CASE_COUNT * PRIOR_SPREAD_DAYS)
        / (case_count + PRIOR_CASE_COUNT),
    )


def _evidence_per_case(enriched: DataFrame) -> DataFrame:
    """Return each case's recorded approval, strongest proxy, pattern features and estimated approval date.

    The estimate uses the movement type with the lowest lag IQR, preferring proxies.
    """
    is_proxy = F.zeroifnull("share") >= TRACE_THRESHOLD
    expected_date = F.date_add("first_day", "lag")
    step = F.struct(F.datediff("first_day", "data_ajuizamento").alias("day"), "kind")
    per_case = aggregate_by(
        enriched,
        "numero_processo",
        "held_out",
        "data_ajuizamento",
        approved_on=F.min("approved_on"),
        recorded=F.count("approved_on") > 0,
        trace=F.max(
            F.when(F.col("worded_as_approval"), 1.0).when(is_proxy, F.col("share"))
        ),
        steps=F.sort_array(
            F.collect_list(F.when(~is_proxy & F.col("worded_otherwise"), step))
        ),
        estimate=F.min_by(
            expected_date,
            F.when(expected_date.isNotNull(), F.struct(~is_proxy, "spread", "kind")),
        ),
    )
    return per_case.withColumn("traits", _sequence_features(F.col("steps"))).drop(
        "steps"
    )


def _sequence_features(steps: Column) -> Column:
    """Build features from first occurrences: movement types, log2-bucketed days since filing, and type bigrams."""
    dated = F.filter(steps, lambda step: step["day"] >= 0)
    timing = F.transform(
        dated,
        lambda step: F.concat_ws(
            " at ", step["kind"], F.floor(F.log2(step["day"] + 16))
        ),
    )
    next_types = F.slice(dated["kind"], 2, F.size(dated))
    bigrams = F.zip_with(
        dated["kind"],
        next_types,
        lambda x, y: F.concat_ws(" then ", x, F.nvl(y, F.lit(""))),
    )
    return F.concat(steps["kind"], timing, bigrams)


def _estimate_recording_rate(scored: DataFrame) -> float:
    """Estimate the fraction of true approvals that are recorded (the label frequency).

    Cases with only a proxy are known unrecorded approvals, which gives an upper bound. With perfect
    class separation, the rate would be the mean score of the held-out recorded cases. The estimate
    interpolates from the bound to that mean, weighted by an S-shaped function of the held-out separation.
    """
    auc = held_out_auc(scored, "recorded", "escore_padrao") or 0.5
    stats = aggregate_by(
        scored,
        recorded=count_where("recorded"),
        traced=count_where("NOT recorded AND trace IS NOT NULL"),
        mean_score=F.expr(
            "round(avg(CASE WHEN recorded AND held_out THEN escore_padrao END), 4)"
        ),
    ).first()
    rate = (stats.recorded + 1) / (stats.recorded + stats.traced + 1)
    separation = max(0.0, 2 * auc - 1)
    weight = separation**2 / (separation**2 + (1 - separation) ** 2)
    rate -= weight * max(0.0, rate - (stats.mean_score or rate))
    log.info(
        "plan approvals: held-out AUC of the pattern %s, estimated recording rate %.3f",
        auc,
        rate,
    )
    return rate
