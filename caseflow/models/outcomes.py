"""Predict case outcomes from features available early in the case."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.domain import SCOPE_START, MovementCode
from caseflow.functions.stats import null_if_negative
from caseflow.functions.text import normalize_text_sql, contains_any_sql
from caseflow.models.traits import (
    HOLDOUT_CONDITION,
    held_out_auc,
    held_out_mae,
    categorical_feature,
    with_probability,
    with_predicted_days,
)
from caseflow.operators.frames import aggregate_by
from caseflow.plans.gold.dimensions import SPECIALISED_TERMS
from caseflow.plans.gold.mart import build_core_mart
from caseflow.plans.gold.populations import IS_RECOVERY
from caseflow.plans.silver.cases import with_legal_regime
from caseflow.plans.silver.classification import classify
from caseflow.plans.silver.movements import with_filing_date
from caseflow.storage.workspace import materialize

log = logging.getLogger(__name__)

# Observation window, in days after filing, for the movements used as conversion risk features.
EARLY_DAYS = 180


def predict_conversion_risk(
    cases: DataFrame, cleaned_movements: DataFrame
) -> DataFrame:
    """Predict each recovery case's probability of a bankruptcy decree from its early movement codes.

    The decree itself is never a feature. Filing year is included because recent cases have had less time to convert.
    """
    recoveries = with_legal_regime(cases).filter(IS_RECOVERY)
    decrees = classify(
        cleaned_movements.filter(f"movimento_codigo = {MovementCode.BANKRUPTCY_DECREE}")
    )
    feature_movements = cleaned_movements.filter(
        f"movimento_codigo <> {MovementCode.BANKRUPTCY_DECREE}"
    )
    early_movements = with_filing_date(
        feature_movements, recoveries, "inner", cleaned_movements
    ).filter(f"datediff(data_movimento, data_ajuizamento) BETWEEN 0 AND {EARLY_DAYS}")
    codes = aggregate_by(
        early_movements,
        "numero_processo",
        codes=F.collect_set(categorical_feature("code", "movimento_codigo")),
    )
    features = F.array_append(
        F.expr("coalesce(codes, array())"),
        categorical_feature("year", F.year("data_ajuizamento")),
    )
    examples = (
        build_core_mart(recoveries, decrees)
        .join(codes, "numero_processo", "left")
        .select(
            "numero_processo",
            F.expr("data_decretao_falencia IS NOT NULL AS convolada"),
            F.expr(f"{HOLDOUT_CONDITION} AS held_out"),
            features.alias("traits"),
        )
    )
    scored = with_probability(materialize(examples), "convolada", "risco").drop(
        "traits"
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "conversion risk: held-out AUC %s",
            held_out_auc(scored, "convolada", "risco"),
        )
    return scored


def predict_case_duration(
    cases: DataFrame, classified_movements: DataFrame
) -> DataFrame:
    """Predict each case's days to its end event from its class, court, unit type and filing date.

    Cases without a filing date are excluded. Only closed cases can be used for training, so predictions
    for recent years are biased low.
    """
    dated_cases = cases.filter("data_ajuizamento IS NOT NULL").withColumn(
        "specialised", _has_specialised_unit_name()
    )
    filing_year_sql = "year(data_ajuizamento)"
    features = F.array(
        categorical_feature("class", "classe_codigo"),
        categorical_feature("court", "tribunal_origem"),
        categorical_feature("specialised", "specialised"),
        categorical_feature("year", F.expr(filing_year_sql)),
        categorical_feature(
            "era",
            F.expr(
                f"concat({filing_year_sql} < {SCOPE_START.year}, '/', escopo_lei_atual)"
            ),
        ),
        categorical_feature(
            "class and law", F.expr("concat_ws('/', classe_codigo, escopo_lei_atual)")
        ),
    )
    examples = build_core_mart(
        dated_cases, classified_movements, keep=["tribunal_origem", "specialised"]
    ).select(
        "numero_processo",
        null_if_negative("dias_duracao_processo_total").alias("dias_reais"),
        F.expr(f"{HOLDOUT_CONDITION} AS held_out"),
        features.alias("traits"),
    )
    scored = with_predicted_days(
        materialize(examples), "dias_reais", "dias_previstos"
    ).drop("traits")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "case duration: held-out mean error %s days",
            held_out_mae(scored, "dias_reais", "dias_previstos"),
        )
    return scored


def _has_specialised_unit_name() -> Column:
    """Flag specialised units using only the case's own unit name, since other cases may not be known at filing."""
    return F.expr(
        contains_any_sql(normalize_text_sql("orgao_julgador_nome"), *SPECIALISED_TERMS)
    )
