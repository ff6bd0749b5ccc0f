"""Appeals against the grant or denial of a recovery.

No field identifies the decision under appeal. Appeals can only be matched to a recovery by the link key
in their case number, and the higher court assigns most of them a new number. Counts of linked appeals
are therefore lower bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.domain import APPEAL_WINDOW_DAYS, GrantSource, MovementCode
from caseflow.functions.case_number import LINK_KEY, with_link_key
from caseflow.functions.dates import parse_iso_date
from caseflow.functions.stats import count_where, percent, total
from caseflow.functions.text import contains_any_sql
from caseflow.operators.frames import aggregate_by, union_all
from caseflow.operators.intervals import DateRange, count_events_in_ranges
from caseflow.operators.joins import salted_join
from caseflow.plans.gold.incidents import with_linked_counts
from caseflow.plans.gold.milestones import with_milestones
from caseflow.plans.gold.populations import IS_APPEAL, IS_RECOVERY
from caseflow.storage.workspace import materialize

# Number of days after an appeal ends within which the lower court is expected to comply.
COMPLIANCE_DAYS = 90

# Text patterns for a denial of the recovery itself, not just of a request within it; * matches any characters.
DENIAL_PATTERNS = (
    "indef*processamento",
    "processamento*indef",
    "indef*inicial",
    "inicial*indef",
    "indef*recupera",
)

_GRANT_DATE_COLUMN = "data_processamento_efetivo"


def compute_appeal_rate(mart: DataFrame, cases: DataFrame | None = None) -> DataFrame:
    """Compute the percentage of recoveries with a linked appeal, grouped by whether they were granted.

    Appeals are looked up in ``cases`` if provided, otherwise in ``mart``.
    """
    recoveries = with_linked_counts(
        mart.filter(IS_RECOVERY),
        mart if cases is None else cases,
        {"appeals": IS_APPEAL},
    )
    return aggregate_by(
        recoveries,
        F.isnotnull(_GRANT_DATE_COLUMN).alias("deferida"),
        total_rj=F.count("*"),
        com_agravo=count_where("appeals > 0"),
        pct_com_agravo=percent(count_where("appeals > 0"), F.count("*")),
        agravos=F.sum("appeals"),
    )


def window_attribution(mart: DataFrame) -> DataFrame:
    """Count linked appeals filed around a recovery's grant (window A) or after a filing with no grant (window B)."""
    is_granted = f"{IS_RECOVERY} AND {_GRANT_DATE_COLUMN} IS NOT NULL"
    is_not_granted = f"{IS_RECOVERY} AND {_GRANT_DATE_COLUMN} IS NULL"
    return count_events_in_ranges(
        with_link_key(mart),
        LINK_KEY,
        is_event=IS_APPEAL,
        day="data_ajuizamento",
        totals={
            "total_rj": IS_RECOVERY,
            "rj_com_processamento": is_granted,
            "rj_sem_processamento": is_not_granted,
            "total_agravos_202": IS_APPEAL,
        },
        ranges={
            "agravos_vinculados_a_rj": DateRange(IS_RECOVERY),
            "janela_a_agravos": DateRange(
                is_granted,
                "data_ajuizamento",
                f"date_add({_GRANT_DATE_COLUMN}, {APPEAL_WINDOW_DAYS})",
            ),
            "janela_b_agravos": DateRange(
                is_not_granted, "date_add(data_ajuizamento, 1)"
            ),
        },
    )


def key_diagnostic(mart: DataFrame) -> DataFrame:
    """Count the appeals that match a recovery on each part of the link key (root and origin) separately."""
    key_parts = with_link_key(mart.filter(f"{IS_APPEAL} OR ({IS_RECOVERY})")).unpivot(
        ["classe_codigo"], list(LINK_KEY), "half", "value"
    )
    value_counts = aggregate_by(
        key_parts,
        "half",
        "value",
        appeals=count_where(IS_APPEAL),
        recoveries=count_where(f"NOT {IS_APPEAL}"),
    )
    return aggregate_by(
        value_counts,
        total_agravos=total(F.expr("if(half = 'raiz', appeals, 0)")),
        agravos_mesma_raiz=total(
            F.expr("if(half = 'raiz' AND recoveries > 0, appeals, 0)")
        ),
        agravos_origem_de_vara_rj=total(
            F.expr("if(half = 'origem' AND recoveries > 0, appeals, 0)")
        ),
        origens_distintas_agravos=count_where("half = 'origem' AND appeals > 0"),
        origens_distintas_rj=count_where("half = 'origem' AND recoveries > 0"),
    )


def compute_reversal_rate(
    timeline: DataFrame, movements: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Compute how often appeals overturn the grant or denial of a recovery.

    Returns one row per ``decisao`` from :func:`resolve_appeal_verdicts`. ``taxa_reforma_pct`` uses only
    recorded verdicts. Inferred verdicts are far less reliable, so their counts and rate are reported separately.
    """
    return aggregate_by(
        resolve_appeal_verdicts(timeline, movements, rulings),
        "decisao",
        agravos=F.count("*"),
        julgados=F.count("reformada"),
        reformados=count_where("reformada"),
        taxa_reforma_pct=percent(count_where("reformada"), F.count("reformada")),
        inferidos=F.count("reforma_inferida"),
        reformados_inferidos=count_where("reforma_inferida"),
        taxa_inferida_pct=percent(
            count_where("reforma_inferida"), F.count("reforma_inferida")
        ),
    )


def resolve_appeal_verdicts(
    timeline: DataFrame, movements: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Determine which decision (``decisao``) each appeal challenges and whether it was overturned.

    Each appeal is matched to the latest recovery with the same link key filed on or before the appeal's
    filing date; unmatched appeals are labelled ``sem_vinculo``. An appeal is attributed to a denial
    (``indeferimento``) or to the grant (``deferimento``) if filed within the appeal window after it. A denial
    requires explicit evidence: the recovery's first denial or extinction movement, with no explicitly
    recorded grant by the appeal's filing date. Other appeals are labelled ``sem_decisao`` if there was no
    grant date yet, and ``outra_decisao`` otherwise.

    ``reformada`` is the latest verdict in the higher court's ``rulings`` or in the appeal's own
    ``movements``. If an appeal ended without a verdict, ``reforma_inferida`` is inferred from the recovery's
    events between the appeal's filing and ``COMPLIANCE_DAYS`` after its end: an extinction overturns a
    grant, and a recorded grant overturns a denial.
    """
    cases = timeline.filter(f"{IS_APPEAL} OR ({IS_RECOVERY})").selectExpr(
        "numero_processo",
        f"{IS_APPEAL} AS is_appeal",
        "data_ajuizamento AS filed",
        "CASE WHEN evento_fim >= data_ajuizamento THEN evento_fim END AS ended",
        f"{_GRANT_DATE_COLUMN} AS granted",
        f"CASE WHEN fonte_deferimento <> '{GrantSource.ROUTINE_ORDER}' THEN {_GRANT_DATE_COLUMN} END AS grant_recorded",
        "data_extincao AS extinct",
    )
    keyed_cases = with_link_key(
        with_milestones(
            cases, _get_denial_dates(movements), {"refused": "data_movimento >= filed"}
        )
    )
    attributed_appeals = _with_appealed_recovery(materialize(keyed_cases)).selectExpr(
        "*",
        f"""CASE WHEN recovery IS NULL THEN 'sem_vinculo'
                 WHEN datediff(filed, recovery.refused) BETWEEN 0 AND {APPEAL_WINDOW_DAYS}
                      AND (recovery.grant_recorded <= filed) IS NOT TRUE THEN 'indeferimento'
                 WHEN recovery.granted IS NULL OR filed < recovery.granted THEN 'sem_decisao'
                 WHEN datediff(filed, recovery.granted) <= {APPEAL_WINDOW_DAYS} THEN 'deferimento'
                 ELSE 'outra_decisao' END AS decisao""",
    )
    reversal_date_sql = (
        "if(decisao = 'deferimento', recovery.extinct, recovery.grant_recorded)"
    )
    return attributed_appeals.join(
        _get_recorded_verdicts(movements, rulings), "numero_processo", "left"
    ).selectExpr(
        "numero_processo",
        "recovery.numero_processo AS recuperacao",
        "decisao",
        "reformada",
        f"""CASE WHEN reformada IS NULL AND ended IS NOT NULL AND decisao IN ('deferimento', 'indeferimento')
                 THEN ({reversal_date_sql} BETWEEN filed AND date_add(ended, {COMPLIANCE_DAYS})) IS TRUE END AS reforma_inferida""",
    )


def _get_denial_dates(movements: DataFrame) -> DataFrame:
    has_denial_text = contains_any_sql("lower(movimento_nome)", *DENIAL_PATTERNS)
    denials = movements.filter(
        f"movimento_codigo = {MovementCode.EXTINCTION} OR {has_denial_text}"
    )
    return denials.select(
        "numero_processo", parse_iso_date("data_hora_raw").alias("data_movimento")
    ).distinct()


def _with_appealed_recovery(cases: DataFrame) -> DataFrame:
    """As-of join appeals to recoveries, pre-aggregating to one row per link key and date to avoid fan-out."""
    recovery_sql = "CASE WHEN NOT is_appeal THEN struct(numero_processo, granted, grant_recorded, refused, extinct) END"
    daily_recoveries = aggregate_by(
        cases.filter("filed IS NOT NULL"),
        *LINK_KEY,
        "filed",
        recovery=F.min(F.expr(recovery_sql)),
    )
    latest_recovery = F.last("recovery", ignorenulls=True).over(
        Window.partitionBy(*LINK_KEY).orderBy("filed")
    )
    appeals = cases.filter("is_appeal").select(
        "numero_processo", *LINK_KEY, "filed", "ended"
    )
    return salted_join(
        appeals,
        daily_recoveries.withColumn("recovery", latest_recovery),
        [*LINK_KEY, "filed"],
        ["numero_processo"],
    )


def _get_recorded_verdicts(*movement_logs: DataFrame) -> DataFrame:
    """Return the latest verdict per case, breaking same-day ties in favour of allowing the appeal.

    Verdicts are identified by movement code because their descriptions overlap.
    """
    code = F.col("movimento_codigo")
    movements = union_all(
        df.select("numero_processo", code, "data_hora_raw") for df in movement_logs
    )
    verdicts = movements.filter(
        code.isin(*MovementCode.APPEAL_ALLOWED, *MovementCode.APPEAL_DENIED)
    )
    dated_verdict = F.struct(
        parse_iso_date("data_hora_raw"),
        code.isin(*MovementCode.APPEAL_ALLOWED).alias("allowed"),
    )
    return aggregate_by(
        verdicts, "numero_processo", reformada=F.max(dated_verdict)["allowed"]
    )
