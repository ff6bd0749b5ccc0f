"""Streaming jobs that derive milestones, case status and monthly activity from movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.domain import MovementCode
from caseflow.functions.dates import to_utc_date
from caseflow.functions.stats import count_where
from caseflow.operators.frames import aggregate_by
from caseflow.operators.joins import semi_join
from caseflow.plans.gold import tables
from caseflow.plans.gold.lifecycle import derive_lifecycle_columns
from caseflow.plans.gold.milestones import (
    MILESTONES,
    select_milestone_candidates,
    with_milestones,
)
from caseflow.plans.silver.classification import find_events, find_milestone_events
from caseflow.plans.silver.movements import clean_movements
from caseflow.storage.appends import append_new_rows, read_append_table
from caseflow.storage.batches import KeyedTable
from caseflow.storage.workspace import materialize
from caseflow.streaming.base import StreamJob, format_batch_name

# A movement ingested more than this many days after its event date counts as late.
LATENESS_THRESHOLD_DAYS = 30


class MilestoneFeedJob(StreamJob):
    """Publishes dated legal events, deduplicated by case, category and date regardless of wording."""

    SCHEMA = "numero_processo string, categoria_evento string, data_movimento date, regra_aplicada string"
    _IDENTITY = ("numero_processo", "categoria_evento", "data_movimento")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return find_events(stream).select(*self._IDENTITY, "regra_aplicada")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filter here rather than in the streaming plan to avoid parsing the dates of non-event movements.
        events = materialize(batch_df.filter("data_movimento IS NOT NULL").distinct())
        append_new_rows(
            events,
            f"{self.location}/milestones",
            self._IDENTITY,
            within=events.select("numero_processo"),
        )

    def table(self) -> DataFrame:
        return read_append_table(self.spark, f"{self.location}/milestones", self.SCHEMA)


class CaseStatusJob(StreamJob):
    """Incrementally updates the grant, outcome and stay period of each known case.

    Each stored row also holds the case's milestone dates. A batch is aggregated to movement counts and
    milestone candidates, then merged with the affected cases' rows. Only those rows are upserted.
    """

    _STATUS = (
        "numero_processo",
        "data_deferimento_rj",
        "fonte_deferimento",
        "cenario_desfecho",
        "evento_fim",
        "data_fim_stay",
        "dias_stay_period",
    )

    def __init__(self, spark: SparkSession, location: str, cases: DataFrame):
        super().__init__(spark, location)
        self._filings = cases.select("numero_processo", "data_ajuizamento")
        columns = {name: tables.LIFECYCLE.columns[name] for name in self._STATUS}
        columns |= {"movimentos_recebidos": "bigint"} | dict.fromkeys(
            MILESTONES, "date"
        )
        self._table = KeyedTable(
            spark, f"{location}/status", columns, "numero_processo"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        markers = stream.selectExpr("numero_processo", "1 AS received")
        return markers.unionByName(
            select_milestone_candidates(find_milestone_events(stream)),
            allowMissingColumns=True,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        if self._table.has(batch_name):
            return
        aggregated = materialize(
            aggregate_by(
                batch_df,
                *batch_df.drop("received").columns,
                received=F.count("received"),
            )
        )
        movement_counts = aggregated.filter("received > 0").select(
            "numero_processo", "received"
        )
        stored_state = self._table.fetch(movement_counts).select(
            "numero_processo", "movimentos_recebidos", *MILESTONES
        )
        affected_cases = (
            semi_join(self._filings, movement_counts.select("numero_processo"))
            .join(movement_counts, "numero_processo")
            .join(stored_state, "numero_processo", "left")
            .withColumn(
                "movimentos_recebidos",
                F.expr("coalesce(movimentos_recebidos, 0) + received"),
            )
        )
        milestone_candidates = aggregated.filter("received = 0").drop("received")
        self._table.upsert(
            derive_lifecycle_columns(
                with_milestones(affected_cases, milestone_candidates)
            ),
            batch_name,
        )

    def compact(self) -> None:
        self._table.compact()

    def table(self) -> DataFrame:
        return self._table.read().select(*self._STATUS, "movimentos_recebidos")


class MonthlyActivityJob(StreamJob):
    """Counts movements per court and month. The state store holds one row per (court, month) key."""

    output_mode = "update"
    _COUNTS = ("movimentos", "falencias", "extincoes", "atrasados")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        keys = {"tribunal_origem": "string", "ano_mes": "string"}
        self._table = KeyedTable(
            spark,
            f"{location}/months",
            keys | dict.fromkeys(self._COUNTS, "bigint"),
            *keys,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ingestion_lag_days = F.datediff(
            to_utc_date("ingestion_timestamp"), "data_movimento"
        )
        return aggregate_by(
            clean_movements(stream, keep=["ingestion_timestamp"]),
            "tribunal_origem",
            F.expr("left(CAST(data_movimento AS string), 7) AS ano_mes"),
            movimentos=F.count("*"),
            falencias=count_where(
                f"movimento_codigo = {MovementCode.BANKRUPTCY_DECREE}"
            ),
            extincoes=count_where(f"movimento_codigo IN {MovementCode.ENDINGS}"),
            atrasados=F.count_if(ingestion_lag_days > LATENESS_THRESHOLD_DAYS),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        if self._table.has(batch_name):
            # Spark only commits aggregation state when the batch is evaluated, so replays must run too.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, batch_name)

    def compact(self) -> None:
        self._table.compact()

    def table(self) -> DataFrame:
        return self._table.read()
