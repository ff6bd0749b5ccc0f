"""Entity resolution for court units whose codes and names have changed over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import normalize_text_sql
from caseflow.operators.components import component_roots
from caseflow.plans.gold.dimensions import UNIT_KEY
from caseflow.storage.workspace import materialize


def cluster_units(cases: DataFrame) -> DataFrame:
    """Cluster each court's units into connected components, linking units that share a name.

    A renumbered unit keeps its name and a renamed unit keeps its code, so matches are transitive.
    Names are normalised for case, accents and spacing before comparison.
    """
    code_col, court_col = UNIT_KEY
    name_counts = (
        cases.filter(f"{code_col} IS NOT NULL")
        .groupBy(*UNIT_KEY, "orgao_julgador_nome")
        .count()
    )
    normalized_name_sql = f"trim(regexp_replace({normalize_text_sql('orgao_julgador_nome')}, ' +', ' ')) AS name"
    name_counts = materialize(
        name_counts.selectExpr(*UNIT_KEY, normalized_name_sql, "count")
    )

    # Link each unit to the minimum code with the same name to avoid generating all pairwise edges.
    min_codes = (
        name_counts.filter("name <> ''")
        .groupBy(court_col, "name")
        .agg(F.min(code_col).alias("lowest"))
    )
    roots = component_roots(
        name_counts.join(min_codes, [court_col, "name"]),
        [court_col],
        code_col,
        "lowest",
    )

    units = (
        name_counts.groupBy(*UNIT_KEY)
        .agg(F.sum("count").alias("cases"))
        .join(roots.withColumnRenamed("node", code_col), list(UNIT_KEY), "left")
        .withColumn("codigo_do_grupo", F.coalesce("root", code_col))
    )
    clusters = units.groupBy(court_col, "codigo_do_grupo").agg(
        F.count("*").alias("qtd_codigos"), F.sum("cases").alias("qtd_processos")
    )
    return units.join(clusters, [court_col, "codigo_do_grupo"]).select(
        court_col, code_col, "codigo_do_grupo", "qtd_codigos", "qtd_processos"
    )
