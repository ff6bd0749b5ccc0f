"""Join key for related cases, derived from the parts of the case number they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_KEY = ("raiz", "origem")


def with_link_key(cases: DataFrame) -> DataFrame:
    """Add the root (characters 1-7) and the origin (17-20) of ``numero_processo``."""
    return cases.withColumns(
        {
            "raiz": F.substring("numero_processo", 1, 7),
            "origem": F.substring("numero_processo", 17, 4),
        }
    )
