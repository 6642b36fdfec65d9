"""Monthly county means, stored as partial aggregates per source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import COUNTY, series_month_key
from hazecast.operators.joins import lookup_join
from hazecast.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    series_month_schema,
    struct,
)
from hazecast.storage.keyed import KeyedStore

_MONTH_KEY = series_month_key(COUNTY)
_PARTIAL_TOTALS_KEY = [*_MONTH_KEY, "file_id", "period"]
_TOTALS_SCHEMA = struct(readings=LONG, value_sum=DOUBLE, value_count=LONG)
_SCHEMA = series_month_schema(
    COUNTY,
    file_id=TEXT,
    period=INT,
    load=INT,
    totals=_TOTALS_SCHEMA,
    earlier=_TOTALS_SCHEMA,
)


class MonthlyTotals:
    """The `monthly_totals` keyed table: partial sums and counts per month, file and arrival period.

    A file's partial totals are overwritten, never incremented, so writes are idempotent and a new version of
    the file replaces them. Each row also stores its previous totals in `earlier` and the `load` that wrote it.
    """

    def __init__(self, store: KeyedStore):
        self._table = store.table(
            "monthly_totals", _SCHEMA, _PARTIAL_TOTALS_KEY, partition_by=["year"]
        )

    def set_shares(
        self,
        files_df: DataFrame,
        readings_df: DataFrame,
        load_id: int,
        period: int,
        is_last: bool,
    ) -> None:
        """Overwrite one period's partial totals for each `file_id` in `files_df` from the parsed `readings_df`.

        Only a load's last period is reported as a change. It also clears any later periods left by previous loads.
        """
        totals_expr = F.expr(
            "struct(count(*) AS readings, sum(max_value) AS value_sum, count(max_value) AS value_count)"
        )
        new_totals_df = (
            readings_df.withColumn("period", F.lit(period))
            .groupBy(*_PARTIAL_TOTALS_KEY)
            .agg(totals_expr.alias("fresh"))
        )
        existing_df = self._table.read().filter(
            f"period {'>=' if is_last else '='} {period:d}"
        )
        partials_df = new_totals_df.join(
            lookup_join(existing_df, files_df, ["file_id"], how="semi"),
            _PARTIAL_TOTALS_KEY,
            "full",
        )
        previous_expr = (
            f"if(load = {load_id:d}, earlier, totals)" if is_last else "fresh"
        )
        self._table.upsert(
            partials_df.selectExpr(
                *_PARTIAL_TOTALS_KEY,
                f"{load_id:d} AS load",
                "fresh AS totals",
                f"{previous_expr} AS earlier",
            )
        )

    def report(self) -> DataFrame:
        """Return the mean before and after the latest load, and the change status, for each month with readings."""
        partials_df = self._table.read()
        latest_load_id = partials_df.selectExpr("coalesce(max(load), 0)").first()[0]
        monthly = partials_df.withColumn(
            "earlier", F.expr(f"if(load = {latest_load_id:d}, earlier, totals)")
        ).groupBy(*_MONTH_KEY)
        monthly = monthly.agg(
            F.expr("sum(totals.readings) AS readings"),
            F.expr(
                "try_divide(sum(totals.value_sum), sum(totals.value_count)) AS max_value"
            ),
            F.expr(
                "try_divide(sum(earlier.value_sum), sum(earlier.value_count)) AS previous_max_value"
            ),
            F.expr(
                "CASE WHEN count(earlier) = 0 THEN 'inserted' WHEN every(totals <=> earlier) THEN 'untouched'"
                " ELSE 'updated' END AS status"
            ),
        )
        return monthly.filter("readings > 0")
