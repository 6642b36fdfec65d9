"""Track the rows already aggregated into a running totals table to prevent double counting."""

from pyspark.sql import DataFrame

from hazecast.catalog import Keys
from hazecast.functions.dates import month_number
from hazecast.session import get_task_count_for_rows
from hazecast.storage.files import Files, escape_glob
from hazecast.storage.keyed import FileTable


class DeduplicationStore:
    """Stores the distinct rows aggregated into `totals`, in one `load=<version>_<attempt>` Parquet directory per upsert.

    A load is committed once the table reaches its version, and only the latest attempt per version is used.
    The table commit therefore publishes rows and totals atomically, and an earlier failure leaves both unchanged.
    """

    def __init__(self, totals: FileTable, dedup_keys: Keys):
        self._totals = totals
        self._identity = list(dedup_keys)
        self._spark = totals.store.spark
        self._path = f"{totals.store.root}/_counted/{totals.name}"

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Stage and return the batch's distinct, not yet aggregated rows. The next upsert must include them."""
        version = self._totals.version()
        load_dirs = Files(self._spark).matches(self._path, "load=*")
        load_ids = [
            tuple(map(int, load_dir.removeprefix("load=").split("_")))
            for load_dir in load_dirs
        ]
        committed_loads = {
            load_version: load_dir
            for (load_version, _), load_dir in zip(load_ids, load_dirs)
            if load_version <= version
        }
        attempt = max((attempt for _, attempt in load_ids), default=0) + 1
        load_dir = f"load={version + 1:010d}_{attempt:010d}"
        self._uncounted(batch_df, list(committed_loads.values())).write.partitionBy(
            "year"
        ).parquet(f"{self._path}/{load_dir}")
        return self._scan(batch_df, [load_dir])

    def _uncounted(self, batch_df: DataFrame, load_dirs: list[str]) -> DataFrame:
        """Deduplicate the batch against earlier loads. Duplicates share a month, so only the batch's months are compared."""
        counts_by_month = dict(batch_df.groupBy(month_number()).count().collect())
        if not load_dirs:
            return batch_df.repartition(
                get_task_count_for_rows(self._spark, sum(counts_by_month.values())),
                *self._identity,
            ).distinct()
        years = ", ".join({str(month_index // 12) for month_index in counts_by_month})
        existing_df = (
            self._scan(batch_df, load_dirs)
            .filter(f"year IN ({years})")
            .filter(month_number().isin(*counts_by_month))
        )
        num_partitions = get_task_count_for_rows(
            self._spark, max(sum(counts_by_month.values()), existing_df.count())
        )
        existing_df = (
            existing_df.select(*self._identity)
            .repartition(num_partitions, *self._identity)
            .hint("shuffle_hash")
        )
        return (
            batch_df.repartition(num_partitions, *self._identity)
            .join(existing_df, self._identity, "anti")
            .distinct()
        )

    def _scan(self, template_df: DataFrame, load_dirs: list[str]) -> DataFrame:
        reader = self._spark.read.schema(template_df.schema).option(
            "basePath", self._path
        )
        return reader.parquet(
            *(escape_glob(f"{self._path}/{load_dir}") for load_dir in load_dirs)
        ).select(*template_df.columns)
