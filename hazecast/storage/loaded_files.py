"""Track ingested files so that each is loaded once and a new version replaces the previous one.

A file is identified by its name within its folder and its content digest. If both match a known file, it is a
duplicate regardless of location or modification time. Different content at a known path is a new version. Size
and modification time are only used to skip rereading unchanged files. Deleted and zero-byte files are ignored.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.sources.schemas import INT, TEXT, struct
from hazecast.storage.keyed import KeyedStore
from hazecast.storage.scratch import materialize

_log = logging.getLogger(__name__)

_SCHEMA = struct(
    file_path=TEXT, content=TEXT, name=TEXT, stamp=TEXT, file_id=TEXT, load=INT
)


def compute_file_digests(df: DataFrame, sql_exprs: Sequence[str]) -> DataFrame:
    """Hash `sql_exprs` into a `content` digest per `file_path`. Duplicate rows affect it; row order does not."""
    hash_args = ", ".join(f"{expr}, {expr} IS NULL" for expr in sql_exprs)
    hashes_df = df.selectExpr("file_path", f"xxhash64({hash_args}) AS hash")
    digest_expr = "concat_ws('-', count(*), sum(shiftrightunsigned(hash, 34)), sum(hash & 1073741823)) AS content"
    return hashes_df.groupBy("file_path").agg(F.expr(digest_expr))


class LoadedFileRegistry:
    """Registry of every file path and content digest recorded as of the start of a load.

    A load records its files as its final step. If it fails before then, the next load gets the same pending
    files and the same `number`, so processing them must be idempotent.
    """

    def __init__(self, store: KeyedStore, name: str):
        self._table = store.table(name, _SCHEMA, ["file_path", "content"])
        self._seen = self._table.read()
        latest_version = F.expr("max_by(struct(content, stamp, file_id), load) AS last")
        self._latest = self._seen.groupBy("file_path").agg(latest_version)
        self.number = self._seen.selectExpr("coalesce(max(load), 0) + 1").first()[0]

    def to_read(self, listing_df: DataFrame) -> list[str]:
        """Return the listed paths that are new or whose size or modification time has changed."""
        changed_df = listing_df.join(self._latest, "file_path", "left").filter(
            "NOT stamp <=> last.stamp"
        )
        return [row.file_path for row in changed_df.select("file_path").collect()]

    def identify(
        self, listing_df: DataFrame, digests_df: DataFrame, reissued: bool = False
    ) -> DataFrame:
        """Assign a `file_id` to each file that was read, and flag those that need loading with `is_due`.

        The ID is the first path at which the file was seen. A known name with new content in a new folder is
        treated as a separate file unless `reissued` is set. An unlisted file uses its path as its name.
        """
        files_df = listing_df.join(digests_df, "file_path", "full").join(
            self._latest, "file_path", "left"
        )
        files_df = files_df.filter(
            "NOT stamp <=> last.stamp OR content IS NOT NULL AND NOT content <=> last.content"
        )
        files_df = files_df.withColumn("name", F.coalesce("name", "file_path")).fillna(
            "no rows", "content"
        )
        original_ids_df = self._seen.groupBy("name", "content").agg(
            F.min("file_id").alias("original")
        )
        ids_by_name_df = self._seen.groupBy("name").agg(
            F.expr("max_by(file_id, struct(load, file_id)) AS namesake")
        )
        files_df = files_df.join(original_ids_df, ["name", "content"], "left").join(
            ids_by_name_df, "name", "left"
        )

        duplicate_window = Window.partitionBy("name", "content")
        candidate_ids = [
            "last.file_id",
            "original",
            F.min("last.file_id").over(duplicate_window),
            *(["namesake"] if reissued else []),
        ]
        files_df = files_df.withColumns(
            {
                "file_id": F.coalesce(
                    *candidate_ids, F.min("file_path").over(duplicate_window)
                ),
                "is_changed": F.expr(
                    "if(last IS NULL, original IS NULL, content != last.content)"
                ),
            }
        )
        is_first = (
            F.row_number().over(
                Window.partitionBy("file_id", "is_changed").orderBy("file_path")
            )
            == 1
        )
        files_df = materialize(
            files_df.withColumns(
                {"is_due": F.col("is_changed") & is_first, "load": F.lit(self.number)}
            )
        )
        if self.number > 1 and (
            conflict := files_df.filter(
                "last IS NULL AND is_due AND file_id != namesake"
            ).first()
        ):
            _log.warning(
                "%s is loaded beside %s; use `reissued` to replace it",
                conflict.file_path,
                conflict.namesake,
            )
        return files_df

    def record(self, identified_df: DataFrame) -> None:
        """Record the identified files, marking the load as complete."""
        self._table.upsert(identified_df)
