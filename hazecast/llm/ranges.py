"""Range partitioning with boundaries chosen from a deterministic sample.

Unlike with `repartitionByRange`, a row's range is a pure function of its key. It is stable across jobs and
retries, so range statistics can be computed in one pass and relied on in the next.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from hazecast.llm.columns import let

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 16
MAX_RANGES = 1 << 15


def hash_to_unit_interval(*values: Column) -> Column:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing `key_column`. Input within the limit is returned in full."""
    unit_hash = hash_to_unit_interval(F.col(key_column))
    return (
        df.filter(unit_hash < 1.25 * max_rows / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(max_rows)
    )


def number_at(numbers: Sequence[int], index: Column) -> Column:
    """Return `numbers[index]` as a column expression."""
    return _constant_array((f"{number:.0f}" for number in numbers), LongType())[index]


@dataclass(frozen=True)
class RangeBoundaries:
    """The lower bound of every range except the first, as JSON-encoded struct keys in ascending order."""

    keys: Sequence[str]
    key_type: DataType

    def range_of(self, key: Column) -> Column:
        """Find the zero-based index of the key's range by binary search."""
        boundaries = _constant_array(self.keys, self.key_type)
        strides = F.lit(
            [1 << power for power in range(len(self.keys).bit_length(), -1, -1)]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    F.get(boundaries, index + stride - 1) <= target, index + stride
                ).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        return let(key, binary_search)

    def with_range(
        self, df: DataFrame, key_column: str, output_column: str = "range"
    ) -> DataFrame:
        """Add the range index of `key_column`.

        Wrapping the search in a generator stops the optimizer from inlining it into downstream filters.
        """
        return df.withColumn(
            output_column, F.explode(F.array(self.range_of(F.col(key_column))))
        )


def even_splitters(df: DataFrame, key_column: str) -> RangeBoundaries:
    """Compute boundaries on the struct `key_column`, giving a few ranges of similar row count per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES)
    sample = bounded_sample(
        df.select(key_column), key_column, num_ranges * SAMPLES_PER_RANGE
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list(key_column)),
        lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0,
    )
    json_keys = sample.select(
        F.transform(quantiles, lambda boundary: F.to_json(boundary))
    ).first()[0]
    return RangeBoundaries(json_keys, df.schema.toNullable()[key_column].dataType)


def _constant_array(json_values: Iterable[str], value_type: DataType) -> Column:
    """Build an array that the optimizer constant-folds, which it does not do for `from_json`."""
    return F.parse_json(F.lit(f"[{','.join(json_values)}]")).cast(ArrayType(value_type))
