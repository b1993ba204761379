"""Sets of positive integers stored as (`bucket`, `bitmap`) rows, built on Spark's bitmap aggregates.

Spark's bitmaps are a fixed 4 KB. These are truncated after their highest value, and empty buckets have no row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32_768

# Bitmaps are decoded in blocks of this many bytes so that long runs of zeros can be skipped quickly.
_BLOCK_BYTES = 64


def build_bitmaps(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate the values of `value_col` into one bitmap per key and bucket."""
    bucketed = df.selectExpr(
        "*",
        f"bitmap_bucket_number({value_col}) AS bucket",
        f"bitmap_bit_position({value_col}) AS bit",
    )
    bitmap = (
        "substring(bitmap_construct_agg(bit), 1, int(max(bit) DIV 8) + 1) AS bitmap"
    )
    return bucketed.groupBy(*keys, "bucket").agg(F.expr(bitmap))


def build_bit_sliced_index(
    df: DataFrame, amount_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Bit-slice bigint columns: per `amount` and `worth` (a signed power of two), the ids that have that bit set."""
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in amount_cols)
    set_bits = (
        df.selectExpr(
            id_col, f"stack({len(amount_cols)}, {stack_args}) AS (amount, _value)"
        )
        .selectExpr("*", "explode(sequence(0, length(bin(abs(_value))) - 1)) AS _digit")
        .where("getbit(abs(_value), _digit) = 1")
        .selectExpr(
            id_col, "amount", "shiftleft(if(_value < 0, -1L, 1L), _digit) AS worth"
        )
    )
    return build_bitmaps(set_bits, ["amount", "worth"], id_col)


def union(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of each key's sets."""
    return bitmaps.groupBy(*keys, "bucket").agg(
        F.expr("substring(bitmap_or_agg(bitmap), 1, max(len(bitmap))) AS bitmap")
    )


def intersect_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], num_sets: int
) -> DataFrame:
    """Return the intersection of each key's `num_sets` sets."""
    bitmap = F.expr("substring(bitmap_and_agg(bitmap), 1, min(len(bitmap))) AS bitmap")
    intersection = bitmaps.groupBy(*keys, "bucket").agg(
        bitmap, F.expr("count(1) AS _sets")
    )
    return intersection.where(f"_sets = {num_sets}").drop("_sets")


def contains(value_col: str) -> Column:
    """Test whether a row's bitmap contains the value of `value_col`. As a join condition, this is an equi-join."""
    bit = f"int(bitmap_bit_position({value_col}))"
    is_set = f"getbit({_byte_at('bitmap', f'shiftright({bit}, 3)')}, {bit} & 7) = 1"
    return F.expr(f"bucket = bitmap_bucket_number({value_col}) AND {is_set}")


def explode_bitmaps(bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Explode each bitmap into one row per value, replacing `bucket` and `bitmap` with `output_col`."""
    passthrough_cols = bitmaps.drop("bucket", "bitmap").columns
    return (
        bitmaps.selectExpr(
            "*", f"explode(sequence(0, len(bitmap) - 1, {_BLOCK_BYTES})) AS _start"
        )
        .selectExpr(
            *passthrough_cols,
            "bucket",
            "_start",
            f"substring(bitmap, _start + 1, {_BLOCK_BYTES}) AS _block",
        )
        .where("bitmap_count(_block) > 0")
        .selectExpr("*", "explode(sequence(0, len(_block) - 1)) AS _place")
        .selectExpr("*", f"{_byte_at('_block', '_place')} AS _byte")
        .selectExpr("*", "explode(if(_byte = 0, NULL, sequence(0, 7))) AS _bit")
        .where("getbit(_byte, _bit) = 1")
        .selectExpr(
            *passthrough_cols,
            f"(bucket - 1) * {BUCKET_BITS} + 8 * (_start + _place) + _bit + 1 AS {output_col}",
        )
    )


def _byte_at(binary: str, offset: str) -> str:
    """Return SQL for the byte at a zero-based offset, or 0 if the offset is past the end."""
    return f"ascii(decode(substring({binary}, {offset} + 1, 1), 'ISO-8859-1'))"
