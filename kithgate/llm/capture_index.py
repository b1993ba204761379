"""A two-level index from URLs to the locations of their captures in WARC files.

Captures are sorted by a key that reverses the host's labels, which keeps a site and its subdomains
together, and are stored as compressed blocks of lines. A sparse directory has one row per block with its first
and last key. A lookup finds candidate blocks by binary search, reads only those byte ranges, and searches them.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kithgate.llm.task_files import GzipMemberReader, GzipMemberWriter
from kithgate.llm.warc_records import format_target_uri
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table

LINES_PER_BLOCK = 1_000
BLOCKS_PER_FILE = 250

# An index file with more query ranges than this is searched by multiple tasks.
RANGES_PER_SEARCH = 250_000

# Directory keys are truncated to this length to bound row size. Longer keys may cause unnecessary block reads.
DIRECTORY_KEY_LENGTH = 200

CAPTURE = pa.schema(
    {
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
CAPTURE_COLUMNS = "url string, file string, offset long, length long"
DIRECTORY_COLUMNS = (
    "index_file string, offset long, length long, first_key string, last_key string"
)

_URL = regex.compile(
    r"(?s)[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?((?:[/?][^#]*)?)(?:#.*)?"
)


def url_key(url: str | None) -> str:
    """Return a URL's SURT-style sort key, e.g. 'org,example,www)/a?b'. A non-URL or hostless URL is its own key."""
    target_uri = format_target_uri(url)
    if not (match := _URL.fullmatch(target_uri)):
        return target_uri
    host, port, path_and_query = match.groups()
    port_suffix = "" if port in (None, "", "80", "443") else f":{port}"
    return f"{_reverse_host(host)}{port_suffix})/{path_and_query.removeprefix('/')}"


class CaptureIndex:
    """A capture index stored under `folder`, a URI that must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._blocks = f"{folder}/blocks"
        self._directory = f"{folder}/directory"

    def build(
        self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Index rows of `url`, `file`, `offset` and `length`. The index exists once its directory is committed."""
        folder = self._blocks
        sort_columns = ["key", "file", "offset"]
        keyed = captures.select(_url_key_column("url").alias("key"), *CAPTURE.names)
        ordered = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        directory = ordered.mapInArrow(
            lambda batches: _write_blocks(batches, folder, lines_per_block),
            DIRECTORY_COLUMNS,
        )
        directory.write.parquet(self._directory)

    def directory(self) -> DataFrame:
        """Return one row per block with its `index_file`, `offset`, `length`, `first_key` and `last_key`."""
        return self._spark.read.schema(DIRECTORY_COLUMNS).parquet(self._directory)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return `url`, `file`, `offset` and `length` once for each capture whose key matches an input `url`."""
        keys = (
            urls.select("url")
            .distinct()
            .select(_url_key_column("url").alias("low"))
            .distinct()
        )
        return self._between(keys.selectExpr("low", "low AS high"))

    def lookup_domain(self, domain: str) -> DataFrame:
        """Return the captures of a host and all its subdomains, on any port."""
        prefixes = [_reverse_host(domain) + separator for separator in "),:"]
        ranges = pa.table(
            {"low": prefixes, "high": [prefix + chr(0x10FFFF) for prefix in prefixes]}
        )
        return self._between(self._spark.createDataFrame(ranges))

    def _between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures with a key between `low` and `high`, inclusive.

        Ranges are routed by the key bounds of the index files, roughly one file per 250,000 captures. Ranges can
        be heavily skewed towards one file, e.g. the unarchived URLs of one site, so each file's ranges are
        hashed into slices of bounded size. The file's directory rows are replicated to each slice.
        """
        folder = self._blocks
        files = (
            self.directory()
            .groupBy("index_file")
            .agg(F.min("first_key"), F.max("last_key"))
        )
        bounds = sorted(
            (first_key, last_key, name) for name, first_key, last_key in files.collect()
        )
        first_keys, last_keys, file_names = (
            [entry[i] for entry in bounds] for i in range(3)
        )

        @F.arrow_udf("array<string>")
        def find_files_udf(lows: pa.Array, highs: pa.Array) -> pa.Array:
            matches = (
                file_names[_find_overlapping_ranges(first_keys, last_keys, *key_range)]
                for key_range in zip(lows.to_pylist(), highs.to_pylist())
            )
            return pa.array(matches, pa.list_(pa.string()))

        routed = stage_as_table(
            ranges.withColumn("index_file", F.explode(find_files_udf("low", "high")))
        ).frame
        num_slices = F.ceil(F.count("*") / RANGES_PER_SEARCH).alias("slices")
        slice_counts = stage_as_table(
            routed.groupBy("index_file").agg(num_slices)
        ).frame

        def group_by_slice(df: DataFrame, slice_expr: str) -> GroupedData:
            sliced = skew_join(df, slice_counts, ["index_file"]).selectExpr(
                *df.columns, f"{slice_expr} AS slice"
            )
            return sliced.groupBy("index_file", "slice")

        grouped_ranges = group_by_slice(routed, "pmod(xxhash64(low), slices)")
        cogrouped = grouped_ranges.cogroup(
            group_by_slice(self.directory(), "explode(sequence(0, slices - 1))")
        )
        return cogrouped.applyInArrow(
            lambda key_ranges, blocks: _search_file(key_ranges, blocks, folder),
            CAPTURE_COLUMNS,
        )


def _url_key_column(url: str):
    @F.arrow_udf("string")
    def url_key_udf(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    return url_key_udf(F.make_valid_utf8(url))


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    lines = (
        (row.pop("key"), json.dumps(row))
        for batch in batches
        for row in batch.to_pylist()
    )
    for _, blocks in groupby(
        enumerate(batched(lines, lines_per_block)),
        lambda block: block[0] // BLOCKS_PER_FILE,
    ):
        writer, entries = GzipMemberWriter(folder), []
        for _, block in blocks:
            offset, length = writer.append(
                "".join(f"{key} {payload}\n" for key, payload in block).encode()
            )
            first_key, last_key = (
                line[0][:DIRECTORY_KEY_LENGTH] for line in (block[0], block[-1])
            )
            entries.append(
                {
                    "offset": offset,
                    "length": length,
                    "first_key": first_key,
                    "last_key": last_key,
                }
            )
        file_name = writer.publish(".cdxj.gz")
        yield pa.RecordBatch.from_pylist(
            [{"index_file": file_name, **entry} for entry in entries]
        )


def _search_file(ranges: pa.Table, directory: pa.Table, folder: str) -> pa.Table:
    blocks = directory.sort_by("offset").to_pylist()
    first_keys, last_keys = (
        [block[column] for block in blocks] for column in ("first_key", "last_key")
    )
    lookups = sorted(
        (block_index, low, high)
        for low, high in zip(ranges["low"].to_pylist(), ranges["high"].to_pylist())
        for block_index in range(len(blocks))[
            _find_overlapping_ranges(first_keys, last_keys, low, high)
        ]
    )
    results = [CAPTURE.empty_table()]
    with closing(GzipMemberReader(folder)) as reader:
        for block_index, block_lookups in groupby(lookups, itemgetter(0)):
            content = reader.read(
                *itemgetter("index_file", "offset", "length")(blocks[block_index])
            )
            keys, payloads = zip(
                *(line.split(" ", 1) for line in content.decode().split("\n")[:-1])
            )
            matches_per_range = (
                payloads[bisect_left(keys, low) : bisect_right(keys, high)]
                for _, low, high in block_lookups
            )
            results.append(
                pa.Table.from_pylist(
                    [
                        json.loads(payload)
                        for matches in matches_per_range
                        for payload in matches
                    ],
                    CAPTURE,
                )
            )
    return pa.concat_tables(results)


def _find_overlapping_ranges(
    first_keys: Sequence[str], last_keys: Sequence[str], low: str, high: str
) -> slice:
    """Return the slice of consecutive sorted key ranges that may contain a key between `low` and `high`."""
    return slice(
        bisect_left(last_keys, low[:DIRECTORY_KEY_LENGTH]),
        bisect_right(first_keys, high),
    )


def _reverse_host(host: str) -> str:
    return ",".join(reversed(host.lower().strip(".").split(".")))
