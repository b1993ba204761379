"""Incremental cross-document line deduplication in pure Spark SQL.

Previously seen lines are stored as sorted runs of digests with identical bucketing. Each new batch sorts its digests
once and anti-joins them against every run with a sort-merge join; the remaining digests become a new run. Runs are
organized in levels, as in an LSM tree: a full level is compacted into a single run on the next level. A batch therefore
joins against a logarithmic number of runs, none of which needs a shuffle or sort.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.frames import deduplicate_by_key, get_shuffle_partitions
from kithgate.plans.joins import union_all
from kithgate.plans.staging import new_scratch_path, stage_as_table
from kithgate.session import settings_in_force
from kithgate.sources.buckets import BucketSpec
from kithgate.sources.store import Bucketed, Revert, Store, Version

MIN_KEY_LENGTH = 10

LINES_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000

# Required for Spark to treat bucketed files as already sorted.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_LEVELS = "line_run_levels"
_BUCKETS = "line_run_buckets"

_STRIPPED_LINE = r"btrim(line, ' \t\n\u000B\u000C\r')"

# `lower` is much faster than `translate`, but also changes non-ASCII letters, so use it only for ASCII lines.
_LINE_KEY = f"if(octet_length(line) = length(line), lower(line), translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"


class LineIndex:
    """Persistent index of the lines in all ingested batches. The number of `buckets` is fixed by the first batch."""

    def __init__(self, store: Store, buckets: int, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("a level must have room for at least two runs")
        self._store = store
        self._buckets = BucketSpec(
            ["digest"], store.latest().marks.get(_BUCKETS, buckets)
        )
        self._runs_per_level = runs_per_level

    @property
    def levels(self) -> list[list[str]]:
        """Run table names for each level, starting with the uncompacted single-batch runs."""
        return self._store.latest().marks.get(_LEVELS, [])

    def deduplicate(
        self, batch_id: str, docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
    ) -> DataFrame:
        """Like `drop_repeated_lines`, but earlier batches take precedence. A re-ingested document keeps its lines."""
        docs = deduplicate_by_key(docs, "doc_id")
        return _remove_lines(
            docs, self.add(batch_id, line_digests(docs, min_key_length))
        )

    def add(self, batch_id: str, lines: DataFrame) -> DataFrame:
        """Index a batch of `line_digests` and return the `doc_id` and `place` of each duplicate line.

        The batch's run and its duplicates are published atomically. A known `batch_id` is not ingested again,
        so reruns are idempotent.
        """
        run_table = f"run_{batch_id}"
        duplicates_table = f"repeats_{batch_id}"
        if not self._store.latest().has(duplicates_table):
            with settings_in_force(
                lines.sparkSession, _SORTED_BUCKET_SCAN_CONF
            ), self._store.transaction() as txn:
                version = txn.latest().publish(
                    {run_table: Bucketed(self.unseen(lines), self._buckets)}
                )
                duplicates = lines.join(
                    version.read(run_table).hint("merge"),
                    ["digest", "doc_id"],
                    "left_anti",
                )
                self._file(
                    run_table,
                    version.publish(
                        {duplicates_table: duplicates.select("doc_id", "place")}
                    ),
                )
        return self._store.latest().read(duplicates_table)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each `digest` with its smallest `doc_id`, excluding digests already indexed for another document."""
        version = self._store.latest()
        first_seen = lines.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        # Comparing ids also stops Spark from pushing the join below the aggregation, where common lines would cause skew.
        is_duplicate = F.expr("digest = seen AND doc_id != keeper")
        for level in reversed(self.levels):
            for run in level:
                first_seen = first_seen.join(
                    version.read(run).toDF("seen", "keeper").hint("merge"),
                    is_duplicate,
                    "left_anti",
                )
        return first_seen

    def _file(self, run_table: str, version: Version) -> None:
        """Add a run to the lowest level and compact each level that becomes full."""
        levels = [*self.levels, []]
        for level_index, level in enumerate(levels):
            level.append(run_table)
            if len(level) < self._runs_per_level:
                break
            run_table = f"level_{level_index + 1}_{version.number}"
            compacted = Bucketed(union_all(map(version.read, level)), self._buckets)
            version = version.publish(
                {**dict.fromkeys(level, Revert()), run_table: compacted}
            )
            level.clear()
        version.publish(
            {},
            {
                _LEVELS: levels if levels[-1] else levels[:-1],
                _BUCKETS: self._buckets.count,
            },
        )


def drop_repeated_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH, num_batches: int = 4
) -> DataFrame:
    """Remove lines from each `text` that also occur in a document with a smaller `doc_id`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters, and only if at least `min_key_length`
    characters remain. The first document keeps every occurrence of such a line. `n_lines` is the original line count
    and `n_dropped` the number removed; both overwrite columns of the same name. Other columns are preserved.

    Null or empty text counts as one empty line and is returned as an empty string. Long texts are not truncated. Rows
    with a null id are dropped, rows are deduplicated by id, and empty input gives empty output. Documents are added to
    a `LineIndex` in `num_batches` ascending id ranges; the batch count does not affect the result.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    quantiles = ", ".join(str(i / num_batches) for i in range(num_batches))
    lines = stage_as_table(
        line_digests(docs, min_key_length),
        cuts=f"approx_percentile(doc_id, array({quantiles}), 1000)",
    )
    num_buckets = min(
        max(ceil(lines.rows / LINES_PER_BUCKET), get_shuffle_partitions(docs)),
        MAX_BUCKETS,
    )
    index = LineIndex(
        Store(docs.sparkSession, new_scratch_path(docs.sparkSession)), num_buckets
    )

    duplicates, remaining = [], lines.frame
    for boundary in sorted({*(lines.observed["cuts"] or [])[1:]}):
        duplicates.append(
            index.add(f"below_{boundary}", remaining.where(F.col("doc_id") < boundary))
        )
        remaining = lines.frame.where(F.col("doc_id") >= boundary)
    return _remove_lines(docs, union_all([*duplicates, index.add("last", remaining)]))


def line_digests(docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return `doc_id`, zero-based `place` and a 128-bit `digest` for each normalized line that meets `min_key_length`."""
    return (
        docs.selectExpr("doc_id", r"posexplode(split(text, '\n')) AS (place, line)")
        .selectExpr("doc_id", "place", f"{_STRIPPED_LINE} AS line")
        .where(f"length(left(line, {min_key_length:d})) = {min_key_length:d}")
        .selectExpr(
            "doc_id", "place", f"unhex(left(sha2({_LINE_KEY}, 256), 32)) AS digest"
        )
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the given lines. The hash join holds only line positions in memory; texts are streamed without a sort."""
    drop_positions = (
        duplicates.groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
        .hint("shuffle_hash")
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place])"
    derived_cols = {
        "text": F.expr(
            rf"if(places IS NULL, ifnull(given.text, ''), array_join({retained_lines_sql}, '\n'))"
        ),
        "n_lines": F.expr("bigint(size(lines))"),
        "n_dropped": F.expr("bigint(zeroifnull(array_size(places)))"),
    }
    input_cols = {
        name: F.col("given")[name]
        for name in docs.columns
        if name in derived_cols or name.lower() not in derived_cols
    }
    return (
        docs.select("doc_id", F.struct("*").alias("given"))
        .join(drop_positions, "doc_id", "left")
        .withColumn("lines", F.expr(r"split(ifnull(given.text, ''), '\n')"))
        .select(
            *(
                column.alias(name)
                for name, column in (input_cols | derived_cols).items()
            )
        )
    )
