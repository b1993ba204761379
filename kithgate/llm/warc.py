"""Read and write pages as WARC files, with one gzip member per record and a capture index for range reads."""

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kithgate.llm.batches import slices_by_size
from kithgate.llm.capture_index import (
    CAPTURE,
    CAPTURE_COLUMNS,
    LINES_PER_BLOCK,
    CaptureIndex,
)
from kithgate.llm.frames import deduplicate_by_key, get_shuffle_partitions
from kithgate.llm.task_files import GzipMemberReader, GzipMemberWriter
from kithgate.llm.warc_records import (
    format_record,
    parse_record,
    payload_digest,
    format_target_uri,
)
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table
from kithgate.sources.files import Folder

# Roll over to a new WARC file when either limit is reached.
MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 250_000

# Range reads are partitioned into file chunks of this size and returned in batches of the same size.
BYTES_PER_CHUNK = 1 << 20

RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "original_url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
RECORD_SPARK_SCHEMA = from_arrow_schema(RECORD_ARROW_SCHEMA)


class WebArchive:
    """A folder accessible to all executors, with WARC files in `warc` and their capture index in `index`.

    Only indexed files belong to the archive; failed tasks may leave orphan files behind.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = f"{Folder(spark, folder).uri}/warc"
        self.index = CaptureIndex(spark, f"{Folder(spark, folder).uri}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        least_revisit_bytes: int = 0,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write a new archive with one record per `page_id`, using the full UTF-8 encoded `html` as the payload.

        Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the highest ID is written
        as the response and the others as revisits of it. A null `html` becomes an empty payload, and a null or empty
        `url` is stored as 'about:blank'. Rows are deduplicated by ID, rows with a null ID are dropped, and other
        columns are ignored. Empty input produces an empty archive.
        """
        folder = self._files
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        columns = (
            "bigint(page_id) AS page_id",
            "make_valid_utf8(url) AS url",
            "binary(ifnull(html, '')) AS payload",
        )
        captures = deduplicate_by_key(pages.selectExpr(*columns), "page_id")
        records = captures.join(
            _find_revisits(captures, least_revisit_bytes), "page_id", "left"
        )
        entries = records.mapInArrow(
            lambda batches: _write_records(batches, folder, date), CAPTURE_COLUMNS
        )
        self.index.build(stage_as_table(entries).frame, lines_per_block)

    def index_files(self, lines_per_block: int = LINES_PER_BLOCK) -> None:
        """Build the index for `*.warc.gz` files written to `warc` by another tool, with one task per file."""
        folder = self._files
        names = [
            name
            for name in Folder(self._spark, folder).names()
            if name.endswith(".warc.gz")
        ]
        files = self._spark.createDataFrame(
            pa.table({"file": pa.array(names, pa.string())})
        )
        entries = files.repartition(max(len(names), 1)).mapInArrow(
            lambda batches: _scan(batches, folder), CAPTURE_COLUMNS
        )
        self.index.build(stage_as_table(entries).frame, lines_per_block)

    def fetch(self, captures: DataFrame, with_payload: bool = True) -> DataFrame:
        """Read the records for the given index entries as stored, without resolving revisits.

        Returns `page_id`, `url`, `record_id`, `record_type`, `payload_digest`, `payload_bytes` and `payload`. For a
        revisit, the payload is empty, and `original_id` and `original_url` identify the record that holds it. A
        corrupt record fails the job.
        """
        folder = self._files
        partitioned = captures.repartition(
            get_shuffle_partitions(captures),
            "file",
            F.expr(f"offset DIV {BYTES_PER_CHUNK}"),
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            lambda batches: _read_records(batches, folder, with_payload),
            RECORD_SPARK_SCHEMA,
        )

    def read(self, urls: DataFrame, with_payload: bool = True) -> DataFrame:
        """Read all captures of each `url`, as in `fetch`, but resolve revisits to their full payloads.

        `refers_to` is the `page_id` of a revisit's original response. If that response is not in the archive, it is
        null, as are the revisit's `payload` and `payload_bytes`. Unknown URLs return no rows.
        """
        records = stage_as_table(
            self.fetch(self.index.lookup(urls), with_payload),
            revisits="count_if(record_type = 'revisit')",
        )
        header_columns = [
            "page_id",
            "url",
            "record_id",
            "record_type",
            "payload_digest",
        ]
        non_revisits = records.frame.where("record_type != 'revisit'")
        responses = non_revisits.select(
            *header_columns,
            "payload_bytes",
            "payload",
            F.lit(None).cast("long").alias("refers_to"),
        )
        if not records.observed["revisits"]:
            return responses
        revisits = records.frame.where("record_type = 'revisit'")
        originals = self.fetch(
            self.index.lookup(revisits.selectExpr("original_url AS url")), with_payload
        ).selectExpr(
            "record_id AS original_id",
            "payload_bytes",
            "payload",
            "page_id AS refers_to",
        )
        resolved = skew_join(
            revisits.select(*header_columns, "original_id"),
            originals,
            ["original_id"],
            "left",
        )
        return responses.unionByName(resolved.drop("original_id"))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each `page_id` with a duplicate payload to its `original`. Shuffles digests rather than payloads."""
    candidates = captures.where(F.length("payload") >= min_bytes)
    digests = stage_as_table(
        candidates.selectExpr("page_id", "url", "unhex(sha2(payload, 256)) AS digest")
    ).frame
    groups = digests.groupBy("digest").agg(
        F.expr("max(struct(page_id, url)) AS original"), F.expr("count(1) AS pages")
    )
    duplicates = skew_join(digests, groups.where("pages > 1"), ["digest"]).where(
        "page_id != original.page_id"
    )
    return stage_as_table(duplicates.select("page_id", "original")).frame


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    def publish_file() -> pa.RecordBatch:
        name = writer.publish(".warc.gz")
        return pa.RecordBatch.from_pylist(
            [{"file": name, **entry} for entry in entries], CAPTURE
        )

    writer, entries = None, []
    for page in (row for batch in batches for row in batch.to_pylist()):
        writer = writer or GzipMemberWriter(folder)
        offset, length = writer.append(format_record(date=date, **page))
        entries.append(
            {"url": format_target_uri(page["url"]), "offset": offset, "length": length}
        )
        if writer.size >= MAX_FILE_BYTES or len(entries) >= MAX_FILE_RECORDS:
            yield publish_file()
            writer, entries = None, []
    if entries:
        yield publish_file()


def _scan(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    with closing(GzipMemberReader(folder)) as reader:
        entries = (
            {
                "url": fields.get("warc-target-uri", "").strip("<>"),
                "file": name,
                "offset": offset,
                "length": length,
            }
            for batch in batches
            for name in batch["file"].to_pylist()
            for offset, length, content in reader.scan(name)
            if (fields := parse_record(content).fields).get("warc-type")
            in ("response", "resource", "revisit")
        )
        for entry_batch in batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(list(entry_batch), CAPTURE)


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool
) -> Iterator[pa.RecordBatch]:
    def read_record(entry: dict) -> dict:
        record = parse_record(
            reader.read(entry["file"], entry["offset"], entry["length"])
        )
        header_digest = record.fields.get("warc-payload-digest", "").rpartition(":")[2]
        is_revisit = record.fields["warc-type"] == "revisit"
        return {
            "page_id": record.page_id,
            "url": entry["url"],
            "record_id": record.fields.get("warc-record-id"),
            "record_type": record.fields["warc-type"],
            "original_id": record.fields.get("warc-refers-to"),
            "original_url": (
                record.fields.get("warc-refers-to-target-uri", entry["url"])
                if is_revisit
                else None
            ),
            "payload_digest": (
                header_digest if is_revisit else payload_digest(record.payload)
            ),
            "payload_bytes": len(record.payload),
            "payload": record.payload if with_payload else None,
        }

    with closing(GzipMemberReader(folder)) as reader:
        for batch in batches:
            for chunk in slices_by_size(batch["length"], BYTES_PER_CHUNK):
                yield pa.RecordBatch.from_pylist(
                    [read_record(entry) for entry in batch[chunk].to_pylist()],
                    RECORD_ARROW_SCHEMA,
                )
