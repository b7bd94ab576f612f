"""Write pages to a WARC archive and read records back by full scan or key lookup.

An archive is a directory. `bundles/` contains `.warc.zst` files, each made up of independently compressed frames of
records followed by a seek table. `index/` is a Parquet table that maps each record id to its bundle, frame and offset
within the frame, so fetching a record reads only one frame.

Tasks write the bundles and return index rows, which Spark commits. Readers locate bundles through the index, so they
never see orphan bundles from failed or duplicate task attempts. The directory can be on any file system accessible to
both Spark and PyArrow.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.support.arrays import slice_by_weight
from wickline.llm.support.bloom import bloom_anti_join
from wickline.llm.support.tasks import SLICE_BYTES, map_batches, to_utf8_bytes
from wickline.llm.warc.records import RECORD_SCHEMA, format_record, parse_record
from wickline.llm.warc.seekable import FrameReader, FrameWriter
from wickline.operators.skew import with_group_aggregates
from wickline.session import get_parallelism
from wickline.storage.files import Files
from wickline.storage.scratch import materialize, scratch_scope
from wickline.storage.task_files import resolve_file_system

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"

_BATCH_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 256 << 20,
    level: int = 3,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new archive, with the UTF-8 encoded HTML as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest (id, URL) is written as a
    response record and the others as revisit records that refer to it. Null HTML becomes an empty payload. Null ids and
    URLs round-trip as null and sort first. Spaces and control characters in URLs are percent-encoded. Duplicate rows
    are each written under the same record id. A record larger than `frame_bytes` gets its own frame, and the writer
    rolls over to a new bundle once it reaches `bundle_bytes`. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        to_utf8_bytes(html_column).alias("payload"),
    ).withColumns({"payload_bytes": length("payload"), "sha1": unhex(sha1("payload"))})
    with scratch_scope():
        revisits = _find_revisits(
            pages.where(col("payload_bytes") >= min_revisit_bytes).drop("payload")
        )
        join_keys = ["page_id", "url", "sha1"]
        responses = bloom_anti_join(
            pages, [col(name) for name in join_keys], revisits.select(*join_keys)
        )
        write_partition = partial(
            _write_bundles,
            _qualify_bundle_path(spark, folder),
            _ddl_to_arrow_schema(INDEX_SCHEMA),
            date,
            frame_bytes,
            bundle_bytes,
            level,
        )
        index = map_batches(
            responses.unionByName(revisits, allowMissingColumns=True),
            write_partition,
            INDEX_SCHEMA,
        )
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's bundle, frame, and offset and length within the frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, one frame at a time. Revisit payloads are null; response payloads are verified by digest."""
    bundles = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(get_parallelism(spark), "bundle")
    )
    scan_partition = partial(
        _scan_bundles,
        _qualify_bundle_path(spark, folder),
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return map_batches(bundles, scan_partition, RECORD_SCHEMA)


def fetch_records(
    lookup_keys: DataFrame, folder: str, key: str = "record_id"
) -> DataFrame:
    """Fetch records whose `key` (record_id or page_id) is in `lookup_keys`. Only their frames are read, once each."""
    spark = lookup_keys.sparkSession
    locations = read_index(spark, folder).join(
        lookup_keys.select(key).distinct(), key, "left_semi"
    )
    frames = locations.repartition(get_parallelism(spark), "bundle", "frame").groupBy(
        "bundle", "frame"
    )
    frames = frames.agg(collect_list("offset").alias("offsets")).sortWithinPartitions(
        "bundle", "frame"
    )
    fetch_partition = partial(
        _fetch_from_frames,
        _qualify_bundle_path(spark, folder),
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return map_batches(frames, fetch_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads, adding the full payload size and, for revisits, the original page id as `refers_to`."""
    with_sizes = records.withColumns(
        {
            "stored_bytes": length("payload").cast("long"),
            "response": coalesce("refers_to_record", "record_id"),
        }
    )
    is_response = col("record_type") == "response"
    resolved = with_group_aggregates(
        materialize(with_sizes.drop("payload"), "warc-headers"),
        "response",
        spread_by="record_id",
        payload_bytes=F.max("stored_bytes"),
        refers_to=F.max(when(is_response, col("page_id"))),
    )
    return resolved.withColumn("refers_to", when(~is_response, col("refers_to"))).drop(
        "response", "stored_bytes"
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    page_key = struct("page_id", "url")
    with_original = with_group_aggregates(
        materialize(digests, "payload-digests"),
        "sha1",
        "page_id",
        original=F.min(page_key),
    )
    return materialize(with_original.where(page_key != col("original")), "revisits")


def _write_bundles(
    folder: str,
    schema: pa.Schema,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to bundles, rolling over at `bundle_bytes`, and return their index rows."""
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    pages = (
        page
        for batch in batches
        for row_slice in slice_by_weight(batch["payload_bytes"].to_numpy(), SLICE_BYTES)
        for page in batch[row_slice].to_pylist()
    )

    def write_and_index_pages() -> Iterator[dict]:
        for first_page in pages:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{path}/{bundle}", compression=None) as sink:
                writer = FrameWriter(sink, frame_bytes, level)
                for page in chain([first_page], pages):
                    record_id, record = format_record(page, date)
                    yield dict(
                        zip(
                            schema.names,
                            (
                                record_id,
                                page["page_id"],
                                bundle,
                                *writer.add(record),
                                len(record),
                            ),
                        )
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    return _to_record_batches(write_and_index_pages(), schema)


def _scan_bundles(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)

    def iter_records(bundle: str) -> Iterator[dict]:
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = FrameReader(source)
            for content in map(reader.frame, range(reader.frame_count)):
                offset = 0
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    yield record

    bundles = chain.from_iterable(batch["bundle"].to_pylist() for batch in batches)
    return _to_record_batches(chain.from_iterable(map(iter_records, bundles)), schema)


def _fetch_from_frames(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)

    def iter_records() -> Iterator[dict]:
        requested_frames = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, frames in groupby(requested_frames, itemgetter("bundle")):
            with fs.open_input_file(f"{path}/{bundle}") as source:
                reader = FrameReader(source)
                for frame in frames:
                    content = reader.frame(frame["frame"])
                    yield from (
                        parse_record(content, offset)[0] for offset in frame["offsets"]
                    )

    return _to_record_batches(iter_records(), schema)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes, estimating each row's size as its payload plus 1 KiB."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _qualify_bundle_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the bundles directory.

    Without a scheme, a path resolves to the cluster's file system in Spark but to the local disk in PyArrow.
    """
    return Files(spark).qualified(f"{folder}/bundles")


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
