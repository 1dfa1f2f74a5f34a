"""Import and export sent logs for file-based senders. Each log is a JSON object mapping campaign ids to renter id arrays."""

import json
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rekindle.functions.strict_json import parse_campaign_lists
from rekindle.functions.time import EPOCH, timestamp_literal
from rekindle.operators.ordering import PARTITION_ID, sort_into_partitions
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog
from rekindle.sources.folders import Folder, folder_name, materialize
from rekindle.sources.inputs import create_local_dataframe
from rekindle.sources.schemas import STRING, TIMESTAMP, columns
from rekindle.sources.tables import AppendTable
from rekindle.sources.task_files import TaskFolder

QUARANTINE_SCHEMA = columns(
    file_path=STRING, modified_at=TIMESTAMP, quarantine_path=STRING, body=STRING
)
QUARANTINE_SUFFIX = ".corrupt"

_DOCUMENTS_FOLDER = "documents"

# An exported document is indented by two spaces per level and has one renter id per line.
_KEY_INDENT, _ID_INDENT = "  ", "    "


class CorruptSentLogError(RuntimeError):
    """Raised when sent logs cannot be parsed, since the renters they list could be messaged again."""


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.json`` files under ``path`` as rows of ``file_path``, ``modified_at`` and ``body``."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    modified_at = timestamp_literal(EPOCH) + F.unix_micros("modificationTime") * F.lit(
        timedelta(microseconds=1)
    )
    return files.select(
        F.col("path").alias("file_path"),
        modified_at.alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def import_pairs(files: DataFrame) -> DataFrame:
    """Return the distinct (campaign, renter) pairs in valid files, with the number of files containing each pair."""
    return (
        _repartition_files(files)
        .select(F.inline(parse_campaign_lists("body")))
        .select("campaign_id", F.explode("renter_ids").alias("renter_id"))
        .groupBy(*SENT_LOG_KEY)
        .agg(F.count("*").alias("file_count"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add a ``verdict`` ('empty', 'valid' or 'corrupt') to each file, with campaign and entry counts for valid files."""
    campaign_lists = F.col("lists")
    verdict = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "empty")
        .when(campaign_lists.isNull(), "corrupt")
        .otherwise("valid")
    )
    entry_count = F.aggregate(
        campaign_lists,
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.size(x["renter_ids"]),
    )
    quarantine_path = F.when(
        verdict == "corrupt", F.concat("file_path", F.lit(QUARANTINE_SUFFIX))
    )
    parsed = _repartition_files(files).withColumn("lists", parse_campaign_lists("body"))
    return parsed.select(
        *files.columns,
        verdict.alias("verdict"),
        quarantine_path.alias("quarantine_path"),
        F.zeroifnull(F.array_size(campaign_lists)).cast("long").alias("campaigns"),
        F.zeroifnull(entry_count).alias("entries"),
    )


def quarantine_table(folder: Folder) -> AppendTable:
    """Return the table of raw corrupt file contents, with one row per file version. Source files are not moved."""
    return AppendTable(folder, QUARANTINE_SCHEMA, ["file_path", "modified_at"])


def quarantine_corrupt(files: DataFrame, quarantine: AppendTable) -> DataFrame:
    """Quarantine corrupt files and return the validation result for every file. Each file is parsed only once."""
    is_corrupt = F.col("verdict") == "corrupt"
    validated = materialize(
        validate_files(files).withColumn("body", F.when(is_corrupt, F.col("body")))
    )
    quarantine.insert_new(validated.filter(is_corrupt))
    return validated.drop("modified_at", "body")


def merge_files(
    files: DataFrame,
    sent_log: SentLog,
    quarantine: AppendTable,
    allow_corrupt: bool = False,
) -> None:
    """Merge valid files into ``sent_log`` and quarantine corrupt ones.

    Raises ``CorruptSentLogError`` after the merge if any file is corrupt, unless ``allow_corrupt`` is set.
    """
    sent_log.extend(import_pairs(files))
    corrupt_count = (
        quarantine_corrupt(files, quarantine)
        .filter(F.col("verdict") == "corrupt")
        .count()
    )
    if corrupt_count and not allow_corrupt:
        raise CorruptSentLogError(
            f"{corrupt_count} sent-log files are corrupt; see {quarantine.folder.path}"
        )


def document_name(campaign_id: str) -> str:
    """Return the file name of a campaign's exported document."""
    return f"{folder_name(campaign_id)}.json"


def export_documents(pairs: DataFrame, folder: Folder) -> Folder:
    """Overwrite the previous export with one JSON document per campaign and return the output folder.

    Each task writes its own sorted partition. A campaign that spans multiple partitions is written in
    parallel as part files, which are then concatenated without being parsed again.
    """
    sorted_pairs = sort_into_partitions(
        pairs.select(*SENT_LOG_KEY).dropna().distinct(), SENT_LOG_KEY
    )
    # Collects only one row per shuffle partition.
    bounds = sorted(
        sorted_pairs.groupBy(PARTITION_ID)
        .agg(F.min("campaign_id"), F.max("campaign_id"))
        .collect()
    )
    split_campaigns = {}
    for (prev_partition_id, _, prev_max_campaign), (
        partition_id,
        min_campaign,
        _,
    ) in pairwise(bounds):
        if prev_max_campaign == min_campaign:
            split_campaigns.setdefault(min_campaign, [prev_partition_id]).append(
                partition_id
            )
    lines = sorted_pairs.select(
        "campaign_id",
        PARTITION_ID,
        F.concat(F.lit(_ID_INDENT), _encode_json_string("renter_id")).alias("line"),
    )
    with folder.replacing(_DOCUMENTS_FOLDER) as documents, folder.staging() as parts:
        write = partial(
            _write_partitions,
            TaskFolder(documents.create().uri),
            TaskFolder(parts.uri),
            split_campaigns,
        )
        lines.mapInArrow(write, "files long").write.format("noop").mode("append").save()
        _concatenate_parts(split_campaigns, parts, documents)
    return folder / _DOCUMENTS_FOLDER


def read_export(folder: Folder) -> DataFrame:
    """Read the current export as rows of campaign, renter and ``id_position`` (the 1-based array index).

    Documents are read line by line so that the blocks of a large file can be split across tasks.
    """
    line = F.col("value")
    is_key = line.startswith(f'{_KEY_INDENT}"')
    is_id = line.startswith(f'{_ID_INDENT}"')
    lines = folder.spark.read.text((folder / _DOCUMENTS_FOLDER).path).select(
        line,
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    file_window = Window.partitionBy("file")
    block_offsets = (
        lines.groupBy("file", "block")
        .agg(
            F.count_if(is_id).alias("ids"),
            F.max(F.when(is_key, line)).alias("key_line"),
        )
        .select(
            "file",
            "block",
            _decode_json_string(F.max("key_line").over(file_window)).alias(
                "campaign_id"
            ),
            (F.sum("ids").over(file_window.orderBy("block")) - F.col("ids")).alias(
                "earlier_ids"
            ),
        )
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("file", "block").orderBy("line_order")
    )
    return (
        lines.filter(is_id)
        .select("file", "block", _decode_json_string(line).alias("renter_id"))
        .withColumn("line_order", F.monotonically_increasing_id())
        .join(block_offsets, ["file", "block"])
        .select(
            *SENT_LOG_KEY,
            (F.col("earlier_ids") + position_in_block).alias("id_position"),
        )
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Rebalance files across tasks. Each row is a whole file, so one Parquet row group can be too much for one task to parse."""
    return files.hint("rebalance", "file_path")


def _part_name(campaign_id: str, partition_id: int) -> str:
    return f"{folder_name(campaign_id)}.{partition_id}"


def _write_partitions(
    documents: TaskFolder,
    parts: TaskFolder,
    split_campaigns: dict[str, list[int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (campaign_id, partition_id), group in groupby(
        chain.from_iterable(map(_iter_fragments, batches)), itemgetter(0, 1)
    ):
        partition_ids = split_campaigns.get(campaign_id, [partition_id])
        text = _render_json(
            campaign_id,
            map(itemgetter(2), group),
            opens=partition_id == partition_ids[0],
            closes=partition_id == partition_ids[-1],
        )
        if campaign_id in split_campaigns:
            parts.write_text(_part_name(campaign_id, partition_id), text)
        else:
            documents.write_text(document_name(campaign_id), text)
        yield pa.record_batch({"files": [1]})


def _iter_fragments(batch: pa.RecordBatch) -> Iterator[tuple[str, int, str]]:
    """Return (campaign id, partition id, concatenated lines) for each run of consecutive rows with the same campaign."""
    offsets = [0, *pc.run_end_encode(batch["campaign_id"]).run_ends.to_pylist()]
    first_rows = batch.take(offsets[:-1])
    lines = pa.ListArray.from_arrays(offsets, batch["line"])
    return zip(
        first_rows["campaign_id"].to_pylist(),
        first_rows[PARTITION_ID].to_pylist(),
        pc.binary_join(lines, ",\n").to_pylist(),
    )


def _render_json(
    campaign_id: str, fragments: Iterable[str], opens: bool, closes: bool
) -> Iterator[str]:
    for index, lines in enumerate(fragments):
        yield (
            f"{{\n{_KEY_INDENT}{json.dumps(campaign_id)}: [\n"
            if opens and not index
            else ",\n"
        )
        yield lines
    if closes:
        yield f"\n{_KEY_INDENT}]\n}}\n"


def _concatenate_parts(
    split_campaigns: dict[str, list[int]], parts: Folder, documents: Folder
) -> None:
    """Concatenate part files, falling back to one copy task per document if the file system does not support concat."""
    copy_jobs = []
    for campaign_id, partition_ids in split_campaigns.items():
        file_name = document_name(campaign_id)
        part_names = [
            _part_name(campaign_id, partition_id) for partition_id in partition_ids
        ]
        if parts.join_in_place(part_names):
            (parts / part_names[0]).move_to(documents / file_name)
        else:
            copy_jobs.append({"document": file_name, "names": part_names})
    source = TaskFolder(parts.uri)
    target = TaskFolder(documents.uri)

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for job in chain.from_iterable(batch.to_pylist() for batch in batches):
            target.write_bytes(
                job["document"],
                chain.from_iterable(map(source.read_bytes, job["names"])),
            )
            yield pa.record_batch({"files": [1]})

    if copy_jobs:
        jobs_df = create_local_dataframe(
            parts.spark, copy_jobs, columns(document=STRING, names=ArrayType(STRING))
        )
        jobs_df.mapInArrow(copy_parts, "files long").write.format("noop").mode(
            "append"
        ).save()


def _encode_json_string(column_name: str) -> Column:
    """Encode a column as a JSON string literal. Uses a one-element array because ``to_json`` does not accept scalars."""
    return F.btrim(F.to_json(F.array(column_name)), F.lit("[]"))


def _decode_json_string(line: Column) -> Column:
    """Decode the JSON string on a line of an exported document. Only strings with escapes need the JSON parser."""
    literal = F.btrim(line, F.lit(" ,:["))
    decoded = F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>")[0]
    return F.when(line.contains("\\"), decoded).otherwise(
        F.substring_index(F.substring_index(line, '"', 2), '"', -1)
    )
