"""Index all captures in a set of archives by URL and time, using an external merge sort.

Each capture is a line of URL key, timestamp and JSON details, so lexicographic order is index
order. The tasks that read archives write locally sorted runs of these lines. The runs are then
partitioned into evenly sized ranges, and each range is merged with a loser tree. A range boundary
may fall within one URL's captures, so even a hot key with a third of all captures is distributed
across partitions.
"""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    max_by,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.tasks import Batches, map_batches
from riskloom.llm.warc import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    percent_encode_uri,
    read_records,
    sha1_digest,
)
from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import stage

RUN_LINES, BLOCK_LINES = 65_536, 128

_MAX_RANGES, _SAMPLES_PER_RANGE = 20_000, 20
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_DETAILS_SCHEMA = """
    record_id string, page_id long, url string, record_type string, payload_digest string,
    payload_bytes long, original_id string, archive string, offset long, length long
"""


def index_captures(manifest: DataFrame, range_lines: int = 20_000) -> DataFrame:
    """Read every ``archive`` in the manifest and return a row for each response and revisit.

    ``range`` and ``position`` give the sort order by ``url_key``, ``timestamp`` and ``record_id``,
    and ``capture_no`` numbers each URL key's captures from 1. ``archive``, ``offset`` and
    ``length`` locate the record. A revisit inherits ``payload_bytes`` from its original response
    and has that response's ``page_id`` as ``refers_to``; both are null if the response is not in
    any of the archives.
    """
    spark = manifest.sparkSession
    archives = manifest.select("archive").repartition(max(manifest.count(), 1))
    blocks = stage(
        map_batches(archives, _build_sorted_runs, "after string, lines array<string>")
    )
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(blocks, range_lines)
    )
    range_blocks = map_batches(
        blocks,
        lambda batches: _partition_blocks(batches, boundaries.value),
        "range long, after string, lines array<string>",
    )
    # Sorting by "after" delivers a run's next block just as the merge exhausts the previous one.
    sorted_blocks = range_blocks.repartitionByRange(
        len(boundaries.value) + 1, "range"
    ).sortWithinPartitions("range", "after")
    key, timestamp, details = (split("line", " ", 3)[i] for i in range(3))
    captures = stage(
        map_batches(
            sorted_blocks,
            _merge,
            "range long, position long, capture_no long, line string",
        )
        .withColumns({"url_key": key, "timestamp": timestamp})
        .withColumn("details", from_json(details, _DETAILS_SCHEMA))
        .select("range", "position", "url_key", "timestamp", "capture_no", "details.*")
    )
    return _join_revisits_to_originals(_count_across_ranges(captures), captures)


def url_key(url: str) -> str:
    """Return a URL's SURT key: ``http://www.Example.org/a?y&x#z`` gives ``org,example)/a?x&y``."""
    host, path, query = _URL_PATTERN.match(percent_encode_uri(url).lower()).groups()
    hostname, _, port = re.sub(":(80|443)$", "", host).partition(":")
    surt_host = ",".join(reversed(hostname.split("."))) + (port and f":{port}")
    return f"{surt_host}){path or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def loser_tree_merge(runs: list[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, which updates only one leaf-to-root path per line."""
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _format_capture_line(archive: str, record: WarcRecord) -> str:
    get_header = record.headers.get
    is_response = get_header("warc-type") == RESPONSE
    url = get_header("warc-target-uri", "")
    header_digest = get_header("warc-payload-digest", "").rpartition(":")[2]
    details = {
        "record_id": get_header("warc-record-id"),
        "page_id": get_header("page-id") and int(get_header("page-id")),
        "url": url,
        "record_type": get_header("warc-type"),
        "payload_digest": sha1_digest(record.payload) if is_response else header_digest,
        "payload_bytes": len(record.payload) if is_response else None,
        "original_id": get_header("warc-refers-to"),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }
    timestamp = re.sub(r"\D", "", get_header("warc-date", ""))[:14]
    return f"{url_key(url)} {timestamp} {json.dumps(details)}"


def _build_sorted_runs(batches: Batches) -> Batches:
    """Yield sorted runs in blocks. ``after`` is the run's previous line, or empty at its start."""
    lines = (
        _format_capture_line(archive, record)
        for batch in batches
        for archive in batch["archive"].to_pylist()
        for record in read_records(archive)
        if record.headers.get("warc-type") in (RESPONSE, REVISIT)
    )
    for run in batched(lines, RUN_LINES):
        blocks = list(batched(sorted(run), BLOCK_LINES))
        yield pa.record_batch(
            {"after": ["", *(b[-1] for b in blocks[:-1])], "lines": blocks}
        )


def _sample_range_boundaries(blocks: DataFrame, range_lines: int) -> list[str]:
    """Choose the lower bound of every range but the first from a bounded sample of the blocks."""
    num_lines = blocks.agg(F.sum(size("lines"))).first()[0] or 0
    num_ranges = min(math.ceil(num_lines / range_lines), _MAX_RANGES)
    if num_ranges <= 1:
        return []
    first_lines = blocks.select(col("lines")[0].alias("line"))
    sampled_lines = first_lines.orderBy(xxhash64("line")).limit(
        num_ranges * _SAMPLES_PER_RANGE
    )
    sample = sorted(row.line for row in sampled_lines.collect())
    return sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})


def _partition_blocks(batches: Batches, boundaries: list[str]) -> Batches:
    """Split blocks at range boundaries, resetting ``after`` where a run enters a new range."""
    for batch in batches:
        range_blocks = []
        for block in batch.to_pylist():
            prev_line, lines = block["after"], block["lines"]
            while lines:
                range_id = bisect_right(boundaries, lines[0])
                is_last = range_id == len(boundaries)
                stop = (
                    len(lines) if is_last else bisect_left(lines, boundaries[range_id])
                )
                prev_line = (
                    prev_line if bisect_right(boundaries, prev_line) == range_id else ""
                )
                range_blocks.append(
                    {"range": range_id, "after": prev_line, "lines": lines[:stop]}
                )
                lines = lines[stop:]
        yield pa.RecordBatch.from_pylist(range_blocks)


def _merge(batches: Batches) -> Batches:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for range_id, range_blocks in groupby(blocks, itemgetter("range")):
        url_groups = groupby(
            loser_tree_merge(_runs(range_blocks)), lambda line: line.split(" ")[0]
        )
        numbered_lines = chain.from_iterable(
            enumerate(group, 1) for _, group in url_groups
        )
        rows = (
            {
                "range": range_id,
                "position": position,
                "capture_no": capture_no,
                "line": line,
            }
            for position, (capture_no, line) in enumerate(numbered_lines)
        )
        yield from (
            pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, 4096)
        )


def _runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Return an iterator per run in a range. Each buffers one block from the shared stream."""
    first_blocks, next_block = [], next(blocks, None)
    while next_block and not next_block["after"]:
        first_blocks.append(next_block["lines"])
        next_block = next(blocks, None)

    def iter_run(lines: list[str]) -> Iterator[str]:
        nonlocal next_block
        yield from lines
        while next_block and next_block["after"] == lines[-1]:
            lines, next_block = next_block["lines"], next(blocks, None)
            yield from lines

    return [iter_run(lines) for lines in first_blocks]


def _count_across_ranges(captures: DataFrame) -> DataFrame:
    """Offset ``capture_no`` so that numbering continues when a URL key spans multiple ranges."""
    last_capture = max_by(struct("url_key", "capture_no"), "position").alias("last")
    running_count = F.sum("last.capture_no").over(
        Window.partitionBy("last.url_key").orderBy("range")
    )
    range_offsets = stage(
        captures.groupBy("range")
        .agg(last_capture)
        .select(col("range") + 1, "last.url_key", running_count)
        .toDF("range", "carried_key", "carried")
    )
    offset = when(col("url_key") == col("carried_key"), col("carried")).otherwise(0)
    return (
        lookup_join(captures, range_offsets, "range")
        .withColumn("capture_no", col("capture_no") + offset)
        .drop("carried_key", "carried")
    )


def _join_revisits_to_originals(
    captures: DataFrame, staged_captures: DataFrame
) -> DataFrame:
    responses = (
        staged_captures.filter(col("record_type") == RESPONSE)
        .groupBy(col("record_id").alias("original_id"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    originals = responses.join(
        staged_captures.select("original_id").distinct(), "original_id", "left_semi"
    )
    return (
        lookup_join(captures, stage(originals), "original_id", traffic=staged_captures)
        .withColumn("payload_bytes", coalesce("payload_bytes", "original_bytes"))
        .select(*staged_captures.columns, "refers_to")
    )
