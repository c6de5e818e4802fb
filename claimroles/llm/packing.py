"""Pack documents into training windows that each follow a target source mixture.

Each source is a token queue: its documents concatenated in a seeded random order. Deficit
round-robin merges the queues into one stream, and the windows are consecutive slices of it. Spark
computes each document's position in its queue with a distributed prefix sum. Given that position,
the source's ``SourcePaths`` and the small ``Schedule``, any task can split the document and assign
the pieces to windows.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    repeat,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from claimroles.errors import SettingError
from claimroles.llm.bpe import require_supported, build_doc_id_schema
from claimroles.llm.codec import TOKEN_ID_DTYPE, get_max_token_id, load_codec
from claimroles.llm.columns import sanitize_text
from claimroles.llm.round_robin import Schedule, SourcePaths
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.workers import (
    to_binary_array,
    sizes_to_offsets,
    prepare_workers,
    to_byte_buffer,
    slices,
)
from claimroles.operators.joins import salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import keep

_PIECE_SCHEMA = (
    "source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)
_DOCS_PER_BUCKET = 256
_BITS_PER_LEVEL = 12
_TREE_LEVELS = 62
_MAX_BATCH_CELLS = 1 << 18


def pack(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = 4096,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split it into pieces that fill the windows.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the
    document's ``doc_tokens``, the window's ``sequence_id``, the ``offset`` in that window, and
    ``token_ids``. Every token is in exactly one piece, and only the last window can be short.

    ``shares`` maps sources to their fraction of each window. Unlisted sources split the remainder
    in proportion to their size, so by default every window matches the corpus distribution. Once a
    source is exhausted, the others take over its share. Every source, including null, has its own
    queue and deficit. The number of sources is unlimited, but each one listed in ``shares``
    increases the cost per piece.

    A null or empty text yields only ``end_id``; a long text spans multiple windows. Duplicate rows
    are each packed, a null ``doc_id`` passes through, other columns are ignored, and empty input
    yields no pieces. The result depends on ``seed`` but not on input order or partitioning.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=0) < 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise SettingError(
            "the window must be positive, and shares fractions of one whole"
        )
    require_supported(tokenizer)
    prepare_workers(docs.sparkSession)

    # Use 16-bit token IDs where they fit, to halve storage and shuffle size.
    stored_id = (
        np.dtype("<u2")
        if max(get_max_token_id(tokenizer), end_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    texts = docs.select(
        "doc_id", col("source").cast("string"), sanitize_text().alias("text")
    )
    encoded = texts.mapInArrow(
        partial(
            _encode_batches, tokenizer=tokenizer, end_id=end_id, stored_id=stored_id
        ),
        build_doc_id_schema(texts, "source string, size bigint, ids binary"),
    )
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source", "ids"), 1)
    leaf_id = shiftrightunsigned(xxhash64("source"), 64 - _TREE_LEVELS) + (
        1 << _TREE_LEVELS
    )
    encoded = keep(encoded.withColumns({"draw": sort_key, "queue": leaf_id}))

    # Lane 0 of the schedule pools all sources that are not listed in shares.
    source_names = lit(sorted(shares)).cast("array<string>")
    lane = coalesce(array_position(source_names, col("source")), lit(0)).alias("lane")
    queues = keep(encoded.groupBy("queue", lane).agg(F.sum("size").alias("size")))
    lane_sizes = dict(queues.groupBy("lane").sum("size").collect())
    lane_shares = [round(1 - sum(shares.values()), 8), *map(shares.get, sorted(shares))]
    schedule = Schedule.plan(
        [lane_sizes.get(n, 0) for n in range(len(lane_shares))], lane_shares, window
    )

    bucket_bits = math.ceil(math.log2(max(row_count(encoded) / _DOCS_PER_BUCKET, 2)))
    paths = keep(_build_tree_paths(queues.where(col("lane") == 0)))
    positioned = _add_positions(encoded, bucket_bits, paths).select("*", lane)
    return positioned.mapInArrow(
        partial(
            _split_into_pieces, schedule=schedule, window=window, stored_id=stored_id
        ),
        build_doc_id_schema(positioned, _PIECE_SCHEMA),
    )


def assemble_windows(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``n_tokens`` and ``pieces``.

    A short window is padded to full length, unless its length is already a power of two. Expects
    the output of ``pack``; other columns are ignored, and empty input yields no windows.
    """
    metadata_cols = ("offset", "length", "doc_id", "start")
    sorted_pieces = sort_array(collect_list(struct(*metadata_cols, "token_ids")))
    windows = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") > 1, window - col("n_tokens")).otherwise(0)
    padding = repeat(
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length.cast("int")
    )
    content = array_join(
        transform("pieces", lambda piece: F.hex(piece["token_ids"])), ""
    )
    return windows.select(
        "sequence_id",
        unhex(concat(content, padding)).alias("token_ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _build_tree_paths(queues: DataFrame) -> DataFrame:
    """Return each queue's ``forks``: its branch nodes, root first, in a trie of queue ID bits."""
    ancestors = queues.select(
        "*", explode(sequence(lit(1), lit(_TREE_LEVELS))).alias("height")
    )
    ancestors = ancestors.withColumns(
        {"fork": expr("queue >> height"), "second": expr("queue >> (height - 1) & 1")}
    )
    total = col("total")
    right_size = col("of_second")
    node_sizes = ancestors.groupBy("fork").agg(
        F.sum("size").alias("total"),
        F.sum(col("size") * col("second")).alias("of_second"),
    )
    branches = salted_lookup(
        ancestors, node_sizes.where((right_size > 0) & (right_size < total)), "fork"
    )
    subtree_size = (
        when(col("second") == 1, right_size).otherwise(total - right_size).alias("own")
    )
    path = sort_array(collect_list(struct("fork", subtree_size, "total", "second")))
    return branches.groupBy("queue").agg(path.alias("forks"))


def _add_positions(
    df: DataFrame, bucket_bits: int, queue_lookup: DataFrame | None = None
) -> DataFrame:
    """Add ``position``: the exclusive prefix sum of ``size`` per ``queue``, ordered by ``draw``.

    The leading ``bucket_bits`` of ``draw`` split a queue into buckets. Bucket offsets are computed
    recursively with fewer bits, so no task sums a whole queue, however skewed the corpus is.
    ``queue_lookup`` is joined to the bucket offsets, which avoids a second shuffle of ``df``.
    """
    bucket_keys = ["queue", f"bucket_{bucket_bits}"]
    df = df.withColumn(bucket_keys[1], shiftright("draw", 63 - bucket_bits))
    if bucket_bits:
        buckets = df.groupBy(*bucket_keys).agg(
            F.sum("size").alias("size"), F.min("draw").alias("draw")
        )
        offsets = _add_positions(buckets, max(bucket_bits - _BITS_PER_LEVEL, 0)).select(
            *bucket_keys, "position"
        )
        if queue_lookup is not None:
            offsets = salted_lookup(offsets, queue_lookup, "queue", "left", sampled=df)
        df = df.join(offsets, bucket_keys)
    else:
        df = df.withColumn("position", lit(0))
    window_spec = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_bucket = F.sum("size").over(window_spec) - col("size")
    return df.withColumn("position", col("position") + offset_in_bucket)


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    stored_id: np.dtype,
) -> Iterator[pa.RecordBatch]:
    codec = load_codec(tokenizer)
    for docs in (batch[rows] for batch in batches for rows in slices(batch["text"])):
        ids, offsets = codec.encode(docs["text"])
        ids = np.insert(ids.astype(stored_id), offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "source": docs["source"],
                "size": sizes,
                "ids": to_binary_array(ids, sizes_to_offsets(sizes)),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    schedule: Schedule,
    window: int,
    stored_id: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for docs in (batch[rows] for batch in batches for rows in slices(batch["ids"])):
        sizes = docs["size"].to_numpy()
        pieces = np.hstack(list(_compute_piece_spans(docs, schedule, window)))
        rows, starts, lengths, stream_offsets = pieces[:, np.lexsort(pieces[1::-1])]
        ids = to_byte_buffer(docs["ids"])[0].view(stored_id).astype(TOKEN_ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows),
                "source": docs["source"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[rows],
                "sequence_id": stream_offsets // window,
                "offset": stream_offsets % window,
                "token_ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            }
        )


def _compute_piece_spans(
    docs: pa.RecordBatch, schedule: Schedule, window: int
) -> Iterator[np.ndarray]:
    """Yield the row index, start, length and stream offset of each piece.

    A piece ends at a document, round-robin turn or window boundary. Each pending range is bisected
    by the piece at its midpoint, so even a document with many pieces needs only a few passes.
    """
    lanes, positions, sizes = (
        docs[name].to_numpy() for name in ("lane", "position", "size")
    )
    forks = _pad_forks(docs["forks"])
    batch_size = max(_MAX_BATCH_CELLS // (len(schedule.sizes) + forks.shape[1]), 1)
    pending = np.stack([np.arange(len(docs)), positions, positions + sizes])
    while pending.size:
        (rows, starts, ends), pending = (
            pending[:, -batch_size:],
            pending[:, :-batch_size],
        )
        paths = SourcePaths(*forks[:, :, rows])
        midpoints = (starts + ends) // 2
        turns = paths.parts_of(schedule.turns(lanes[rows], paths.in_pool(midpoints)))
        window_starts = midpoints - (turns.place + midpoints - turns.first) % window
        piece_starts = np.max([starts, turns.first, window_starts], axis=0)
        piece_ends = np.min([ends, turns.end, window_starts + window], axis=0)
        stream_offsets = turns.place + piece_starts - turns.first
        yield np.stack(
            [
                rows,
                piece_starts - positions[rows],
                piece_ends - piece_starts,
                stream_offsets,
            ]
        )
        remainders = np.hstack([[rows, starts, piece_starts], [rows, piece_ends, ends]])
        pending = np.hstack([pending, remainders[:, remainders[1] < remainders[2]]])


def _pad_forks(forks: pa.Array) -> np.ndarray:
    """Return the ``SourcePaths`` fields of all rows, padded to the same path length."""
    lengths = forks.value_lengths().fill_null(0).to_numpy()
    padded = np.ones(
        (len(SourcePaths._fields), len(forks), lengths.max(initial=0)), np.int64
    )
    for field, name in zip(padded, SourcePaths._fields):
        field[np.arange(padded.shape[2]) < lengths[:, None]] = forks.flatten().field(
            name
        )
    return padded.transpose(0, 2, 1)
