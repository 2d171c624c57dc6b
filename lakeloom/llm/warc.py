"""Read and write WARC records (ISO 28500) with Spark's text source, on any storage that Spark supports.

The version line that starts each record is used as the line separator. Files are therefore streamed and split
like any text file, no task holds more than a few records, and a corrupt length does not affect later records.
A payload that itself contains version lines is read as multiple fragments. These are reassembled if the length
declared in the first fragment's header ends exactly where a later fragment ends. Each gzip archive is read by a
single task, which spools the compressed bytes to a temporary file.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    endswith,
    expr,
    format_string,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    substring_index,
    try_add,
    unhex,
    when,
    xxhash64,
)

from lakeloom.errors import MissingInputError
from lakeloom.llm import gzip_members
from lakeloom.llm.corpus import skew_join, store, text_or_empty
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.operators.ranking import with_exclusive_prefix_sum
from lakeloom.sources import files

_BLANK_LINE = "\r\n\r\n"
_ZONE_BYTES = 2**16
_ARCHIVE_BUCKETS = 2**16
_INDEX_COLUMNS = (
    "archive",
    "offset",
    "length",
    "hash",
    "record_id",
    "target_uri",
    "sound",
    "unreadable",
)
# The UUID that Spark adds to the part file names of each write.
_WRITE_ID_PATTERN = r"(?<=part-\d{5,9})-\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def build_resource_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Return ``page_id`` and a WARC 1.1 ``record`` of each page's ``url`` and ``html``, without the terminator.

    Nulls are treated as empty strings, and line breaks in URLs are percent-encoded. Identical rows produce
    identical records.
    """
    html = text_or_empty("html")
    url = replace(
        replace(text_or_empty("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    hashed_pages = pages.select(
        "page_id", url.alias("url"), html.alias("html"), sha2(html, 256).alias("sha")
    )
    id_hash = md5(concat_ws(" ", "page_id", "url", "sha"))
    header_template = "\r\n".join(
        [
            "WARC/1.1",
            "WARC-Type: resource",
            "WARC-Record-ID: <urn:uuid:%s>",
            f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI: %s",
            "WARC-Block-Digest: sha256:%s",
            "Content-Type: text/html; charset=utf-8",
            f"Content-Length: %d{_BLANK_LINE}",
        ]
    )
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header = format_string(
        header_template, record_id, "url", "sha", octet_length("html")
    )
    return hashed_pages.select("page_id", concat(header, "html").alias("record"))


def write_archives(
    records: DataFrame, directory: str, compression: str = "none"
) -> None:
    """Write each partition's ``record`` values as one archive in a new directory. Compression is per file."""
    writer = records.select("record").write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(directory, compression=compression, lineSep=_BLANK_LINE)


def index_records(
    spark: SparkSession, directory: str, version: str = "1.1"
) -> DataFrame:
    """Return one row per record in the archives under ``directory``, inferring compression from file extensions.

    - ``archive``: the file's path relative to the directory, without Spark's write UUID
    - ``offset`` and ``length``: in uncompressed bytes
    - ``hash``: the SHA-256 of the whole record
    - ``record_id`` and ``target_uri``: null if missing from the header
    - ``sound``: whether the block matches the length in its header, and the digest if that is hex-encoded
    - ``unreadable``: whether the row marks a gzip read error instead of a record

    Bytes before a file's first record count as an invalid record, and empty files produce no rows. A corrupt gzip
    member yields the data before the error, and reading resumes at the next member; offsets count only the bytes
    that were read. A read error in any other file format fails the job.
    """
    if not files.exists(spark, directory):
        raise MissingInputError(f"There is no folder of archives at {directory}.")
    version_line = f"WARC/{version}\r\n"
    fragments = _with_offsets(
        store(
            _parse_record_metadata(
                _read_fragments(spark, directory, version_line), version_line
            )
        ),
        version_line,
    )
    readable = fragments.filter("NOT unreadable")
    extents = store(_find_multi_fragment_records(readable))
    if extents.isEmpty():
        return fragments.select(*_INDEX_COLUMNS)

    parts = store(_get_fragments_in_extents(extents, readable))
    # Re-read only the affected archives. Filtering by hash bucket bounds the IN list for any number of archives.
    bucket = pmod(xxhash64("archive"), _ARCHIVE_BUCKETS)
    bucket_ids = [
        bucket_id for (bucket_id,) in parts.select(bucket).distinct().collect()
    ]
    reassembled = _parse_record_metadata(
        _reassemble_records(
            parts,
            _read_fragments(spark, directory, version_line, bucket.isin(bucket_ids)),
            version_line,
        ),
        version_line,
    )
    unfragmented = readable.join(
        broadcast_if_small(parts), ["archive", "offset"], "left_anti"
    )
    unchanged = unfragmented.unionByName(fragments.filter("unreadable")).select(
        *_INDEX_COLUMNS
    )
    return unchanged.union(
        reassembled.withColumn("unreadable", lit(False)).select(*_INDEX_COLUMNS)
    )


def _read_fragments(
    spark: SparkSession,
    directory: str,
    version_line: str,
    archive_filter: Column | None = None,
) -> DataFrame:
    """Split archives on version lines into ``body`` fragments, optionally restricted by ``archive_filter``."""
    depth = len(
        [part for part in files.qualify_path(spark, directory).split("/") if part]
    )
    archive = regexp_replace(
        regexp_replace("path", f"^([^/]+/+){{{depth}}}", ""), _WRITE_ID_PATTERN, ""
    )

    def filter_archives(df: DataFrame) -> DataFrame:
        return (
            df
            if archive_filter is None
            else df.withColumn("archive", archive)
            .filter(archive_filter)
            .drop("archive")
        )

    gzip_lines = gzip_members.decompress_lines(
        filter_archives(gzip_members.read_compressed_pieces(spark, directory)),
        version_line.encode(),
    )
    raw_lines = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False
    ).text(directory, lineSep=version_line)
    non_gzip_lines = raw_lines.filter(
        ~col("_metadata.file_name").endswith(gzip_members.GZIP_EXTENSION)
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("body"),
        lit(False).alias("unreadable"),
    )
    lines = filter_archives(non_gzip_lines).unionByName(
        gzip_lines.withColumn("split", lit(0))
    )
    return lines.withColumns(
        {"archive": archive, "line_no": monotonically_increasing_id()}
    ).drop("path")


def _with_offsets(fragments: DataFrame, version_line: str) -> DataFrame:
    # A file's first fragment holds the bytes before its first version line, so it has no version line prefix.
    # The same applies to a fragment that starts at a read error.
    size = col("length") - when(col("unreadable"), len(version_line)).otherwise(0)
    with_prefix_sums = with_exclusive_prefix_sum(
        fragments, "before", size, group="archive", shard="split", order=["line_no"]
    )
    is_first = col("before") == 0
    lacks_version_line = is_first | col("unreadable")
    return with_prefix_sums.withColumns(
        {
            "offset": when(is_first, 0).otherwise(col("before") - len(version_line)),
            "length": when(is_first, size - len(version_line)).otherwise(size),
            "stated_length": when(~lacks_version_line, col("stated_length")),
            "hash": when(lacks_version_line, col("body_hash")).otherwise(col("hash")),
            "sound": col("sound") & ~lacks_version_line,
        }
    ).filter("length > 0 OR unreadable")


def _find_multi_fragment_records(fragments: DataFrame) -> DataFrame:
    """Return ``archive``, ``start`` and ``end`` of records whose declared length ends where a later fragment does."""
    candidates = fragments.filter("stated_length > length")
    candidates = candidates.selectExpr(
        "archive", "offset AS start", "try_add(offset, stated_length) AS end"
    )
    end_offsets = fragments.filter("closed").selectExpr(
        "archive", "offset + length AS end"
    )
    return candidates.join(end_offsets, ["archive", "end"], "left_semi")


def _get_fragments_in_extents(extents: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return ``archive``, ``offset``, ``body_hash`` and the record's ``start`` for each fragment within an extent.

    A header nested in another record's block is treated as payload, regardless of its declared length.
    """
    zones = expr(
        f"explode(sequence(start DIV {_ZONE_BYTES}, (end - 1) DIV {_ZONE_BYTES})) AS zone"
    )
    preceding_window = (
        Window.partitionBy("archive", "zone")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = (
        extents.select("*", zones)
        .withColumn("reach", F.max("end").over(preceding_window))
        .filter(f"zone = start DIV {_ZONE_BYTES} AND start >= coalesce(reach, 0)")
        .select(*extents.columns, zones)
    )
    candidates = fragments.withColumn("zone", expr(f"offset DIV {_ZONE_BYTES}")).join(
        outermost, ["archive", "zone"]
    )
    return candidates.filter("start <= offset AND offset < end").select(
        "archive", "offset", "body_hash", "start"
    )


def _reassemble_records(
    parts: DataFrame, fragments: DataFrame, version_line: str
) -> DataFrame:
    """Return ``archive``, ``offset`` and ``body`` per record, joining on hash as splits may differ between reads."""
    join_keys = ["archive", "body_hash"]
    hashed = fragments.select(
        "archive", unhex(sha2("body", 256)).alias("body_hash"), "body"
    )
    bodies = (
        hashed.join(broadcast_if_small(parts), join_keys, "left_semi")
        .drop("archive")
        .distinct()
    )
    parts_with_bodies = skew_join(parts, bodies, "body_hash", row_id="offset")
    sorted_bodies = sort_array(collect_list(struct("offset", "body")))["body"]
    body = array_join(sorted_bodies.cast("array<string>"), version_line).cast("binary")
    return parts_with_bodies.groupBy("archive", col("start").alias("offset")).agg(
        body.alias("body")
    )


def _parse_record_metadata(fragments: DataFrame, version_line: str) -> DataFrame:
    # Latin-1 has one character per byte, so string lengths in the header equal byte lengths in the file.
    header = substring_index(decode("body", "ISO-8859-1"), _BLANK_LINE, 1)
    block_length = length("body") - length("header") - 2 * len(_BLANK_LINE)
    block = substring("body", length("header") + len(_BLANK_LINE) + 1, block_length)
    declared_digest = lower(_extract_header_field("WARC-Block-Digest"))
    digest_matches = (
        when(
            declared_digest.rlike("^sha256:[0-9a-f]{64}$"),
            declared_digest.endswith(sha2(block, 256)),
        )
        .when(
            declared_digest.rlike("^sha1:[0-9a-f]{40}$"),
            declared_digest.endswith(sha1(block)),
        )
        .otherwise(True)
    )
    content_length = _extract_header_field("Content-Length").try_cast("long")
    is_terminated = endswith("body", lit(_BLANK_LINE.encode()))
    return fragments.withColumn("header", header).select(
        *fragments.drop("body").columns,
        (length("body") + len(version_line)).cast("long").alias("length"),
        try_add(
            content_length, length("header") + len(version_line) + 2 * len(_BLANK_LINE)
        ).alias("stated_length"),
        is_terminated.alias("closed"),
        unhex(sha2(concat(lit(version_line.encode()), "body"), 256)).alias("hash"),
        unhex(sha2("body", 256)).alias("body_hash"),
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        make_valid_utf8(
            encode(_extract_header_field("WARC-Target-URI"), "ISO-8859-1").cast(
                "string"
            )
        ).alias("target_uri"),
        (
            content_length.eqNullSafe(block_length) & is_terminated & digest_matches
        ).alias("sound"),
    )


def _extract_header_field(name: str) -> Column:
    return nullif(
        regexp_extract("header", rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )
