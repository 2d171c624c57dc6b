"""Tests for the fixity audit, using synthetic and deliberately corrupted archives."""

import gzip
import random
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest

from lakeloom.errors import MissingInputError
from lakeloom.llm.fixity import (
    MerkleTrees,
    MerkleTreeConfig,
    audit_replicas,
    find_mismatched_ranges,
)
from lakeloom.llm.warc import index_records, build_resource_records, write_archives
from lakeloom.sources import files
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TREE_SHAPE = MerkleTreeConfig(range_bytes=500, fanout=3, levels=2)


def record(record_id: int, payload: bytes = b"body") -> bytes:
    block = bytes([255, record_id]) * 20 + b"\r\n\r\n" + payload
    headers = f"WARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha256:{sha256(block).hexdigest()}"
    return (
        f"WARC/1.1\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


RECORDS = [record(record_id) for record_id in range(10, 50)]
RECORD_SIZE = len(RECORDS[0])


def replace_record(index: int, *replacements: bytes) -> list[bytes]:
    return [*RECORDS[:index], *replacements, *RECORDS[index + 1 :]]


def write(directory: Path, archives: dict[str, list[bytes]]) -> str:
    directory.mkdir()
    for name, records in archives.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
    return str(directory)


def build_merkle_trees(
    spark, directory: Path, archives: dict[str, list[bytes]]
) -> MerkleTrees:
    return MerkleTrees.build(
        index_records(spark, write(directory, archives)), TREE_SHAPE
    )


def test_offsets_and_hashes_are_correct_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1003")
    archives = {
        "a.warc": RECORDS,
        "deep/a.warc.gz": RECORDS,
        "late.warc": [b"junk", *RECORDS],
        "none.warc": [],
    }
    expected = [
        (name, offset, len(data), sha256(data).digest(), data != b"junk")
        for name, records in archives.items()
        for offset, data in zip(accumulate(map(len, records), initial=0), records)
    ]
    index_df = index_records(spark, write(tmp_path / "a folder", archives))
    assert collect_sorted_rows(
        index_df, "archive", "offset", "length", "hash", "sound"
    ) == sorted(expected)


def test_version_lines_in_payload_do_not_split_record(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "20011")
    # This embedded header's Content-Length extends past the enclosing record to the end of the next one.
    overrunning_header = f"WARC/1.1\r\nContent-Length: {RECORD_SIZE}\r\n\r\n".encode()
    payloads = [
        b"WARC/1.1\r\n" * 3,
        b"".join(RECORDS * 20),
        record(9, RECORDS[0]),
        overrunning_header,
    ]
    records = [
        data
        for i, payload in enumerate(payloads)
        for data in (record(i, payload), RECORDS[0])
    ]
    archives = {"a.warc": records, "a.warc.gz": records, "plain.warc": RECORDS}
    expected = [
        (name, offset, len(data), sha256(data).digest(), True)
        for name, archive_records in archives.items()
        for offset, data in zip(
            accumulate(map(len, archive_records), initial=0), archive_records
        )
    ]
    index_df = index_records(spark, write(tmp_path / "nested", archives))
    assert collect_sorted_rows(
        index_df, "archive", "offset", "length", "hash", "sound"
    ) == sorted(expected)


def test_corrupt_nested_record_or_content_length_invalidates_only_one_record(
    spark, tmp_path
):
    bad_length_records = [
        RECORDS[i].replace(b"Length: 48", b"Length: %d" % length)
        for i, length in enumerate([99, 2**63 - 1])
    ]
    records = [
        *bad_length_records,
        record(1, RECORDS[5]).replace(b"body", b"bodY"),
        RECORDS[2],
    ]
    index_df = index_records(spark, write(tmp_path / "damaged", {"a.warc": records}))
    assert dict(collect_sorted_rows(index_df, "record_id", "sound")) == {
        "<10>": False,
        "<11>": False,
        "<1>": False,
        "<12>": True,
    }


def test_audit_locates_every_corruption_type(spark, tmp_path):
    flipped_records = replace_record(7, RECORDS[7].replace(b"body", b"bodY"))
    replica_archives = {
        "same": RECORDS,
        "flipped": flipped_records,
        "cut": replace_record(36, RECORDS[36][:-9]),
        "lost": replace_record(37),
        "doubled": replace_record(39, RECORDS[39], RECORDS[39]),
        "mended": RECORDS,
        "new": RECORDS[:1],
    }
    primary_archives = {
        **dict.fromkeys(replica_archives.keys() - {"new"}, RECORDS),
        "mended": flipped_records,
        "gone": RECORDS[:1],
    }
    primary = build_merkle_trees(spark, tmp_path / "primary", primary_archives)
    replica = build_merkle_trees(spark, tmp_path / "replica", replica_archives)
    assert collect_sorted_rows(audit_replicas(primary, replica).drop("target_uri")) == [
        ("cut", "altered", 1, "<46>", 36 * RECORD_SIZE, True, 36 * RECORD_SIZE, False),
        (
            "cut",
            "displaced",
            3,
            None,
            37 * RECORD_SIZE,
            None,
            37 * RECORD_SIZE - 9,
            None,
        ),
        ("doubled", "extra", 1, "<49>", None, None, 40 * RECORD_SIZE, True),
        (
            "flipped",
            "altered",
            1,
            "<17>",
            7 * RECORD_SIZE,
            True,
            7 * RECORD_SIZE,
            False,
        ),
        ("gone", "missing", 1, "<10>", 0, True, None, None),
        ("lost", "displaced", 2, None, 38 * RECORD_SIZE, None, 37 * RECORD_SIZE, None),
        ("lost", "missing", 1, "<47>", 37 * RECORD_SIZE, True, None, None),
        ("mended", "altered", 1, "<17>", 7 * RECORD_SIZE, False, 7 * RECORD_SIZE, True),
        ("new", "extra", 1, "<10>", None, None, 0, True),
        ("same", "intact", 40, None, None, None, None, None),
    ]
    ranges_df = find_mismatched_ranges(primary, replica).filter(
        "archive IN ('same', 'flipped')"
    )
    assert collect_sorted_rows(ranges_df) == [
        ("flipped", 7 * RECORD_SIZE // TREE_SHAPE.range_bytes)
    ]
    roots = dict(collect_sorted_rows(replica.roots()))
    assert (
        roots["same"] == roots["mended"] and len(set(roots.values())) == len(roots) - 1
    )


def test_edge_case_pages_are_written_as_valid_records(spark, tmp_path):
    rows = [(1, None, None), (None, "http://é.example/\r\nX: 1", "😀\r\n\r\n")]
    rows += [(2, "u", ""), (2, "u", ""), (3, "v", "x" * 10**6)]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    write_archives(
        build_resource_records(pages_df, datetime(2026, 1, 1, tzinfo=UTC)),
        str(tmp_path / "out"),
        "gzip",
    )
    index_table = index_records(spark, str(tmp_path / "out")).toArrow()
    expected_uris = ["http://é.example/%0D%0AX: 1", "u", "u", "v", None]
    assert collect_sorted_rows(index_table, "target_uri", "sound") == [
        (uri, True) for uri in expected_uris
    ]
    written_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    assert sum(index_table["length"].to_pylist()) == len(written_bytes)
    assert "Content-Length: 8\r\n\r\n😀\r\n\r\n\r\n\r\n".encode() in written_bytes


def test_reads_leading_records_of_truncated_gzip_archive(spark, tmp_path):
    compressed = b"".join(map(gzip.compress, RECORDS))
    (tmp_path / "broken.warc.gz").write_bytes(compressed[: len(compressed) // 2 + 30])
    assert 0 < index_records(spark, str(tmp_path)).filter("sound").count() <= 20


def test_reads_records_after_gzip_member_corrupted_at_any_offset(spark, tmp_path):
    trailing_records = [
        record(1, RECORDS[0]),
        record(2, random.Random(0).randbytes(40_000)),
    ]
    first, second, *rest = map(gzip.compress, [*RECORDS[:2], *trailing_records])
    # Skip gzip header bytes 4 to 9 (MTIME, XFL and OS), which are not validated.
    flipped_members = [
        second[:i] + bytes([second[i] ^ 255]) + second[i + 1 :]
        for i in (0, 3, *range(10, len(second)))
    ]
    corrupt_members = [
        *flipped_members,
        *[second[:i] for i in range(1, len(second), 7)],
    ]
    for i, member in enumerate(corrupt_members):
        (tmp_path / f"{i}.warc.gz").write_bytes(b"".join([first, member, *rest]))
    index_rows = collect_sorted_rows(
        index_records(spark, str(tmp_path)), "archive", "hash", "sound", "unreadable"
    )
    for name in (f"{i}.warc.gz" for i in range(len(corrupt_members))):
        assert {
            (name, sha256(data).digest(), True, False)
            for data in (RECORDS[0], *trailing_records)
        } <= set(index_rows)
        assert (
            sum(
                unreadable
                for archive, _, _, unreadable in index_rows
                if archive == name
            )
            == 1
        )


def test_partially_read_archive_is_never_reported_intact(spark, tmp_path):
    members = list(map(gzip.compress, RECORDS))
    intact = b"".join(members)
    corrupt = b"".join([*members[:7], bytes(50), *members[8:]])
    trees = []
    for side, side_data in (("primary", intact), ("replica", corrupt)):
        for name, data in {
            "both.gz": corrupt,
            "end.gz": intact[:-3],
            "one.gz": side_data,
        }.items():
            # Corrupt the file only after Hadoop has written its checksum sidecar file.
            files.write_bytes(spark, str(tmp_path / side / name), intact)
            (tmp_path / side / name).write_bytes(data)
        trees.append(
            MerkleTrees.build(index_records(spark, str(tmp_path / side)), TREE_SHAPE)
        )
    assert collect_sorted_rows(audit_replicas(*trees).drop("target_uri")) == [
        ("both.gz", "unreadable", None, None, 7 * RECORD_SIZE, False, None, None),
        ("both.gz", "unreadable", None, None, None, None, 7 * RECORD_SIZE, False),
        ("end.gz", "unreadable", None, None, 40 * RECORD_SIZE, False, None, None),
        ("end.gz", "unreadable", None, None, None, None, 40 * RECORD_SIZE, False),
        ("one.gz", "displaced", 32, None, 8 * RECORD_SIZE, None, 7 * RECORD_SIZE, None),
        ("one.gz", "missing", 1, "<17>", 7 * RECORD_SIZE, True, None, None),
        ("one.gz", "unreadable", None, None, None, None, 7 * RECORD_SIZE, False),
    ]


def test_empty_and_missing_replicas(spark, tmp_path):
    empty_trees = build_merkle_trees(spark, tmp_path / "empty", {})
    assert audit_replicas(empty_trees, empty_trees).count() == 0
    with pytest.raises(MissingInputError):
        index_records(spark, str(tmp_path / "nowhere"))
