"""Test WARC parsing and Merkle tree audits using synthetic archives with injected corruption."""

import gzip
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.llm.fixity import MerkleTrees
from lendscope.llm.warc import read_replicas, resource_record, split_records
from lendscope.runtime import create_local_df
from tests.llm.support import prose, with_conflicting_columns


def make_records(spark, rows):
    return create_local_df(
        spark, rows, "replica string, file string, offset long, record binary"
    ).repartition(3)


def collect_audit_faults(trees, replicas=None):
    return sorted(row[:4] for row in trees.audit(replicas).collect())


def test_audit_locates_corruption_in_warc_files(spark, tmp_path):
    bodies = [
        None,
        "",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        *(prose(n, 4000) for n in range(12)),
    ]
    pages = create_local_df(spark, enumerate(bodies), "id long, html string")
    record_col = resource_record(
        F.col("id"),
        F.lit("http://a.example/"),
        F.lit("2024-01-01T00:00:00Z"),
        F.col("html"),
    )
    uncompressed = [bytes(row[0]) for row in pages.select(record_col).collect()]
    files = {
        "a.warc": uncompressed,
        "b.warc.gz": [gzip.compress(record, mtime=0) for record in uncompressed],
    }
    offsets = {
        name: [0, *accumulate(map(len, records))] for name, records in files.items()
    }

    for replica in "xyz":
        (tmp_path / replica).mkdir()
        for name, records in files.items():
            assert list(split_records(b"".join(records), name.endswith("gz"))) == list(
                zip(offsets[name], records)
            )
            content = bytearray(b"".join(records[:-1] if replica == "z" else records))
            if replica == "y":
                content[offsets[name][4] + 1] ^= 1
                content[offsets[name][9] + 900] ^= 1
            (tmp_path / replica / name).write_bytes(content)
    trees = MerkleTrees.build(
        read_replicas(spark, {replica: str(tmp_path / replica) for replica in "xyz"})
    )
    injected = [(4, "y", "altered"), (9, "y", "altered"), (14, "z", "missing")]
    assert collect_audit_faults(trees) == [
        (name, offsets[name][n], replica, fault)
        for name in files
        for n, replica, fault in injected
    ]


def test_audit_matches_brute_force(spark):
    rng, rows, expected = Random(8), [], []
    for file, offset in (
        (f"f{n % 6}", offset) for n, offset in enumerate(rng.sample(range(4000), 600))
    ):
        corruptions = (
            [b"rot", b"rot", b"other", b"", None, "absent", "absent"]
            if file < "f4"
            else []
        )
        by_replica = {
            replica: rng.choice([b"good"] * 20 + corruptions) for replica in "xyz"
        }
        rows += [
            (replica, file, offset, record)
            for replica, record in by_replica.items()
            if record != "absent"
        ]
        majority = [
            record
            for record in by_replica.values()
            if list(by_replica.values()).count(record) > 1
        ]
        for replica, record in by_replica.items():
            if not majority:
                expected.append((file, offset, replica, "disputed"))
            elif record != majority[0]:
                fault = (
                    "missing"
                    if record == "absent"
                    else "unexpected" if majority[0] == "absent" else "altered"
                )
                expected.append((file, offset, replica, fault))
    trees = MerkleTrees.build(make_records(spark, rows), range_bits=6, fan_bits=3)
    assert collect_audit_faults(trees) == sorted(expected)
    assert {fault for *_, fault in expected} == {
        "altered",
        "missing",
        "unexpected",
        "disputed",
    }
    distinct_root_counts = trees.roots().toPandas().groupby("file").root.nunique()
    assert distinct_root_counts.to_dict() == {
        "f0": 3,
        "f1": 3,
        "f2": 3,
        "f3": 3,
        "f4": 1,
        "f5": 1,
    }


def test_root_hashes_ranges_in_order_and_audit_skips_matching_subtrees(spark):
    rows = [(replica, "f", offset, b"r") for replica in "xy" for offset in (0, 3, 9)]
    trees = MerkleTrees.build(make_records(spark, rows), range_bits=2)
    first, second, third = (
        sha256(b"record %d:r" % offset).digest() for offset in (0, 3, 9)
    )
    root = sha256(
        b"range" + sha256(b"range" + first + second).digest() + third
    ).hexdigest()
    assert {row.root for row in trees.roots().collect()} == {root}
    incomplete_leaves = trees.levels[0].where("replica = 'x'")
    assert (
        collect_audit_faults(
            MerkleTrees([incomplete_leaves, *trees.levels[1:]], trees.shifts)
        )
        == []
    )


def test_handles_edge_case_rows_and_missing_replica(spark):
    rows = [(replica, None, None, b"r") for replica in (None, "x", "y", "y", "z")]
    trees = MerkleTrees.build(with_conflicting_columns(make_records(spark, rows)))
    assert collect_audit_faults(trees, ["", "x", "y", "z", "gone"]) == [
        ("", 0, "gone", "missing"),
        ("", 0, "y", "altered"),
    ]
    assert collect_audit_faults(MerkleTrees.build(make_records(spark, []))) == []


@pytest.mark.parametrize("gzipped", [False, True])
@given(
    st.lists(
        st.sampled_from(
            [
                b"WARC/1.1",
                b"\r\nContent-Length: 2",
                b"\r\n\r\n",
                b"ab",
                gzip.compress(b"a"),
            ]
        )
    )
)
def test_split_records_preserves_every_byte(gzipped, parts):
    content = b"".join(parts)
    records = list(split_records(content, gzipped))
    assert b"".join(record for _, record in records) == content
    assert all(content.startswith(record, offset) for offset, record in records)
