import os

import numpy as np
import pytest

from rentloom.llm.hash_arrays import (
    RemoteTableReader,
    MmapTableReader,
    TableSpec,
    shard_writer,
)

# Row count per shard. None marks a shard that is never written.
SIZES = [None, 1, 2, 0, 3, 200, 7, None, 64, 65, None, None, None, None, None, 1]


@pytest.mark.parametrize("tables", [MmapTableReader, RemoteTableReader])
@pytest.mark.parametrize("shards_per_file", [1, 5, 100])
@pytest.mark.parametrize("types", [("<u4", "<u2"), ("<u8", "<u8", "<u8")])
def test_lookups_match_reference_dict(tmp_path, tables, shards_per_file, types):
    rng, spec, expected = (
        np.random.default_rng(0),
        TableSpec(f"file:{tmp_path}", "t", types, shards_per_file),
        {},
    )
    with shard_writer() as write_shard:
        for shard, size in enumerate(SIZES):
            if size is not None:
                rows = np.vstack(
                    [
                        rng.permutation(256)[:size],
                        rng.integers(1, 999, (len(types) - 1, size)),
                    ]
                )
                write_shard(spec, shard, rows)
                expected |= {(shard, key): values for key, *values in rows.T.tolist()}
    lookup_keys = [
        (shard, key) for shard in range(len(SIZES) + 1) for key in range(257)
    ] * 2
    for batch in (
        rng.permutation(lookup_keys).tolist(),
        lookup_keys[:3],
        lookup_keys[1300:1400],
        [],
    ):
        actual = tables().find(spec, *np.array(batch, np.uint64).reshape(-1, 2).T)
        assert actual.T.tolist() == [
            expected.get(tuple(lookup_key), [0] * (len(types) - 1))
            for lookup_key in batch
        ]


def test_failed_write_preserves_existing_file(tmp_path):
    spec = TableSpec(f"file:{tmp_path}", "t", ("<u8", "<u8"), 2)
    rows = np.array([[1], [5]], np.uint64)
    with shard_writer() as write_shard:
        write_shard(spec, 1, rows)
    with pytest.raises(MemoryError), shard_writer() as write_shard:
        write_shard(spec, 0, rows)
        raise MemoryError
    assert MmapTableReader().find(spec, rows[0], rows[0]).tolist() == [[5]]


def test_mmap_reader_keeps_no_file_descriptors_open(tmp_path):
    spec = TableSpec(f"file:{tmp_path}", "t", ("<u8", "<u8"))
    shards = np.arange(1500, dtype=np.uint64)
    for shard in shards.tolist():
        with shard_writer() as write_shard:
            write_shard(spec, shard, np.array([[shard], [shard + 1]]))
    reader = MmapTableReader()
    n_open_fds = len(os.listdir("/dev/fd"))
    assert reader.find(spec, shards, shards).tolist() == [(shards + 1).tolist()]
    assert (
        len(reader.mapped) == len(shards) and len(os.listdir("/dev/fd")) <= n_open_fds
    )
