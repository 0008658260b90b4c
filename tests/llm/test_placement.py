import random
from collections import Counter

import pytest

from strata.llm.placement import fill_slots, place_rows, read_shards, write_shards

NAMES = [f"s{k}" for k in range(10)]


def test_slots_are_even_and_stable():
    owners = fill_slots(NAMES, 5003)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = fill_slots(NAMES[:-1], 5003)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 9)
    assert moved < 0.05 * 5003
    with pytest.raises(ValueError):
        fill_slots(NAMES, 5000)


def test_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(k % 300, "old") for k in range(900)] + [(None, "old")] * 3, "id int, shard string")
    rows = place_rows(df, "id", NAMES).collect()
    assert len(rows) == 903 and len({tuple(r) for r in rows}) == 301 and {r.shard for r in rows} == set(NAMES)
    assert place_rows(df.limit(0), "id", NAMES).collect() == []


def test_written_shards_hold_every_row(spark, tmp_path):
    """A third of the rows has one key, whose shard must not end in one file."""
    noise = random.Random(5)  # text that does not compress
    rows = [(k if k % 3 else None, noise.randbytes(200).hex(), k % 7) for k in range(6000)] + [(None, None, None), (1, "", 1), (1, "", 1)]
    placed = place_rows(spark.createDataFrame(rows, "id int, text string, __slot int").repartition(6), "id", NAMES)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        write_shards(placed, str(tmp_path / "all"))
    finally:
        spark.conf.set(size, before)
    found = read_shards(spark, str(tmp_path / "all"), placed)
    assert found.columns == placed.columns and Counter(found.collect()) == Counter(placed.collect())
    hot = placed.where("id is null").first().shard
    assert len(list((tmp_path / "all" / f"shard={hot}").glob("*.parquet"))) > 1
    write_shards(placed.limit(0), str(tmp_path / "none"))
    assert read_shards(spark, str(tmp_path / "none"), placed).count() == 0
