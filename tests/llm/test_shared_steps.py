"""Tests for connected components and salted joins under skew, hash lookups and scratch storage."""

import pickle
import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.arrays import HashIndex, Tokens
from farelake.llm.clusters import connected_components
from farelake.llm.frames import salted_join
from farelake.llm.scratch import scratch_space, materialize, materialize_split
from farelake.llm.weight_sums import WeightTable
from tests.llm import brute_force


@pytest.mark.parametrize("links_per_task", [10**6, 200])
def test_component_id_is_min_node_id_for_chains_stars_and_self_loops(
    spark, links_per_task
):
    rng = random.Random(17)
    edges = [(node, node + 1) for node in range(400)] + [
        (900, spoke) for spoke in range(500, 1000)
    ]
    edges += [(-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)]
    edges += [(2**63 - 1, -(2**63)), (5000, 5000)]
    result_df = connected_components(
        spark.createDataFrame(edges, ["left", "right"]), links_per_task
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(result_df.collect()) == sorted(
        brute_force.components(nodes, edges).items()
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    joined_df = salted_join(
        df, materialize(df.groupBy("key").count()), ["key"], "count"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 8_000


def test_scratch_space_deletes_only_its_temporary_data(spark):
    input_df = materialize(spark.range(3))
    with scratch_space():
        temp_df = materialize(input_df)
        result_df = materialize(temp_df, keep=True)
        files = [
            Path(urlsplit(df.inputFiles()[0]).path)
            for df in (input_df, temp_df, result_df)
        ]
    assert [file.exists() for file in files] == [
        True,
        False,
        True,
    ] and result_df.count() == 3


def test_kept_result_persists_until_parent_scratch_space_exits(spark):
    with scratch_space():
        with scratch_space():
            file = Path(
                urlsplit(materialize(spark.range(3), keep=True).inputFiles()[0]).path
            )
        assert file.exists()
    assert not file.exists()


def test_materialize_split_releases_only_unmatched_rows(spark):
    matched_df, unmatched_df, release = materialize_split(
        [spark.range(4), spark.range(4, 7)], F.expr("id % 3 = 0")
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [1, 2, 4, 5]
    files = [
        Path(urlsplit(uri).path)
        for (uri,) in unmatched_df.select(F.input_file_name()).collect()
    ]
    release()
    assert not any(file.exists() for file in files)
    assert sorted(row.id for row in matched_df.collect()) == [0, 3, 6]


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_hash_index_finds_only_indexed_keys(size):
    keys = np.append(
        [0, 1, -1], np.random.default_rng(2).integers(-(2**63), 2**63, 10_000)
    )
    index = pickle.loads(pickle.dumps(HashIndex(keys[:size])))
    assert index.is_unique
    assert index.places(keys).tolist() == [*range(size), *[-1] * (len(keys) - size)]


def test_weight_table_sums_weights_of_duplicate_keys():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63, 100)
    for duplicate_key in keys:
        table = WeightTable.of(np.append(duplicate_key, keys), np.ones(101))
        assert (
            table.values[table.keys.places(keys)] == 1 + (keys == duplicate_key)
        ).all()


def test_token_prefix_and_hash_are_independent_of_byte_offset():
    for word in (bytes(range(200, 200 + length)) for length in range(1, 41)):
        starts = np.cumsum(np.full(8, 41)) - len(word)
        tokens = Tokens(
            word.rjust(41) * 8, starts, starts + len(word), np.array([0, 8])
        )
        assert set(tokens.heads(slice(None), 8).tolist()) == {
            int.from_bytes(word[:8], "little")
        }
        assert len(set(tokens.hashes().tolist())) == 1
