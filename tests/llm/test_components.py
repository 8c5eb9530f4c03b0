import random
from collections import Counter, defaultdict
from itertools import combinations

from tableferry.llm.components import EDGE_SCHEMA, find_connected_components
from tableferry.llm.tiles import assign_tiles
from tableferry.storage import scratch_tables
from tests.llm.corpora import create_df, smallest_reachable


def test_finds_connected_components_in_chains_stars_and_cycles(spark, scattered):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((max(nodes[400:700]), x) for x in nodes[400:700]),
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(120)]
    with scratch_tables(spark, "test") as materialize:
        actual = find_connected_components(
            create_df(spark, edges * 2, EDGE_SCHEMA, 8), materialize
        ).collect()
    expected = smallest_reachable(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        x for x in expected.items() if x[0] != x[1]
    )


def test_each_pair_in_bucket_is_compared_in_exactly_one_small_tile(spark):
    members = [("hot", n) for n in range(120)] + [
        ("pair", 1),
        ("pair", 2),
        ("alone", 3),
    ]
    tiles, pair_counts = defaultdict(list), Counter()
    with scratch_tables(spark, "test") as materialize:
        df = create_df(spark, members, "bucket string, n long")
        for row in assign_tiles(df, ["bucket"], "n", 10, materialize).collect():
            tiles[row.bucket, row.low_block, row.high_block].append((row.n, row.block))
    for (bucket, low, high), tile_members in tiles.items():
        for (left, left_block), (right, right_block) in combinations(
            sorted(tile_members), 2
        ):
            pair_counts[bucket, left, right] += low == high or left_block != right_block
    assert set(pair_counts.values()) == {1} and len(pair_counts) == 120 * 119 // 2 + 1
    assert max(map(len, tiles.values())) < 40
