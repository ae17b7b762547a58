"""Test distributed operators against brute-force reference implementations on synthetic data."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from cartload.operators.chains import (
    propagate_levels_down,
    propagate_marks_up,
    resolve_chains,
    compute_subtree_totals,
)
from cartload.operators.components import connected_components
from cartload.operators.ordered import SLICE_COLUMN, Ordering
from cartload.operators.similarity import find_similar_texts, find_similar_sets
from cartload.session import run_concurrently
from tests.support import sort_rows, to_sorted_rows


@pytest.fixture(params=[1, 2])
def draw(request):
    return random.Random(request.param)


def test_window_operations_span_slices_of_skewed_group(spark, draw):
    rows = sorted(
        (draw.choice([0, 0, 0, draw.randint(-9, 9)]), n, draw.randint(-5, 5))
        for n in range(400)
    )
    ordering = Ordering(["owner"], ["place"])
    sliced_df = ordering.sliced(
        spark.createDataFrame(rows, "owner int, place int, amount int")
    )
    assert sliced_df.filter("owner = 0").select(SLICE_COLUMN).distinct().count() >= 5

    result_df = ordering.running_sums(sliced_df, total=F.col("amount"))
    result_df = ordering.following(
        ordering.previous(result_df, "place", "before"), "place", "after"
    )
    result_df = ordering.fill_forward(
        result_df.withColumn("rare", F.expr("IF(place % 150 = 9, place, NULL)")), "rare"
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, positions, amounts = zip(*group)
        filled = [
            max((p for p in positions if p % 150 == 9 and p <= pos), default=None)
            for pos in positions
        ]
        expected += zip(
            positions,
            accumulate(amounts),
            [None, *positions],
            [*positions[1:], None],
            filled,
        )
    assert to_sorted_rows(
        result_df.select("place", "total", "before", "after", "rare")
    ) == sort_rows(expected)


def test_traversals_handle_deep_broken_and_cyclic_chains(spark, draw):
    parents = {n: n - 1 for n in range(1, 140)} | {0: None, 200: 999, 201: 201}
    for start, length in ((300, 2), (310, 8), (320, 37)):
        cycle = draw.sample(range(start, start + length), length)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for node in range(-1, -150, -1):
        parents[node] = draw.choice(
            [draw.choice(list(parents)), draw.choice(list(parents)[140:])]
        )

    def walk_up(node):
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    def resolve_node(node):
        path = walk_up(node)
        if parents[path[-1]] in parents:
            return node, "loop", None, None, None
        status = "rooted" if parents[path[-1]] is None else "broken"
        return node, status, path[-1], len(path) - 1, "/".join(map(str, reversed(path)))

    levels = {node: draw.choice([1, 1, 90]) for node in draw.sample(list(parents), 9)}
    rows = [(node, parent, levels.get(node)) for node, parent in parents.items()]
    edges_df = spark.createDataFrame(rows, "node long, parent long, level int")
    min_levels = {
        n: min(
            (levels[a] + d for d, a in enumerate(walk_up(n)) if a in levels),
            default=None,
        )
        for n in parents
    }
    traversals = [
        lambda: resolve_chains(edges_df),
        lambda: propagate_levels_down(edges_df),
        lambda: propagate_marks_up(
            edges_df.selectExpr("node", "parent", "level IS NOT NULL AS marked")
        ),
        lambda: compute_subtree_totals(
            edges_df.selectExpr("node", "parent", "1L AS size"), ["size"]
        ),
    ]
    chains_df, levels_df, marked_df, sizes_df = run_concurrently(
        spark, lambda run: run(), traversals
    )
    assert to_sorted_rows(chains_df) == sort_rows(map(resolve_node, parents))
    assert to_sorted_rows(levels_df) == sort_rows(min_levels.items())
    assert to_sorted_rows(marked_df) == sort_rows(
        {(ancestor,) for node in levels for ancestor in walk_up(node)}
    )
    assert to_sorted_rows(sizes_df) == sort_rows(
        Counter(ancestor for node in parents for ancestor in walk_up(node)).items()
    )


def test_connected_components_on_chain_star_and_random_edges(spark, draw):
    chain = draw.sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((700, n) for n in range(600, 800))]
    edges += [(draw.randint(1000, 1200), draw.randint(1000, 1200)) for _ in range(110)]
    components = []
    for edge in edges:
        overlapping = [comp for comp in components if comp.intersection(edge)]
        components = [comp for comp in components if comp not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = [
        (node, min(comp)) for comp in components for node in comp if node != min(comp)
    ]
    assert to_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sort_rows(expected)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_distance", "rows_per_tile"), [(1, 8), (2, 8), (2, 1000), (3, 1000)]
)
def test_find_similar_texts_matches_brute_force(
    spark, draw, max_distance, rows_per_tile
):
    def apply_random_edits(text):
        for _ in range(draw.randint(0, 3)):
            pos = draw.randint(0, len(text))
            text = (
                text[:pos]
                + draw.choice(["", "a", "é", "🚂"])
                + text[pos + draw.randint(0, 1) :]
            )
        return text

    base_texts = ["a", "abab", "aaaaaaa", "tin works", "the mill trading post and kin"]
    rows = [
        (n, draw.randint(0, 1), apply_random_edits(draw.choice(base_texts)))
        for n in range(300)
    ]
    pairs = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    texts_df = spark.createDataFrame(rows, "id long, block int, text string")
    result_df = find_similar_texts(texts_df, max_distance, rows_per_tile)
    assert to_sorted_rows(result_df) == sort_rows(
        pair for pair in pairs if pair[2] <= max_distance
    )


@pytest.mark.parametrize(("min_similarity", "min_size"), [(0.2, 5), (0.5, 1)])
def test_find_similar_sets_matches_brute_force(spark, draw, min_similarity, min_size):
    sets = [
        {0, *draw.sample(range(70), draw.choice([0, 2, 4, 5, 6, 12, 25, 60]))}
        for _ in range(120)
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = spark.createDataFrame(rows, "owner long, item int")
    eligible_sets = [
        (n, items) for n, items in enumerate(sets) if len(items) >= min_size
    ]
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    ]
    expected = sort_rows(pair for pair in pairs if pair[3] >= min_similarity)
    assert (
        to_sorted_rows(find_similar_sets(members_df, min_similarity, min_size))
        == expected
    )
