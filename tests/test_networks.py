"""Tests for the market basket and graph algorithms against brute-force results on small synthetic inputs."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows, table
from tillstar.analytics.baskets import (
    find_frequent_category_sets,
    compute_product_pair_affinity,
)
from tillstar.analytics.product_network import (
    compute_copurchase_pagerank,
    detect_product_communities,
)
from tillstar.operators.components import connected_components
from tillstar.operators.frames import create_literal_df
from tillstar.sources.shop import Shop


def create_order_items_df(spark, baskets):
    rows = [
        {"order_id": str(n), "product_id": product}
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    return table(spark, "order_item_dataset", rows + rows[::5])


@pytest.fixture
def baskets():
    """Return small baskets skewed towards a few bestsellers, plus overlapping bulk orders, one of them duplicated."""
    rng = random.Random(3)
    products = [f"p{n}" for n in range(120)]
    popularity = [1 / (rank + 1) for rank in range(len(products))]
    small_baskets = [
        set(rng.choices(products, popularity, k=rng.randint(1, 6))) for _ in range(90)
    ]
    bulk_baskets = [set(rng.sample(products, size)) for size in (15, 40, 70, 70)]
    return [
        sorted(basket)
        for basket in [*small_baskets, *bulk_baskets, bulk_baskets[1], {"alone"}]
    ]


@pytest.mark.parametrize("with_sparse_overlaps", [False, True])
def test_pair_affinity_finds_every_repeated_pair(spark, baskets, with_sparse_overlaps):
    if with_sparse_overlaps:
        extra_products = [f"q{n:03d}" for n in range(300)]
        baskets = [
            *baskets,
            ["p0", "p1", *extra_products],
            *[["p0", "q007"]] * 400,
            *(extra_products[n : n + 4] for n in range(0, 300, 2)),
        ]
    support = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count / support[a],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(
        compute_product_pair_affinity(create_order_items_df(spark, baskets)).collect(),
        expected,
    )


def test_pagerank_matches_brute_force_on_explicit_graph(spark, baskets):
    edge_weights = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    degree = Counter(a for a, _ in edge_weights)
    weighted_degree = Counter(a for a, _ in edge_weights.elements())
    scores = dict.fromkeys(weighted_degree, 1.0)
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(weighted_degree, 0.15)
        for (a, b), weight in edge_weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / weighted_degree[a]
    expected = [(product, degree[product], score) for product, score in scores.items()]
    assert_same_rows(
        compute_copurchase_pagerank(create_order_items_df(spark, baskets)).collect(),
        expected,
    )


def test_large_orders_are_not_exploded_into_pairs(spark):
    size = 100_000
    large_order_df = spark.range(size).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    two_item_orders_df = spark.range(size).selectExpr(
        "string(id div 2) AS order_id", "string(id) AS product_id"
    )
    assert (
        compute_product_pair_affinity(large_order_df.union(two_item_orders_df)).count()
        == size // 2
    )
    near_duplicate_df = large_order_df.where("product_id != '0'").selectExpr(
        "'twin'", "product_id"
    )
    ranks_df = compute_copurchase_pagerank(
        large_order_df.union(near_duplicate_df).union(two_item_orders_df), iterations=1
    )
    assert collect_sorted_rows(ranks_df.groupBy("neighbours").count()) == [
        (size - 1, size)
    ]


def test_duplicate_and_near_duplicate_bulk_orders_skip_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr("tillstar.analytics.baskets._overlaps")
    items_df = spark.range(160 * 300).selectExpr(
        "string(id div 300) AS order_id", "string(id % 300) AS product_id"
    )
    pairs_df = compute_product_pair_affinity(
        items_df.where("order_id >= 80 OR order_id != product_id")
    )
    assert collect_sorted_rows(pairs_df.groupBy("together").count()) == [
        (158, 80 * 79 // 2),
        (159, 80 * 220),
        (160, 220 * 219 // 2),
    ]


def test_counts_neighbours_in_large_randomly_overlapping_baskets(spark):
    incidence = np.random.default_rng(0).random((20, 20_000)) < 0.2
    orders, products = np.nonzero(incidence)
    items_df = spark.createDataFrame(
        pa.table({"order_id": orders.astype(str), "product_id": products.astype(str)})
    )
    bitmaps = np.packbits(incidence, axis=1)
    expected = {
        str(product): int(
            np.bitwise_count(np.bitwise_or.reduce(bitmaps[incidence[:, product]])).sum()
        )
        - 1
        for product in set(products)
    }
    assert (
        dict(
            collect_sorted_rows(
                compute_copurchase_pagerank(items_df, iterations=0),
                "product_id",
                "neighbours",
            )
        )
        == expected
    )


def test_finds_all_category_sets_at_or_above_min_support(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("ABCDEFG", rng.randint(1, 5))) for _ in range(100)]
    products_df = table(
        spark,
        "products_dataset",
        [{"product_id": name, "product_category": name} for name in "ABCDEFG"],
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 6)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), len(itemset), count, count / 100)
        for itemset, count in counts.items()
        if count >= 7
    ]
    actual_df = find_frequent_category_sets(
        create_order_items_df(spark, [*baskets, ["unlisted"]]),
        products_df,
        min_support=0.07,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_recovers_planted_communities(spark):
    rng = random.Random(11)
    communities = [[f"{name}{n:02d}" for n in range(12)] for name in "abcd"]
    baskets = [rng.sample(community, 3) for community in communities for _ in range(80)]
    noise_baskets = [
        [rng.choice(community) for community in rng.sample(communities, 2)]
        for _ in range(12)
    ]
    products_by_community = {}
    for product, community_id, _ in collect_sorted_rows(
        detect_product_communities(
            create_order_items_df(spark, [*baskets, *noise_baskets, ["z"]])
        )
    ):
        products_by_community.setdefault(community_id, []).append(product)
    assert sorted(products_by_community.values()) == [*communities, ["z"]]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [f"c{n}" for n in range(150)]
    leaves = [f"leaf{n}" for n in range(150)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_literal_df(spark, edges, "a string, b string")
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y"},
        set(chain),
        {"hub", *leaves},
    ]


def test_community_detection_converges_to_high_modularity_on_sample_extracts(
    spark, caplog
):
    caplog.set_level("DEBUG", "tillstar.analytics.product_network")
    items_df = Shop.from_folder(spark, get_data_dir("sf0.1")).items
    members = (
        items_df.select("order_id", "product_id")
        .distinct()
        .join(detect_product_communities(items_df), "product_id")
        .toPandas()
    )
    members["size"] = members.groupby("order_id").product_id.transform("size")
    members = members[members["size"] > 1]
    same_community_counts = members.groupby(
        ["order_id", "family_id"]
    ).product_id.transform("size")
    intra_community_share = ((same_community_counts - 1) / (members["size"] - 1)).mean()
    random_baseline = (members.family_id.value_counts(normalize=True) ** 2).sum()
    assert intra_community_share - random_baseline > 0.4
    modularity_gains = np.diff(
        [record.args[0] for record in caplog.records if "modularity" in record.msg]
    )
    assert (modularity_gains[:-1] > 1e-4).all() and modularity_gains[-1] <= 1e-4
