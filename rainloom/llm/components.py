"""Connected components of an edge list, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.rows import salted_join
from rainloom.llm.text import let
from rainloom.workspace import materialize

# Graphs up to this size are solved in the arrays of a single row, avoiding a long tail of nearly empty passes.
FINAL_PASS_MAX_EDGES = 200_000


def connected_components(
    edges: DataFrame, final_pass_max_edges: int = FINAL_PASS_MAX_EDGES
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest node it is connected to.

    Each pass merges every node into its minimum neighbour under a reseeded hash order, then contracts the edges
    to those between merged nodes. This shrinks even a long chain geometrically, and repeats until at most
    `final_pass_max_edges` remain. Nodes may be of any sortable type. Self-loops are ignored.
    """
    edges, mappings = _deduplicate_edges(edges), []
    while (n_edges := edges.count()) > final_pass_max_edges:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        for endpoint in ("a", "b"):
            labelled = salted_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = labelled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _deduplicate_edges(edges)
    components = (
        materialize(_finalize_components(edges, n_edges))
        if n_edges
        else edges.toDF("node", "component").limit(0)
    )
    if not mappings:
        return components
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping.drop("n_rows"), components))
    min_nodes = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("n_rows")
    )
    return salted_join(components, materialize(min_nodes), ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Map each row's `component` through the node-to-component mapping, leaving unmatched values unchanged."""
    joined = df.join(components.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("order"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("n_rows")
    )


def _finalize_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Index the nodes in sorted order, then hook roots under smaller roots until no edge connects two trees."""
    endpoints = edges.coalesce(1).withColumn("link", F.monotonically_increasing_id())
    endpoints = endpoints.select("link", F.explode(F.array("a", "b")).alias("node"))
    indexed = endpoints.withColumn(
        "number", F.dense_rank().over(Window.orderBy("node")) - 1
    )
    graph = indexed.agg(
        F.sort_array(F.collect_set("node")).alias("nodes"),
        F.sort_array(F.collect_list(F.struct("link", "number")))["number"].alias(
            "ends"
        ),
    )
    nodes = F.col("nodes")
    depth = (2 * n_edges).bit_length()
    pairs = F.transform(
        _index_range(F.size("ends") / 2),
        lambda i: _ordered_pair(F.col("ends")[2 * i + 1], F.col("ends")[2 * i]),
    )
    initial_state = F.struct(
        _index_range(F.size(nodes)).alias("roots"), pairs.alias("pairs")
    )

    def run_iteration(state: Column, _: Column) -> Column:
        return F.when(
            F.size(state["pairs"]) > 0, _hook_and_compress(state, depth)
        ).otherwise(state)

    def label_node(root: Column, index: Column) -> Column:
        return F.struct(nodes[index].alias("node"), nodes[root].alias("component"))

    # Every two hooking rounds at least halve the number of trees that still have an edge to another tree.
    final_state = F.aggregate(
        _index_range(F.lit(2 * depth)), initial_state, run_iteration
    )
    return graph.select(F.inline(F.transform(final_state["roots"], label_node)))


def _hook_and_compress(state: Column, depth: int) -> Column:
    """Hook each root under its smallest adjacent root, then fully compress paths by pointer jumping."""

    def select_min_parents(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda pair, i: ~pair["high"].eqNullSafe(F.get(candidates, i - 1)["high"]),
        )["low"]

    def jump_pointers(parents: Column, _: Column) -> Column:
        return F.transform(parents, lambda parent: parents[parent])

    def contract_edges(roots: Column) -> Column:
        root_pairs = F.transform(
            state["pairs"],
            lambda pair: _ordered_pair(roots[pair["high"]], roots[pair["low"]]),
        )
        return F.struct(
            roots.alias("roots"),
            F.filter(root_pairs, lambda pair: pair["high"] != pair["low"]).alias(
                "pairs"
            ),
        )

    candidates = F.sort_array(
        F.concat(
            state["pairs"],
            F.transform(state["roots"], lambda root, i: _ordered_pair(i, root)),
        )
    )
    return let(
        F.aggregate(
            _index_range(F.lit(depth)),
            let(candidates, select_min_parents),
            jump_pointers,
        ),
        contract_edges,
    )


def _ordered_pair(a: Column, b: Column) -> Column:
    return F.struct(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count.cast("int") - 1)
