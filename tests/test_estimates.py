from pyspark.sql import functions as F

from graphloom.operators import algorithms, sketches
from graphloom.sources.tables import materialize, read_table


def test_heavy_hitters_on_skewed_made_up_keys(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)]
    keys = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r.key: r.est for r in sketches.heavy_hitters(keys, 0.01, 200).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 9000 / 201


def test_sampled_wedges_estimate_triangles(spark):
    # A made-up graph of 300 nodes with a hub, where about one in five pairs is linked.
    pairs = spark.range(300).select(F.col("id").alias("src")).join(spark.range(300).select(F.col("id").alias("dst")))
    edges = materialize(pairs.where("src < dst and (src = 0 or pmod(xxhash64(src, dst), 5) = 0)"))
    exact = algorithms.triangle_count(edges)
    assert algorithms.triangle_estimate(edges) == exact
    sampled = algorithms.triangle_estimate(edges, sample=1000, closed=2500)
    assert sampled != exact and abs(sampled - exact) <= 0.06 * exact
    assert algorithms.triangle_estimate(edges.limit(0)) == 0


def test_sampled_product_keeps_its_error(spark, small_dir):
    from graphloom.operators.matrix import multiply, stored_entries

    t = read_table(spark, small_dir, "matrix_entries")
    m, n = stored_entries(t, "M"), stored_entries(t, "N")
    exact = {(r.i, r.j): r.v for r in multiply(m, n).collect()}
    norm = sum(v * v for v in exact.values()) ** 0.5
    for error in (0.05, 0.2):
        sampled = {(r.i, r.j): r.v for r in sketches.sampled_product(m, n, error).collect()}
        assert len(sampled) < len(exact)
        off = sum((exact[c] - sampled.get(c, 0.0)) ** 2 for c in exact) ** 0.5
        assert 0 < off <= 1.5 * error * norm
