from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.operators import joins, matrix
from graphloom.sources.text import read_matrix_cells, write_matrix_cells

SQL_DIR = Path(matrix.__file__).parent


def _entries(spark, rows):
    return spark.createDataFrame(
        [(n, i, j, float(v)) for n, (i, j, v) in enumerate(rows)], "entry_id long, i long, j long, v double"
    )


def test_cancelling_repeated_and_wide(spark):
    m = _entries(spark, [(0, 0, 2), (0, 1, 1)])
    n = _entries(spark, [(0, 0, 3), (1, 0, -6)])
    assert [tuple(r) for r in matrix.multiply(m, n).collect()] == [(0, 0, 0.0)]
    m = _entries(spark, [(0, 0, 1), (0, 0, 2), (1, 5, 9)])
    n = _entries(spark, [(0, 0, 4)])
    assert [tuple(r) for r in matrix.multiply(m, n).collect()] == [(0, 0, 12.0)]
    m = _entries(spark, [(40000, 0, 16777217)])
    n = _entries(spark, [(0, 0, 1)])
    assert [tuple(r) for r in matrix.multiply(m, n).collect()] == [(40000, 0, 16777217.0)]


def test_frequent_index_is_spread_over_tasks(spark):
    # Made-up entries: index 0 holds 4,500 entries on one side and 2,500 on the other.
    left = spark.range(5000).selectExpr("id AS a", "IF(id < 4500, 0, id) AS k")
    right = spark.range(3000).selectExpr("id AS b", "IF(id < 2500, 0, id + 2000) AS k")
    joined = joins.spread_join(left, right, "k")
    assert joined.columns == ["k", "a", "b"]
    assert joined.distinct().count() == joined.count() == left.join(right, "k").count()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = joins.spread_join(left, right, "k").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(pairs) >= 4 and max(r["count"] for r in pairs) < 0.5 * 4500 * 2500


def test_differing_cells(spark):
    inf, nan = float("inf"), float("nan")
    ours = [(0, 0, 1.0), (0, 1, 1.0), (0, 2, inf), (0, 3, nan), (0, 4, nan), (0, 5, inf), (1, 0, 2.0)]
    given = [(0, 0, 1.005), (0, 1, 1.5), (0, 2, inf), (0, 3, nan), (0, 4, 1.0), (0, 5, -inf), (2, 0, 0.0)]
    a, b = (spark.createDataFrame(rows, "i long, j long, v double") for rows in (ours, given))
    found = matrix.differing_cells(a, b).orderBy("i", "j").collect()
    assert [(r.i, r.j) for r in found] == [(0, 1), (0, 4), (0, 5), (1, 0), (2, 0)]
    assert (found[3].v_computed, found[3].v_solution) == (2.0, None)
    assert (found[4].v_computed, found[4].v_solution) == (None, 0.0)
    assert matrix.differing_cells(a, a).count() == 0


@pytest.mark.parametrize("odd", [float("nan"), float("inf")])
def test_no_singular_value_with_odd_cells(spark, odd):
    rows = [(1, 0, 0, 2.0, "f", 1), (2, 1, 0, odd, "f", 2), (3, 1, 1, -1.0, "f", 3)]
    entries = spark.createDataFrame(rows, "entry_id long, i long, j long, v double, src_file string, line_no long")
    assert np.isnan(matrix.top_singular_value(entries))


def test_compressed_cell_lines_read_back(spark, scratch):
    cells = spark.createDataFrame([(1, 2, 0.25), (-3, 4, float("inf")), (5, 6, -1e-9)], "i long, j long, v double")
    write_matrix_cells(cells, str(scratch / "cells"), compression="gzip")
    assert {path.suffix for path in (scratch / "cells").glob("part-*")} == {".gz"}
    found, bad = read_matrix_cells(spark, str(scratch / "cells"))
    assert sorted(found.collect()) == sorted(cells.collect()) and bad.isEmpty()
