"""Command line for the text jobs.

    spark-submit --py-files graphloom.zip -m graphloom following-distribution INPUT OUTPUT
    spark-submit ... -m graphloom follow-adjacency INPUT OUTPUT
    spark-submit ... -m graphloom matrix-product M_INPUT N_INPUT OUTPUT
    spark-submit ... -m graphloom graph-partition INPUT OUTPUT [--seeds 10] [--rounds 8] [--resume]

Inputs are text files or folders. OUTPUT must not exist, except with
``--resume``, which continues a stopped partition run in the same OUTPUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from graphloom.plans import jobs
from graphloom.sources.text import read_text_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom")
    sub = parser.add_subparsers(dest="job", required=True)
    fd = sub.add_parser("following-distribution", help="follows per follower, then followers per count")
    fd.add_argument("input")
    fd.add_argument("output")
    fa = sub.add_parser("follow-adjacency", help="follower lines as a graph for graph-partition")
    fa.add_argument("input")
    fa.add_argument("output")
    mp = sub.add_parser("matrix-product", help="sparse product of two coordinate-text matrices")
    mp.add_argument("m_input")
    mp.add_argument("n_input")
    mp.add_argument("output")
    gp = sub.add_parser("graph-partition", help="nearest-seed clusters of an adjacency-text graph")
    gp.add_argument("input")
    gp.add_argument("output")
    gp.add_argument("--seeds", type=int, default=10)
    gp.add_argument("--rounds", type=int, default=8)
    gp.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"graphloom-{args.job}").getOrCreate()
    if args.job == "following-distribution":
        jobs.run_following_distribution(read_text_lines(spark, args.input), args.output).count()
    elif args.job == "follow-adjacency":
        jobs.run_follow_adjacency(read_text_lines(spark, args.input), args.output).count()
    elif args.job == "matrix-product":
        # The operand is named by the argument it came from, not by its file name.
        m = read_text_lines(spark, args.m_input).withColumn("matrix", F.lit("M"))
        n = read_text_lines(spark, args.n_input).withColumn("matrix", F.lit("N"))
        jobs.run_matrix_product(m.unionByName(n), args.output).count()
    else:
        lines = read_text_lines(spark, args.input)
        jobs.run_graph_partition(lines, args.output, k=args.seeds, max_depth=args.rounds, resume=args.resume).count()


if __name__ == "__main__":
    main()
