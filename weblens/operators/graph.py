"""Link importance over the site's navigation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.storage import shared_dir


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, steps_per_check: int = 10) -> DataFrame:
    """PageRank of weighted directed edges (src, dst, weight); self-loops count.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + D/N), with D
    the rank held by nodes without outgoing edges.  Because the teleport and
    the dangling mass are both spread uniformly, the ranks are the solution y
    of y = (1-d)/N + d * P'y (no dangling term) divided by its sum.  That
    iteration needs no global sum, so ``steps_per_check`` iterations (a join
    and a grouped sum each) run as one plan; the ranks are then checkpointed
    and the change of the normalized ranks is measured.  Stops when it is
    below ``tol`` in sum.  Without edges there are no ranks.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("share")).checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("path")).union(edges.select(F.col("dst").alias("path"))).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("path", F.lit(0.0).alias("rank"))
    teleport = F.lit((1 - damping) / n)

    def step(y: DataFrame) -> DataFrame:
        contrib = trans.join(y.select(F.col("path").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("path")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("_in")
        )
        return nodes.join(contrib, "path", "left").select(
            "path", (teleport + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )

    def normalized(y: DataFrame) -> DataFrame:
        return y.select("path", (F.col("rank") / y.select(F.sum("rank")).scalar()).alias("rank"))

    y = nodes.select("path", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    done, change = 0, float("inf")
    while done < max_iter:
        nxt = y
        for _ in range(steps_per_check):
            nxt = step(nxt)
        nxt = nxt.checkpoint(eager=True)
        done += steps_per_check
        change = (
            normalized(nxt)
            .join(normalized(y).select("path", F.col("rank").alias("_old")), "path")
            .select(F.sum(F.abs(F.col("rank") - F.col("_old"))))
            .first()[0]
        )
        y = nxt
        if change < tol:
            return normalized(y)
    raise RuntimeError(f"ranks still change by {change:g} after {done} steps; raise max_iter or tol")
