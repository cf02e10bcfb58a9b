"""Connected components of listings that share a phone number or web host.

Links are never materialised as id pairs: a phone shared by a third of all
listings would make that quadratic.  Each listing is instead joined to its
link values (``p:<phone>``, ``h:<host>``), a bipartite edge list linear in
the data, and component labels propagate over it: every value takes the
least label of its listings, every listing the least label of its values.
A listing that finds a smaller label also passes it on to the listing whose
label it held, and each listing then jumps to its label's own label.  Whole
groups so move at once, and the rounds grow with the logarithm of the longest
chain.  Each round is written to the checkpoint folder to cut the lineage; the
loop on the driver only looks for a changed label and ends when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import ensure_checkpoint_dir


def website_host(url):
    """Host of a web address: after ``://`` up to ``/``, ``?`` or the end,
    lower-cased, without a leading ``www.``; NULL when empty."""
    host = F.lower(F.regexp_extract(url, r"://([^/?]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host == "", F.lit(None).cast("string")).otherwise(host)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its component.

    ``nodes``: one column ``id``.  ``edges``: ``id`` and ``link`` (a shared
    value); two nodes with a common link are connected.  Returns ``id`` and
    ``label``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("id", "link").distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        per_link = edges.join(labels, "id").groupBy("link").agg(F.min("label").alias("found"))
        per_node = edges.join(per_link, "link").groupBy("id").agg(F.min("found").alias("found"))
        found = labels.join(per_node, "id", "left").select("id", "label", F.least("label", "found").alias("found")).checkpoint()
        smaller = found.where(F.col("found") < F.col("label"))
        if smaller.isEmpty():
            return labels
        passed_on = smaller.groupBy(F.col("label").alias("id")).agg(F.min("found").alias("passed"))
        hooked = found.join(passed_on, "id", "left").select("id", F.least("found", "passed").alias("label")).checkpoint()
        own = hooked.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = hooked.join(own, "label").select("id", F.least("label", "next").alias("label")).checkpoint()


def duplicate_listing_clusters(current: DataFrame) -> DataFrame:
    """Clusters of current listings linked by an exact phone or a web host.

    One row per distinct non-NULL id: ``cluster_id`` (least id of its
    component) and ``cluster_size`` (ids in it); singletons included.
    """
    rows = current.where(F.col("id").isNotNull())
    nodes = rows.select("id").distinct()
    phones = rows.where(F.col("phone").isNotNull()).select("id", F.concat(F.lit("p:"), F.col("phone")).alias("link"))
    host = website_host(F.col("website_url"))
    hosts = rows.where(host.isNotNull()).select("id", F.concat(F.lit("h:"), host).alias("link"))
    labels = connected_components(nodes, phones.unionByName(hosts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
