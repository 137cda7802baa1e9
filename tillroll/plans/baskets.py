"""Market-basket analysis: co-purchased products, frequent sets, rules, similarity, communities."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.neighbours import nearest_items
from tillroll.operators.pairs import pair_counts
from tillroll.session import ensure_checkpoint_dir


def sale_basket_entries(lines: DataFrame) -> DataFrame:
    """(InvoiceNo, StockCode) of sale invoices (number starting with a digit), known products."""
    return lines.where(
        F.substring("InvoiceNo", 1, 1).rlike("^[0-9]$") & F.col("StockCode").isNotNull()
    ).select("InvoiceNo", "StockCode")


def product_pair_cooccurrence(lines: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` sale invoices together."""
    pairs = pair_counts(sale_basket_entries(lines), "InvoiceNo", "StockCode", min_invoices)
    return pairs.select(F.col("item_a").alias("stock_a"), F.col("item_b").alias("stock_b"), F.col("baskets").alias("invoices"))


def sale_baskets(lines: DataFrame) -> DataFrame:
    """One row per sale invoice with its distinct products (bounded by the catalog)."""
    return sale_basket_entries(lines).groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items"))


def _fp_model(lines: DataFrame, min_support: float, min_confidence: float):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(sale_baskets(lines))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets on at least ``min_support`` of sale invoices (parallel FP-growth)."""
    model = _fp_model(lines, min_support, 0.3)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def association_rules(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules antecedent -> one product, from frequent sets, with confidence, lift and support."""
    model = _fp_model(lines, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def product_similarity_top10(lines: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the k products most similar by cosine of their buyer sets.

    similarity = common buyers / sqrt(buyers of a x buyers of b).  Ranks
    order by the exact ratio common^2 / (buyers a x buyers b) (a correctly
    rounded division, so equal ratios tie exactly), then by product code.
    """
    bought = lines.where(
        F.col("StockCode").isNotNull() & F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0)
    ).select("CustomerID", "StockCode")
    near = nearest_items(bought, "CustomerID", "StockCode", k)
    similarity = F.col("common") / F.sqrt(F.col("item_baskets") * F.col("other_baskets"))
    return near.select(F.col("item").alias("StockCode"), "other", similarity.alias("similarity"), F.col("rank").cast("int"))


def product_copurchase_communities(lines: DataFrame, min_invoices: int = 10, iterations: int = 10) -> DataFrame:
    """Communities of products in the co-purchase graph, by weighted label propagation.

    Nodes are products on sale invoices; an edge joins two products bought
    together on at least ``min_invoices`` invoices, weighted by that
    count.  Every product starts with its own code as label; each round a
    product takes the label with the largest total edge weight among its
    neighbours (its own label counts with the largest single weight, ties
    to the smallest label).  Rounds are checkpointed to the shared folder
    so the plan does not grow; it stops early once no label changes.
    Products without edges stay alone.

    Output: StockCode, community (the label), community_size.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    edges = product_pair_cooccurrence(lines, min_invoices)
    ways = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("stock_a", "stock_b"), ("stock_b", "stock_a"))]
    und = edges.select(F.inline(F.array(*ways)), F.col("invoices").alias("w")).checkpoint()
    nodes = sale_basket_entries(lines).select("StockCode").distinct()
    labels = nodes.select(F.col("StockCode").alias("node"), F.col("StockCode").alias("label")).checkpoint()
    self_weight = und.groupBy("src").agg(F.max("w").alias("w")).select(F.col("src").alias("node"), "w")
    for _ in range(iterations):
        previous = labels
        votes = und.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src", "label").agg(F.sum("w").alias("w"))
        own = labels.join(self_weight, "node").select(F.col("node").alias("src"), "label", "w")
        tally = votes.unionByName(own).groupBy("src", "label").agg(F.sum("w").alias("w"))
        best = tally.groupBy("src").agg(F.min_by("label", F.struct(-F.col("w"), F.col("label"))).alias("new"))
        labels = (
            labels.join(best.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("new", "label").alias("label"))
            .checkpoint()
        )
        changed = labels.join(previous.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        if changed.isEmpty():
            break
    size = F.count("*").over(Window.partitionBy("label"))
    return labels.select(F.col("node").alias("StockCode"), F.col("label").alias("community"), size.alias("community_size"))
