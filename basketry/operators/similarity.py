"""Item-to-item cosine similarity over the user-by-product quantities.

Each product is a vector over users (summed quantity per user).  The dot
products of one product with all others are added up at one place, from the
baskets of its buyers, and only its nearest products leave that place: pairs
of products, which grow with the square of a basket, are never shuffled.

A user's whole basket goes to each product in it.  The few baskets of more than
``LARGE_BASKET`` products, such as a reseller's, go once to every task instead.
Squared norms and dot products are exact integers; the cosine is computed
from them last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.matrices import user_product_quantities
from basketry.operators.ranking import positions
from basketry.session import staged

LARGE_BASKET = 256
#: Cells of the user-by-product matrix for each task.
CELLS_PER_TASK = 500_000
#: Products in one row of a large basket or of the norms.
PIECE = 8192
#: Instead of a product's number, in rows that all products of a task need; these come first.
_NORMS, _LARGE = -2, -1


class _Shared:
    """What all products of a task need: the products' squared norms and the large baskets."""

    def __init__(self, width: int):
        self.norms, self.pieces, self.baskets = np.zeros(width, np.int64), [], None

    def _index(self) -> None:
        users, products, amounts = (np.concatenate(c) for c in zip((np.empty(0, np.int64),) * 3, *self.pieces))
        order = np.argsort(users, kind="stable")
        products, amounts = products[order].astype(np.int64), amounts[order]
        size = np.unique(users, return_counts=True)[1]
        ends = np.cumsum(size)
        self.baskets = [(products[end - n : end], amounts[end - n : end]) for n, end in zip(size, ends)]
        by_product = np.argsort(products, kind="stable")
        self.first = np.searchsorted(products[by_product], np.arange(len(self.norms) + 1))
        self.buyer, self.bought = np.repeat(np.arange(len(size)), size)[by_product], amounts[by_product]
        self.pieces = []

    def add_large(self, product: int, dots: np.ndarray) -> None:
        """Add what the buyers with large baskets contribute to the dot products of ``product``."""
        if self.baskets is None:
            self._index()
        here = slice(self.first[product], self.first[product + 1])
        for buyer, amount in zip(self.buyer[here], self.bought[here]):
            products, amounts = self.baskets[buyer]
            dots[products] += amount * amounts

    def nearest(self, product: int, dots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` products with the greatest cosine, and the cosines.

        They are ordered by dot^2 / neighbour's norm^2: that is one division of whole
        numbers, so equal cosines give equal values, which the rounding of the square
        root would tell apart.
        """
        dots[product] = 0
        others = np.flatnonzero(dots > 0)
        dot, norms = dots[others].astype(np.float64), self.norms[others].astype(np.float64)
        value = dot * dot / norms
        if len(value) > k:
            best = np.flatnonzero(value >= np.partition(value, len(value) - k)[len(value) - k])
            others, dot, norms, value = others[best], dot[best], norms[best], value[best]
        order = np.lexsort((others, -value))[:k]
        return others[order], dot[order] / np.sqrt(np.float64(self.norms[product]) * norms[order])


def _nearest_products(width: int, k: int):
    """Arrow function: the ``k`` nearest products of each product, from rows ordered by part and product."""

    def batch_of(found: list) -> pa.RecordBatch:
        size = [len(others) for _, others, _ in found]
        columns = [
            np.repeat([product for product, _, _ in found], size).astype(np.int32),
            np.concatenate([others for _, others, _ in found]).astype(np.int32),
            np.concatenate([cosines for _, _, cosines in found]),
            np.concatenate([np.arange(1, n + 1) for n in size]).astype(np.int64),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["product", "neighbour", "similarity", "rank"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, product, shared, found = None, _NORMS, None, []
        dots = np.zeros(width, np.int64)

        def finish() -> None:
            if product >= 0:
                shared.add_large(product, dots)
                found.append((product, *shared.nearest(product, dots, k)))
                dots[:] = 0

        for batch in batches:
            parts, numbers, weights = (np.asarray(batch.column(c)) for c in ("part", "product", "weight"))
            size = np.diff(np.asarray(batch.column("products").offsets))
            ends = np.concatenate([[0], np.cumsum(size)])
            products, amounts = (np.asarray(batch.column(c).flatten()) for c in ("products", "amounts"))
            edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(numbers) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, len(parts)]) if len(parts) else []:
                if (parts[low], numbers[low]) != (part, product):
                    finish()
                    if parts[low] != part:
                        shared = _Shared(width)
                    part, product = parts[low], int(numbers[low])
                here = slice(ends[low], ends[high])
                if product == _NORMS:
                    shared.norms[products[here]] = amounts[here]
                    continue
                weight = np.repeat(weights[low:high], size[low:high])
                if product == _LARGE:
                    shared.pieces.append((weight, products[here], amounts[here]))
                else:
                    np.add.at(dots, products[here], weight * amounts[here])
            if len(found) * k > 50_000:
                yield batch_of(found)
                found.clear()
        finish()
        if found:
            yield batch_of(found)

    return search


def item_similarity(lines: DataFrame, k: int = 10, large_basket: int = LARGE_BASKET) -> DataFrame:
    """For each product, its k most similar products by cosine (> 0).

    ``product_id, neighbour_id, similarity, rank``; ties go to the smaller
    neighbour id.  Products with a zero vector are left out.
    """
    cells = staged(user_product_quantities(lines).where(F.col("quantity") != 0), "similarity-cells")
    norms = cells.groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("quantity")).alias("norm2"))
    number = (F.col("position") - 1).cast("int").alias("product")
    products = staged(positions(norms, F.col("product_id")).select("product_id", "norm2", number), "similarity-products")
    parts = max(2 * lines.sparkSession.sparkContext.defaultParallelism, cells.count() // CELLS_PER_TASK)

    entry = lambda amount: F.collect_list(F.struct(F.col(amount).alias("amount"), "product")).alias("basket")
    # Baskets are shuffled once for each product in them; with equal amounts side by side they compress better.
    by_amount = lambda basket: F.sort_array(basket).alias("basket")
    baskets = staged(cells.join(products, "product_id").groupBy("user_id").agg(entry("quantity")), "similarity-baskets")
    content = [F.col("basket.product").alias("products"), F.col("basket.amount").alias("amounts")]
    part = F.pmod(F.hash("product"), F.lit(parts)).alias("part")
    small = baskets.where(F.size("basket") <= large_basket).select(by_amount("basket"))
    small = small.select(F.explode("basket").alias("one"), "basket")
    small = small.select(F.col("one.product").alias("product"), F.col("one.amount").alias("weight"), *content)
    # Every product has a row, also one that only large baskets hold.
    nothing = [F.lit(0).cast("long").alias("weight"), F.expr("cast(array() as array<int>) as products"), F.expr("cast(array() as array<bigint>) as amounts")]
    own = small.unionByName(products.select("product", *nothing)).select(part, "product", "weight", "products", "amounts")

    large = baskets.where(F.size("basket") > large_basket)
    large = large.select("*", F.explode(F.sequence(F.lit(1), F.size("basket"), F.lit(PIECE))).alias("at"))
    large = large.select(F.lit(_LARGE).alias("product"), F.col("user_id").alias("weight"), by_amount(F.slice("basket", F.col("at"), F.lit(PIECE))))
    lengths = products.groupBy(F.floor(F.col("product") / PIECE)).agg(entry("norm2"))
    lengths = lengths.select(F.lit(_NORMS).alias("product"), F.lit(0).cast("long").alias("weight"), by_amount("basket"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    common = large.unionByName(lengths).repartition(parts).select(everywhere, "product", "weight", *content)

    found = (
        common.unionByName(own)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "product")
        .mapInArrow(_nearest_products(products.count(), k), "product int, neighbour int, similarity double, rank long")
    )
    neighbours = products.select(F.col("product_id").alias("neighbour_id"), F.col("product").alias("neighbour"))
    return found.join(products, "product").join(neighbours, "neighbour").select("product_id", "neighbour_id", "similarity", "rank")
