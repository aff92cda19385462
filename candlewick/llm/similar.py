"""Near-duplicate texts: an exact Jaccard join on word shingles with prefixes of adaptive length.

The corpus orders all shingles, rarest first.  Two similar texts must share a shingle among the first few of both:
their prefixes.  A longer prefix, by m - 1 shingles, must share m of them.  Each text takes the length for which its
estimated cost is lowest: prefix shingles to match, by how common they are, and texts to compare afterwards.  Texts
meet by the shortest prefixes, and only those that share enough of the longer ones are compared.

Texts with equal sets stand for one another, and large groups of similar texts are not spread into all their pairs.
First each text is compared with the most typical text of each of its prefix shingles, which links most of a group.
Then only pairs of texts that are still apart are searched and compared, so no link between groups is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.blocks import ask_corpus, in_blocks, merge, pack, requests, unpack
from candlewick.llm.components import connected_components
from candlewick.llm.words import WHITE_SPACE, hash_shingles, hash_words, mix, text_chunks

# Bits of a shingle's hash by which the corpus counts it; the join itself uses all 64.
KEY_BITS = 48

# Longest extension of a prefix, and what comparing two texts costs, in lookups.
MOST_MATCHES, COMPARISON = 4, 20

SIGNATURE = (
    "doc_id long, n_shingles int, node long, length int, matches int, rare int,"
    " leads array<struct<shingle: long, reach: int>>, shingles array<long>"
)


def _shingles(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts of a block and each text's first."""
    hashes, first = [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_chunks(texts["text"]):
        own, starts = hash_shingles(*hash_words(data, offsets, WHITE_SPACE), size)
        first.append(starts[1:] + first[-1][-1])
        hashes.append(own)
    return np.concatenate(hashes), np.concatenate(first)


def _ask(texts: pa.Table, size: int, ranges: int) -> pa.Table:
    hashes, _ = _shingles(texts, size)
    keys, counts = np.unique(hashes >> np.uint64(64 - KEY_BITS), return_counts=True)
    return requests(keys, counts, texts["block"][0].as_py(), ranges, KEY_BITS)


def _answer(table: pa.Table) -> pa.Table:
    _, totals, places = merge(table)
    return pa.table(
        {"block": table["block"], "range": table["range"], "counts": pa.array([pack(totals[at]) for at in places], pa.binary())}
    )


def choose_prefix(uses: np.ndarray, percent: int) -> tuple[int, int]:
    """Length of a text's prefix, given the counts of all its shingles in order, and how many of it must match."""
    n = len(uses)
    smallest_partner = -(-percent * n // 100)
    overlap = -(-percent * (n + smallest_partner) // (100 + percent))
    lookups = np.cumsum(np.where(uses > 1, uses, 0))
    options = range(1, min(MOST_MATCHES, overlap) + 1)
    cost = {m: lookups[n - overlap + m - 1] * (1 + COMPARISON / m**2) for m in options}
    matches = min(cost, key=cost.get)
    return n - overlap + matches, matches


def _sign(texts: pa.Table, told: pa.Table, size: int, percent: int) -> pa.Table:
    hashes, first = _shingles(texts, size)
    _, at = np.unique(hashes >> np.uint64(64 - KEY_BITS), return_inverse=True)
    counts = np.concatenate([unpack(c.as_py()) for c in told["counts"]] or [np.zeros(0, np.uint64)])[at]
    rows = []
    for doc_id, start, end in zip(texts["doc_id"].to_pylist(), first[:-1], first[1:]):
        if start == end:
            rows.append((doc_id, 0, None, 0, 0, 0, [], []))
            continue
        own, where = np.unique(hashes[start:end], return_index=True)
        uses, n = counts[start:end][where], len(own)
        node = int(mix(own).sum().astype(np.int64))
        order = np.lexsort((own, uses))
        rare = int(np.count_nonzero(uses == 1))
        length, matches = choose_prefix(uses[order], percent)
        # Largest partner that may still share enough when this is the first shared shingle; those that no other text
        # has are never shared.
        places = np.arange(rare, length - matches + 1)
        reach = (n - places) * (100 + percent) // percent - n
        keep = reach >= -(-percent * n // 100)
        leads = list(zip(own[order[places[keep]]].view(np.int64).tolist(), reach[keep].tolist()))
        shingles = own[order].view(np.int64) if leads else []
        rows.append((doc_id, n, node, length, matches, rare * 1000 // n, leads, shingles))
    pair = pa.struct([("shingle", pa.int64()), ("reach", pa.int32())])
    kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.int32()] * 3, pa.list_(pair), pa.list_(pa.int64())]
    names = ["doc_id", "n_shingles", "node", "length", "matches", "rare", "leads", "shingles"]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose prefixes share enough and whose sets reach the threshold."""
    prefix = F.slice("shingles", 1, F.col("length"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"), prefix.alias("start_x"), F.col("matches").alias("m"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"), prefix.alias("start_y"), F.col("matches").alias("n"))
    met = F.size(F.array_intersect("start_x", "start_y")) >= F.least("m", "n")
    shared = F.size(F.array_intersect("x", "y"))
    enough = shared * (100 + percent) >= percent * (F.size("x") + F.size("y"))
    return pairs.join(left, "a").join(right, "b").where(F.when(met, enough)).select("a", "b")


def similar_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100 of their sets of word shingles.

    Words are runs of anything but ASCII white space, A-Z lowered.  A text with fewer words than a shingle has its
    whole sequence as its only one.  Returns per row ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that links lead to, its own included.  A text without words has no shingles and
    no links.  Null ids are never the smallest.  Needs a checkpoint folder.
    """
    rows, blocks = in_blocks(documents, id_col, text_col)
    ranges = max(1, blocks // 4)
    signed = ask_corpus(
        rows,
        partial(_ask, size=shingle_words, ranges=ranges),
        _answer,
        "block int, range int, counts binary",
        partial(_sign, size=shingle_words, percent=percent),
        SIGNATURE,
    ).checkpoint()
    leaders = signed.where(F.size("leads") > 0).dropDuplicates(["node"])
    sets = leaders.select("node", "length", "matches", "shingles")
    tokens = leaders.select("node", F.col("n_shingles").alias("n"), "rare", F.explode("leads").alias("p"))
    tokens = tokens.select("node", "n", "rare", "p.shingle", "p.reach")
    typical = tokens.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("n").alias("least"), F.min(F.struct("rare", "node", "n", "reach")).alias("t")
    )
    shared = typical.where("texts > 1").select(
        "shingle", "least", F.col("t.node").alias("typical"), F.col("t.n").alias("typical_n"), F.col("t.reach").alias("typical_reach")
    )
    tokens = tokens.join(shared, "shingle").where("reach >= least").drop("rare", "least").checkpoint()

    first = tokens.where("node <> typical AND n <= typical_reach AND typical_n <= reach")
    near = _similar(first.select(F.col("node").alias("a"), F.col("typical").alias("b")).distinct(), sets, percent)
    near = near.checkpoint()
    groups = connected_components(near)

    own = groups.withColumnRenamed("component", "own")
    main = groups.select(F.col("node").alias("typical"), F.col("component").alias("main"))
    placed = tokens.join(own, "node", "left").join(main, "typical", "left").select(
        "shingle", "node", "n", "reach", F.coalesce("own", "node").alias("own"), F.coalesce("main", "typical").alias("main")
    )
    apart = placed.where("own <> main")
    others = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "reach", "own", "main")])
    pairs = (
        apart.join(others, "shingle")
        .where("own <> other_own AND n <= other_reach AND other_n <= reach AND (other_own = other_main OR node < other_node)")
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )
    links = near.unionByName(_similar(pairs, sets, percent))
    groups = connected_components(links)

    grouped = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    grouped = grouped.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "node").alias("group"))
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
