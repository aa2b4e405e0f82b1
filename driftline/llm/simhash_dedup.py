"""Near-duplicate documents: SimHash fingerprints within a few bits of each other.

The search for close fingerprints follows the general pigeonhole principle. The 64 bits are
split into groups, and each group has its own distance up to which it is searched; as long as
these distances add up to the allowed distance less the number of groups plus one, no close
pair is missed. Bits that vary together share a group, which keeps the groups independent. A
sample of fingerprints tells how many candidates each group would give at each distance, and
a dynamic program chooses the cheapest distances. Candidates are then compared on all bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

from .blocks import meeting_places
from .components import connected_components, roots

SAMPLE = 3_000
BLOCK = 1_024
ROWS_PER_TASK = 20_000
#: What a comparison costs beside a row that is shuffled.
PAIR_COST = 0.005
#: What planning one more probed value costs, in the same measure.
PROBE_COST = 1_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The majority bits of the shingles' hashes, as a signed integer; 0 for a text without words.

    Words are split at ASCII white space and A-Z lower-cased; a text of fewer words than a
    shingle has is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ones, spans = np.zeros(64, np.int64), list(zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False))
    for i in range(0, len(spans), 1 << 16):
        digests = b"".join([xxhash.xxh64_digest(line[a:b], 42) for a, b in spans[i : i + (1 << 16)]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


@dataclass(frozen=True)
class Search:
    """Groups of bits, each with the distance up to which it is searched (-1: not at all)."""

    masks: tuple[int, ...]
    distances: tuple[int, ...]

    def flips(self, group: int) -> list[int]:
        """What to exclusive-or with a value to reach every value within the group's distance, itself first."""
        bits = [1 << i for i in range(64) if self.masks[group] >> i & 1]
        return [sum(c) for d in range(self.distances[group] + 1) for c in combinations(bits, d)]


def plan_search(sample: np.ndarray, total: int, max_distance: int) -> Search:
    """The cheapest search for ``total`` fingerprints distributed like ``sample`` (uint64)."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(0)
    together = np.abs(bits.T @ bits)
    a, b = np.triu_indices(len(sample), 1)
    apart = sample[a] ^ sample[b]
    best = (float("inf"), None)
    for n in range(1, max_distance + 2):
        left, masks = list(range(64)), []
        for g in range(n):
            own = [max(left, key=lambda i: together[i, left].sum())]
            left.remove(own[0])
            while len(own) < 64 * (g + 1) // n - 64 * g // n:
                own.append(max(left, key=lambda i: together[i, own].sum()))
                left.remove(own[-1])
            masks.append(sum(1 << i for i in own))
        cheapest = {0: (0.0, ())}  # by the sum of distance + 1 over the groups so far
        for mask in masks:
            near = np.bincount(np.bitwise_count(apart & np.uint64(mask)), minlength=65).cumsum() / max(len(apart), 1)
            width, options = mask.bit_count(), {}
            for used, (cost, chosen) in cheapest.items():
                for d in range(-1, max_distance + 1 - used):
                    own = (total + PROBE_COST) * sum(comb(width, i) for i in range(d + 1)) + PAIR_COST * near[d] * total**2 if d >= 0 else 0
                    options[used + d + 1] = min(options.get(used + d + 1, (float("inf"),)), (cost + own, (*chosen, d)))
            cheapest = options
        cost, distances = cheapest[max_distance + 1]
        if cost < best[0]:
            best = (cost, Search(tuple(masks), distances))
    return best[1]


def _linked(values: np.ndarray, own: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs, one of each being an ``own`` entry, whose values differ in at most ``most`` bits."""
    found = [(np.flatnonzero(np.bitwise_count(values ^ values[i]) <= most), i) for i in np.flatnonzero(own)]
    return np.concatenate([j for j, _ in found]), np.concatenate([np.full(len(j), i) for j, i in found])


def close_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b: ids) that connect exactly the fingerprints connected by distances up to ``max_distance``.

    ``prints`` has one row (id, fp) per distinct fingerprint. Each bucket of candidates returns
    a spanning forest, not its pairs, and a bucket above ``BLOCK`` entries is spread over tasks
    that compare two blocks each.
    """
    total = prints.count()
    sample = np.array([r.fp for r in prints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    search = plan_search(sample, total, max_distance)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    groups = [g for g, d in enumerate(search.distances) if d >= 0]
    probes = F.array(*[F.struct(F.lit(g).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(search.masks[g]))).bitwiseXOR(F.lit(signed(x))).alias("value"), F.lit(x == 0).alias("own"))
                       for g in groups for x in search.flips(g)])
    rows = prints.select("id", "fp", F.explode(probes).alias("p")).select("id", "fp", "p.*")
    placed = meeting_places(rows, rows.where("own"), ["part", "value"], "fp", BLOCK)
    task = F.pmod("place", F.lit(1 + total * sum(len(search.flips(g)) for g in groups) // ROWS_PER_TASK))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        ids, fps, own = rows.id.to_numpy(), rows.fp.to_numpy().view(np.uint64), rows.own.to_numpy()
        cuts = np.flatnonzero(np.diff(rows.place.to_numpy())) + 1
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            if b - a > 1 and own[a:b].any():
                root = roots(b - a, *_linked(fps[a:b], own[a:b], max_distance))
                tied = np.flatnonzero(root != np.arange(b - a))
                out.append(np.stack([ids[a:b][tied], ids[a:b][root[tied]]], 1))
        return pd.DataFrame(np.concatenate(out) if out else np.empty((0, 2), np.int64), columns=["a", "b"])

    return placed.select("id", "fp", "own", "place", task.alias("task")).groupBy("task").applyInPandas(compare, "a long, b long")


def _components(prints: DataFrame, node: Column, max_distance: int) -> DataFrame:
    """fp and component_id for every distinct ``fp``, the smallest id that links reach; ``node`` aggregates a fingerprint's rows to its id."""
    distinct = materialize(prints.groupBy("fp").agg(node.alias("id")), "distinct-fingerprints")
    parts = connected_components(close_links(distinct, max_distance))
    return distinct.join(parts, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id that links of close fingerprints reach.

    Texts without words share fingerprint 0 and link like any other; a document linked to
    none is its own component. Rows without a doc_id are left out.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.where("doc_id is not null").select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    return prints.join(_components(prints, F.min("doc_id"), max_distance), "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near duplicates, one with the smallest doc_id.

    Rows are told apart by id and text, so a row that was delivered twice stays once, and
    different texts under one id are not taken for duplicates. Rows without a doc_id all stay.
    """
    ship_package(docs.sparkSession)
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    prints = materialize(keyed.where("doc_id is not null").select("doc_id", "_text", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    groups = _components(prints, F.min("fp"), max_distance)
    first = (prints.groupBy("fp").agg(F.min(F.struct("doc_id", "_text")).alias("first")).join(groups, "fp")
             .groupBy("component_id").agg(F.min("first").alias("first")).select("first.*"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("doc_id"))
    kept = keyed.join(first, ["doc_id", "_text"], "left_semi").withColumn("_copy", copy).where("_copy = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near duplicates that it belongs to."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
