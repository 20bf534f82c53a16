"""URL rules and block lists, looked up in Bloom filter cascades."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hydroroll.llm.tables import free_name
from hydroroll.sources.tables import stored

#: What a key is listed as; it can be several of these.
ALLOWED, BLOCKED, BAD_HOST = 1, 2, 4


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty for null and without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def hosts_naming(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """(host): the domains of ``pages`` (url) that have one of ``words`` between dots or hyphens.

    ``m.free-bets.example.net`` names bets and gives ``free-bets.example.net``.
    """
    named = rf"(?:^|\.)((?:[^.]*-)?(?:{'|'.join(words)})(?:-[^.]*)?\..+)$"
    return pages.select(F.regexp_extract(url_parts("url")[0], named, 1).alias("host")).where("host <> ''").distinct()


class Cascade:
    """Exact membership in a list, for the keys of a known universe.

    The first Bloom filter holds the listed keys, the second the unlisted ones
    that the first lets through, the third the listed ones that the second
    lets through, and so on until nothing gets through wrongly. Two 64-bit
    numbers stand for a key.
    """

    def __init__(self, levels: list[tuple[int, int, np.ndarray]]):
        self.levels = levels  # hashes, bits, marks

    @classmethod
    def over(cls, one: np.ndarray, two: np.ndarray, listed: np.ndarray) -> Cascade:
        cascade = cls([])
        inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
        wrong = min(0.5, 0.7 * len(inside) / max(1, len(outside)))  # makes the levels smallest in all
        while len(inside):
            hashes = max(1, round(-np.log2(wrong))) if wrong else 1
            bits = 64 + int(len(inside) * hashes / np.log(2))
            marks = np.zeros(bits, bool)
            marks[places(one[inside], two[inside], len(cascade.levels), hashes, bits)] = True
            cascade.levels.append((hashes, bits, np.packbits(marks)))
            through = cascade.passes(len(cascade.levels) - 1, one[outside], two[outside])
            inside, outside, wrong = outside[through], inside, 0.5
        return cascade

    def passes(self, level: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        hashes, bits, marks = self.levels[level]
        at = places(one, two, level, hashes, bits)
        return (marks[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0)

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(one), bool), np.arange(len(one))
        for level in range(len(self.levels)):
            left = left[self.passes(level, one[left], two[left])]
            found[left] = level % 2 == 0
        return found


def places(one: np.ndarray, two: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """(hashes, keys): the bits that mark each key in a level of a cascade."""
    turns = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] + np.uint64(level << 8)
    mixed = (one ^ (turns * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29)) ^ two) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits)).astype(np.int64)


def cascades(universe: DataFrame, shards: int) -> DataFrame:
    """(shard, kind, level, hashes, bits, marks): a cascade per shard and kind of listing.

    ``universe`` (one, two, listed) has each key once; hashes deal them to the shards.
    """

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        one, two, listed = keys["one"].to_numpy().view(np.uint64), keys["two"].to_numpy().view(np.uint64), keys["listed"].to_numpy()
        rows = []
        for kind in ALLOWED, BLOCKED, BAD_HOST:
            levels = Cascade.over(one, two, listed & kind > 0).levels
            rows += [(keys["shard"].iloc[0], kind, i, hashes, bits, marks.tobytes()) for i, (hashes, bits, marks) in enumerate(levels)]
        return pd.DataFrame(rows, columns=["shard", "kind", "level", "hashes", "bits", "marks"])

    sharded = universe.withColumn("shard", F.pmod("two", F.lit(shards)))
    return sharded.groupBy("shard").applyInPandas(build, "shard long, kind int, level int, hashes int, bits long, marks binary")


class Keys:
    """The keys of a URL that a rule can equal: the last parts of its host, and the first characters of its path."""

    def __init__(self, lengths: list[tuple[int, int]]):
        self.lengths = lengths  # parts of the host and characters of the path, for each length that a listed key has

    def of(self, host: str, path: str) -> list[str | None]:
        ends, dots = [host], host.count(".") + 1
        most = min(dots, max((parts for parts, _ in self.lengths), default=0))
        if most:
            labels = host.rsplit(".", most)[-most:]
            ends = [".".join(labels[-parts:]) for parts in range(1, most + 1)]
        return [ends[parts - 1] + path[:characters] if parts <= dots and characters <= len(path) else None for parts, characters in self.lengths]

    @staticmethod
    def numbers(keys: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes for each key: 128 bits."""
        data = [k.encode() for k in keys]
        return tuple(np.array([xxh64_intdigest(k, seed) for k in data], np.uint64) for seed in (1, 2))


def universe_of(urls: DataFrame, listed: DataFrame, keys: Keys) -> DataFrame:
    """(one, two, listed) for each distinct key of ``urls`` (host, path): what it is ``listed`` (key, listed) as, 0 for most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k for host, path in zip(*(c.to_pylist() for c in batch.columns), strict=True) for k in keys.of(host, path)} - {None}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["key"])

    asked = urls.mapInArrow(run, "key string").select("key", F.lit(0).alias("listed"), F.lit(True).alias("asked"))
    found = asked.union(listed.select("key", "listed", F.lit(False))).groupBy("key").agg(F.bit_or("listed").alias("listed"), F.max("asked").alias("asked"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(n.view(np.int64)) for n in keys.numbers(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["one", "two", "listed"])

    return found.where("asked").select("key", "listed").mapInArrow(number, "one long, two long, listed int")


def looked_up(filters: DataFrame, keys: Keys, shards: int, part: int, parts: int) -> Callable[..., Column]:
    """A function of (host, path, found): rule and verdict, and ``found`` with what this part of the filters lists each key as."""
    levels: dict[tuple[int, int], list] = {}
    for r in filters.where(F.col("shard") % parts == part).orderBy("shard", "kind", "level").toLocalIterator():
        levels.setdefault((r["shard"], r["kind"]), []).append((r["hashes"], r["bits"], np.frombuffer(r["marks"], np.uint8)))
    held = filters.sparkSession.sparkContext.broadcast(levels)

    def judge(names: list[str | None], kinds: list[int]) -> tuple[str | None, str]:
        rule = max(((len(k), k, kind) for k, kind in zip(names, kinds, strict=True) if k and kind & (ALLOWED | BLOCKED)), default=None)
        blocked = rule[2] & BLOCKED if rule else any(kind & BAD_HOST for kind in kinds)
        return rule and rule[1], "block" if blocked else "allow"

    @F.pandas_udf("rule string, verdict string, found array<int>")
    def look_up(hosts: pd.Series, paths: pd.Series, found: pd.Series) -> pd.DataFrame:
        names = [keys.of(host, path) for host, path in zip(hosts, paths, strict=True)]
        distinct = list({k for own in names for k in own} - {None})
        one, two = keys.numbers(distinct)
        kinds, shard = np.zeros(len(distinct), np.int32), two.view(np.int64) % shards
        for (own, kind), cascade in held.value.items():
            at = np.flatnonzero(shard == own)
            kinds[at[Cascade(cascade).holds(one[at], two[at])]] |= kind
        listed = dict(zip(distinct, kinds.tolist(), strict=True)) | {None: 0}
        found = [[listed[k] | before for k, before in zip(own, state if len(state) else [0] * len(own), strict=True)] for own, state in zip(names, found, strict=True)]
        verdicts = [judge(own, state) for own, state in zip(names, found, strict=True)]
        return pd.DataFrame({"rule": [r for r, _ in verdicts], "verdict": [v for _, v in verdicts], "found": found})

    return look_up


def judged(pages: DataFrame, rules: DataFrame, bad_hosts: DataFrame, name: str, shard_keys: int = 2_000_000, held_bytes: int = 1 << 28) -> DataFrame:
    """``pages`` (url, ...) with a struct column ``name``: host, path, rule and verdict.

    ``rules`` (host, path, verdict) allow or block a host with its subdomains
    from a path on, neither being empty. Of the rules that fit a URL the longest
    counts, and block if the same one is listed as both. A URL without a rule is
    blocked if ``bad_hosts`` (host) lists its host or a parent of it, else
    allowed; null and URLs without ``://`` have an empty host and are allowed.

    The keys of all pages are the universe of the cascades, which makes each
    look-up exact without a join. A task builds filters over about
    ``shard_keys`` keys, and holds ``held_bytes`` of them at most: larger lists
    are looked up a part at a time. Only the lengths that listed keys have pass
    through the Spark driver, not the lists.
    """
    kinds = F.when(F.col("verdict") == "allow", ALLOWED).otherwise(BLOCKED)
    listed = rules.where("host <> '' and path <> ''").select("host", "path", kinds.alias("listed"))
    listed = listed.union(bad_hosts.where("host <> ''").select("host", F.lit(""), F.lit(BAD_HOST)))
    listed = stored(listed.select(F.concat("host", "path").alias("key"), "listed", F.size(F.split("host", r"\.")).alias("parts"), F.length("path").alias("characters")), "listed-urls")
    keys = Keys([tuple(r) for r in listed.select("parts", "characters").distinct().collect()])

    host, path = url_parts("url")
    universe = stored(universe_of(pages.select(host, path), listed, keys), "url-keys")
    shards = max(1, -(-universe.count() // shard_keys))
    filters = stored(cascades(universe, shards), "url-filters")
    parts = max(1, -(-(filters.agg(F.sum(F.length("marks"))).first()[0] or 0) // held_bytes))

    out, state = pages, free_name(pages, "judged_so_far")
    for part in range(parts):
        found = F.col(f"{state}.found") if part else F.array().cast("array<int>")
        out = out.withColumn(state, looked_up(filters, keys, shards, part, parts)(host, path, found))
        if part < parts - 1:
            out = stored(out, "judged-urls")
    return out.select(*pages.columns, F.struct(host.alias("host"), path.alias("path"), f"{state}.rule", f"{state}.verdict").alias(name))
