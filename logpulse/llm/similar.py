"""Documents that share most of their word shingles, found exactly.

Two sets with a Jaccard similarity of t share a token among the first few of each
set, in any fixed order of all tokens. Rare tokens come first in that order, so
passages that many documents share bring hardly any of them together.

Small and large sets are handled differently. A small set has so few leading tokens
that all their pairs can be listed; sharing a pair says more than sharing one token.
For large sets there would be too many pairs, so single tokens and their lists of
sets are used. The size where one way gets cheaper than the other follows from the
data.

Sets are compared in the task that holds their keys. Most similar documents are copies
of something, so each set first meets the one that it seems to share most keys with. Most
groups are connected after a few such turns, and keys whose sets all belong to one group
are done with. Then all pairs of sets that are still apart are checked, if enough of both
follows where they meet. No pair that could connect two groups is left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.components import components
from logpulse.llm.frames import keep_small, null_safe_join, type_of
from logpulse.llm.shingles import mix_bits, set_name, shingle_sets

#: Counters that estimate how many sets hold a token; they only decide the tokens' order.
COUNTERS = 1 << 22
SLICE = 1 << 16
#: Sketches that are added up in one group.
FAN_IN = 512
#: Parts of the token space whose tokens are counted for each set; 255 stands for that many or more.
PROFILE = 256
#: Tokens in a part from which on a set is also counted in finer ones: with more, unlike sets look alike.
TOKENS_PER_PART = 8
#: Bits of the filter that picks texts to compare, in maps of 32,768 bits.
FILTER_MAPS = 1024
#: Sizes up to which listing pairs of tokens is considered.
MOST_SMALL = 40
#: Keys of a set in one bucket that each propose a partner.
PROPOSERS = 8
#: Another turn follows if one in so many proposed pairs was similar.
WORTH_A_TURN = 20
#: Keys that one task groups.
KEYS_PER_BUCKET = 1_000_000
#: Sets with one key from which on they are dealt to several tasks.
SETS_PER_KEY = 1 << 16
#: Texts compared with one leader in a row; more go to several tasks.
TEXTS_PER_LEADER = 1000


def _least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that a set of size n shares with any similar set."""
    return -(-n * percent // 100)


def _survey(docs: DataFrame) -> DataFrame:
    """One pass over all texts: a row per document, and each task's token counters in slices."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        sizes = np.zeros(MOST_SMALL + 1, np.int64)
        tokens = 0
        waiting: list[np.ndarray] = []

        def count() -> None:
            if waiting:
                np.add(counters, np.bincount((np.concatenate(waiting) >> np.uint64(42)).astype(np.int64), minlength=COUNTERS), out=counters, casting="unsafe")
                waiting.clear()

        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            waiting += sets
            tokens += sum(map(len, sets))
            if sum(map(len, waiting)) > COUNTERS:
                count()
            small = [len(s) for s in sets if 0 < len(s) <= MOST_SMALL]
            sizes += np.bincount(small, minlength=MOST_SMALL + 1) if small else 0
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()), pa.array(map(_profile, sets), pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())],
                names=names,
            )
        count()
        slices = [zlib.compress(c.tobytes(), 1) for c in counters.reshape(-1, SLICE)] if tokens else []
        slices.append(np.append(sizes, tokens).tobytes())
        n = len(slices)
        number = range(n) if n > 1 else [COUNTERS // SLICE]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, doc_type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
             pa.array(number, pa.int32()), pa.array([TaskContext.get().partitionId()] * n, pa.int64()), pa.array(slices, pa.binary())],
            names=names,
        )

    names = ["doc_id", "text_key", "n_shingles", "node", "profile", "slice", "part", "counts"]
    doc_type = pa.int64()
    return docs.mapInArrow(survey, "doc_id long, text_key long, n_shingles long, node long, profile binary, slice int, part long, counts binary")


def _profile(shingles: np.ndarray) -> bytes:
    """How many of a set's tokens fall into each part of the token space; for a large set, then also into finer parts."""
    parts = [PROFILE]
    while len(shingles) > TOKENS_PER_PART * parts[-1]:
        parts = [PROFILE, 2 * parts[-1]]
    shifts = [np.uint64(65 - n.bit_length()) for n in parts]
    counts = [np.bincount((shingles >> shift).astype(np.int64), minlength=n) for n, shift in zip(parts, shifts)]
    return np.minimum(np.concatenate(counts), 255).astype(np.uint8).tobytes()


def _fine_parts_fit(one: bytes, other: bytes, percent: int) -> bool:
    """Whether the finer parts of two profiles, if both have some, allow their sets to be similar."""
    if min(len(one), len(other)) == PROFILE:
        return True
    a, b = (np.frombuffer(p, np.uint8, offset=PROFILE) for p in (one, other))
    if (a == 255).any() or (b == 255).any():
        return True
    parts = min(len(a), len(b))
    a, b = (x.reshape(parts, -1).sum(1, dtype=np.int64) for x in (a, b))
    shared = np.minimum(a, b).sum()
    return bool(100 * shared >= percent * (a.sum() + b.sum() - shared))


def _add_slices(table: pa.Table) -> pa.Table:
    """Sum of the counters of one slice."""
    number = table["slice"][0].as_py()
    rows = table["counts"].to_pylist()
    if number == COUNTERS // SLICE:  # sizes of small sets, and tokens
        total = sum(np.frombuffer(r, np.int64) for r in rows).tobytes()
    else:
        total = zlib.compress(np.minimum(sum(np.frombuffer(zlib.decompress(r), np.uint32).astype(np.uint64) for r in rows), (1 << 32) - 1).astype(np.uint32).tobytes(), 1)
    return pa.table({"slice": pa.array([number], pa.int32()), "part": pa.array([table["part"][0].as_py() // FAN_IN], pa.int64()), "counts": pa.array([total], pa.binary())})


def _frequencies(survey: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray, int]:
    """All tasks' counters added up, the small sets' sizes, and the number of tokens."""
    sketches = survey.where("slice is not null").select("slice", "part", "counts")
    while parts > 0:
        sketches = sketches.groupBy("slice", F.expr(f"part div {FAN_IN}")).applyInArrow(_add_slices, "slice int, part long, counts binary")
        parts = (parts - 1) // FAN_IN
    counters = np.zeros((COUNTERS // SLICE, SLICE), np.uint32)  # 16 MB, whatever the number of documents
    sizes = np.zeros(MOST_SMALL + 2, np.int64)
    for row in sketches.collect():
        if row["slice"] == COUNTERS // SLICE:
            sizes += np.frombuffer(row["counts"], np.int64)
        else:
            more = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
            counters[row["slice"]] += np.minimum(more, ~counters[row["slice"]])
    return counters.reshape(-1), sizes[:-1], int(sizes[-1])


def choose_boundary(sizes: np.ndarray, list_length: float, percent: int) -> int:
    """Largest size of the small sets: where keys written and read cost least in all.

    ``sizes`` counts sets by size, ``list_length`` is how many sets share a token on average.
    """
    n = np.arange(len(sizes))
    spare = n - _least_overlap(n, percent)
    pairs = (spare + 2) * (spare + 1) / 2 * sizes
    lists = (spare + 1) * sizes * list_length
    costs = [pairs[: s + 1].sum() + lists[max(0, _least_overlap(s + 1, percent)) :].sum() for s in range(2, len(sizes))]
    return 2 + int(np.argmin(costs))


def _keys(shingles: np.ndarray, levels: np.ndarray, boundary: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which a set meets every similar one, how frequent each is, and its place in the set.

    Keys of pairs have the highest bit clear, those of single tokens have it set. The
    place is the number of tokens before the single one, or before the pair's second
    one but for its first.
    """
    n = len(shingles)
    level = levels[(shingles >> np.uint64(42)).astype(np.int64)]
    order = np.argsort((level.astype(np.uint64) << np.uint64(58)) | (shingles >> np.uint64(6)))
    spare = n - _least_overlap(n, percent)
    keys, frequent, places = [], [], []
    if n <= boundary and n > 1:
        lead = order[: spare + 2]
        i, j = np.triu_indices(len(lead), 1)
        keys.append(((shingles[lead[i]] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ shingles[lead[j]]) >> np.uint64(1))
        frequent.append(np.minimum(level[lead[i]], level[lead[j]]))
        places.append(j - 1)
    if n >= _least_overlap(boundary + 1, percent):
        lead = order[: spare + 1]
        keys.append(shingles[lead] | np.uint64(1 << 63))
        frequent.append(level[lead])
        places.append(np.arange(len(lead)))
    return (np.concatenate(keys), np.concatenate(frequent), np.concatenate(places).astype(np.int32)) if keys else (shingles[:0], level[:0], np.zeros(0, np.int32))


def _meetings(docs: DataFrame, counters: np.ndarray, boundary: int, tokens: int, percent: int) -> DataFrame:
    """Keys that at least two different sets have, packed as :func:`_packed_sets` says."""
    usual = 2 * tokens / COUNTERS + 8
    levels = np.ceil(np.log2(np.maximum(1, counters / usual))).astype(np.uint8)
    whole = int(max(0, np.log2(SETS_PER_KEY / usual)))
    buckets = max(8, tokens * (100 - percent) // 100 // KEYS_PER_BUCKET)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple] = []
        number = 0

        def deal() -> pa.RecordBatch:
            keys, split, places = (np.concatenate([h[i] for h in held]) for i in (2, 3, 4))
            lengths = [len(h[2]) for h in held]
            nodes, sizes = np.repeat(np.array([h[0] for h in held], np.int64), lengths), np.repeat(np.array([h[1] for h in held], np.int32), lengths)
            # A very frequent key's sets are dealt to several buckets.
            salt = (nodes.view(np.uint64) >> np.uint64(20)) & ((np.uint64(1) << np.minimum(split, 20).astype(np.uint64)) - np.uint64(1))
            bucket = ((keys ^ (salt * np.uint64(_SALT))) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            columns: list[list] = [[], [], [], [], [], [], []]
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = order[a:b]
                runs = np.flatnonzero(np.diff(nodes[own], prepend=~nodes[own[0]]))
                parts = keys[own], places[own], split[own], nodes[own[runs]], sizes[own[runs]], np.diff(np.append(runs, len(own))).astype(np.int32)
                for column, value in zip(columns, (bucket[own[0]], *(x.tobytes() for x in parts))):
                    column.append(value)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names=["bucket", *packed])

        for batch in batches:
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                node = set_name(shingles)
                if not len(shingles) or node in seen:
                    continue
                seen.add(node)
                keys, frequent, places = _keys(shingles, shared.value, boundary, percent)
                # A place that is too low only lets more pairs through.
                held.append((node, len(shingles), keys, np.maximum(frequent, whole) - np.uint8(whole), np.minimum(places, 65535).astype(np.uint16)))
                number += len(keys)
                if number > 1_000_000:
                    yield deal()
                    held, number = [], 0
        if number:
            yield deal()

    def meet(table: pa.Table) -> pa.Table:
        keys, places, split, nodes, sizes, runs = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in packed.items())
        nodes, sizes = np.repeat(nodes, runs), np.repeat(sizes, runs)
        order = np.lexsort((nodes, keys))
        order = order[(np.diff(keys[order], prepend=~keys[order[:1]]) != 0) | (np.diff(nodes[order], prepend=~nodes[order[:1]]) != 0)]
        order = order[_meets_fitting(keys[order], sizes[order], places[order], percent) | (split[order] > 0)]
        return _packed_sets(table["bucket"][0].as_py(), keys[order], nodes[order], nodes[order], sizes[order], places[order], split[order], percent)

    packed = {"keys": np.uint64, "places": np.uint16, "split": np.uint8, "nodes": np.int64, "sizes": np.int32, "runs": np.int32}
    return (
        docs.select("text").mapInArrow(emit, "bucket int, " + ", ".join(f"{c} binary" for c in packed))
        .groupBy("bucket").applyInArrow(meet, _PACKED)
    )


_PACKED = "bucket int, node long, size int, keys binary, places binary, split binary, other long, close double"


def _meets_fitting(keys: np.ndarray, sizes: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set meets another one under its key whose size allows both to be similar; ``keys`` are sorted."""
    size = sizes.astype(np.int64)
    least = _least_overlap(size, percent)
    # What follows the key in the set has to hold all that both share.
    most = np.minimum(size * 100 // percent, (size - places) * (100 + percent) // percent - size)
    key = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32
    met = np.sort(key + size)
    found = np.searchsorted(met, key + np.maximum(most, 0), "right") - np.searchsorted(met, key + least)
    return found > (size <= most)


def _packed_sets(
    bucket: int, keys: np.ndarray, nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray, places: np.ndarray, split: np.ndarray, percent: int
) -> pa.Table:
    """One row for each set in a bucket, with the keys under which it may meet another component.

    ``split`` marks keys whose sets are dealt to several buckets; they always stay.
    ``other`` is a set of another component and of fitting size that shares many keys,
    ``close`` their number. Some keys propose such a set each, and the best one counts.
    """
    mixed = mix_bits(roots.view(np.uint64) ^ keys)
    order = np.lexsort((mix_bits(nodes.view(np.uint64) ^ keys), mixed, keys))
    key_starts = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    run_starts = key_starts | (np.diff(mixed[order], prepend=~mixed[order[:1]]) != 0)
    runs_of_key = np.add.reduceat(run_starts, np.flatnonzero(key_starts)) if len(order) else np.zeros(0, int)
    stays = (runs_of_key[np.cumsum(key_starts) - 1] > 1) | (split[order] > 0)
    order, key_starts, run_starts = order[stays], key_starts[stays], run_starts[stays]
    node, row, held = np.unique(nodes[order], return_inverse=True, return_counts=True)
    size = np.zeros(len(node), np.int64)
    size[row] = sizes[order]

    # The first set of the next component under each key, after the last one that of the first.
    runs, key = np.flatnonzero(run_starts), np.cumsum(key_starts) - 1
    following = np.append(runs[1:], 0)
    last = np.append(key[runs[1:]] != key[runs[:-1]], True)[: len(runs)]
    following[: len(runs)][last] = np.flatnonzero(key_starts)[key[runs[last]]]
    partner = row[following[np.cumsum(run_starts) - 1]]

    by_set = np.argsort(row, kind="stable")
    begins = np.cumsum(held) - held
    proposing = by_set[np.arange(len(row)) - np.repeat(begins, held) < PROPOSERS]
    one, two = row[proposing], partner[proposing]
    fits = (one != two) & (np.maximum(size[one], size[two]) * percent <= np.minimum(size[one], size[two]) * 100)
    pairs = np.unique(one[fits] * len(node) + two[fits])
    other, close = np.full(len(node), -1), np.zeros(len(node))
    if len(pairs):
        one, two = np.divmod(pairs, len(node))
        n_keys = key[-1] + 1
        known = np.sort(row * n_keys + key)
        begin = np.cumsum(held[one]) - held[one]
        own = key[by_set[np.arange(held[one].sum()) - np.repeat(begin - begins[one], held[one])]]
        sought = np.repeat(two, held[one]) * n_keys + own
        common = np.add.reduceat(known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought, begin)
        best = np.lexsort((common, one))
        other[one[best]], close[one[best]] = two[best], common[best]
    spans = list(zip(begins, begins + held))
    packed = {name: x[order][by_set] for name, x in (("keys", keys), ("places", places), ("split", split))}
    return pa.table({
        "bucket": pa.array(np.full(len(node), bucket, np.int32)), "node": node, "size": size.astype(np.int32),
        **{name: pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for name, x in packed.items()},
        "other": pa.array(node[other] if len(node) else node, pa.int64(), mask=other < 0), "close": close,
    })


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Keys, places and marks of split keys of a bucket's sets, and each one's row."""
    parts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("places", np.uint16), ("split", np.uint8)))
    return *parts, np.repeat(np.arange(len(table)), [len(k) for k in table["split"].to_pylist()])


def _close_pairs(table: pa.Table, percent: int, best: bool) -> pa.Table:
    """``a, b, close``: sets of different components that meet in a bucket and, by their profiles, can be similar.

    ``close`` bounds their similarity; with ``best``, only the closest ``a`` of each ``b`` comes.
    """
    keys, places, _, row = _unpacked(table)
    order = np.argsort(keys, kind="stable")
    keys, places, row = keys[order], places[order].astype(np.int64), row[order]
    size, root = table["size"].to_numpy().astype(np.int64), table["root"].to_numpy()
    profile = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
    open_ended, total = (profile == 255).any(1), profile.sum(1, dtype=np.int64)
    ends = np.searchsorted(keys, keys, "right")
    left, step = np.arange(len(keys)), 0
    found: list[np.ndarray] = [np.zeros(0, np.int64)]
    while len(left):  # pairs of sets that stand ``step`` places apart under their key
        step += 1
        left = left[left + step < ends[left]]
        a, b = row[left], row[left + step]
        overlap = -(-(size[a] + size[b]) * percent // (100 + percent))
        fits = (root[a] != root[b]) & (size[a] - places[left] >= overlap) & (size[b] - places[left + step] >= overlap)
        fits &= np.maximum(size[a], size[b]) * percent <= np.minimum(size[a], size[b]) * 100
        pairs = np.unique(np.minimum(a, b)[fits] * len(size) + np.maximum(a, b)[fits])
        for part in np.array_split(pairs, len(pairs) // 50_000 + 1):
            a, b = np.divmod(part, len(size))
            shared = np.minimum(profile[a], profile[b]).sum(1, dtype=np.int64)
            found.append(part[open_ended[a] | open_ended[b] | (100 * shared >= percent * (total[a] + total[b] - shared))])
    a, b = np.divmod(np.unique(np.concatenate(found)), max(1, len(size)))
    close = np.zeros(len(a))
    for i in range(0, len(a), 50_000):
        part = slice(i, i + 50_000)
        shared = np.minimum(profile[a[part]], profile[b[part]]).sum(1, dtype=np.int64)
        close[part] = shared / (total[a[part]] + total[b[part]] - shared)
    if best:
        a, b, close = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(close, 2)
        order = np.lexsort((a, close, b))
        order = order[np.diff(b[order], append=-1) != 0]
        a, b, close = a[order], b[order], close[order]
    node = table["node"].to_numpy()
    return pa.table({"a": node[a], "b": node[b], "close": close})


def _still_apart(table: pa.Table, percent: int) -> pa.Table:
    """A bucket's sets that may still be similar to one of another component, with the closest one as ``other``.

    Components only grow, so a set without such a partner will not find one here later.
    Sets with a key that is dealt to several buckets always stay.
    """
    keys, places, split, row = _unpacked(table)
    nodes, roots, sizes = (table[c].to_numpy()[row] for c in ("node", "root", "size"))
    met = _packed_sets(table["bucket"][0].as_py(), keys, nodes, roots, sizes, places, split, percent).drop_columns(["other", "close"])
    own = table.select(["node", "root", "profile"]).sort_by("node")
    own = own.take(np.searchsorted(own["node"].to_numpy(), met["node"].to_numpy()))
    pairs = _close_pairs(met.append_column("root", own["root"]).append_column("profile", own["profile"]), percent, True)
    at = np.searchsorted(met["node"].to_numpy(), pairs["b"].to_numpy())
    other, close, paired = np.zeros(len(met), np.int64), np.zeros(len(met)), np.zeros(len(met), bool)
    other[at], close[at], paired[at] = pairs["a"].to_numpy(), pairs["close"].to_numpy(), True
    met = met.append_column("other", pa.array(other, mask=~paired)).append_column("close", pa.array(close))
    return met.filter(pa.array(paired | np.array([any(s) for s in met["split"].to_pylist()], bool)))


_SALT = 0x9FB21C651E98DF25


def _similar(pairs: DataFrame, holders: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose texts' sets are similar.

    Profiles bound what two sets can share; only where that is enough are texts
    fetched. The text of each ``a`` comes once and is followed by those of its ``b``.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [batch.column(c).to_pylist() for c in ("profile_a", "profile_b")]
            one, other = (np.frombuffer(b"".join(p[:PROFILE] for p in ps), np.uint8).reshape(-1, PROFILE) for ps in profiles)
            least = np.minimum(one, other)
            shared, total = least.sum(1, dtype=np.int64), one.sum(1, dtype=np.int64) + other.sum(1, dtype=np.int64)
            open_ended = (one == 255).any(1) | (other == 255).any(1)
            chosen = open_ended | (100 * shared >= percent * (total - shared))
            for i in np.flatnonzero(chosen):
                chosen[i] = _fine_parts_fit(profiles[0][i], profiles[1][i], percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(chosen))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            for follows, own in zip(batch.column("follows").to_pylist(), shingle_sets(batch.column("text").to_pylist())):
                if not follows:
                    leader = own
                common = len(np.intersect1d(leader, own, assume_unique=True)) if follows else 0
                similar.append(follows and 100 * common >= percent * (len(leader) + len(own) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("node")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    profiles = holders.select("node", "profile")
    profile_a, profile_b = profiles.toDF("a", "profile_a"), profiles.toDF("b", "profile_b")
    near = keep_small(
        pairs.select("a", "b").join(profile_a, "a").join(profile_b, "b")
        .select("a", "b", "profile_a", "profile_b").mapInArrow(possible, "a long, b long")
    )
    large = keep_small(near.groupBy("a").count().where(F.col("count") > TEXTS_PER_LEADER).select("a", F.ceil(F.col("count") / TEXTS_PER_LEADER).alias("parts")))
    dealt = near.join(large, "a", "left").select("a", "b", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).alias("part"))
    wanted = (
        dealt.select("a", "part", F.lit(False).alias("follows"), F.col("a").alias("node")).distinct()
        .unionByName(dealt.select("a", "part", F.lit(True).alias("follows"), F.col("b").alias("node")))
    )
    texts = _texts(docs, keep_small(wanted.join(holders.drop("profile"), "node")))
    in_turn = texts.repartition("a", "part").sortWithinPartitions("a", "part", "follows")
    return keep_small(in_turn.select("a", "node", "follows", "text").mapInArrow(compare, "a long, b long"))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``doc_id, text_key`` and more) with the ``text`` of the documents that it names.

    A filter of fixed size keeps nearly all other texts out of the join.
    """
    place = F.pmod("text_key", F.lit(FILTER_MAPS << 15)) + 1
    maps = (
        wanted.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("map"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    )
    bits = np.zeros((FILTER_MAPS + 1, 4096), np.uint8)
    for row in maps:
        bits[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, bit = np.divmod(batch.column("text_key").to_numpy() % (FILTER_MAPS << 15), 1 << 15)
            # Spark numbers these maps from 1.
            yield batch.filter(pa.array(shared.value[number + 1, bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0))

    picked = docs.select("doc_id", "text_key", "text").mapInArrow(pick, "doc_id long, text_key long, text string")
    return null_safe_join(picked, wanted, ["doc_id", "text_key"])


def _sizes_fit(percent: int) -> Column:
    return F.greatest("size", "other_size") * percent <= F.least("size", "other_size") * 100


def _enough_follows(percent: int) -> Column:
    """Whether sets that first meet under a key have enough tokens left there to be similar.

    Of similar sets, at least the first key that they share passes.
    """
    overlap = F.ceil((F.col("size") + F.col("other_size")) * percent / (100 + percent))
    return (F.col("size") - F.col("place") >= overlap) & (F.col("other_size") - F.col("other_place") >= overlap)


def _split_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """``a, b``: sets of different components that meet under a key whose sets are dealt to several buckets."""

    def split_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, split, row = _unpacked(pa.Table.from_batches([batch]))
            chosen = split > 0
            sets = [batch.column(c).to_numpy()[row[chosen]] for c in ("node", "size", "root")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[chosen].view(np.int64), places[chosen].astype(np.int32), *sets)], names=["key", "place", "node", "size", "root"])

    one = apart.where("ltrim('0', hex(split)) <> ''").mapInArrow(split_keys, "key long, place int, node long, size int, root long")
    other = one.toDF("key", "other_place", "other", "other_size", "other_root")
    return (
        one.join(other, "key").where((F.col("root") < F.col("other_root")) & _sizes_fit(percent) & _enough_follows(percent))
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
    )


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of similar documents: ``doc_id, n_shingles, component_id``, one row per row of ``docs``.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; A-Z count as a-z. ``component_id`` is
    the smallest ``doc_id`` that links reach. A document without words has an empty
    set and stands alone, as does every one if ``docs`` is empty of others. Null
    ids take part but never name a group that has another id. Other columns than
    ``doc_id`` and ``text`` are ignored.
    """
    kind = type_of(docs, "doc_id")
    return _grouped(docs, percent).select(
        F.col("doc_id").cast(kind).alias("doc_id"), "n_shingles", F.coalesce("first.doc_id", "doc_id").cast(kind).alias("component_id")
    )


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, first`` of every document; ``first`` is its group's smallest id with that text's key."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    survey = keep_small(_survey(rows))
    own = survey.where("slice is null").select("doc_id", "text_key", "n_shingles", "node", "profile")
    counters, sizes, tokens = _frequencies(survey, survey.rdd.getNumPartitions())
    noise = tokens / COUNTERS
    list_length = 1 + max(0.0, float((counters.astype(np.float64) ** 2).sum()) / max(1, tokens) - noise - 1)
    boundary = choose_boundary(sizes, list_length, percent)
    met = keep_small(_meetings(rows, counters, boundary, tokens, percent))

    # One document for each set that meets another.
    holders = keep_small(
        own.join(met.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "profile")).alias("d"))
        .select("node", "d.*")
    )

    def rooted() -> DataFrame:
        coarse = F.substring("profile", 1, PROFILE).alias("profile")
        sets = holders.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), coarse)
        return met.drop("other", "close").join(sets, "node")

    links = None
    while True:
        partners = keep_small(
            met.where("other is not null").groupBy(F.col("node").alias("b")).agg(F.max_by("other", F.struct("close", "other")).alias("a")).select("a", "b")
        )
        more = _similar(partners, holders, rows, percent)
        links = more if links is None else links.unionByName(more)
        roots = keep_small(components(links))
        met = keep_small(rooted().groupBy("bucket").applyInArrow(lambda table: _still_apart(table, percent), _PACKED))
        holders = keep_small(holders.join(met.select("node").distinct(), "node", "left_semi"))
        if more.count() * WORTH_A_TURN <= partners.count():
            break

    # Then all pairs that are still apart, so that none is missed.
    apart = rooted()
    pairs = apart.groupBy("bucket").applyInArrow(lambda table: _close_pairs(table, percent, False), "a long, b long, close double")
    more = _similar(pairs.select("a", "b").unionByName(_split_pairs(apart.drop("profile"), percent)).distinct(), holders, rows, percent)
    if more.limit(1).count():
        roots = components(links.unionByName(more))

    grouped = own.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = grouped.where("root is not null and doc_id is not null")
    names = named.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    return grouped.join(names, "root", "left").select("doc_id", "text_key", "n_shingles", "first")


def drop_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest id; all columns kept.

    Documents without words and those without an id all stay. Of rows with the same id
    but other texts, only the similar ones go; rows equal in both stay or go together.
    """
    copies = _grouped(docs, percent).where(F.col("first") != F.struct("doc_id", "text_key")).where("doc_id is not null")
    copies = copies.select(F.col("doc_id").alias("_copy_id"), F.col("text_key").alias("_copy_text")).distinct()
    return docs.join(copies, (docs["doc_id"] == copies["_copy_id"]) & (F.xxhash64(docs["text"]) == copies["_copy_text"]), "left_anti")
